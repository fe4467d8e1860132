"""Declared schemas of the input tables.

Every input is read against one of these; a missing column or a column of
another type stops the job before any work is done (see ``tables.read_table``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TRADE_FLOWS = _schema(
    ("batch_year", IntegerType()),
    ("exporter", StringType()),
    ("importer", StringType()),
    ("period", StringType()),
    ("hs6", StringType()),
    ("hs6_desc", StringType()),
    ("primary_value", DoubleType()),
    ("kg", DoubleType()),
)

TARIFF_LINES = _schema(
    ("line_id", LongType()),
    ("batch_year", IntegerType()),
    ("exporter", StringType()),
    ("importer", StringType()),
    ("year", IntegerType()),
    ("hs", StringType()),
    ("tau", DoubleType()),
)

FREIGHT_RATES = _schema(
    ("exporter", StringType()),
    ("importer", StringType()),
    ("year", IntegerType()),
    ("hs", StringType()),
    ("freight", DoubleType()),
)

HEADING_LABELS = _schema(("hs4", StringType()), ("hs4_desc", StringType()))

PRODUCT_LABELS = _schema(("product_code", StringType()), ("short_label", StringType()))

COUNTRY_CODES = _schema(("name", StringType()), ("iso3", StringType()))

COUNTRY_ALIASES = _schema(
    ("source", StringType()), ("alias", StringType()), ("name", StringType())
)

COUNTRY_GROUPS = _schema(
    ("group_name", StringType()), ("country", StringType()), ("until_year", IntegerType())
)

# Table name -> declared schema of the columns the jobs use.
INPUT_SCHEMAS: dict[str, StructType] = {
    "trade_flows": TRADE_FLOWS,
    "tariff_lines": TARIFF_LINES,
    "freight_rates": FREIGHT_RATES,
    "heading_labels": HEADING_LABELS,
    "product_labels": PRODUCT_LABELS,
    "country_codes": COUNTRY_CODES,
    "country_aliases": COUNTRY_ALIASES,
    "country_groups": COUNTRY_GROUPS,
}

# Dimension tables of fixed size: safe to broadcast whatever the fact tables weigh.
DIMENSION_TABLES = (
    "heading_labels",
    "product_labels",
    "country_codes",
    "country_aliases",
    "country_groups",
)
