"""Scans of the three raw sources, with the per-delivery year rule.

A delivery (``batch_year``) may carry rows of another year, such as a revision
of last year. Only rows of the delivery's own year are used: flows whose
reported period is another year (or junk) and tariff lines for another year are
dropped here, before anything is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridor.config import DEFAULT_RULES, Rules
from corridor.functions.columns import period_matches
from corridor.functions.countries import rename_countries

RAW_FLOW_COLUMNS = ["exporter", "importer", "year", "hs6", "hs6_desc", "primary_value", "kg"]


def load_raw_flows(trade_flows: DataFrame) -> DataFrame:
    """Flows whose period is a whole number equal to their delivery year.

    Columns: exporter, importer, year, hs6, hs6_desc, primary_value, kg, with
    names and codes as stored and repeated rows kept.
    """
    return trade_flows.where(period_matches("period", "batch_year")).select(
        "exporter",
        "importer",
        F.col("batch_year").alias("year"),
        "hs6",
        "hs6_desc",
        "primary_value",
        "kg",
    )


def load_tariff_lines(tariff_lines: DataFrame) -> DataFrame:
    """Tariff lines of each delivery's own year: line_id, exporter, importer, year, hs, tau."""
    return tariff_lines.where(F.col("year") == F.col("batch_year")).select(
        "line_id", "exporter", "importer", "year", "hs", "tau"
    )


def load_freight_rates(freight_rates: DataFrame, aliases: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Freight rates of the panel years with harmonized names; ``hs`` becomes ``hs4``.

    ``freight`` stays a percent of the CIF value and may be NULL.
    """
    rates = freight_rates.where(F.col("year").isin(list(rules.years))).select(
        "exporter", "importer", "year", F.col("hs").alias("hs4"), "freight"
    )
    return rename_countries(rates, aliases, rules.freight_source)
