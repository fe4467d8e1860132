"""Reading input tables against their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from corridor.session import fit_partitions
from corridor.sources.schemas import INPUT_SCHEMAS


class SchemaMismatch(ValueError):
    """An input table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, declared: StructType, table: str) -> None:
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name!r}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name!r} is {found[field.name].simpleString()},"
                f" expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def conform(df: DataFrame, declared: StructType, table: str = "input") -> DataFrame:
    """Validate ``df`` against ``declared`` and keep only the declared columns.

    Doubles are read with NaN turned into NULL, so that comparisons such as
    ``kg > 0`` treat a NaN weight as missing rather than as a large number.
    """
    check_schema(df, declared, table)
    cols = []
    for field in declared.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, DoubleType):
            c = F.nanvl(c, F.lit(None).cast("double"))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one Parquet table and conform it to its declared schema.

    Only the schema of the footer is inspected before the plan is built; the
    scan itself stays lazy, so later filters and projections reach it.
    """
    declared = INPUT_SCHEMAS[table]
    return conform(spark.read.parquet(path), declared, table)


def table_path(base: str, table: str) -> str:
    """Location of ``table`` in a folder holding one ``<table>.parquet`` each."""
    return os.path.join(base, f"{table}.parquet")


@dataclass(frozen=True)
class TradeTables:
    """The raw inputs of one run, each conformed to its declared schema."""

    trade_flows: DataFrame
    tariff_lines: DataFrame
    freight_rates: DataFrame
    heading_labels: DataFrame
    product_labels: DataFrame
    country_codes: DataFrame
    country_aliases: DataFrame
    country_groups: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, base: str) -> "TradeTables":
        fit_partitions(spark, [table_path(base, t) for t in INPUT_SCHEMAS])
        return cls(**{t: read_table(spark, table_path(base, t), t) for t in INPUT_SCHEMAS})

    def replace(self, **frames: DataFrame) -> "TradeTables":
        values = {name: getattr(self, name) for name in INPUT_SCHEMAS}
        values.update(frames)
        return TradeTables(**values)
