"""The current report of every lane, product and year, whichever delivery it came in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridor.config import DEFAULT_RULES, Rules
from corridor.functions.columns import reported_year, split_ready
from corridor.operators.cleaning import clean_flows

KEY = ["exporter", "importer", "year", "hs6"]
CURRENT_COLUMNS = [*KEY, "hs6_desc", "primary_value", "kg", "batch_year", "revised"]


def dated_reports(trade_flows: DataFrame, aliases: DataFrame, groups: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Acceptable flows of all deliveries by the year they report, late revisions included.

    A row counts if its period is a year of the panel and not later than its
    delivery, and if it passes the cleaning of countries and measures.
    """
    dated = trade_flows.withColumn("year", reported_year()).where(
        F.col("year").isin(list(rules.years)) & (F.col("year") <= F.col("batch_year"))
    )
    columns = [c for c in CURRENT_COLUMNS if c != "revised"]
    return clean_flows(dated.select(*columns), aliases, groups, rules)


def current_reports(reports: DataFrame) -> DataFrame:
    """Of each key only the rows of its last delivery, all of them; ``revised`` if an earlier one reported it too.

    First and last delivery are aggregates joined back, so a key with very many
    rows is spread over tasks.
    """
    deliveries = reports.groupBy(*KEY).agg(F.min("batch_year").alias("_first"), F.max("batch_year").alias("_last"))
    dated = reports.join(split_ready(deliveries, "hs6"), KEY).where(F.col("batch_year") == F.col("_last"))
    return dated.withColumn("revised", F.col("_first") < F.col("_last")).select(*CURRENT_COLUMNS)
