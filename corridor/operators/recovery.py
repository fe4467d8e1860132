"""Trade that harmonization drops because a country name or product code is damaged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridor.config import DEFAULT_RULES, Rules
from corridor.functions.countries import drop_members, rename_countries
from corridor.operators.cleaning import KEPT

RAW_COLUMNS = ("raw_exporter", "raw_importer", "raw_hs6")


def spelling_fixes(matches: DataFrame) -> DataFrame:
    """Proposed names as an alias table: (source, alias, name)."""
    return matches.where(F.col("kind").isin("same", "misspelt")).select("source", F.col("raw_name").alias("alias"), F.col("match").alias("name"))


def mended_flows(classified: DataFrame, matches: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rejected flows with mended names and codes, as loaded flows, next to what was stored.

    Rows that fail for another reason as well are left to the cleaning rules.
    """
    lost = classified.where(~F.col("reason").isin(KEPT, "bad_period")).select(
        "exporter", "importer", F.col("batch_year").alias("year"),
        F.when(F.col("hs6").rlike("^[0-9]{5}$"), F.concat(F.lit("0"), "hs6")).otherwise(F.col("hs6")).alias("hs6"),
        "hs6_desc", "primary_value", "kg",
        *[F.col(c.removeprefix("raw_")).alias(c) for c in RAW_COLUMNS],
    )
    of_flows = matches.where(F.col("source") == rules.flows_source)
    outside = of_flows.select(F.col("raw_name").alias("country"), F.col("kind").alias("group_name"))
    inside = drop_members(lost, outside, ("exporter", "importer"), "excluded")
    return rename_countries(inside, spelling_fixes(matches), rules.flows_source)
