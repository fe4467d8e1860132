"""Cleaning of raw flows, and the record of every row that cleaning rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corridor.config import DEFAULT_RULES, Rules
from corridor.functions.columns import heading, period_matches, split_ready
from corridor.functions.countries import drop_members, is_member, rename_countries

# Reasons, in the order they are tested; a row gets the first that applies.
REJECT_REASONS = ("bad_period", "null_country", "excluded_country", "bad_measure", "no_freight")
KEPT = "kept"


def valid_measures() -> F.Column:
    """Positive weight and a known value; zero and negative values stay."""
    return F.col("kg").isNotNull() & (F.col("kg") > 0) & F.col("primary_value").isNotNull()


def clean_flows(raw_flows: DataFrame, aliases: DataFrame, groups: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Loaded flows with both countries known and not excluded, and valid measures.

    Exclusion is an exact match on the names as delivered, tested before
    renaming: ``'Andorra '`` with a trailing space is excluded while
    ``'Andorra'`` is not. Names are then harmonized with the flows aliases.
    """
    kept = raw_flows.where(F.col("exporter").isNotNull() & F.col("importer").isNotNull() & valid_measures())
    kept = drop_members(kept, groups, ("exporter", "importer"), rules.excluded_group)
    return rename_countries(kept, aliases, rules.flows_source).select(*raw_flows.columns)


def rated_keys(rates: DataFrame) -> DataFrame:
    """Distinct (exporter, importer, year, hs4) that have a usable freight rate."""
    keys = rates.where(F.col("freight").isNotNull()).select("exporter", "importer", "year", "hs4").distinct()
    return split_ready(keys, "hs4").withColumn("_rated", F.lit(True))


def classify_flows(
    trade_flows: DataFrame, rates: DataFrame, aliases: DataFrame, groups: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Every raw flow with ``reason``: the first rule that rejects it, or 'kept'.

    ``rates`` are the loaded freight rates (harmonized names, ``hs4``). The
    stored columns are returned untouched, names as delivered.
    """
    stored = ["batch_year", "exporter", "importer", "period", "hs6", "hs6_desc", "primary_value", "kg"]
    df = trade_flows.select(*stored)
    df = is_member(df, groups, "exporter", rules.excluded_group, "_ex_excluded")
    df = is_member(df, groups, "importer", rules.excluded_group, "_im_excluded")
    df = (
        df.withColumn("_exporter", F.col("exporter"))
        .withColumn("_importer", F.col("importer"))
    )
    df = rename_countries(df, aliases, rules.flows_source, ("_exporter", "_importer"))
    df = df.withColumn("_hs4", heading("hs6"))
    keys = rated_keys(rates)
    df = df.join(
        keys,
        (df["_exporter"] == keys["exporter"])
        & (df["_importer"] == keys["importer"])
        & (df["batch_year"] == keys["year"])
        & (df["_hs4"] == keys["hs4"]),
        "left",
    ).select(df["*"], keys["_rated"])
    reason = (
        F.when(~period_matches("period", "batch_year"), F.lit("bad_period"))
        .when(F.col("exporter").isNull() | F.col("importer").isNull(), F.lit("null_country"))
        .when(F.col("_ex_excluded") | F.col("_im_excluded"), F.lit("excluded_country"))
        .when(~valid_measures(), F.lit("bad_measure"))
        .when(F.col("_rated").isNull(), F.lit("no_freight"))
        .otherwise(F.lit(KEPT))
    )
    return df.select(*stored, reason.alias("reason"))


def quarantine_bad_flows(classified: DataFrame) -> DataFrame:
    """Rejected rows only, with their stored columns and reason."""
    return classified.where(F.col("reason") != KEPT)


def harmonization_audit(classified: DataFrame) -> DataFrame:
    """Rows per delivery year and reason, with a zero where a reason has no rows.

    One pass of conditional counts per year, then unpivoted, so that no reason
    disappears from a year in which it removed nothing.
    """
    reasons = list(REJECT_REASONS) + [KEPT]
    counts = classified.groupBy("batch_year").agg(
        *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in reasons]
    )
    return counts.unpivot("batch_year", reasons, "reason", "rows").select(
        "batch_year", "reason", F.col("rows").cast("bigint").alias("rows")
    )


def freight_coverage(clean: DataFrame, rates: DataFrame) -> DataFrame:
    """Per year: clean rows, rows with at least one usable freight rate, and their share."""
    keys = rated_keys(rates)
    flagged = clean.withColumn("hs4", heading("hs6")).join(
        keys, ["exporter", "importer", "year", "hs4"], "left"
    )
    return (
        flagged.groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("clean_rows"),
            F.count("_rated").alias("rated_rows"),
        )
        .withColumn("share", F.col("rated_rows") / F.col("clean_rows"))
    )


def _spellings(df: DataFrame, source: str) -> DataFrame:
    """(source, raw_name, rows): occurrences of each name as exporter plus as importer."""
    names = df.select(F.explode(F.array("exporter", "importer")).alias("raw_name")).where(
        F.col("raw_name").isNotNull()
    )
    return names.groupBy("raw_name").agg(F.count(F.lit(1)).alias("rows")).withColumn("source", F.lit(source))


def country_name_audit(
    trade_flows: DataFrame,
    tariff_lines: DataFrame,
    freight_rates: DataFrame,
    aliases: DataFrame,
    groups: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Every raw country spelling per source with its harmonized name and where that name occurs.

    Names are counted per source first, so everything after the first
    aggregation works on a few hundred rows whatever the size of the inputs.
    """
    sources = (rules.flows_source, rules.tariffs_source, rules.freight_source)
    counted = (
        _spellings(trade_flows, rules.flows_source)
        .unionByName(_spellings(tariff_lines, rules.tariffs_source))
        .unionByName(_spellings(freight_rates, rules.freight_source))
    )
    mapping = aliases.select("source", F.col("alias").alias("raw_name"), F.col("name").alias("_alias_name")).dropDuplicates(
        ["source", "raw_name"]
    )
    named = counted.join(F.broadcast(mapping), ["source", "raw_name"], "left").withColumn(
        "harmonized", F.coalesce(F.col("_alias_name"), F.col("raw_name"))
    )
    named = is_member(named, groups, "raw_name", rules.excluded_group, "excluded")
    # All spellings of one harmonized name: a few rows, each counted above.
    spellings = Window.partitionBy("harmonized")
    flags = {f"in_{s}": F.max(F.col("source") == s).over(spellings) for s in sources}
    return named.withColumns(flags).select(
        "source", "raw_name", "harmonized", F.col("rows").cast("bigint").alias("rows"),
        "excluded", "in_flows", "in_tariffs", "in_freight",
    )
