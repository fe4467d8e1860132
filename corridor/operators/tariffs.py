"""Tariff repair and the fill of tariff gaps along the years.

Repair runs on tariff lines: rename, zero inside the customs union, impute a
missing union rate from the other union importers, then keep the first line of
each key. Filling runs on harmonized flows: a missing tariff takes the latest
earlier value of its lane and product, else the earliest later one, else zero.

Every step is an aggregation (with map-side partial aggregation) joined back to
the rows, never a window over a country key: one exporter may hold a large
share of all rows, and a join back lets adaptive execution split a hot key,
which a window partition cannot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corridor.config import DEFAULT_RULES, Rules
from corridor.functions.columns import split_ready
from corridor.functions.countries import rename_countries, with_flags

TARIFF_LINE_COLUMNS = ["line_id", "exporter", "importer", "year", "hs", "tau"]


def renamed_tariff_lines(lines: DataFrame, aliases: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return rename_countries(lines, aliases, rules.tariffs_source).select(*TARIFF_LINE_COLUMNS)


def zero_bloc_tariffs(lines: DataFrame, groups: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """tau = 0, even over NULL, inside the customs union, and between the former
    member and the union (both directions) in years before its exit year."""
    flags = ("customs_union", "former_until")
    df = with_flags(lines, groups, "exporter", "_e_", flags, rules)
    df = with_flags(df, groups, "importer", "_i_", flags, rules)
    inside = F.col("_e_customs_union") & F.col("_i_customs_union")
    former = (
        F.col("_e_former_until").isNotNull() & F.col("_i_customs_union") & (F.col("year") < F.col("_e_former_until"))
    ) | (
        F.col("_i_former_until").isNotNull() & F.col("_e_customs_union") & (F.col("year") < F.col("_i_former_until"))
    )
    tau = F.when(inside | former, F.lit(0.0)).otherwise(F.col("tau"))
    return df.withColumn("tau", tau).select(*TARIFF_LINE_COLUMNS)


def impute_bloc_tariff(zeroed: DataFrame, groups: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """A NULL tau of a union importer takes the plain mean of the non-null tau
    that union importers apply to the same exporter, year and product.

    Repeated lines count each time. The means are an aggregation per
    (exporter, year, hs), combined map-side, joined back to the lines: a key
    with very many lines is then split by adaptive execution instead of
    landing in one task, as it would in a window.
    """
    df = with_flags(zeroed, groups, "importer", "_i_", ("customs_union",), rules)
    key = ["exporter", "year", "hs"]
    means = (
        df.where(F.col("_i_customs_union") & F.col("tau").isNotNull())
        .groupBy(*key)
        .agg(F.avg("tau").alias("_bloc_mean"))
    )
    needs = F.col("tau").isNull() & F.col("_i_customs_union")
    return (
        df.join(split_ready(means, "hs"), key, "left")
        .withColumn("tau", F.when(needs, F.col("_bloc_mean")).otherwise(F.col("tau")))
        .select(*TARIFF_LINE_COLUMNS)
    )


def repair_tariffs(imputed: DataFrame) -> DataFrame:
    """One tariff per (exporter, importer, year, hs6): the line with the smallest line_id,
    even if its tau is NULL while a later line has a value."""
    # min_by keeps the tau of the smallest line_id even when it is NULL, and
    # both aggregates hash-aggregate with partial combining before the shuffle.
    return (
        imputed.groupBy("exporter", "importer", "year", "hs")
        .agg(F.min_by("tau", "line_id").alias("tau"), F.min("line_id").alias("line_id"))
        .select("exporter", "importer", "year", F.col("hs").alias("hs6"), "tau", "line_id")
    )


def dedupe_tariff_lines(renamed: DataFrame) -> DataFrame:
    """Keys delivered more than once, with the winning line and whether lines disagree."""
    agg = renamed.groupBy("exporter", "importer", "year", "hs").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("line_id").alias("kept_line_id"),
        F.min_by("tau", "line_id").alias("kept_tau"),
        F.countDistinct("tau").alias("distinct_taus"),
        F.max(F.col("tau").isNull()).alias("_some_null"),
        F.max(F.col("tau").isNotNull()).alias("_some_value"),
    )
    return agg.where(F.col("lines") >= 2).select(
        "exporter",
        "importer",
        "year",
        "hs",
        "lines",
        "kept_line_id",
        "kept_tau",
        "distinct_taus",
        ((F.col("distinct_taus") >= 2) | (F.col("_some_null") & F.col("_some_value"))).alias("has_conflict"),
    )


LANE_PRODUCT = ["exporter", "importer", "hs6"]


def tariff_fill_plan(flows: DataFrame) -> DataFrame:
    """Filled percent tariff per distinct (exporter, importer, hs6, year).

    Within a lane and product, rows are ordered by year, NULL tau first, then
    tau ascending. A NULL takes the last value before it, which is the largest
    observed tau of the latest earlier year; failing that, the first value
    after it, which is the smallest observed tau of the same or the earliest
    later year. Collapsing rows to one per year first bounds each window
    partition by the number of years, however many copies a key has.

    Columns: exporter, importer, hs6, year, forward, backward, observed_min.
    """
    per_year = flows.groupBy(*LANE_PRODUCT, "year").agg(
        F.min("tau").alias("observed_min"), F.max("tau").alias("_observed_max")
    )
    lane = Window.partitionBy(*LANE_PRODUCT).orderBy("year")
    before = lane.rowsBetween(Window.unboundedPreceding, -1)
    after = lane.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return per_year.select(
        *LANE_PRODUCT,
        "year",
        F.last("_observed_max", ignorenulls=True).over(before).alias("forward"),
        F.first("observed_min", ignorenulls=True).over(after).alias("backward"),
        "observed_min",
    )


def fill_origin() -> F.Column:
    return (
        F.when(F.col("tau").isNotNull(), F.lit("observed"))
        .when(F.col("forward").isNotNull(), F.lit("forward"))
        .when(F.col("backward").isNotNull(), F.lit("backward"))
        .otherwise(F.lit("default"))
    )


FINAL_COLUMNS = [
    "exporter", "importer", "year", "hs6", "hs6_desc", "freight", "tau", "fob", "kg",
    "exp_prodvalue_toworld", "exp_prodkg_toworld",
    "imp_prodvalue_fromworld", "imp_prodkg_fromworld",
    "exp_totalvalue_toworld", "exp_totalkg_toworld",
    "imp_totalvalue_fromworld", "imp_totalkg_fromworld",
    "exp_totalvalue_toimp", "exp_totalkg_toimp",
]


def with_filled_tariff(harmonized: DataFrame) -> DataFrame:
    """Harmonized rows with ``tau`` filled and turned into a fraction, plus ``origin``."""
    plan = tariff_fill_plan(harmonized)
    joined = harmonized.join(plan, LANE_PRODUCT + ["year"], "left")
    filled = F.coalesce(F.col("tau"), F.col("forward"), F.col("backward"), F.lit(0.0)) / F.lit(100.0)
    return joined.withColumn("origin", fill_origin()).withColumn("tau", filled)


def fill_tariff_gaps(harmonized: DataFrame) -> DataFrame:
    """The 19-column final flows: harmonized flows with a filled fractional tariff."""
    return with_filled_tariff(harmonized).select(*FINAL_COLUMNS)


def final_tariff_panel(harmonized: DataFrame) -> DataFrame:
    """Filled tariff and its origin per distinct (exporter, importer, hs6, year)."""
    filled = with_filled_tariff(harmonized)
    return filled.groupBy(*LANE_PRODUCT, "year").agg(
        F.min("tau").alias("tau"),
        F.when(F.max(F.col("origin") == "observed"), F.lit("observed"))
        .otherwise(F.first("origin"))
        .alias("origin"),
    ).select("exporter", "importer", "hs6", "year", "tau", "origin")


def tariff_fill_audit(harmonized: DataFrame) -> DataFrame:
    """Rows and mean filled tariff per year and origin of the tariff."""
    return (
        with_filled_tariff(harmonized)
        .groupBy("year", "origin")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("tau").alias("mean_tau"))
    )
