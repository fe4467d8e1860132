"""Valuation of clean flows and the world totals of harmonized flows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridor.config import DEFAULT_RULES, Rules
from corridor.functions.columns import heading, split_ready
from corridor.functions.countries import is_member

VALUED_COLUMNS = [
    "exporter", "importer", "year", "hs6", "hs6_desc", "primary_value", "freight", "tau", "fob", "kg",
]

TOTAL_COLUMNS = [
    "exp_prodvalue_toworld", "exp_prodkg_toworld",
    "imp_prodvalue_fromworld", "imp_prodkg_fromworld",
    "exp_totalvalue_toworld", "exp_totalkg_toworld",
    "imp_totalvalue_fromworld", "imp_totalkg_fromworld",
    "exp_totalvalue_toimp", "exp_totalkg_toimp",
]

HARMONIZED_COLUMNS = VALUED_COLUMNS + TOTAL_COLUMNS


def split_value(fob_reporter) -> tuple[F.Column, F.Column]:
    """FOB value and freight money from the value ``v`` and the rate ``r`` (a fraction).

    Most importers report CIF: fob = v - v*r and freight = v - fob. FOB
    reporters report v as FOB: freight = v/(1-r) - v, NULL for a 100% rate.
    """
    v = F.col("primary_value")
    r = F.col("_rate") / F.lit(100.0)
    fob = F.when(fob_reporter, v).otherwise(v - v * r)
    freight = F.when(fob_reporter, F.try_divide(v, F.lit(1.0) - r) - v).otherwise(v - (v - v * r))
    return fob, freight


def value_flows(
    clean: DataFrame, rates: DataFrame, tariffs: DataFrame, groups: DataFrame, rules: Rules = DEFAULT_RULES,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Clean flows with a freight rate, their tariff, FOB value and freight money.

    ``rates`` are loaded freight rates; a flow without a non-null rate for its
    lane, year and heading is dropped, and two rate rows give two output rows.
    ``tariffs`` are the repaired tariffs (one per key); a flow without one gets
    a NULL tau, filled later along the years. ``carried`` columns of the flows
    are kept.
    """
    usable = rates.where(F.col("freight").isNotNull()).select(
        "exporter", "importer", "year", "hs4", F.col("freight").alias("_rate")
    )
    df = clean.withColumn("hs4", heading("hs6")).join(usable, ["exporter", "importer", "year", "hs4"], "inner")
    taus = split_ready(tariffs.select("exporter", "importer", "year", "hs6", "tau"), "hs6")
    df = df.join(taus, ["exporter", "importer", "year", "hs6"], "left")
    df = is_member(df, groups, "importer", rules.fob_reporter_group, "_fob_reporter")
    fob, freight = split_value(F.col("_fob_reporter"))
    return df.withColumn("fob", fob).withColumn("freight", freight).select(*VALUED_COLUMNS, *carried)


def add_world_totals(valued: DataFrame) -> DataFrame:
    """Add the ten totals: sums of fob and kg per exporter-product, importer-product,
    exporter, importer and lane, each per year, duplicates included.

    Every total is an aggregation, combined map-side, joined back to the
    flows; none is a window, since one country, product and year (or one
    exporter) may hold a large share of all rows and a window would put it
    in one task. The country totals come from the lane totals and are joined
    to them first, so the flows are joined three times. Adaptive execution
    broadcasts the totals when they are small and splits a hot key when not.
    """
    exp_product = valued.groupBy("exporter", "year", "hs6").agg(
        F.sum("fob").alias("exp_prodvalue_toworld"), F.sum("kg").alias("exp_prodkg_toworld")
    )
    imp_product = valued.groupBy("importer", "year", "hs6").agg(
        F.sum("fob").alias("imp_prodvalue_fromworld"), F.sum("kg").alias("imp_prodkg_fromworld")
    )
    lanes = valued.groupBy("exporter", "importer", "year").agg(
        F.sum("fob").alias("exp_totalvalue_toimp"), F.sum("kg").alias("exp_totalkg_toimp")
    )
    exporters = lanes.groupBy("exporter", "year").agg(
        F.sum("exp_totalvalue_toimp").alias("exp_totalvalue_toworld"),
        F.sum("exp_totalkg_toimp").alias("exp_totalkg_toworld"),
    )
    importers = lanes.groupBy("importer", "year").agg(
        F.sum("exp_totalvalue_toimp").alias("imp_totalvalue_fromworld"),
        F.sum("exp_totalkg_toimp").alias("imp_totalkg_fromworld"),
    )
    lanes = lanes.join(exporters, ["exporter", "year"]).join(importers, ["importer", "year"])
    out = (
        valued.join(split_ready(exp_product, "hs6"), ["exporter", "year", "hs6"], "left")
        .join(split_ready(imp_product, "hs6"), ["importer", "year", "hs6"], "left")
        .join(split_ready(lanes, "exporter"), ["exporter", "importer", "year"], "left")
    )
    return out.select(*HARMONIZED_COLUMNS)


def flow_valuation_check(valued: DataFrame, groups: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Valued flows whose FOB value and freight do not add up to the reported value."""
    df = is_member(valued, groups, "importer", rules.fob_reporter_group, "fob_reporter")
    v = F.col("primary_value")
    cif_broken = F.abs(F.col("fob") + F.col("freight") - v) > F.lit(1e-6) * F.greatest(F.lit(1.0), F.abs(v))
    fob_broken = (F.col("fob") != v) | F.col("freight").isNull()
    broken = F.when(F.col("fob_reporter"), fob_broken).otherwise(cif_broken)
    return df.where(broken).select(
        "exporter", "importer", "year", "hs6", "primary_value", "fob", "freight", "fob_reporter"
    )


def freight_rate_conflicts(rates: DataFrame, clean: DataFrame) -> DataFrame:
    """Freight keys quoted more than once, and how many extra valued rows the repeats create.

    Each usable quote of a key gives every clean flow of that lane, year and
    heading one valued row, so a key with ``usable`` quotes adds
    ``flows * (usable - 1)`` rows. Both sides are aggregated to the key before
    they are joined.
    """
    quotes = rates.groupBy("exporter", "importer", "year", "hs4").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count("freight").alias("usable"),
        F.countDistinct("freight").alias("distinct_rates"),
    ).where(F.col("quotes") >= 2)
    flows = clean.groupBy("exporter", "importer", "year", heading("hs6").alias("hs4")).agg(
        F.count(F.lit(1)).alias("flows")
    )
    joined = quotes.join(flows, ["exporter", "importer", "year", "hs4"], "left").withColumn(
        "flows", F.coalesce(F.col("flows"), F.lit(0)).cast("bigint")
    )
    extra = F.when(F.col("usable") >= 1, F.col("flows") * (F.col("usable") - 1)).otherwise(F.lit(0))
    return joined.select(
        "exporter", "importer", "year", "hs4", "quotes", "usable", "distinct_rates", "flows",
        extra.cast("bigint").alias("extra_rows"),
    )
