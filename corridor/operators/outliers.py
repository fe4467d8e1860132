"""Prices per kg far from those of the same product and year, and the diversions that rest on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corridor.functions.columns import split_ready

# A price is an outlier beyond this many median deviations from the median, on a log scale.
OUTLIER_DEVIATIONS = 5


def grouped_medians(df: DataFrame, keys: list[str], value: str, out: str, accuracy: int = 10_000) -> DataFrame:
    """Exact median of ``value`` per group, the mean of the middle two values if their number is even.

    A mergeable sketch first gives two values that surely enclose the middle.
    Only the few rows between them are then put in order, so a group of any
    size never gathers in one task. The last of ``keys`` must be a string.
    """
    present = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    margin = 3 / accuracy
    edges = present.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", [0.5 - margin, 0.5 + margin], accuracy).alias("_edges")
    )
    near = present.join(split_ready(edges, keys[-1]), keys).where(F.col("_v") <= F.col("_edges")[1])
    # All values below the enclosed ones count as one, which comes first.
    counted = near.withColumn("_v", F.when(F.col("_v") >= F.col("_edges")[0], F.col("_v"))).groupBy(*keys, "_n", "_v").count()
    upto = F.sum("count").over(Window.partitionBy(*keys).orderBy(F.col("_v").asc_nulls_first()))
    lower = F.min(F.when(F.col("_upto") >= F.floor((F.col("_n") + 1) / 2), F.col("_v")))
    upper = F.min(F.when(F.col("_upto") >= F.floor(F.col("_n") / 2) + 1, F.col("_v")))
    return counted.withColumn("_upto", upto).groupBy(*keys).agg(((lower + upper) / 2).alias(out))


def diversions_per_lane(scores: DataFrame) -> DataFrame:
    """Profitable diversions that use the price of each lane, by year and product."""
    lanes = F.array(
        F.struct(F.col("dropped_exporter").alias("exporter"), F.col("new_importer").alias("importer")),
        F.struct(F.col("new_exporter").alias("exporter"), F.col("dropped_importer").alias("importer")),
        F.struct(F.col("new_exporter").alias("exporter"), F.col("new_importer").alias("importer")),
    )
    used = scores.where(F.col("cca_tau") > 0).select("year", F.col("product_code").alias("hs6"), F.explode(lanes).alias("lane"))
    return used.groupBy("year", "hs6", "lane.exporter", "lane.importer").agg(F.count(F.lit(1)).alias("diversions"))


def unit_value_outliers(unit_values: DataFrame, scores: DataFrame) -> DataFrame:
    """HS6 unit values whose CIF price is implausible, with the profitable HS6 ``scores`` that rest on each."""
    keys = ["year", "hs6"]
    prices = unit_values.select(*keys, "exporter", "importer", "cif_kg", F.ln("cif_kg").alias("_ln"))
    centred = prices.join(split_ready(grouped_medians(prices, keys, "_ln", "_median"), "hs6"), keys)
    centred = centred.withColumn("_off", F.abs(F.col("_ln") - F.col("_median")))
    spread = grouped_medians(centred, keys, "_off", "_spread").where(F.col("_spread") > 0)
    far = centred.join(split_ready(spread, "hs6"), keys).where(F.col("_off") > OUTLIER_DEVIATIONS * F.col("_spread"))
    return far.join(diversions_per_lane(scores), [*keys, "exporter", "importer"], "left").select(
        *keys, "exporter", "importer", "cif_kg",
        F.exp("_median").alias("median_cif_kg"),
        (F.col("cif_kg") / F.exp("_median")).alias("times"),
        F.coalesce("diversions", F.lit(0)).cast("bigint").alias("diversions"),
    )
