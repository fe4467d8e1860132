"""Market structure of the harmonized panel: world totals, supplier shares,
concentration, per-kg price spreads and approximate statistics.

All of these are grouped aggregations with map-side partial aggregation, so a
country holding a large share of the rows only adds partial sums per task,
never a large group in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOTAL_KEYS = {
    "exporter_product": ("exporter", "year", "hs6"),
    "importer_product": ("importer", "year", "hs6"),
    "exporter_year": ("exporter", "year"),
    "importer_year": ("importer", "year"),
    "lane_year": ("exporter", "importer", "year"),
}


def fob_kg_totals(flows: DataFrame, keys: tuple[str, ...], distinct_products: bool = False) -> DataFrame:
    """Sums of fob and kg per ``keys``, repeated rows included.

    With ``distinct_products`` the number of distinct hs6 per group is added,
    as ``products``.
    """
    aggs = [F.sum("fob").alias("fob_total"), F.sum("kg").alias("kg_total")]
    if distinct_products:
        aggs.append(F.countDistinct("hs6").alias("products"))
    return flows.groupBy(*keys).agg(*aggs)


def supplier_market_shares(flows: DataFrame) -> DataFrame:
    """Each exporter's share of an importer's FOB imports of a product in a year.

    Sales are summed per supplier first; the market total is then a window
    over the suppliers of one market, whose size is bounded by the number of
    countries. The share is NULL when the market total is zero; negative
    values stay in both.
    """
    sales = flows.groupBy("importer", "year", "hs6", "exporter").agg(F.sum("fob").alias("fob"))
    market = F.sum("fob").over(Window.partitionBy("importer", "year", "hs6"))
    return sales.select(
        "importer", "year", "hs6", "exporter", "fob",
        F.try_divide(F.col("fob"), F.when(market != 0, market)).alias("share"),
    )


def supplier_concentration(shares: DataFrame) -> DataFrame:
    """Suppliers, Herfindahl index and leading supplier of each market, over positive sales.

    Shares are recomputed over suppliers with a positive FOB value. The index
    is sum(fob^2) / sum(fob)^2, and the leading supplier is the smallest of
    (-fob, exporter): the largest value, ties by ascending name. Everything is
    one aggregation, combined map-side.
    """
    pos = shares.where(F.col("fob") > 0)
    agg = pos.groupBy("importer", "year", "hs6").agg(
        F.count(F.lit(1)).alias("suppliers"),
        F.sum("fob").alias("_total"),
        F.sum(F.col("fob") * F.col("fob")).alias("_sq"),
        F.min(F.struct((-F.col("fob")).alias("neg_fob"), F.col("exporter").alias("exporter"))).alias("_top"),
    )
    return agg.select(
        "importer", "year", "hs6", "suppliers",
        (F.col("_sq") / (F.col("_total") * F.col("_total"))).alias("hhi"),
        F.col("_top.exporter").alias("top_exporter"),
        (-F.col("_top.neg_fob") / F.col("_total")).alias("top_share"),
    )


def unit_value_spread(unit_values: DataFrame) -> DataFrame:
    """Lanes and the min, max and mean per-kg CIF value per (year, hs6), with max/min."""
    agg = unit_values.groupBy("year", "hs6").agg(
        F.count(F.lit(1)).alias("lanes"),
        F.min("cif_kg").alias("min_cif_kg"),
        F.max("cif_kg").alias("max_cif_kg"),
        F.avg("cif_kg").alias("mean_cif_kg"),
    )
    return agg.withColumn("ratio", F.try_divide(F.col("max_cif_kg"), F.col("min_cif_kg")))


def approx_unit_value_quantiles(unit_values: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of per-kg CIF value per (year, hs6).

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a
    product traded on many lanes never gathers its values in one place; with
    the default accuracy the rank error is at most 1/1000 of the group size,
    a tenth of the 1% these statistics are allowed, with a sketch whose size
    does not grow with the number of lanes.
    """
    q = F.percentile_approx("cif_kg", [0.5, 0.9], accuracy)
    return unit_values.groupBy("year", "hs6").agg(F.count(F.lit(1)).alias("lanes"), q.alias("_q")).select(
        "year", "hs6", "lanes", F.col("_q")[0].alias("p50_cif_kg"), F.col("_q")[1].alias("p90_cif_kg")
    )


def approx_partner_counts(flows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Flow rows and the approximate number of distinct importers per (exporter, year).

    HyperLogLog++ sketches merge across tasks; ``rsd`` is the relative
    standard deviation of the estimate.
    """
    return flows.groupBy("exporter", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("importer", rsd).alias("partners"),
    )
