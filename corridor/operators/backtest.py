"""Whether high diversion gains were followed by growing sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corridor.config import DEFAULT_RULES, Rules
from corridor.functions.columns import heading


def score_backtest(scores: DataFrame, final: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Trade of each year's scored routes in that year and the next, by fifths of the gain after tariffs.

    A route is a heading and market; a year has at most headings times
    countries of them, which is what one task puts in order.
    """
    routes = scores.where(F.col("year").between(min(rules.years), max(rules.years) - 1)).groupBy(
        "year", F.col("product_code").alias("hs4"), F.col("new_importer").alias("importer")
    ).agg(F.max("cca_tau").alias("_gain"))
    routes = routes.withColumn("fifth", F.ntile(5).over(Window.partitionBy("year").orderBy("_gain", "hs4", "importer")))
    own = F.when(F.col("exporter") == rules.focal, F.col("fob"))
    trade = final.groupBy("year", heading("hs6").alias("hs4"), "importer").agg(F.sum(own).alias("fob"), F.sum("fob").alias("market_fob"))
    later = trade.select((F.col("year") - 1).alias("year"), "hs4", "importer", F.col("fob").alias("next_fob"), F.col("market_fob").alias("next_market_fob"))
    keys, sums = ["year", "hs4", "importer"], ["fob", "next_fob", "market_fob", "next_market_fob"]
    known = routes.join(trade, keys, "left").join(later, keys, "left").na.fill(0.0, sums)
    return known.groupBy("year", "fifth").agg(
        F.count(F.lit(1)).alias("routes"), F.count_if(F.col("next_fob") > F.col("fob")).alias("grown"), *[F.sum(c).alias(c) for c in sums]
    )
