"""Freight rates for lanes and headings that nobody quotes.

A rate is its heading's mean, plus what sets the lane's rates apart from those
of their headings, plus what sets the lane apart in this very heading. Each
mean is drawn towards the one before it, the more the fewer rates it rests on,
so a single odd quote moves little. Where a lane has no rate at all, its
exporter and importer stand in for it. All of this comes from one sum and count
for each lane and heading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridor.functions.columns import heading, split_ready
from corridor.operators.cleaning import rated_keys

KEY = ["exporter", "importer", "year", "hs4"]
DRAW = 0.5  # rates that the mean before counts for


def _drawn(total, count, towards):
    """Mean of ``count`` values with sum ``total``, drawn towards another value."""
    return (total + DRAW * towards) / (count + DRAW)


def estimate_rates(keys: DataFrame, sums: DataFrame) -> DataFrame:
    """``keys`` with ``estimate``, from 0 to 100 percent.

    ``sums`` has total and n of the known rates by kind, exporter, importer and
    heading; ``keys`` (kind and KEY) are estimated from the sums of their kind.
    """
    total, n = F.sum("total"), F.sum("n")
    overall = sums.groupBy("kind").agg((total / n).alias("overall"))
    headings = sums.groupBy("kind", "hs4").agg(total.alias("t"), n.alias("c")).join(F.broadcast(overall), "kind")
    headings = headings.select("kind", "hs4", _drawn(F.col("t"), F.col("c"), F.col("overall")).alias("of_heading"))
    apart = sums.join(headings, ["kind", "hs4"]).withColumn("total", F.col("total") - F.col("n") * F.col("of_heading"))
    out = keys.join(F.broadcast(overall), "kind", "left").join(headings, ["kind", "hs4"], "left")
    for side in ("exporter", "importer"):
        effect = apart.groupBy("kind", side).agg(_drawn(total, n, F.lit(0.0)).alias(f"of_{side}"))
        out = out.join(effect, ["kind", side], "left")
    lanes = apart.groupBy("kind", "exporter", "importer").agg(total.alias("lane_total"), n.alias("lane_n"))
    out = out.join(split_ready(lanes, "importer"), ["kind", "exporter", "importer"], "left")
    out = out.join(split_ready(sums, "hs4"), ["kind", "exporter", "importer", "hs4"], "left")
    known = lambda c: F.coalesce(c, F.lit(0.0))
    countries = (known("of_exporter") + known("of_importer")) / 2
    expected = F.coalesce("of_heading", "overall", F.lit(0.0)) + _drawn(known("lane_total"), known("lane_n"), countries)
    estimate = _drawn(known("total"), known("n"), expected)
    return out.select("kind", *KEY, F.greatest(F.lit(0.0), F.least(F.lit(100.0), estimate)).alias("estimate"))


def estimate_missing_freight(clean: DataFrame, rates: DataFrame, test_year: int) -> DataFrame:
    """Estimates for the keys of clean flows without a rate, and, as a test, for the quoted ones of ``test_year``.

    Test estimates rest on the rates of earlier years only; ``quoted`` is the
    mean quoted rate there and NULL for missing ones. Estimates are never NULL.
    """
    flows = clean.select("exporter", "importer", "year", heading("hs6").alias("hs4")).distinct()
    missing = flows.join(rated_keys(rates), KEY, "left_anti").withColumn("kind", F.lit("missing"))
    usable = rates.where("freight IS NOT NULL")
    quoted = usable.where(F.col("year") == test_year).groupBy(*KEY).agg(F.avg("freight").alias("quoted"))
    quoted = quoted.withColumn("kind", F.lit("test"))
    # Every rate tells something about missing keys; earlier ones about test keys as well.
    kinds = F.when(F.col("year") < test_year, F.array(F.lit("missing"), F.lit("test"))).otherwise(F.array(F.lit("missing")))
    sums = usable.withColumn("kind", F.explode(kinds)).groupBy("kind", "exporter", "importer", "hs4").agg(
        F.sum("freight").alias("total"), F.count("*").alias("n")
    )
    keys = missing.select("kind", *KEY).unionByName(quoted.select("kind", *KEY))
    estimated = estimate_rates(keys, sums).join(quoted, ["kind", *KEY], "left")
    return estimated.select("kind", *KEY, "quoted", "estimate")
