"""Trade that may dodge a tariff rise by moving through a third country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LANE = ["exporter", "importer", "hs6"]


def with_year_before(df: DataFrame, value: str, aggregate) -> DataFrame:
    """``now`` and ``before`` per lane, product and year: ``value`` in that year and in the calendar year before.

    Each row counts for its own year and, as the past, for the next one, so
    both years meet in one aggregation instead of a join.
    """
    nothing = F.lit(None).cast("double")
    spread = F.array(
        F.struct(F.col("year"), F.col(value).alias("now"), nothing.alias("before")),
        F.struct((F.col("year") + 1).alias("year"), nothing.alias("now"), F.col(value).alias("before")),
    )
    rows = df.select(*LANE, F.explode(spread).alias("_y")).select(*LANE, "_y.*")
    return rows.groupBy(*LANE, "year").agg(aggregate("now").alias("now"), aggregate("before").alias("before"))


def rerouted_trade(clean: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Falls of trade under a raised tariff that coincide with rises on both legs of a cheaper detour.

    The detours into one market are at most its suppliers squared, and both
    legs have to grow, so the joins stay near the size of the result.
    """
    weights = with_year_before(clean, "kg", F.sum).na.fill(0.0, ["now", "before"])
    rates = with_year_before(tariffs, "tau", F.max)
    changes = weights.where(F.col("now") != F.col("before")).select(*LANE, "year", (F.col("now") - F.col("before")).alias("change"))
    rises = changes.where(F.col("change") > 0)

    direct = rates.where(F.col("now") > F.col("before")).join(changes.where(F.col("change") < 0), [*LANE, "year"]).select(
        "year", "hs6", F.col("exporter").alias("origin"), F.col("importer").alias("market"),
        F.col("before").alias("tariff_before"), F.col("now").alias("tariff"), (-F.col("change")).alias("lost_kg"),
    )
    last_leg = rises.join(rates.where(F.col("now").isNotNull()), [*LANE, "year"]).select(
        "year", "hs6", F.col("exporter").alias("via"), F.col("importer").alias("market"),
        F.col("change").alias("_out"), F.col("now").alias("_via_tariff"),
    )
    first_leg = rises.select("year", "hs6", F.col("exporter").alias("origin"), F.col("importer").alias("via"), F.col("change").alias("_in"))
    detours = direct.join(last_leg, ["year", "hs6", "market"]).where(
        (F.col("_via_tariff") < F.col("tariff")) & (F.col("origin") != F.col("via"))
        & (F.col("via") != F.col("market")) & (F.col("origin") != F.col("market"))
    )
    return detours.join(first_leg, ["year", "hs6", "origin", "via"]).select(
        "year", "hs6", "origin", "via", "market", "tariff_before", "tariff", "lost_kg",
        F.least("lost_kg", "_in", "_out").alias("rerouted_kg"),
    )
