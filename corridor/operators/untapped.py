"""Diversions to markets where the focal country does not sell the product yet.

The route C->M has no flow to take freight and tariff from. Its freight is the
quoted rate of the lane and heading, put on the FOB value of the sale that
would move: with a share r of the CIF value, freight is fob * r / (1 - r). Its
tariff is the market's own rate for C, else its mean rate for all exporters,
else zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridor.config import DEFAULT_RULES, Rules
from corridor.functions.columns import split_ready
from corridor.operators import scoring


def quoted_shares(rates: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Freight per unit of FOB value on the focal country's lanes, by market, year and heading."""
    usable = rates.where((F.col("exporter") == rules.focal) & (F.col("freight") < 100))
    share = usable.groupBy("year", "hs4", F.col("importer").alias("new_importer")).agg((F.avg("freight") / 100).alias("r"))
    return share.select("year", "hs4", "new_importer", (F.col("r") / (1 - F.col("r"))).alias("freight_share"))


def with_route_tariffs(routes: DataFrame, tariffs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Routes with ``tau_neni``, a fraction, and ``tariff_source``: own, market or none."""
    market = tariffs.groupBy("year", "hs6", F.col("importer").alias("new_importer")).agg(
        F.avg("tau").alias("_mean"), F.max(F.when(F.col("exporter") == rules.focal, F.col("tau"))).alias("_own")
    )
    joined = routes.join(split_ready(market, "hs6"), ["year", "hs6", "new_importer"], "left")
    source = F.when(F.col("_own").isNotNull(), "own").when(F.col("_mean").isNotNull(), "market").otherwise("none")
    tau = F.coalesce("_own", "_mean", F.lit(0.0)) / 100
    return joined.withColumns({"tariff_source": source, "tau_neni": tau}).drop("_own", "_mean")


def untapped_markets(
    unit_values: DataFrame,
    materiality: DataFrame,
    clean: DataFrame,
    rates: DataFrame,
    tariffs: DataFrame,
    groups: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Material diversions at HS6 to markets without a clean flow from the focal country in that year."""
    lanes = scoring.incumbent_lanes(unit_values, "hs6", rules)
    sold = clean.where(F.col("exporter") == rules.focal).select("year", "hs6", F.col("importer").alias("new_importer")).distinct()
    routes = lanes.join(sold, ["year", "hs6", "new_importer"], "left_anti")
    routes = routes.join(quoted_shares(rates, rules), ["year", "hs4", "new_importer"])
    routes = scoring.with_materiality(with_route_tariffs(routes, tariffs, rules), materiality, groups, rules)
    legs = scoring.Legs("hs6", routes, scoring.focal_sales(unit_values, "hs6", groups, rules))
    freight = F.col("s.fob_nedi") * F.col("r.freight_share")
    pairs = scoring.expand_pairs(legs, rules, route_columns=("tariff_source",), route_freight=freight)
    return pairs.select("year", "hs6", "dropped_importer", "dropped_exporter", "new_importer", "cca_notau", "cca_tau", "tariff_source")
