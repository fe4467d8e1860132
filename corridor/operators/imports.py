"""Import-side diversion scoring: another supplier replacing one of the focal country's suppliers.

The export score asks how much more the focal country C would earn per kg
by selling to a new market. The import score is its mirror: how much less C
would pay per kg for a product if a supplier S that now sells it to a market
M shipped it to C instead of C's current supplier A:

    cca_notau = cif(A,C) - fob(S,M) - freight(S,C)
    cca_tau   = cif(A,C) * (1 + tau(A,C)) - (fob(S,M) + freight(S,C)) * (1 + tau(S,C))

that is, C's landed cost today minus its landed cost through S, priced at
S's current sale to M plus S's own freight to C. S must already ship the
product to C that year (the route gives its freight and tariff), S differs
from A, and neither S nor M is C. Products are C's import basket: its
largest import headings of each year by FOB value.

As in the export scoring, the candidate rows are the output itself; the
(S -> M, S -> C) routes are spread over salt buckets, with C's supply rows
replicated to each bucket, so one product's pairs are built by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corridor.config import DEFAULT_RULES, Rules
from corridor.functions.columns import heading, per_kg

IMPORT_SCORE_COLUMNS = [
    "year", "product_code", "new_importer", "dropped_exporter", "new_exporter", "dropped_importer",
    "cca_notau", "cca_tau",
]


def import_basket(final: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each year's ``basket_size`` largest import headings of the focal country by FOB value."""
    totals = (
        final.where(F.col("importer") == rules.focal)
        .withColumn("hs4", heading("hs6"))
        .where(~F.col("hs4").isin(list(rules.excluded_headings)))
        .groupBy("year", "hs4")
        .agg(F.sum("fob").alias("fob"))
    )
    order = Window.partitionBy("year").orderBy(F.col("fob").desc_nulls_last(), F.col("hs4").asc())
    ranked = totals.withColumn("basket_rank", F.row_number().over(order))
    return ranked.where(F.col("basket_rank") <= rules.basket_size).select("year", "hs4", "fob", "basket_rank")


def import_unit_values(final: DataFrame, basket: DataFrame) -> DataFrame:
    """Per-kg values of flows under the import basket, without self-trade, missing freight or tariff."""
    keys = F.broadcast(basket.select("year", "hs4"))
    df = (
        final.withColumn("hs4", heading("hs6"))
        .join(keys, ["year", "hs4"], "left_semi")
        .where((F.col("exporter") != F.col("importer")) & F.col("freight").isNotNull() & F.col("tau").isNotNull())
        .withColumn("cif", F.col("fob") + F.col("freight"))
        .withColumn("fob_kg", per_kg("fob"))
        .withColumn("freight_kg", per_kg("freight"))
        .withColumn("cif_kg", per_kg("cif"))
    )
    return df.where((F.col("fob_kg") > 0) & (F.col("cif_kg") > 0)).select(
        "exporter", "importer", "year", "hs6", "tau", "fob_kg", "freight_kg", "cif_kg"
    )


def import_diversion_scores(final: DataFrame, groups: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Scores of every (current supplier A, new supplier S, S's current market M) of a basket product."""
    focal = rules.focal
    uv = import_unit_values(final, import_basket(final, rules))
    supply = uv.where(F.col("importer") == focal).select(
        "year", "hs6",
        F.col("exporter").alias("dropped_exporter"),
        F.col("cif_kg").alias("cif_now"),
        F.col("tau").alias("tau_now"),
    )
    route = uv.where((F.col("importer") == focal) & (F.col("exporter") != focal)).select(
        "year", "hs6",
        F.col("exporter").alias("new_exporter"),
        F.col("freight_kg").alias("freight_new"),
        F.col("tau").alias("tau_new"),
    )
    sales = uv.where((F.col("exporter") != focal) & (F.col("importer") != focal)).select(
        "year", "hs6",
        F.col("exporter").alias("new_exporter"),
        F.col("importer").alias("dropped_importer"),
        F.col("fob_kg").alias("fob_alt"),
    )
    alternatives = sales.join(route, ["year", "hs6", "new_exporter"], "inner")
    n = max(1, int(rules.pair_salt))
    alt = alternatives.withColumn(
        "_salt", F.pmod(F.xxhash64("new_exporter", "dropped_importer"), F.lit(n)).cast("int")
    ).alias("a")
    sup = supply.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).alias("s")
    cond = (
        (F.col("a.year") == F.col("s.year"))
        & (F.col("a.hs6") == F.col("s.hs6"))
        & (F.col("a._salt") == F.col("s._salt"))
        & (F.col("a.new_exporter") != F.col("s.dropped_exporter"))
    )
    pairs = alt.join(sup, cond, "inner")
    one = F.lit(1.0)
    landed_new = F.col("a.fob_alt") + F.col("a.freight_new")
    return pairs.select(
        F.col("a.year").alias("year"),
        F.col("a.hs6").alias("product_code"),
        F.lit(focal).alias("new_importer"),
        F.col("s.dropped_exporter").alias("dropped_exporter"),
        F.col("a.new_exporter").alias("new_exporter"),
        F.col("a.dropped_importer").alias("dropped_importer"),
        (F.col("s.cif_now") - landed_new).alias("cca_notau"),
        (F.col("s.cif_now") * (one + F.col("s.tau_now")) - landed_new * (one + F.col("a.tau_new"))).alias("cca_tau"),
    )
