"""Trade-diversion scoring.

For a year and a product, the focal country C sells to a customer A; another
supplier B sells to a market M where C also sells. Diverting the sale from A
to M, displacing B, earns per kg

    cca_notau = cif(B,M) - freight(C,M) - fob(C,A)
    cca_tau   = cif(B,M) * (1 + tau(B,M)) / (1 + tau(C,M))
                - freight(C,M) - fob(C,A) / (1 + tau(C,M))

Rows are built from three legs of the same per-kg table: the incumbent lane
B->M, the focal route C->M and the focal sale C->A. B->M and C->M are joined
first (many-to-one on the market), the materiality test is attached to that
route, and only then are routes expanded against the focal sales of the
product. That expansion is the output itself: its size is the number of
(route, sale) pairs, which can far exceed its inputs for widely traded
products. Routes are therefore spread over ``pair_salt`` buckets with the
sales replicated to each, so one product's pairs are built by many tasks, and
every filter on a pair is part of the join condition, so no pair that would be
dropped is ever emitted.

Questions about the pairs that only need counts or existence (how many
candidates the materiality test keeps, whether a heading has any score) are
answered from per-product aggregates of the legs, without building the pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridor.config import DEFAULT_RULES, Rules
from corridor.functions.columns import heading, per_kg
from corridor.functions.countries import is_member

UNIT_VALUE_COLUMNS = ["exporter", "importer", "year", "hs6", "hs4", "tau", "fob_kg", "freight_kg", "cif_kg"]
HEADING_UNIT_VALUE_COLUMNS = ["exporter", "importer", "year", "hs4", "tau", "fob_kg", "freight_kg", "cif_kg"]
CANDIDATE_COLUMNS = [
    "new_exporter", "dropped_importer", "dropped_exporter", "new_importer", "cca_notau", "cca_tau",
]


def _positive_unit_values(df: DataFrame) -> DataFrame:
    df = (
        df.withColumn("fob_kg", per_kg("fob"))
        .withColumn("freight_kg", per_kg("freight"))
        .withColumn("cif_kg", per_kg("cif"))
    )
    return df.where((F.col("fob_kg") > 0) & (F.col("cif_kg") > 0))


def hs6_unit_values(basket_rows: DataFrame) -> DataFrame:
    """Per-kg values of basket flows at HS6, without self-trade or missing freight."""
    df = basket_rows.where((F.col("exporter") != F.col("importer")) & F.col("freight").isNotNull())
    return _positive_unit_values(df).select(*UNIT_VALUE_COLUMNS)


def heading_effective_tariff(final_rows: DataFrame) -> DataFrame:
    """Final flows with freight rolled up per (exporter, importer, year, hs4).

    tau = sum(tau * cif) / sum(fob): a CIF-weighted mean tariff times cif/fob,
    NULL when the FOB total is zero. Self-trade and repeated rows stay.
    """
    df = (
        final_rows.where(F.col("freight").isNotNull())
        .withColumn("hs4", heading("hs6"))
        .withColumn("cif", F.col("fob") + F.col("freight"))
    )
    agg = df.groupBy("exporter", "importer", "year", "hs4").agg(
        F.sum("fob").alias("fob"),
        F.sum("freight").alias("freight"),
        F.sum("cif").alias("cif"),
        F.sum("kg").alias("kg"),
        F.sum(F.col("tau") * F.col("cif")).alias("_tau_cif"),
    )
    return agg.select(
        "exporter", "importer", "year", "hs4", "fob", "freight", "cif", "kg",
        F.try_divide(F.col("_tau_cif"), F.col("fob")).alias("tau"),
    )


def heading_unit_values(heading_rollup: DataFrame, basket: DataFrame) -> DataFrame:
    """Per-kg values of heading rollups under the year's basket; self-trade kept."""
    keys = F.broadcast(basket.select("year", "hs4"))
    df = heading_rollup.join(keys, ["year", "hs4"], "left_semi")
    return _positive_unit_values(df).select(*HEADING_UNIT_VALUE_COLUMNS)


def lane_heading_totals(basket_rows: DataFrame) -> DataFrame:
    """FOB sales per (exporter, importer, hs4, year) over all basket flows, kept when positive."""
    return (
        basket_rows.groupBy("exporter", "importer", "hs4", "year")
        .agg(F.sum("fob").alias("fob"))
        .where(F.col("fob") > 0)
    )


def market_thresholds(lane_totals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per (importer, hs4, year): the largest single supplier's sales and ``share`` of it."""
    return (
        lane_totals.groupBy("importer", "hs4", "year")
        .agg(F.max("fob").alias("max_fob"))
        .withColumn("threshold", F.lit(rules.threshold_share) * F.col("max_fob"))
    )


def incumbent_materiality(lane_totals: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per incumbent lane and heading: ``above`` = its sales exceed the market threshold."""
    return lane_totals.join(thresholds, ["importer", "hs4", "year"], "inner").select(
        "exporter", "importer", "hs4", "year", (F.col("fob") > F.col("threshold")).alias("above")
    )


@dataclass(frozen=True)
class Legs:
    """The three legs of the pairs at one product level.

    routes: B->M joined to C->M, one row per pair of such rows, with
        year, <product>, hs4, dropped_exporter, new_importer, cif_deni, tau_deni,
        freight_neni, tau_neni, above (lane test) and material (lane test or a
        bypass incumbent).
    sales: C->A rows with year, <product>, dropped_importer, fob_nedi and
        a_bypass (A is a bypass country).
    """

    product: str
    routes: DataFrame
    sales: DataFrame


def build_legs(
    unit_values: DataFrame,
    product: str,
    groups: DataFrame,
    materiality: DataFrame,
    rules: Rules = DEFAULT_RULES,
    union_zero: bool = False,
) -> Legs:
    """Split a per-kg table into routes and sales for focal ``rules.focal``.

    Legs that cannot give a non-null score (missing value or tariff, or a
    tariff factor of zero) are dropped here, so that every pair built later
    has both scores. With ``union_zero``, the route tariff is zero when the
    focal country and the market are both in the customs union.
    """
    focal = rules.focal
    incumbents = incumbent_lanes(unit_values, product, rules)
    focal_rows = unit_values.where(F.col("exporter") == focal)
    routes_to = focal_rows.select(
        "year", product,
        F.col("importer").alias("new_importer"),
        F.col("freight_kg").alias("freight_neni"),
        F.col("tau").alias("tau_neni"),
    )
    if union_zero:
        routes_to = is_member(routes_to, groups, "new_importer", rules.customs_union_group, "_m_cu")
        routes_to = is_member(
            routes_to.withColumn("_focal", F.lit(focal)), groups, "_focal", rules.customs_union_group, "_c_cu"
        )
        routes_to = routes_to.withColumn(
            "tau_neni", F.when(F.col("_m_cu") & F.col("_c_cu"), F.lit(0.0)).otherwise(F.col("tau_neni"))
        ).drop("_m_cu", "_c_cu", "_focal")
    routes_to = routes_to.where(
        F.col("freight_neni").isNotNull() & F.col("tau_neni").isNotNull() & (F.col("tau_neni") != -1.0)
    )
    routes = incumbents.join(routes_to, ["year", product, "new_importer"], "inner")
    return Legs(product, with_materiality(routes, materiality, groups, rules), focal_sales(unit_values, product, groups, rules))


def incumbent_lanes(unit_values: DataFrame, product: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The lanes B->M of other suppliers to markets other than the focal country."""
    uv = unit_values if product == "hs4" else unit_values.withColumn("hs4", heading(product))
    return uv.where(
        (F.col("exporter") != rules.focal) & (F.col("importer") != rules.focal)
        & F.col("cif_kg").isNotNull() & F.col("tau").isNotNull()
    ).select(
        "year", *([product] if product == "hs4" else [product, "hs4"]),
        F.col("exporter").alias("dropped_exporter"),
        F.col("importer").alias("new_importer"),
        F.col("cif_kg").alias("cif_deni"),
        F.col("tau").alias("tau_deni"),
    )


def with_materiality(routes: DataFrame, materiality: DataFrame, groups: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Routes with ``above`` and ``material``, see ``Legs``."""
    lane = materiality.select(
        F.col("exporter").alias("dropped_exporter"),
        F.col("importer").alias("new_importer"),
        "hs4", "year", "above",
    )
    routes = routes.join(lane, ["dropped_exporter", "new_importer", "hs4", "year"], "left")
    routes = is_member(routes, groups, "dropped_exporter", rules.bypass_group, "_b_bypass")
    routes = routes.withColumn("above", F.coalesce(F.col("above"), F.lit(False))).withColumn(
        "material", F.col("above") | F.col("_b_bypass")
    ).drop("_b_bypass")
    return routes


def focal_sales(unit_values: DataFrame, product: str, groups: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The sales C->A of the focal country, see ``Legs``."""
    sales = unit_values.where((F.col("exporter") == rules.focal) & F.col("fob_kg").isNotNull()).select(
        "year", product,
        F.col("importer").alias("dropped_importer"),
        F.col("fob_kg").alias("fob_nedi"),
    )
    return is_member(sales, groups, "dropped_importer", rules.bypass_group, "a_bypass")


def scores(cif_deni, tau_deni, freight_neni, tau_neni, fob_nedi) -> tuple[F.Column, F.Column]:
    one = F.lit(1.0)
    notau = cif_deni - freight_neni - fob_nedi
    tau = (
        F.try_divide(cif_deni * (one + tau_deni), one + tau_neni)
        - freight_neni
        - F.try_divide(fob_nedi, one + tau_neni)
    )
    return notau, tau


def expand_pairs(
    legs: Legs,
    rules: Rules = DEFAULT_RULES,
    material_only: bool = True,
    sale_columns: tuple[str, ...] = (),
    route_columns: tuple[str, ...] = (),
    route_freight: F.Column | None = None,
) -> DataFrame:
    """All (route, sale) pairs of a product and year with A != M, scored.

    With ``material_only``, a pair is kept when its route is material or its
    customer A is a bypass country; the test is part of the join condition.
    ``sale_columns`` and ``route_columns`` are extra columns carried from
    each side (such as labels attached to the sales before the expansion).
    ``route_freight`` is the freight per kg from C to M, where it is not a column
    of the routes (``r``) but depends on the sale (``s``) too.
    """
    p = legs.product
    n = max(1, int(rules.pair_salt))
    salt = F.pmod(F.xxhash64("dropped_exporter", "new_importer"), F.lit(n)).cast("int")
    routes = legs.routes.withColumn("_salt", salt).alias("r")
    sales = legs.sales.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).alias("s")
    cond = (
        (F.col("r.year") == F.col("s.year"))
        & (F.col(f"r.{p}") == F.col(f"s.{p}"))
        & (F.col("r._salt") == F.col("s._salt"))
        & (F.col("s.dropped_importer") != F.col("r.new_importer"))
    )
    if material_only:
        cond = cond & (F.col("r.material") | F.col("s.a_bypass"))
    pairs = routes.join(sales, cond, "inner")
    notau, tau = scores(
        F.col("r.cif_deni"), F.col("r.tau_deni"),
        F.col("r.freight_neni") if route_freight is None else route_freight, F.col("r.tau_neni"), F.col("s.fob_nedi")
    )
    out = pairs.select(
        F.col("r.year").alias("year"),
        F.col(f"r.{p}").alias(p),
        F.lit(rules.focal).alias("new_exporter"),
        F.col("s.dropped_importer").alias("dropped_importer"),
        F.col("r.dropped_exporter").alias("dropped_exporter"),
        F.col("r.new_importer").alias("new_importer"),
        notau.alias("cca_notau"),
        tau.alias("cca_tau"),
        *[F.col(f"s.{c}").alias(c) for c in sale_columns],
        *[F.col(f"r.{c}").alias(c) for c in route_columns],
    )
    return out.where(F.col("cca_notau").isNotNull() & F.col("cca_tau").isNotNull())


def _some_unequal_pair(x_lo, x_hi, y_lo, y_hi) -> F.Column:
    # Sets X and Y, known by their min and max, hold x in X, y in Y with x != y
    # unless both are the same single value.
    both = x_lo.isNotNull() & y_lo.isNotNull()
    single_same = (x_lo == x_hi) & (y_lo == y_hi) & (x_lo == y_lo)
    return both & ~single_same


def scored_products(legs: Legs) -> DataFrame:
    """(year, product) pairs for which ``expand_pairs(material_only=True)`` yields a row.

    A product has a score when a material route to M meets a sale to some
    A != M, or any route to M meets a sale to a bypass country A != M. Both
    are decided from the minimum and maximum market and customer names of the
    product, so the pairs are never built.
    """
    p = legs.product
    m = F.col("new_importer")
    a = F.col("dropped_importer")
    r = legs.routes.groupBy("year", p).agg(
        F.min(F.when(F.col("material"), m)).alias("mat_lo"),
        F.max(F.when(F.col("material"), m)).alias("mat_hi"),
        F.min(m).alias("all_lo"),
        F.max(m).alias("all_hi"),
    )
    s = legs.sales.groupBy("year", p).agg(
        F.min(a).alias("a_lo"),
        F.max(a).alias("a_hi"),
        F.min(F.when(F.col("a_bypass"), a)).alias("b_lo"),
        F.max(F.when(F.col("a_bypass"), a)).alias("b_hi"),
    )
    j = r.join(s, ["year", p], "inner")
    exists = _some_unequal_pair(F.col("mat_lo"), F.col("mat_hi"), F.col("a_lo"), F.col("a_hi")) | _some_unequal_pair(
        F.col("all_lo"), F.col("all_hi"), F.col("b_lo"), F.col("b_hi")
    )
    return j.where(exists).select("year", p)


def material_share(legs: Legs, level: str) -> DataFrame:
    """Per year: candidate pairs, pairs the materiality test keeps, pairs kept only
    through a bypass country, and pairs dropped, counted without building them.

    A route to M pairs with every sale of its product except those to A = M; a
    non-material route pairs only with sales to bypass countries.
    """
    p = legs.product
    per_product = legs.sales.groupBy("year", p).agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("a_bypass"), 1)).alias("_nb")
    )
    per_customer = legs.sales.groupBy("year", p, F.col("dropped_importer").alias("new_importer")).agg(
        F.count(F.lit(1)).alias("_na"), F.count(F.when(F.col("a_bypass"), 1)).alias("_nab")
    )
    r = legs.routes.join(per_product, ["year", p], "inner").join(per_customer, ["year", p, "new_importer"], "left")
    pairs = F.col("_n") - F.coalesce(F.col("_na"), F.lit(0))
    bypass_pairs = F.col("_nb") - F.coalesce(F.col("_nab"), F.lit(0))
    kept = F.when(F.col("material"), pairs).otherwise(bypass_pairs)
    by_bypass = F.when(F.col("above"), F.lit(0)).otherwise(kept)
    agg = r.groupBy("year").agg(
        F.sum(pairs).cast("bigint").alias("candidates"),
        F.sum(kept).cast("bigint").alias("kept"),
        F.sum(by_bypass).cast("bigint").alias("kept_by_bypass"),
    )
    return agg.where("candidates > 0").select(
        "year",
        F.lit(level).alias("product_level"),
        "candidates",
        "kept",
        "kept_by_bypass",
        (F.col("candidates") - F.col("kept")).alias("dropped"),
    )
