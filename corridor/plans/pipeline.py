"""The harmonize, fill and score stages wired into one lazy plan.

``TradePipeline`` exposes each intermediate table as a DataFrame built on
demand from the ones before it. Nothing runs until an action is called on a
result, so Catalyst sees each query whole: filters reach the Parquet scans,
unused columns are pruned and identical sub-plans share their exchanges.
A pipeline can also start from written harmonized or final flows, which is
how the batch jobs cut the lineage between stages.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corridor.config import DEFAULT_RULES, Rules
from corridor.functions.countries import with_iso3
from corridor.operators import basket as bk
from corridor.operators import cleaning, scoring, tariffs, valuation
from corridor.sources import readers
from corridor.sources.tables import TradeTables

SCORE_COLUMNS = [
    "year", "product_code", "product_level", "hs4_code", "product_label", "hs4_rank", "hs6_rank",
    "new_exporter", "dropped_importer", "dropped_exporter", "new_importer", "cca_notau", "cca_tau",
    "Importer_ISO_country",
]

LEVEL_SCORE_COLUMNS = [
    "year", "product_code", "product_label", "hs4_rank", "hs6_rank", "new_exporter", "dropped_importer",
    "dropped_exporter", "new_importer", "cca_notau", "cca_tau",
]


def as_is(df: DataFrame, name: str) -> DataFrame:
    """The default ``keep``: leave the intermediate as a lazy plan."""
    return df


class TradePipeline:
    """Intermediate tables of one run, each built on first use.

    ``keep(df, name)`` is applied to the intermediates that several scoring
    branches share (basket, basket flows, unit values, materiality and the
    legs of the pairs). By default it does nothing and a query stays one lazy
    plan; the batch jobs pass a function that writes each shared table once
    (and reuses it while its inputs are unchanged), so its lineage is cut
    before the many branches that read it.
    """

    def __init__(
        self,
        tables: TradeTables,
        rules: Rules = DEFAULT_RULES,
        harmonized: DataFrame | None = None,
        final: DataFrame | None = None,
        keep: Callable[[DataFrame, str], DataFrame] = as_is,
    ):
        self.tables = tables
        self.rules = rules
        self._harmonized = harmonized
        self._final = final
        self.keep = keep

    @classmethod
    def from_folder(cls, spark: SparkSession, base: str, rules: Rules = DEFAULT_RULES) -> "TradePipeline":
        return cls(TradeTables.from_folder(spark, base), rules)

    def with_rules(self, rules: Rules) -> "TradePipeline":
        return TradePipeline(self.tables, rules, self._harmonized, self._final, self.keep)

    # ------------------------------------------------------------------ harmonize
    @cached_property
    def raw_flows(self) -> DataFrame:
        return readers.load_raw_flows(self.tables.trade_flows)

    @cached_property
    def clean_flows(self) -> DataFrame:
        t = self.tables
        return cleaning.clean_flows(self.raw_flows, t.country_aliases, t.country_groups, self.rules)

    @cached_property
    def freight_rates(self) -> DataFrame:
        return readers.load_freight_rates(self.tables.freight_rates, self.tables.country_aliases, self.rules)

    @cached_property
    def tariff_lines(self) -> DataFrame:
        return readers.load_tariff_lines(self.tables.tariff_lines)

    @cached_property
    def renamed_tariff_lines(self) -> DataFrame:
        return tariffs.renamed_tariff_lines(self.tariff_lines, self.tables.country_aliases, self.rules)

    @cached_property
    def zeroed_tariffs(self) -> DataFrame:
        return tariffs.zero_bloc_tariffs(self.renamed_tariff_lines, self.tables.country_groups, self.rules)

    @cached_property
    def imputed_tariffs(self) -> DataFrame:
        return tariffs.impute_bloc_tariff(self.zeroed_tariffs, self.tables.country_groups, self.rules)

    @cached_property
    def repaired_tariffs(self) -> DataFrame:
        return tariffs.repair_tariffs(self.imputed_tariffs)

    @cached_property
    def valued_flows(self) -> DataFrame:
        return valuation.value_flows(
            self.clean_flows, self.freight_rates, self.repaired_tariffs, self.tables.country_groups, self.rules
        )

    @cached_property
    def harmonized(self) -> DataFrame:
        if self._harmonized is not None:
            return self._harmonized
        return valuation.add_world_totals(self.valued_flows)

    @cached_property
    def classified_flows(self) -> DataFrame:
        t = self.tables
        return cleaning.classify_flows(t.trade_flows, self.freight_rates, t.country_aliases, t.country_groups, self.rules)

    # ----------------------------------------------------------------------- fill
    @cached_property
    def final(self) -> DataFrame:
        if self._final is not None:
            return self._final
        return tariffs.fill_tariff_gaps(self.harmonized)

    # ---------------------------------------------------------------------- score
    @cached_property
    def product_totals(self) -> DataFrame:
        return bk.focal_product_totals(self.final, self.rules)

    @cached_property
    def heading_totals(self) -> DataFrame:
        return bk.focal_heading_totals(self.final, self.rules)

    @cached_property
    def product_ranks(self) -> DataFrame:
        return bk.product_ranks(self.product_totals)

    @cached_property
    def heading_ranks(self) -> DataFrame:
        return bk.heading_ranks(self.heading_totals)

    @cached_property
    def basket(self) -> DataFrame:
        return self.keep(bk.export_basket(self.heading_totals, self.rules), "basket")

    @cached_property
    def basket_flows(self) -> DataFrame:
        return self.keep(bk.basket_flows(self.final, self.basket), "basket_flows")

    @cached_property
    def product_descriptions(self) -> DataFrame:
        return bk.product_descriptions(self.basket_flows)

    @cached_property
    def hs6_unit_values(self) -> DataFrame:
        return self.keep(scoring.hs6_unit_values(self.basket_flows), "hs6_unit_values")

    @cached_property
    def heading_effective_tariff(self) -> DataFrame:
        return scoring.heading_effective_tariff(self.final)

    @cached_property
    def heading_unit_values(self) -> DataFrame:
        # The rollup only reads basket flows: rolling up all flows and then
        # keeping basket headings gives the same rows, at a higher cost.
        rollup = scoring.heading_effective_tariff(self.basket_flows.drop("hs4", "cif"))
        return self.keep(scoring.heading_unit_values(rollup, self.basket), "heading_unit_values")

    @cached_property
    def lane_heading_totals(self) -> DataFrame:
        return scoring.lane_heading_totals(self.basket_flows)

    @cached_property
    def market_thresholds(self) -> DataFrame:
        return scoring.market_thresholds(self.lane_heading_totals, self.rules)

    @cached_property
    def materiality(self) -> DataFrame:
        return self.keep(scoring.incumbent_materiality(self.lane_heading_totals, self.market_thresholds), "materiality")

    @cached_property
    def hs6_legs(self) -> scoring.Legs:
        legs = scoring.build_legs(
            self.hs6_unit_values, "hs6", self.tables.country_groups, self.materiality, self.rules, union_zero=True
        )
        return scoring.Legs(legs.product, self.keep(legs.routes, "hs6_routes"), self.keep(legs.sales, "hs6_sales"))

    @cached_property
    def hs4_legs(self) -> scoring.Legs:
        legs = scoring.build_legs(
            self.heading_unit_values, "hs4", self.tables.country_groups, self.materiality, self.rules, union_zero=False
        )
        return scoring.Legs(legs.product, self.keep(legs.routes, "hs4_routes"), self.keep(legs.sales, "hs4_sales"))

    @cached_property
    def diversion_candidates_hs6(self) -> DataFrame:
        pairs = scoring.expand_pairs(self.hs6_legs, self.rules, material_only=False)
        return pairs.select("year", "hs6", *scoring.CANDIDATE_COLUMNS)

    @cached_property
    def hs6_metadata(self) -> DataFrame:
        """Label and ranks per scored (year, hs6), attached to the sales before expansion.

        hs4_rank is set only when the heading has an HS4 score that year.
        """
        labels = self.tables.product_labels.select(F.col("product_code").alias("hs6"), "short_label")
        scored_headings = scoring.scored_products(self.hs4_legs).withColumn("_scored", F.lit(True))
        ranks4 = self.heading_ranks.select("year", "hs4", "hs4_rank").join(scored_headings, ["year", "hs4"], "inner")
        products = self.hs6_legs.sales.select("year", "hs6").distinct()
        meta = (
            products.join(F.broadcast(labels), "hs6", "left")
            .join(self.product_descriptions, ["year", "hs6"], "left")
            .join(self.product_ranks.select("year", "hs6", "hs6_rank"), ["year", "hs6"], "left")
            .withColumn("hs4", F.substring("hs6", 1, 4))
            .join(ranks4.drop("_scored"), ["year", "hs4"], "left")
        )
        return meta.select(
            "year", "hs6",
            F.coalesce(F.col("short_label"), F.col("hs6_desc")).alias("product_label"),
            F.col("hs4_rank").cast("int").alias("hs4_rank"),
            F.col("hs6_rank").cast("int").alias("hs6_rank"),
        )

    @cached_property
    def hs4_metadata(self) -> DataFrame:
        products = self.hs4_legs.sales.select("year", "hs4").distinct()
        labels = self.tables.heading_labels.select("hs4", F.col("hs4_desc").alias("product_label"))
        meta = products.join(F.broadcast(labels), "hs4", "left").join(
            self.heading_ranks.select("year", "hs4", "hs4_rank"), ["year", "hs4"], "left"
        )
        return meta.select(
            "year", "hs4", "product_label",
            F.col("hs4_rank").cast("int").alias("hs4_rank"),
            F.lit(None).cast("int").alias("hs6_rank"),
        )

    def _scored_level(self, legs: scoring.Legs, meta: DataFrame, with_iso: bool) -> DataFrame:
        p = legs.product
        sales = legs.sales.join(meta, ["year", p], "left")
        routes = legs.routes
        route_cols: tuple[str, ...] = ()
        if with_iso:
            routes = with_iso3(routes, self.tables.country_codes, "new_importer", "Importer_ISO_country")
            route_cols = ("Importer_ISO_country",)
        legs = scoring.Legs(p, routes, sales)
        pairs = scoring.expand_pairs(
            legs,
            self.rules,
            material_only=True,
            sale_columns=("product_label", "hs4_rank", "hs6_rank"),
            route_columns=route_cols,
        )
        return pairs.withColumnRenamed(p, "product_code")

    @cached_property
    def diversion_scores_hs6(self) -> DataFrame:
        return self._scored_level(self.hs6_legs, self.hs6_metadata, False).select(*LEVEL_SCORE_COLUMNS)

    @cached_property
    def diversion_scores_hs4(self) -> DataFrame:
        return self._scored_level(self.hs4_legs, self.hs4_metadata, False).select(*LEVEL_SCORE_COLUMNS)

    @cached_property
    def scores(self) -> DataFrame:
        """The 14-column scores of both levels, in long format."""
        parts = []
        for level, legs, meta in (
            ("HS6", self.hs6_legs, self.hs6_metadata),
            ("HS4", self.hs4_legs, self.hs4_metadata),
        ):
            df = self._scored_level(legs, meta, True)
            parts.append(
                df.withColumn("product_level", F.lit(level))
                .withColumn("hs4_code", F.substring("product_code", 1, 4))
                .select(*SCORE_COLUMNS)
            )
        return parts[0].unionByName(parts[1])

    @cached_property
    def material_share(self) -> DataFrame:
        return scoring.material_share(self.hs6_legs, "HS6").unionByName(
            scoring.material_share(self.hs4_legs, "HS4")
        )
