"""Named queries over a folder of input tables, each a function of (spark, base).

``base`` is a folder holding one ``<table>.parquet`` per input table
(trade_flows, tariff_lines, freight_rates and the five dimension tables).
Queries on the raw sources build a lazy plan straight from the scans.
Queries downstream of harmonization read the stage tables that
``corridor.plans.runs.StagedRun`` writes (and reuses) in the checkpoint
folder, so each plan starts from the last written stage rather than from the
raw deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corridor.config import DEFAULT_RULES
from corridor.functions.countries import rename_countries, with_iso3
from corridor.operators import basket as bk
from corridor.operators import (
    backtest,
    cleaning,
    complexity,
    forecasts,
    freight_model,
    imports,
    markets,
    name_matching,
    outliers,
    recovery,
    rerouting,
    tariffs,
    untapped,
    valuation,
)
from corridor.plans.pipeline import TradePipeline
from corridor.plans.runs import QUARANTINE, changed_years, staged_run
from corridor.plans.store import code_version, input_fingerprint
from corridor.session import checkpoint_root
from corridor.sources.schemas import INPUT_SCHEMAS
from corridor.sources.tables import TradeTables, table_path

# ----------------------------------------------------------------- raw inputs


def _pipeline(spark: SparkSession, base: str) -> TradePipeline:
    return TradePipeline.from_folder(spark, base)


def load_raw_flows(spark: SparkSession, base: str) -> DataFrame:
    """Raw flows of each delivery's own year, seven columns, with a numeric year."""
    return _pipeline(spark, base).raw_flows


def load_tariff_lines(spark: SparkSession, base: str) -> DataFrame:
    """Tariff lines whose year is their delivery year."""
    return _pipeline(spark, base).tariff_lines


def load_freight_rates(spark: SparkSession, base: str) -> DataFrame:
    """Freight rates of the panel years, freight-source names harmonized, heading as hs4."""
    return _pipeline(spark, base).freight_rates


def clean_flows(spark: SparkSession, base: str) -> DataFrame:
    """Flows with a valid year, known and not excluded countries and valid measures, names harmonized."""
    return _pipeline(spark, base).clean_flows


def zero_bloc_tariffs(spark: SparkSession, base: str) -> DataFrame:
    """Tariff lines with zero tariffs inside the customs union and with the former member before its exit."""
    return _pipeline(spark, base).zeroed_tariffs


def impute_bloc_tariff(spark: SparkSession, base: str) -> DataFrame:
    """Union importers' missing tariffs filled with the mean of the other union importers."""
    return _pipeline(spark, base).imputed_tariffs


def repair_tariffs(spark: SparkSession, base: str) -> DataFrame:
    """One percent tariff per (exporter, importer, year, hs6): the first delivered line."""
    return _pipeline(spark, base).repaired_tariffs


def dedupe_tariff_lines(spark: SparkSession, base: str) -> DataFrame:
    """Tariff keys delivered more than once, the winning line and whether the lines disagree."""
    return tariffs.dedupe_tariff_lines(_pipeline(spark, base).renamed_tariff_lines)


def value_flows(spark: SparkSession, base: str) -> DataFrame:
    """Clean flows with tariff and freight rate attached, value split into FOB value and freight money."""
    return _pipeline(spark, base).valued_flows


def flow_valuation_check(spark: SparkSession, base: str) -> DataFrame:
    """Valued flows whose FOB value and freight do not add up to the reported value."""
    p = _pipeline(spark, base)
    return valuation.flow_valuation_check(p.valued_flows, p.tables.country_groups)


def freight_rate_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Freight keys quoted more than once, and the extra valued rows their repeats create."""
    p = _pipeline(spark, base)
    return valuation.freight_rate_conflicts(p.freight_rates, p.clean_flows)


def freight_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per year, clean flows and those with a usable freight rate."""
    p = _pipeline(spark, base)
    return cleaning.freight_coverage(p.clean_flows, p.freight_rates)


def country_name_audit(spark: SparkSession, base: str) -> DataFrame:
    """Country spellings per source, their harmonized names and in which sources those occur."""
    t = TradeTables.from_folder(spark, base)
    return cleaning.country_name_audit(
        t.trade_flows, t.tariff_lines, t.freight_rates, t.country_aliases, t.country_groups
    )


def country_name_matches(spark: SparkSession, base: str) -> DataFrame:
    """The likely harmonized name of each country spelling that no alias covers."""
    t = TradeTables.from_folder(spark, base)
    return name_matching.country_name_matches(country_name_audit(spark, base), t.country_aliases, t.country_groups, t.country_codes)


def recover_lost_flows(spark: SparkSession, base: str) -> DataFrame:
    """Flows that are only dropped for a damaged country name or product code, mended and valued."""
    p = _pipeline(spark, base)
    t, rules = p.tables, p.rules
    # The names come from a pass over all sources and are needed in each of them.
    checkpoint_root(spark)
    matches = country_name_matches(spark, base).checkpoint()
    fixes = recovery.spelling_fixes(matches)
    mended = TradePipeline(t.replace(
        tariff_lines=rename_countries(t.tariff_lines, fixes, rules.tariffs_source),
        freight_rates=rename_countries(t.freight_rates, fixes, rules.freight_source),
    ), rules)
    flows = cleaning.clean_flows(recovery.mended_flows(p.classified_flows, matches, rules), t.country_aliases, t.country_groups, rules)
    valued = valuation.value_flows(flows, mended.freight_rates, mended.repaired_tariffs, t.country_groups, rules, recovery.RAW_COLUMNS)
    return valued.select(*recovery.RAW_COLUMNS, *[c for c in valuation.VALUED_COLUMNS if c != "hs6_desc"])


def forecast_lane_trade(spark: SparkSession, base: str) -> DataFrame:
    """Forecasts of next year's trade per lane and product, with a test on the latest year."""
    p = _pipeline(spark, base)
    return forecasts.forecast_lane_trade(p.clean_flows, max(p.rules.years))


def rerouted_trade(spark: SparkSession, base: str) -> DataFrame:
    """Trade that may dodge a tariff rise by moving through a third country."""
    p = _pipeline(spark, base)
    return rerouting.rerouted_trade(p.clean_flows, p.repaired_tariffs)


def harmonization_audit(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows per delivery year removed at each harmonization rule, and rows kept."""
    return cleaning.harmonization_audit(_pipeline(spark, base).classified_flows)


def quarantine_bad_flows(spark: SparkSession, base: str) -> DataFrame:
    """Every rejected raw flow with the first rule it fails, written to a quarantine table by delivery year."""
    run = staged_run(spark, base)
    rejected = cleaning.quarantine_bad_flows(_pipeline(spark, base).classified_flows)
    last = run.store.marker(QUARANTINE)
    if last is None or last["upstream"] != run.version:
        written = run.store.write_years(rejected.withColumn("year", F.col("batch_year")), QUARANTINE)
        run.store.mark(QUARANTINE, upstream=run.version, written=written)
    return run.store.read_years(QUARANTINE, run.store.written(QUARANTINE)).select(*rejected.columns)


def merge_late_revisions(spark: SparkSession, base: str) -> DataFrame:
    """The current flow panel: late revisions replace earlier reports of the same lane, product and year."""
    return staged_run(spark, base).current_flows()


def estimate_missing_freight(spark: SparkSession, base: str) -> DataFrame:
    """Freight rates for flows that harmonization drops for want of one, with a test on the latest year."""
    p = _pipeline(spark, base)
    return freight_model.estimate_missing_freight(p.clean_flows, p.freight_rates, max(p.rules.years))


# ------------------------------------------------------------ harmonized flows


def harmonize_flows(spark: SparkSession, base: str) -> DataFrame:
    """Harmonized flows of all panel years, written by year and read back."""
    return staged_run(spark, base).harmonized()


def harmonize_new_batch(spark: SparkSession, base: str, year: int = 2022) -> DataFrame:
    """Harmonize one delivery year alone and replace only its partition of the harmonized flows."""
    return staged_run(spark, base).harmonize_new_batch(year)


def _harmonized(spark: SparkSession, base: str) -> DataFrame:
    return staged_run(spark, base).harmonized()


def exporter_product_totals(spark: SparkSession, base: str) -> DataFrame:
    """Each exporter's FOB value and weight per product and year, to the world."""
    return markets.fob_kg_totals(_harmonized(spark, base), markets.TOTAL_KEYS["exporter_product"])


def importer_product_totals(spark: SparkSession, base: str) -> DataFrame:
    """Each importer's FOB value and weight per product and year, from the world."""
    return markets.fob_kg_totals(_harmonized(spark, base), markets.TOTAL_KEYS["importer_product"])


def exporter_year_totals(spark: SparkSession, base: str) -> DataFrame:
    """Each exporter's FOB value and weight per year, all products."""
    return markets.fob_kg_totals(_harmonized(spark, base), markets.TOTAL_KEYS["exporter_year"])


def importer_year_totals(spark: SparkSession, base: str) -> DataFrame:
    """Each importer's FOB value and weight per year, all products."""
    return markets.fob_kg_totals(_harmonized(spark, base), markets.TOTAL_KEYS["importer_year"])


def lane_year_totals(spark: SparkSession, base: str) -> DataFrame:
    """Bilateral trade matrix per year: FOB value, weight and number of products."""
    return markets.fob_kg_totals(_harmonized(spark, base), markets.TOTAL_KEYS["lane_year"], distinct_products=True)


def supplier_market_shares(spark: SparkSession, base: str) -> DataFrame:
    """Each exporter's share of an importer's FOB imports of a product and year."""
    return markets.supplier_market_shares(_harmonized(spark, base))


def supplier_concentration(spark: SparkSession, base: str) -> DataFrame:
    """Supplier count, Herfindahl index and leading supplier of each import market."""
    return markets.supplier_concentration(markets.supplier_market_shares(_harmonized(spark, base)))


def approx_partner_counts(spark: SparkSession, base: str) -> DataFrame:
    """Flow rows and approximate number of distinct markets per exporter and year."""
    return markets.approx_partner_counts(_harmonized(spark, base))


def export_complexity(spark: SparkSession, base: str) -> DataFrame:
    """How complex each country's exports and each product are, per year."""
    return complexity.export_complexity(_harmonized(spark, base))


def next_export_products(spark: SparkSession, base: str) -> DataFrame:
    """Products Canada is not strong in yet, with their closeness to those it exports strongly."""
    return complexity.next_export_products(_harmonized(spark, base))


def final_tariff_panel(spark: SparkSession, base: str) -> DataFrame:
    """The filled tariff of each lane, product and year, with the rule that set it."""
    return tariffs.final_tariff_panel(_harmonized(spark, base))


def tariff_fill_audit(spark: SparkSession, base: str) -> DataFrame:
    """Final flow rows per year by origin of their tariff, with the mean tariff."""
    return tariffs.tariff_fill_audit(_harmonized(spark, base))


# ----------------------------------------------------------------- final flows


def fill_tariff_gaps(spark: SparkSession, base: str) -> DataFrame:
    """The 19-column final flows, tariffs filled along the years, written by year and read back."""
    return staged_run(spark, base).final()


def _scoring(spark: SparkSession, base: str, focal: str | None = None) -> TradePipeline:
    run = staged_run(spark, base)
    rules = run.rules if focal is None else run.rules.with_focal(focal)
    return run.scoring_pipeline(rules)


def focal_product_totals(spark: SparkSession, base: str) -> DataFrame:
    """Canada's FOB exports per HS6 product and year."""
    return _scoring(spark, base).product_totals


def focal_heading_totals(spark: SparkSession, base: str) -> DataFrame:
    """Canada's FOB exports per HS4 heading and year."""
    return _scoring(spark, base).heading_totals


def product_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Canada's HS6 exports ranked per year, with a caption."""
    return _scoring(spark, base).product_ranks


def heading_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Canada's HS4 exports ranked per year (9999 included), with a caption."""
    return _scoring(spark, base).heading_ranks


def export_basket(spark: SparkSession, base: str) -> DataFrame:
    """Canada's 30 largest export headings of each year, 9999 left out."""
    return _scoring(spark, base).basket


def basket_changes(spark: SparkSession, base: str) -> DataFrame:
    """Headings entering or leaving the basket from one year to the next."""
    return bk.basket_changes(_scoring(spark, base).basket)


def focal_export_growth(spark: SparkSession, base: str) -> DataFrame:
    """Year-on-year change of Canada's exports per heading."""
    return bk.focal_export_growth(_scoring(spark, base).heading_totals)


def basket_flows(spark: SparkSession, base: str) -> DataFrame:
    """Final flows of all exporters under each year's basket headings, with hs4 and cif."""
    return _scoring(spark, base).basket_flows


def product_descriptions(spark: SparkSession, base: str) -> DataFrame:
    """One description per basket product and year, taken from the flows."""
    return _scoring(spark, base).product_descriptions


def hs6_unit_values(spark: SparkSession, base: str) -> DataFrame:
    """Per-kg FOB, freight and CIF values of basket flows at HS6."""
    return _scoring(spark, base).hs6_unit_values


def heading_effective_tariff(spark: SparkSession, base: str) -> DataFrame:
    """Final flows rolled up per lane, heading and year, with the heading tariff."""
    return _scoring(spark, base).heading_effective_tariff


def heading_unit_values(spark: SparkSession, base: str) -> DataFrame:
    """Per-kg values of basket heading rollups, self-trade kept."""
    return _scoring(spark, base).heading_unit_values


def lane_heading_totals(spark: SparkSession, base: str) -> DataFrame:
    """Positive FOB sales per lane, basket heading and year."""
    return _scoring(spark, base).lane_heading_totals


def market_thresholds(spark: SparkSession, base: str) -> DataFrame:
    """Materiality threshold per market, basket heading and year."""
    return _scoring(spark, base).market_thresholds


def unit_value_spread(spark: SparkSession, base: str) -> DataFrame:
    """Spread of per-kg CIF values across the lanes of each basket product and year."""
    return markets.unit_value_spread(_scoring(spark, base).hs6_unit_values)


def approx_unit_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of per-kg CIF value per basket product and year."""
    return markets.approx_unit_value_quantiles(_scoring(spark, base).hs6_unit_values)


def market_iso_codes(spark: SparkSession, base: str) -> DataFrame:
    """ISO alpha-3 code of every country name in the final flows, and how it matched."""
    run = staged_run(spark, base)
    final = run.final()
    names = final.select(F.explode(F.array("exporter", "importer")).alias("name")).distinct()
    coded = with_iso3(names, run.tables.country_codes, "name", "iso3", matched="matched")
    return coded.select("name", "iso3", "matched")


def diversion_candidates_hs6(spark: SparkSession, base: str) -> DataFrame:
    """All HS6 diversion candidates of Canada with both scores, before the materiality test."""
    return _scoring(spark, base).diversion_candidates_hs6


def diversion_scores_hs6(spark: SparkSession, base: str) -> DataFrame:
    """Material HS6 diversion candidates, labelled and ranked."""
    return _scoring(spark, base).diversion_scores_hs6


def diversion_scores_hs4(spark: SparkSession, base: str) -> DataFrame:
    """Material HS4 diversion candidates scored from heading rollups, labelled and ranked."""
    return _scoring(spark, base).diversion_scores_hs4


def score_material_share(spark: SparkSession, base: str) -> DataFrame:
    """Candidates kept, kept through the bypass label and dropped by the materiality test."""
    return _scoring(spark, base).material_share


def scores_for_country(spark: SparkSession, base: str, focal: str = "Germany") -> DataFrame:
    """The 14-column scores with another focal country in place of Canada."""
    return _scoring(spark, base, focal).scores


def untapped_markets(spark: SparkSession, base: str) -> DataFrame:
    """Diversions of Canadian exports to markets where Canada does not sell the product yet."""
    p = _scoring(spark, base)
    return untapped.untapped_markets(
        p.hs6_unit_values, p.materiality, p.clean_flows, p.freight_rates, p.repaired_tariffs, p.tables.country_groups, p.rules
    )


def import_diversion_scores(spark: SparkSession, base: str) -> DataFrame:
    """Import-side diversions: another supplier replacing one of Canada's suppliers."""
    p = _scoring(spark, base)
    return imports.import_diversion_scores(p.final, p.tables.country_groups, p.rules)


# ---------------------------------------------------------------------- scores


def score_export_diversions(spark: SparkSession, base: str) -> DataFrame:
    """Run all stages (reusing complete ones) and return the written scores."""
    return staged_run(spark, base).scores()


def resume_after_stop(spark: SparkSession, base: str) -> DataFrame:
    """Finish an interrupted run, redoing only incomplete stages, and return the scores."""
    return staged_run(spark, base).run()


def rescore_years(spark: SparkSession, base: str, years=(2021, 2022)) -> DataFrame:
    """Recompute and replace the scores of chosen years only."""
    return staged_run(spark, base).rescore_years(years)


def _scores(spark: SparkSession, base: str) -> DataFrame:
    return staged_run(spark, base).scores()


def unit_value_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Flows with an implausible price per kg, and the profitable HS6 diversions that rest on each."""
    scores = _scores(spark, base).where(F.col("product_level") == "HS6")
    return outliers.unit_value_outliers(_scoring(spark, base).hs6_unit_values, scores)


def score_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Whether Canada's sales grew more where the HS4 diversion gain had been high."""
    run = staged_run(spark, base)
    return backtest.score_backtest(run.scores().where(F.col("product_level") == "HS4"), run.final(), run.rules)


def score_level_counts(spark: SparkSession, base: str) -> DataFrame:
    """The written audit of score rows per year, level and product-code length."""
    return staged_run(spark, base).score_counts()


# ------------------------------------------------------------------- streaming


# Every query of this module: the public functions defined here.
__all__ = sorted(
    name for name, value in list(globals().items())
    if callable(value) and getattr(value, "__module__", None) == __name__ and not name.startswith("_")
)
