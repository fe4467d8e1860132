"""The batch jobs: harmonize, fill and score, each written as a year-partitioned table.

A run goes through three stages, each read back from what it wrote:

* ``harmonized``: raw flows, tariff lines and freight rates to harmonized
  flows (percent tariff, FOB value, freight money, ten world totals).
* ``final``: tariff gaps filled along the years, the 19-column final flows.
  The fill crosses years, so this stage is always computed over all years.
* ``scores``: the labelled per-kg diversion scores at HS6 and HS4, plus an
  audit table of row counts per year and level.

A stage that completed from the same inputs, rules and code is reused; an
incomplete one and every later one are redone. When deliveries have changed,
only the years whose rows differ are harmonized again, and only years whose
final flows then differ are scored again. Stopping a run at any point
and starting it again therefore ends with the same tables as an
uninterrupted run.
"""

from __future__ import annotations

import hashlib
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corridor.config import DEFAULT_RULES, Rules
from corridor.plans.pipeline import SCORE_COLUMNS, TradePipeline, as_is
from corridor.plans.store import StageStore, Written, code_version, input_fingerprint, new_token, year_digests
from corridor.sources.schemas import INPUT_SCHEMAS
from corridor.sources.tables import TradeTables, table_path
from corridor.sources.writers import read_partitioned, replace_partitions, replace_table
from corridor.operators.revisions import current_reports, dated_reports
from corridor.operators.tariffs import FINAL_COLUMNS
from corridor.operators.valuation import HARMONIZED_COLUMNS, VALUED_COLUMNS, add_world_totals

VALUED = "valued"
HARMONIZED = "harmonized"
FINAL = "final"
SCORES = "scores"
SCORE_COUNTS = "score_counts"
QUARANTINE = "quarantine"
CURRENT = "current_flows"

# Tables that come in yearly deliveries, with the column that names the year.
DELIVERED = {"trade_flows": "batch_year", "tariff_lines": "batch_year", "freight_rates": "year"}

SCORE_COUNT_COLUMNS = ["year", "product_level", "code_length", "rows"]


def changed_years(old: dict, new: dict) -> list[int]:
    """Years whose entries differ, years that came or went included."""
    return sorted(int(y) for y in old.keys() | new.keys() if old.get(y) != new.get(y))


def _years_text(years) -> str:
    return ",".join(str(y) for y in sorted(set(int(y) for y in years)))


def write_harmonized(pipeline: TradePipeline, valued_path: str, harmonized_path: str, years=None) -> None:
    """Harmonize ``pipeline``'s deliveries into the year-partitioned table at ``harmonized_path``.

    The valued flows are written first (to ``valued_path``, same partitioning):
    the world totals read them four times (the flows and three aggregates),
    and reading a written table is cheaper than running the valuation joins
    again. With ``years`` only those partitions are replaced (a listed year
    without rows is emptied); without, both tables are replaced whole.
    """
    spark = pipeline.tables.trade_flows.sparkSession
    valued = pipeline.valued_flows.select(*VALUED_COLUMNS)
    if years is None:
        replace_table(valued, valued_path)
        written = read_partitioned(spark, valued_path, VALUED_COLUMNS)
        replace_table(add_world_totals(written).select(*HARMONIZED_COLUMNS), harmonized_path)
    else:
        years = sorted(set(int(y) for y in years))
        replace_partitions(valued, valued_path, years)
        written = read_partitioned(spark, valued_path, VALUED_COLUMNS).where(F.col("year").isin(years))
        replace_partitions(add_world_totals(written).select(*HARMONIZED_COLUMNS), harmonized_path, years)


def score_level_counts(scores: DataFrame) -> DataFrame:
    """Row counts of the scores per year, level and product-code length."""
    return scores.groupBy(
        "year", "product_level", F.length("product_code").cast("int").alias("code_length")
    ).agg(F.count(F.lit(1)).alias("rows")).select(*SCORE_COUNT_COLUMNS)


class StagedRun:
    """Stage tables of one input folder, computed on demand and reused when complete.

    ``root`` is the folder holding the stage tables; by default a folder
    under the session's checkpoint directory, keyed by the input folder and
    the rules. With ``through``, only deliveries up to that year count; such a
    state has records of its own and starts from the written years of the state
    before it, so what both have in common is stored and computed once.
    """

    def __init__(
        self, spark: SparkSession, base: str, rules: Rules = DEFAULT_RULES, root: str | None = None, through: int | None = None
    ):
        self.spark = spark
        self.base = base
        self.rules = rules
        self.through = through
        self.tables = TradeTables.from_folder(spark, base)
        if through is not None:
            self.tables = self._delivered_where(lambda year: F.col(year) <= through)
        inputs = [table_path(base, t) for t in INPUT_SCHEMAS]
        self.version = f"{input_fingerprint(spark, inputs)}-{code_version()}"
        self.store = StageStore.for_inputs(spark, base, rules, root)
        # Tokens of stages this object has checked or completed, so that one
        # job reads each record once.
        self._tokens: dict[str, str] = {}

    # ----------------------------------------------------------------- helpers
    def _delivered_where(self, condition) -> TradeTables:
        """The input tables with the deliveries whose year column meets ``condition``."""
        return self.tables.replace(**{t: getattr(self.tables, t).where(condition(year)) for t, year in DELIVERED.items()})

    def _state(self, stage: str) -> str:
        """Name of the record of ``stage`` in this state."""
        return stage if self.through is None else f"{stage}-through-{self.through}"

    def _start(self, stage: str) -> dict | None:
        """The last record of ``stage``: this state's own, else that of the state before it, else of all deliveries."""
        states = [self._state(stage)]
        if self.through is not None:
            states += [f"{stage}-through-{self.through - 1}", stage]
        return next((m for m in map(self.store.marker, states) if m is not None), None)

    def _pipeline(
        self, harmonized: DataFrame | None = None, final: DataFrame | None = None, rules: Rules | None = None,
        years=None,
    ) -> TradePipeline:
        rules = rules or self.rules
        keep = as_is if final is None else self._keeper(rules, years)
        return TradePipeline(self.tables, rules, harmonized=harmonized, final=final, keep=keep)

    def _keeper(self, rules: Rules, years=None):
        """A ``keep`` function writing shared scoring intermediates as tables of this run.

        A table is reused while the final flows it came from are the same
        complete stage; it is named by the rules (another focal country has
        its own tables) and the years scored.
        """
        scope = hashlib.sha1(f"{rules!r}|{_years_text(years or rules.years)}".encode()).hexdigest()[:12]

        def keep(df: DataFrame, name: str) -> DataFrame:
            stage = self._state(f"scoring-{scope}/{name}")
            upstream = self.final_token()
            m = self.store.marker(stage)
            if m is None or m["upstream"] != upstream:
                version = new_token()
                df.write.parquet(f"{self.store.path(stage)}/{version}")
                self.store.mark(stage, upstream=upstream, detail=version)
            return self.spark.read.schema(df.schema).parquet(f"{self.store.path(stage)}/{self.store.marker(stage)['detail']}")

        return keep

    def _read(self, stage: str, years=None) -> DataFrame:
        return self.store.read_years(stage, self.store.written(self._state(stage)), years)

    def _remember(self, stage: str, token: str) -> str:
        self._tokens[stage] = token
        return token

    def _complete(self, stage: str, written: Written, upstream: str = "", detail: dict | None = None, token: str | None = None) -> str:
        marked = self.store.mark(self._state(stage), upstream, json.dumps(detail or {}), token, written)
        return self._remember(stage, marked)

    # ------------------------------------------------------------------ stages
    def harmonized_token(self) -> str:
        """Token of the complete harmonized stage, computing what is missing.

        Only years whose delivered rows have changed are harmonized; all are
        when the code or an undated table has.
        """
        if HARMONIZED in self._tokens:
            return self._tokens[HARMONIZED]
        own, m = self.store.marker(self._state(HARMONIZED)), self._start(HARMONIZED)
        before = json.loads(m["detail"]) if m is not None else {}
        if own is not None and before.get("version") == self.version:
            return self._remember(HARMONIZED, own["token"])
        now = {"version": self.version, "shared": self._shared(), "years": self._digests()}
        if before.get("shared") != now["shared"]:
            return self._complete(HARMONIZED, self._harmonize(self._pipeline()), detail=now)
        changed = changed_years(before["years"], now["years"])
        written = Written(json.loads(m["versions"]), m["columns"])
        if changed:
            written = written.with_years(self._harmonize_years(changed), changed)
        same = own is not None and not changed
        return self._complete(HARMONIZED, written, detail=now, token=own["token"] if same else None)

    def _shared(self) -> str:
        """What all harmonized years come from: the code and the undated tables."""
        undated = [table_path(self.base, t) for t in INPUT_SCHEMAS if t not in DELIVERED]
        return f"{input_fingerprint(self.spark, undated)}-{code_version()}"

    def _digests(self, year: int | None = None) -> dict[str, str]:
        """A digest of each year's delivered rows, or of one year's alone."""
        tables = self.tables if year is None else self._delivered_where(lambda column: F.col(column) == year)
        return year_digests([(getattr(tables, t), column) for t, column in DELIVERED.items()])

    def _harmonize(self, pipeline: TradePipeline) -> Written:
        """Write the valued flows, whose world totals need four reads, then the harmonized ones."""
        valued = self.store.write_years(pipeline.valued_flows.select(*VALUED_COLUMNS), VALUED)
        totals = add_world_totals(self.store.read_years(VALUED, valued))
        return self.store.write_years(totals.select(*HARMONIZED_COLUMNS), HARMONIZED)

    def _harmonize_years(self, years: list[int]) -> Written:
        """Harmonize the deliveries of ``years`` alone."""
        return self._harmonize(TradePipeline(self._delivered_where(lambda column: F.col(column).isin(years)), self.rules))

    def final_token(self) -> str:
        """Token of the complete final flows. The fill crosses years, so all are computed; those that came out alike keep their files."""
        if FINAL in self._tokens:
            return self._tokens[FINAL]
        upstream = self.harmonized_token()
        own, m = self.store.marker(self._state(FINAL)), self._start(FINAL)
        if own is not None and own["upstream"] == upstream:
            return self._remember(FINAL, own["token"])
        filled = self._pipeline(harmonized=self._read(HARMONIZED)).final.select(*FINAL_COLUMNS)
        written = self.store.write_years(filled, FINAL)
        digests = year_digests([(self.store.read_years(FINAL, written), "year")])
        if m is not None:
            alike = digests.keys() - {str(y) for y in changed_years(json.loads(m["detail"]), digests)}
            written = written.with_years(Written(json.loads(m["versions"]), written.columns), alike)
        return self._complete(FINAL, written, upstream, digests)

    def scores_token(self) -> str:
        """Token of the complete scores; only years whose final flows have changed are scored."""
        if SCORES in self._tokens:
            return self._tokens[SCORES]
        upstream = self.final_token()
        own, m = self.store.marker(self._state(SCORES)), self._start(SCORES)
        if own is not None and own["upstream"] == upstream:
            return self._remember(SCORES, own["token"])
        before = json.loads(m["detail"]) if m is not None else {}
        if before.get("code") != code_version():
            m, before = None, {"years": {}}
        now = self.store.written(self._state(FINAL)).versions
        now = {y: v for y, v in now.items() if int(y) in self.rules.years}
        return self._score(changed_years(before["years"], now), m, now)

    def _score(self, years: list[int], m: dict | None, sources: dict[str, str]) -> str:
        """Score ``years`` from their final flows, keep the other years of record ``m``, and record the whole.

        ``sources`` names the final flows behind each year.
        """
        upstream = self.final_token()
        written = None if m is None else Written(json.loads(m["versions"]), m["columns"])
        if years or written is None:
            final = self.store.read_years(FINAL, self.store.written(self._state(FINAL)), years)
            scored = self.store.write_years(self._pipeline(final=final, years=years).scores.select(*SCORE_COLUMNS), SCORES)
            written = scored if written is None else written.with_years(scored, years)
        return self._complete(SCORES, written, upstream, {"code": code_version(), "years": sources})

    # ------------------------------------------------------------------ tables
    def harmonized(self) -> DataFrame:
        self.harmonized_token()
        return self._read(HARMONIZED)

    def final(self) -> DataFrame:
        self.final_token()
        return self._read(FINAL)

    def scores(self) -> DataFrame:
        self.scores_token()
        return self._read(SCORES)

    def score_counts(self) -> DataFrame:
        """Score rows per year, level and code length, written when first asked for."""
        token = self.scores_token()
        m = self.store.marker(self._state(SCORE_COUNTS))
        if m is None or m["upstream"] != token:
            self._complete(SCORE_COUNTS, self.store.write_years(score_level_counts(self._read(SCORES)), SCORE_COUNTS), token)
        return self._read(SCORE_COUNTS)

    def score_versions(self) -> dict[str, str]:
        """The written version behind the scores of each year."""
        self.scores_token()
        return self.store.written(self._state(SCORES)).versions

    def scoring_pipeline(self, rules: Rules | None = None) -> TradePipeline:
        """A pipeline whose final flows are the written ones, for score-level queries."""
        return self._pipeline(final=self.final(), rules=rules)

    def current_flows(self) -> DataFrame:
        """The last report of every lane, product and year over all deliveries, written by reported year.

        Years whose acceptable reports are the same as before are left alone, so
        neither the order of deliveries nor a repeated run matters.
        """
        m = self.store.marker(CURRENT)
        before = json.loads(m["detail"]) if m is not None else {}
        if before.get("version") != self.version:
            t, shared = self.tables, self._shared()
            reports = dated_reports(t.trade_flows, t.country_aliases, t.country_groups, self.rules)
            now = {"version": self.version, "shared": shared, "years": year_digests([(reports, "year")])}
            same = before.get("shared") == shared
            changed = changed_years(before["years"] if same else {}, now["years"])
            written = Written(json.loads(m["versions"]), m["columns"]) if same else None
            if changed or written is None:
                newer = self.store.write_years(current_reports(reports.where(F.col("year").isin(changed))), CURRENT)
                written = newer if written is None else written.with_years(newer, changed)
            self.store.mark(CURRENT, detail=json.dumps(now), written=written)
        return self.store.read_years(CURRENT, self.store.written(CURRENT))

    # ---------------------------------------------------------- partial reruns
    def rescore_years(self, years) -> DataFrame:
        """Recompute the scores of ``years`` and replace only those; a year without final flows has none afterwards.

        Scores of other years are kept where they are up to date; the others
        are brought up to date first.
        """
        years = sorted(set(int(y) for y in years))
        self.scores_token()
        m = self.store.marker(self._state(SCORES))
        self._score(years, m, json.loads(m["detail"])["years"])
        return self._read(SCORES, years)

    def harmonize_new_batch(self, year: int) -> DataFrame:
        """Harmonize the delivery of ``year`` alone and replace that year's rows.

        Only rows of that delivery, its tariff lines and its freight rates are
        read. The world totals only involve that year, so the rows equal those
        of a full run. Other years are untouched; later stages become stale,
        since the tariff fill crosses years.
        """
        year, shared = int(year), self._shared()
        m = self.store.marker(self._state(HARMONIZED))
        before = json.loads(m["detail"]) if m is not None else {}
        written = self._harmonize_years([year])
        if before.get("shared") == shared:
            written = Written(json.loads(m["versions"]), m["columns"]).with_years(written, [year])
        else:
            before = {"years": {}}
        years = {y: d for y, d in before["years"].items() if y != str(year)} | self._digests(year)
        # If files have changed since, other years may have too: without a version, the next run compares them.
        version = self.version if before.get("version") == self.version else ""
        self._tokens.clear()
        self._complete(HARMONIZED, written, detail={"version": version, "shared": shared, "years": years})
        if not version:
            self._tokens.clear()
        return self._read(HARMONIZED, [year])

    def run(self) -> DataFrame:
        """Run (or finish) all stages and return the written scores."""
        return self.scores()


def staged_run(spark: SparkSession, base: str, rules: Rules = DEFAULT_RULES, root: str | None = None, through: int | None = None) -> StagedRun:
    return StagedRun(spark, os.path.abspath(base) if "://" not in base else base, rules, root, through)
