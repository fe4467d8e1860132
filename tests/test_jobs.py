"""Written stages, partial reruns, restarts and streams, on the smallest tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from corridor.plans import queries
from corridor.plans.compare import diff_rows
from corridor.plans.runs import StagedRun
from corridor.plans.store import StageStore
from corridor.sources.writers import read_partitioned, replace_partitions

from conftest import TABLES, data_dir


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def reference_run(spark, small, tmp_path_factory):
    run = StagedRun(spark, small, root=str(tmp_path_factory.mktemp("clean-run")))
    return run, run.scores().toPandas()


def test_replace_partitions_clears_requested_years_only(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    df = spark.createDataFrame([(1, 2020), (2, 2021), (3, 2022)], "v int, year int")
    replace_partitions(df, path, [2020, 2021, 2022])
    replace_partitions(df.where("year = 2021").withColumn("v", F.lit(9)), path, [2021, 2022])
    got = sorted(tuple(r) for r in read_partitioned(spark, path, ["v", "year"]).collect())
    assert got == [(1, 2020), (9, 2021)]


@pytest.mark.parametrize("stop_at", range(1, 5))
def test_stopped_run_ends_like_a_clean_one(spark, small, reference_run, scratch_dir, monkeypatch, stop_at):
    """Stops after the data of the valued, harmonized and final flows and of the scores, before they are recorded."""
    run0, expected = reference_run
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        stop_writes(patched, stop_at)
        StagedRun(spark, small, root=scratch_dir).run()
    resumed = StagedRun(spark, small, root=scratch_dir)
    assert diff_rows(resumed.run().toPandas(), expected) == []
    assert diff_rows(resumed.final().toPandas(), run0.final().toPandas()) == []


def stop_writes(patched, stop_at):
    """Have the job fail once its ``stop_at``-th table is written."""
    write, done = StageStore.write_years, []

    def write_and_stop(self, df, stage):
        done.append(write(self, df, stage))
        if len(done) == stop_at:
            raise InterruptedError
        return done[-1]

    patched.setattr(StageStore, "write_years", write_and_stop)


def test_completed_stages_are_reused(spark, small, reference_run):
    run0, _ = reference_run
    token = run0.scores_token()
    again = StagedRun(spark, small, root=run0.store.root.rsplit("/", 1)[0])
    assert again.scores_token() == token


def test_rescore_years_replaces_only_those_years(spark, small, reference_run, scratch_dir):
    _, expected = reference_run
    run = StagedRun(spark, small, root=scratch_dir)
    run.run()
    got = run.rescore_years([2021, 2022]).toPandas()
    assert diff_rows(got, expected[expected["year"].isin([2021, 2022])]) == []
    assert diff_rows(run.scores().toPandas(), expected) == []


@pytest.mark.parametrize("rerun", [lambda run: run.rescore_years([2021]), lambda run: run.harmonize_new_batch(2022)])
def test_stopped_partial_rerun_changes_nothing(spark, small, reference_run, scratch_dir, monkeypatch, rerun):
    _, expected = reference_run
    run = StagedRun(spark, small, root=scratch_dir)
    earlier = run.run()
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        stop_writes(patched, 1)
        rerun(run)
    assert diff_rows(StagedRun(spark, small, root=scratch_dir).run().toPandas(), expected) == []
    # Rows read before a rerun stay readable after it.
    rerun(run)
    assert diff_rows(earlier.toPandas(), expected) == []


def deliver(spark, small, base, flows="true", mode="error"):
    """Write the input tables to ``base``, or with mode append only the flows that meet a condition."""
    for t in TABLES if mode == "error" else ["trade_flows"]:
        rows = spark.read.parquet(f"{small}/{t}.parquet")
        (rows.where(flows) if t == "trade_flows" else rows).write.mode(mode).parquet(f"{base}/{t}.parquet")
    return base


def test_rescore_clears_a_year_without_rows(spark, small, scratch_dir):
    """The flows of a year are withdrawn after it was scored."""
    base, root = os.path.join(scratch_dir, "input"), os.path.join(scratch_dir, "store")
    run = StagedRun(spark, deliver(spark, small, base), root=root)
    assert run.scores().where("year = 2017").count() > 0
    kept = spark.read.parquet(f"{small}/trade_flows.parquet").where("batch_year <> 2017")
    kept.write.mode("overwrite").parquet(f"{base}/trade_flows.parquet")
    run = StagedRun(spark, base, root=root)
    assert run.rescore_years([2017, 2018]).select("year").distinct().collect() == [(2018,)]
    assert {r["year"] for r in run.scores().select("year").distinct().collect()} == {2016, *range(2018, 2023)}


def test_published_delivery(spark, small, scratch_dir, monkeypatch):
    """A delivery adds its year, restates earlier ones only where it must, and a stop or a rerun changes no result."""
    from corridor.plans import runs

    def files(rows):
        return {(r["year"], r["file"]) for r in rows.select("year", F.input_file_name().alias("file")).distinct().collect()}

    before = StagedRun(spark, small, root=scratch_dir, through=2021)
    old = {stage: files(getattr(before, stage)()) for stage in ("harmonized", "scores")}
    assert {y for y, _ in old["harmonized"]} == set(range(2016, 2022))
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        stop_writes(patched, 3)
        StagedRun(spark, small, root=scratch_dir, through=2022).run()
    after = StagedRun(spark, small, root=scratch_dir, through=2022)
    changed = set(runs.changed_years(before.score_versions(), after.score_versions()))
    assert 2022 in changed
    for stage, years in (("harmonized", {2022}), ("scores", changed)):
        new = files(getattr(after, stage)())
        assert {f for f in new if f[0] not in years} == {f for f in old[stage] if f[0] not in years}
    clean = StagedRun(spark, small, root=os.path.join(scratch_dir, "clean"), through=2022)
    assert diff_rows(after.scores().toPandas(), clean.scores().toPandas()) == []
    again = StagedRun(spark, small, root=scratch_dir, through=2022)
    assert files(again.scores()) == files(after.scores())


def test_new_batch_twice_keeps_one_copy(spark, small, reference_run, scratch_dir):
    run0, _ = reference_run
    run = StagedRun(spark, small, root=scratch_dir)
    first = run.harmonize_new_batch(2022).count()
    second = run.harmonize_new_batch(2022).count()
    assert first == second == run0.harmonized().where("year = 2022").count()


def test_new_delivery_leaves_other_years_alone(spark, small, scratch_dir):
    base, root = os.path.join(scratch_dir, "input"), os.path.join(scratch_dir, "store")
    deliver(spark, small, base, "batch_year < 2022")

    def files(run):
        """Data files of the harmonized flows by year."""
        found = run.harmonized().select("year", F.input_file_name().alias("file")).distinct().collect()
        return {(r["year"], r["file"]) for r in found}

    first = files(StagedRun(spark, base, root=root))
    assert {y for y, _ in first} == set(range(2016, 2022))
    late = spark.read.parquet(f"{small}/trade_flows.parquet").where("batch_year = 2022")
    late.write.mode("append").parquet(f"{base}/trade_flows.parquet")
    run = StagedRun(spark, base, root=root)
    added = run.harmonize_new_batch(2022).count()
    second = files(StagedRun(spark, base, root=root))
    assert added > 0 and first == {f for f in second if f[0] != 2022}
    # Without being told the year, a run finds it by itself.
    late.limit(50).write.mode("append").parquet(f"{base}/trade_flows.parquet")
    run = StagedRun(spark, base, root=root)
    assert first == {f for f in files(run) if f[0] != 2022} and files(run) != second
    clean = StagedRun(spark, base, root=os.path.join(scratch_dir, "clean"))
    assert diff_rows(run.harmonized().toPandas(), clean.harmonized().toPandas()) == []


def test_approx_quantiles_within_rank_error(spark, small):
    got = queries.approx_unit_value_quantiles(spark, small).toPandas()
    uv = queries.hs6_unit_values(spark, small).toPandas()
    for r in got.itertuples():
        values = sorted(uv[(uv["year"] == r.year) & (uv["hs6"] == r.hs6)]["cif_kg"])
        n = len(values)
        assert r.lanes == n
        for q, v in ((0.5, r.p50_cif_kg), (0.9, r.p90_cif_kg)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            allowed = math.ceil(0.01 * n)
            assert any(abs(p - math.ceil(q * n)) <= allowed for p in positions)


def test_approx_partner_counts_within_bound(spark, small):
    got = queries.approx_partner_counts(spark, small).toPandas()
    exact = queries.harmonize_flows(spark, small).groupBy("exporter", "year").agg(
        F.countDistinct("importer").alias("exact")
    ).toPandas()
    merged = got.merge(exact, on=["exporter", "year"])
    assert len(merged) == len(got)
    err = (merged["partners"] - merged["exact"]).abs() / merged["exact"]
    assert (err <= 0.05).mean() >= 0.95 and err.max() <= 0.15


def test_plans_use_no_python_udf_or_cartesian_product(spark, small):
    for name in ("harmonize_flows", "fill_tariff_gaps", "diversion_scores_hs6", "diversion_scores_hs4",
                 "score_material_share", "import_diversion_scores", "supplier_concentration"):
        plan = getattr(queries, name)(spark, small)._jdf.queryExecution().executedPlan().toString()
        for bad in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)
