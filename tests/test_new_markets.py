"""Allocation, freight estimates and late revisions against plain versions on small and random tables."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from corridor.operators.freight_model import estimate_missing_freight
from corridor.plans import queries
from corridor.plans.runs import StagedRun

from builders import write_tables
from conftest import data_dir

SCORES = "year int, product_code string, dropped_importer string, dropped_exporter string, new_importer string, cca_tau double"
LANES = "exporter string, importer string, year int, hs4 string, kg double"


def plain_allocation(scores, lanes):
    left = {lane[:4]: lane[4] for lane in lanes}
    plan = {}
    for year, hs4, a, b, m, gain in sorted(scores, key=lambda r: (r[0], r[1], -r[5], r[2], r[3], r[4])):
        own, theirs = ("Canada", a, year, hs4), (b, m, year, hs4)
        kg = min(left[own], left[theirs])
        if gain > 0 and kg > 0:
            left[own] -= kg
            left[theirs] -= kg
            plan[year, hs4, a, b, m] = (gain, kg, gain * kg)
    return plan, left


def test_freight_estimates_beat_heading_means(spark):
    small = data_dir("sf0.001")
    rates, clean = queries.load_freight_rates(spark, small), queries.clean_flows(spark, small)
    found = queries.estimate_missing_freight(spark, small).toPandas()
    assert found["estimate"].between(0, 100).all() and not found.duplicated(["kind", "exporter", "importer", "year", "hs4"]).any()
    test = found[found["kind"] == "test"]
    known = rates.where("freight IS NOT NULL").toPandas()
    early = known[known["year"] < 2022]
    means = test["hs4"].map(early.groupby("hs4")["freight"].mean()).fillna(early["freight"].mean())
    assert (test["estimate"] - test["quoted"]).abs().mean() <= (means - test["quoted"]).abs().mean() / 2
    flows = {(r.exporter, r.importer, r.year, r.hs6[:4]) for r in clean.select("exporter", "importer", "year", "hs6").distinct().collect()}
    missing = found[found["kind"] == "missing"]
    assert set(missing[["exporter", "importer", "year", "hs4"]].itertuples(index=False, name=None)) == flows - set(
        known[["exporter", "importer", "year", "hs4"]].itertuples(index=False, name=None)
    )
    # Other rates in the test year leave the test estimates as they are.
    changed = rates.withColumn("freight", F.when(F.col("year") == 2022, F.col("freight") * 0 + 50).otherwise(F.col("freight")))
    again = estimate_missing_freight(clean, changed, 2022).where("kind = 'test'").toPandas()
    keys = ["exporter", "importer", "year", "hs4"]
    both = test.merge(again, on=keys)
    assert len(both) == len(test) and both["estimate_x"].tolist() == pytest.approx(both["estimate_y"].tolist())


def test_freight_estimate_without_any_rate(spark):
    clean = spark.createDataFrame([("A", "B", 2020, "010101")], "exporter string, importer string, year int, hs6 string")
    rates = spark.createDataFrame([], "exporter string, importer string, year int, hs4 string, freight double")
    assert [tuple(r) for r in estimate_missing_freight(clean, rates, 2022).collect()] == [("missing", "A", "B", 2020, "0101", None, 0.0)]


def test_revisions_in_any_order(spark, scratch_dir):
    """Three deliveries taken in one by one in two orders, one of them twice, and a rejected revision."""
    def flow(batch, period, value, importer="USA", kg=1.0):
        return (batch, "Canada", importer, period, "010101", None, value, kg)

    deliveries = {
        2019: [flow(2019, "2019", 1.0), flow(2019, "2019.0", 2.0), flow(2019, "2019", 7.0, "Chile"), flow(2019, "2020", 9.0)],
        2020: [flow(2020, "2019", 3.0), flow(2020, "2019", 3.0), flow(2020, "2020", 4.0), flow(2020, "2019", 8.0, "Chile", kg=0.0)],
        2021: [flow(2021, "2020", 5.0, "United States"), flow(2021, "2021d", 6.0)],
    }
    expected = Counter([
        ("United States", 2019, 3.0, 2020, True), ("United States", 2019, 3.0, 2020, True),
        ("Chile", 2019, 7.0, 2019, False), ("United States", 2020, 5.0, 2021, True),
    ])
    for number, order in enumerate([(2019, 2020, 2021), (2021, 2019, 2020)]):
        base, root = os.path.join(scratch_dir, f"in{number}"), os.path.join(scratch_dir, f"out{number}")
        write_tables(spark, base)
        taken, files = [], set()
        for year in [*order, None]:
            taken += deliveries.get(year, [])
            fresh = write_tables(spark, f"{base}-{year}", trade_flows=taken)
            spark.read.parquet(f"{fresh}/trade_flows.parquet").write.mode("overwrite").parquet(f"{base}/trade_flows.parquet")
            found = StagedRun(spark, base, root=root).current_flows()
            before, files = files, {r[0] for r in found.select(F.input_file_name()).distinct().collect()}
        assert files == before  # the last round brought nothing new
        rows = found.select("importer", "year", "primary_value", "batch_year", "revised").collect()
        assert Counter(map(tuple, rows)) == expected
