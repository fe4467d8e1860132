"""Names, medians, complexity and forecasts against plain versions on small tables."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from corridor.operators.complexity import export_complexity
from corridor.operators.forecasts import forecast_lane_trade
from corridor.operators.name_matching import country_name_matches
from corridor.operators.outliers import grouped_medians, unit_value_outliers
from corridor.operators.rerouting import rerouted_trade
from corridor.plans import queries

from conftest import data_dir


def test_proposed_names(spark):
    """Made-up misspellings: one letter off, two off, short names, two candidates, excluded areas."""
    expected = {
        "côte d'ivoire": ("same", "Cote d'Ivoire"), " Viet  nam": ("same", "Vietnam"), "Vietnm": ("misspelt", "Vietnam"),
        "Vitnm": ("none", None), "Perú": ("same", "Peru"), "Per": ("none", None), "Perus": ("misspelt", "Peru"),
        "Nigerai": ("none", None), "Nigeri": ("none", None), "Nigeriaa": ("misspelt", "Nigeria"), "Aastria": ("misspelt", "Austria"),
        "Norland": ("none", None), "WORLD": ("excluded", "World"), "Worlds": ("none", None), "": ("none", None),
    }
    rows = [("flows", n, 3, False) for n in [*expected, "Peru", "Viet Nam"]] + [("flows", "World", 1, True)]
    audit = spark.createDataFrame(rows, "source string, raw_name string, rows bigint, excluded boolean")
    aliases = spark.createDataFrame([("flows", "Viet Nam", "Vietnam")] * 2, "source string, alias string, name string")
    groups = spark.createDataFrame([("excluded", "World"), ("customs_union", "Austria")], "group_name string, country string")
    codes = spark.createDataFrame([(n,) for n in ("Peru", "Cote d'Ivoire", "Nigeria", "Niger", "Norlando", "Morland", "World")], "name string")
    found = country_name_matches(audit, aliases, groups, codes).collect()
    assert {r.raw_name: (r.kind, r.match) for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_medians_are_exact(spark, accuracy):
    """Groups of one to thousands of values, with ties around the middle, also where the sketch is coarse."""
    pick = random.Random(accuracy)
    groups = {str(n): [pick.choice([pick.random(), 0.25, 0.5]) for _ in range(n)] for n in (1, 2, 3, 4, 7, 50, 999, 6000)}
    groups |= {"tied": [1.0] * 500 + [2.0] * 500, "equal": [3.0] * 40}
    rows = spark.createDataFrame([(1, k, v) for k, vs in groups.items() for v in [*vs, None]], "a int, b string, v double").repartition(7)
    found = {r.b: r.m for r in grouped_medians(rows, ["a", "b"], "v", "m", accuracy).collect()}
    assert found == {k: statistics.median(v) for k, v in groups.items()}


def test_outliers_do_not_depend_on_the_scale(spark):
    prices = [("A", "M", 1.0), ("B", "M", 1.1), ("C", "M", 0.9), ("D", "M", 1.05), ("E", "M", 40.0), ("E", "M", 40.0), ("A", "A2", 0.95)]
    scores = [("Canada", "X", "E", "M", 2.0), ("Canada", "X", "E", "M", -1.0), ("E", "M", "B", "Y", 1.0), ("E", "X", "B", "M", 1.0)]
    scored = spark.createDataFrame(
        [(2020, "010101", *s) for s in scores],
        "year int, product_code string, new_exporter string, dropped_importer string, dropped_exporter string, new_importer string, cca_tau double",
    )
    for factor in (1.0, 8.0):
        values = spark.createDataFrame([(2020, "010101", e, i, p * factor) for e, i, p in prices], "year int, hs6 string, exporter string, importer string, cif_kg double")
        found = unit_value_outliers(values, scored).collect()
        assert [(r.exporter, r.diversions) for r in found] == [("E", 3)] * 2
        assert all(r.times == pytest.approx(40 / 1.05) for r in found)


def test_complexity_is_the_second_eigenvector(spark):
    small = data_dir("sf0.001")
    flows = queries.harmonize_flows(spark, small)
    found = queries.export_complexity(spark, small).toPandas()
    sales = flows.groupBy("year", "exporter", "hs6").agg(F.sum("fob").alias("fob")).where("fob > 0").toPandas()
    for year, rows in sales.groupby("year"):
        table = rows.pivot(index="exporter", columns="hs6", values="fob").fillna(0.0)
        x = table.to_numpy()
        strong = ((x > 0) & (x / x.sum(1, keepdims=True) >= x.sum(0) / x.sum())).astype(float)
        w = (strong / strong.sum(0)) @ strong.T / strong.sum(1)[:, None]
        values = np.sort(np.linalg.eigvals(w).real)[::-1]
        got = found[(found["year"] == year) & (found["kind"] == "exporter")].set_index("name").loc[table.index]
        c = got["complexity"].to_numpy()
        assert got["strong"].tolist() == strong.sum(1).tolist()
        assert c.mean() == pytest.approx(0, abs=1e-9) and c.std() == pytest.approx(1)
        # W only shrinks the vector, but for the shift that scaling to mean 0 has added.
        moved = w @ c - values[1] * c
        assert np.ptp(moved) < 1e-9 and np.corrcoef(c, strong.sum(1))[0, 1] >= 0
        products = found[(found["year"] == year) & (found["kind"] == "product")].set_index("name").loc[table.columns]
        assert products["complexity"].to_numpy() == pytest.approx((strong * c[:, None]).sum(0) / strong.sum(0))


def test_complexity_of_few_exporters(spark):
    """One exporter gives no rows; two separate countries are still told apart."""
    rows = [(2019, "A", "01", 1.0), (2020, "A", "01", 1.0), (2020, "B", "02", 1.0), (2020, "B", "03", 2.0), (2020, "C", "03", None)]
    found = export_complexity(spark.createDataFrame(rows, "year int, exporter string, hs6 string, fob double")).collect()
    assert {(r.year, r.name, r.strong): round(r.complexity, 9) for r in found} == {
        (2020, "A", 1): -1, (2020, "B", 2): 1, (2020, "01", 1): -1, (2020, "02", 1): 1, (2020, "03", 1): 1,
    }


def test_planted_detour(spark):
    """Trade moves from A->M to A->V->M after a tariff rise; U grows too but pays the same tariff, S only sells."""
    kg = [("A", "M", 100, 40), ("A", "V", 0, 30), ("V", "M", 10, 60), ("A", "U", 5, 50), ("U", "M", 5, 50), ("S", "M", 5, 50), ("A", "A", 1, 9)]
    flows = [(e, i, 2019 + n, "01", float(v)) for e, i, *values in kg for n, v in enumerate(values) if v]
    taus = [("A", "M", 2019, 1.0), ("A", "M", 2020, 9.0), ("V", "M", 2020, 2.0), ("U", "M", 2020, 9.0), ("S", "M", 2020, 0.0), ("A", "V", 2020, None)]
    found = rerouted_trade(
        spark.createDataFrame(flows, "exporter string, importer string, year int, hs6 string, kg double"),
        spark.createDataFrame([(e, i, y, "01", t) for e, i, y, t in taus], "exporter string, importer string, year int, hs6 string, tau double"),
    )
    assert [tuple(r) for r in found.collect()] == [(2020, "01", "A", "V", "M", 1.0, 9.0, 60.0, 30.0)]


def test_forecasts_beat_the_latest_value(spark):
    small = data_dir("sf0.001")
    clean = queries.clean_flows(spark, small)
    found = queries.forecast_lane_trade(spark, small).toPandas()
    key = ["exporter", "importer", "hs6"]
    assert (found["forecast"] > 0).all() and not found.duplicated(["kind", *key]).any()
    known = clean.groupBy(*key, "year").agg(F.sum("primary_value").alias("v")).where("v > 0").toPandas()
    latest = known[known["year"] < 2022].sort_values("year").groupby(key)["v"].last().rename("latest").reset_index()
    test = found[found["kind"] == "test"].merge(latest, on=key, how="left")
    assert len(test) == len(latest.merge(known[known["year"] == 2022], on=key)) and (test["year"] == 2022).all()
    error, repeated = np.log(test["forecast"] / test["actual"]).abs().mean(), np.log(test["latest"] / test["actual"]).abs().mean()
    assert error <= 0.9 * repeated
    upcoming = found[found["kind"] == "next"]
    assert len(upcoming) == len(known[key].drop_duplicates()) and (upcoming["year"] == 2023).all() and upcoming["actual"].isna().all()
    # Other values in the test year leave the test forecasts as they are.
    changed = clean.withColumn("primary_value", F.when(F.col("year") == 2022, F.abs("primary_value") * 7 + 1).otherwise(F.col("primary_value")))
    again = forecast_lane_trade(changed, 2022).where("kind = 'test'").toPandas()
    both = test.merge(again, on=key)
    assert len(both) == len(test) and both["forecast_x"].tolist() == pytest.approx(both["forecast_y"].tolist())
