"""Diversion scoring checked against a brute-force enumeration on small random tables.

The per-kg values and lanes are random and made up for the tests.
"""

import itertools
import random
from dataclasses import replace

import pytest

from corridor.config import DEFAULT_RULES
from corridor.operators import imports, scoring
from corridor.plans.compare import diff_rows

import pandas as pd

from builders import GROUPS, frame

COUNTRIES = ["Canada", "France", "Germany", "Rest of World", "Brazil", "China"]
UNION = {"France", "Germany", "Italy"}
UV_SCHEMA = (
    "exporter string, importer string, year int, hs6 string, hs4 string, tau double, "
    "fob_kg double, freight_kg double, cif_kg double"
)


def random_unit_values(seed, n=60):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        e, i = rnd.choice(COUNTRIES), rnd.choice(COUNTRIES)
        if e == i:
            continue
        hs6 = rnd.choice(["010110", "010120", "020110"])
        fob = rnd.choice([1.0, 2.5, 4.0, 7.25])
        fr = rnd.choice([0.5, 1.0, 2.0])
        tau = rnd.choice([0.0, 0.05, 0.1, -1.0 if rnd.random() < 0.05 else 0.2])
        row = (e, i, rnd.choice([2020, 2021]), hs6, hs6[:4], tau, fob, fr, fob + fr)
        rows.append(row)
        if rnd.random() < 0.1:
            rows.append(row)  # a repeated row multiplies its pairs
    return rows


def random_materiality(seed):
    rnd = random.Random(seed + 1)
    return [
        (e, i, hs4, y, rnd.random() < 0.5)
        for e in COUNTRIES for i in COUNTRIES for hs4 in ["0101", "0201"] for y in [2020, 2021]
        if rnd.random() < 0.7
    ]


def brute_force(uv, materiality, focal="Canada", union_zero=True, material_only=True):
    above = {(e, i, hs4, y): a for e, i, hs4, y, a in materiality}
    out = []
    for bm, cm, ca in itertools.product(uv, uv, uv):
        b, m, y, p = bm[0], bm[1], bm[2], bm[3]
        if b == focal or m == focal:
            continue
        if not (cm[0] == focal and cm[1] == m and cm[2] == y and cm[3] == p):
            continue
        if not (ca[0] == focal and ca[2] == y and ca[3] == p and ca[1] != m):
            continue
        a = ca[1]
        tn = 0.0 if union_zero and focal in UNION and m in UNION else cm[5]
        if 1 + tn == 0:
            continue
        material = above.get((b, m, bm[4], y), False) or b == "Rest of World" or a == "Rest of World"
        if material_only and not material:
            continue
        notau = bm[8] - cm[7] - ca[6]
        tau = bm[8] * (1 + bm[5]) / (1 + tn) - cm[7] - ca[6] / (1 + tn)
        out.append((y, p, focal, a, b, m, notau, tau))
    cols = ["year", "hs6", "new_exporter", "dropped_importer", "dropped_exporter", "new_importer", "cca_notau", "cca_tau"]
    return pd.DataFrame(out, columns=cols)


def spark_pairs(spark, uv_rows, mat_rows, rules, union_zero=True, material_only=True):
    uv = spark.createDataFrame(uv_rows, UV_SCHEMA)
    mat = spark.createDataFrame(mat_rows, "exporter string, importer string, hs4 string, year int, above boolean")
    legs = scoring.build_legs(uv, "hs6", frame(spark, "country_groups", GROUPS), mat, rules, union_zero=union_zero)
    return legs, scoring.expand_pairs(legs, rules, material_only=material_only)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("material_only", [False, True])
def test_pairs_match_brute_force(spark, seed, material_only):
    uv, mat = random_unit_values(seed), random_materiality(seed)
    _, pairs = spark_pairs(spark, uv, mat, DEFAULT_RULES, material_only=material_only)
    assert diff_rows(pairs.toPandas(), brute_force(uv, mat, material_only=material_only)) == []


@pytest.mark.parametrize("focal", ["Germany", "France"])
def test_union_focal_gets_zero_route_tariff(spark, focal):
    uv, mat = random_unit_values(7, 80), random_materiality(7)
    rules = DEFAULT_RULES.with_focal(focal)
    _, pairs = spark_pairs(spark, uv, mat, rules)
    assert diff_rows(pairs.toPandas(), brute_force(uv, mat, focal=focal)) == []


def test_result_does_not_depend_on_salt(spark):
    uv, mat = random_unit_values(11, 90), random_materiality(11)
    _, one = spark_pairs(spark, uv, mat, replace(DEFAULT_RULES, pair_salt=1))
    _, many = spark_pairs(spark, uv, mat, replace(DEFAULT_RULES, pair_salt=37))
    assert diff_rows(one.toPandas(), many.toPandas()) == []


def test_scores_agree_without_tariffs(spark):
    uv = [r[:5] + (0.0,) + r[6:] for r in random_unit_values(5)]
    _, pairs = spark_pairs(spark, uv, random_materiality(5), DEFAULT_RULES, material_only=False)
    rows = pairs.collect()
    assert rows and all(r["cca_tau"] == pytest.approx(r["cca_notau"]) for r in rows)


@pytest.mark.parametrize("seed", [4, 8])
def test_material_share_counts_without_building_pairs(spark, seed):
    uv, mat = random_unit_values(seed, 80), random_materiality(seed)
    legs, _ = spark_pairs(spark, uv, mat, DEFAULT_RULES)
    got = {r["year"]: r for r in scoring.material_share(legs, "HS6").collect()}
    every = brute_force(uv, mat, material_only=False)
    kept = brute_force(uv, mat, material_only=True)
    above = {(e, i, hs4, y): a for e, i, hs4, y, a in mat}
    for year in sorted(set(every["year"])):
        k = kept[kept["year"] == year]
        by_bypass = sum(1 for r in k.itertuples() if not above.get((r.dropped_exporter, r.new_importer, r.hs6[:4], year), False))
        assert got[year]["candidates"] == (every["year"] == year).sum()
        assert got[year]["kept"] == len(k)
        assert got[year]["kept_by_bypass"] == by_bypass
        assert got[year]["dropped"] == got[year]["candidates"] - got[year]["kept"]


def test_scored_products_match_pairs(spark):
    uv, mat = random_unit_values(21, 90), random_materiality(21)
    legs, pairs = spark_pairs(spark, uv, mat, DEFAULT_RULES)
    expected = {(r["year"], r["hs6"]) for r in pairs.select("year", "hs6").distinct().collect()}
    got = {(r["year"], r["hs6"]) for r in scoring.scored_products(legs).collect()}
    assert got == expected


def test_import_scores_match_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for _ in range(70):
        e, i = rnd.choice(COUNTRIES), rnd.choice(COUNTRIES)
        hs6 = rnd.choice(["010110", "020110"])
        fob, fr = rnd.choice([1.0, 3.0, 5.5]), rnd.choice([0.5, 1.5])
        rows.append((e, i, 2020, hs6, None, fr * 10, rnd.choice([0.0, 0.04, 0.1]), fob * 10, 10.0))
    final = spark.createDataFrame(
        rows,
        "exporter string, importer string, year int, hs6 string, hs6_desc string, freight double, tau double, "
        "fob double, kg double",
    )
    got = imports.import_diversion_scores(final, frame(spark, "country_groups", GROUPS)).toPandas()
    uv = [r for r in rows if r[0] != r[1]]
    out = []
    for sup, alt, route in itertools.product(uv, uv, uv):
        if sup[1] != "Canada" or route[1] != "Canada" or route[0] == "Canada":
            continue
        if alt[0] != route[0] or alt[0] == "Canada" or alt[1] == "Canada" or alt[0] == sup[0]:
            continue
        if not (sup[3] == alt[3] == route[3]):
            continue
        cif_now = (sup[7] + sup[5]) / sup[8]
        landed = alt[7] / alt[8] + route[5] / route[8]
        out.append((2020, sup[3], "Canada", sup[0], alt[0], alt[1], cif_now - landed,
                    cif_now * (1 + sup[6]) - landed * (1 + route[6])))
    expected = pd.DataFrame(out, columns=imports.IMPORT_SCORE_COLUMNS)
    assert len(expected) > 0
    assert diff_rows(got, expected) == []
