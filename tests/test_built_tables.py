"""Every query with reference SQL on a small folder of tables built here, full of odd rows.

The rows are made up for the test: a few countries trading three products
over two years, plus rows that each exercise one rule (null and excluded
names, trailing spaces, lower-case and decomposed names, junk periods, late
revisions, repeated rows and keys, a 100% rate to a FOB reporter).
"""

import os
import random
import unicodedata

import duckdb
import pytest

from corridor.plans import queries
from corridor.plans.compare import diff_rows
from corridor.plans.reference_sql import REFERENCE_SQL

from builders import write_tables
from conftest import TABLES

COUNTRIES = ["Canada", "USA", "France", "Germany", "China", "Rest of World", "United Kingdom", "Bermuda"]
PRODUCTS = ["010110", "010120", "020110"]
YEARS = [2020, 2021, 2022]


def build_rows(seed=0):
    rnd = random.Random(seed)
    flows, lines, rates = [], [], []
    for y in YEARS:
        for e in COUNTRIES:
            for i in COUNTRIES:
                if e == i and e != "China":
                    continue
                for p in PRODUCTS:
                    if rnd.random() < 0.2:
                        continue
                    value = rnd.choice([1000.0, 2500.0, 4000.0, -50.0 if rnd.random() < 0.05 else 800.0])
                    kg = rnd.choice([10.0, 40.0, 100.0])
                    period = rnd.choice([str(y), f"{y}.0"])
                    flows.append((y, e, i, period, p, f"desc {p}", value, kg))
                    if rnd.random() < 0.1:
                        flows.append(flows[-1])  # an exact repeated row
                    tariff_e = "Korea, Rep." if e == "China" and rnd.random() < 0.1 else e
                    tau = None if rnd.random() < 0.3 else rnd.choice([0.0, 2.5, 5.0, 12.0])
                    lines.append((len(lines) + 1, y, tariff_e, "United States" if i == "USA" else i, y, p, tau))
                    if rnd.random() < 0.1:
                        lines.append((len(lines) + 1, y, tariff_e, "United States" if i == "USA" else i, y, p, 7.0))
            for i in COUNTRIES:
                if rnd.random() < 0.9:
                    name_e = "United States of America" if e == "USA" else e
                    name_i = "United States of America" if i == "USA" else i
                    for hs4 in ("0101", "0201"):
                        rate = rnd.choice([5.0, 8.0, 12.0, None if rnd.random() < 0.1 else 6.0])
                        rates.append((name_e, name_i, y, hs4, rate))
                        if rnd.random() < 0.05:
                            rates.append((name_e, name_i, y, hs4, rate))  # a repeated quote
    odd = [
        (2021, None, "France", "2021", "010110", None, 100.0, 1.0),
        (2021, "Andorra ", "France", "2021", "010110", None, 100.0, 1.0),
        (2021, "France", "World", "2021", "010110", None, 100.0, 1.0),
        (2021, "france", "Canada", "2021", "010110", None, 100.0, 1.0),
        (2021, "France ", "Canada", "2021", "010110", None, 100.0, 1.0),
        (2021, unicodedata.normalize("NFD", "Türkiye"), "Canada", "2021", "010110", None, 100.0, 1.0),
        (2021, "France", "Canada", "20l9", "010110", None, 100.0, 1.0),
        (2021, "France", "Canada", None, "010110", None, 100.0, 1.0),
        (2022, "France", "Canada", "2021", "010110", "late revision", 100.0, 1.0),
        (2021, "France", "Canada", "2021", "010110", "no weight", 100.0, None),
        (2021, "France", "Canada", "2021", "010110", "zero weight", 100.0, 0.0),
        (2021, "France", "Canada", "2021", "010110", "no value", None, 5.0),
        (2021, "Germany", "Bermuda", "2021", "01011", "lost zero", 100.0, 5.0),
        (2021, "Germany", "Bermuda", "2021", "010110", "x" * 3000, 100.0, 5.0),
    ]
    rates.append(("Germany", "Bermuda", 2021, "0101", 100.0))  # 100% to a FOB reporter
    lines.append((len(lines) + 1, 2022, "France", "Germany", 2021, "010110", 3.0))  # another year's delivery
    return flows + odd, lines, rates


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("built-tables"))
    flows, lines, rates = build_rows()
    write_tables(spark, folder, trade_flows=flows, tariff_lines=lines, freight_rates=rates)
    return folder


def duck(base):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_built_tables_match_reference_sql(spark, built, name):
    expected = duck(built).execute(REFERENCE_SQL[name]).df()
    got = getattr(queries, name)(spark, built).toPandas()
    assert diff_rows(got, expected) == []


def test_built_tables_score_something(spark, built):
    scores = queries.score_export_diversions(spark, built)
    levels = {r["product_level"] for r in scores.select("product_level").distinct().collect()}
    assert levels == {"HS6", "HS4"}
