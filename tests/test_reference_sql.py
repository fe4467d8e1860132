"""Every query with reference SQL returns the same rows as DuckDB on the same tables."""

import os

import duckdb
import pytest

from corridor.plans import queries
from corridor.plans.compare import diff_rows
from corridor.plans.reference_sql import REFERENCE_SQL

from conftest import TABLES, data_dir


def duck(base):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t)}.parquet')")
    return con


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, small, name):
    expected = duck(small).execute(REFERENCE_SQL[name]).df()
    got = getattr(queries, name)(spark, small).toPandas()
    assert diff_rows(got, expected) == []
