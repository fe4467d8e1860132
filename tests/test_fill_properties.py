"""Properties of the tariff fill on random panels (made up for the test), with hypothesis."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from corridor.operators import tariffs

SCHEMA = "exporter string, importer string, year int, hs6 string, tau double"

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["A", "B"]),
        st.sampled_from(["C", "D"]),
        st.integers(2016, 2022),
        st.sampled_from(["010110", "020110"]),
        st.one_of(st.none(), st.sampled_from([0.0, 1.5, 4.0, 10.0])),
    ),
    min_size=1,
    max_size=25,
)


def plain_fill(rows):
    """The rule read literally: order a lane's rows by year, NULL first, then value."""
    out = []
    for key in {(e, i, p) for e, i, _, p, _ in rows}:
        lane = sorted(
            [r for r in rows if (r[0], r[1], r[3]) == key],
            key=lambda r: (r[2], r[4] is not None, r[4] if r[4] is not None else 0.0),
        )
        for pos, r in enumerate(lane):
            tau = r[4]
            if tau is None:
                before = [x[4] for x in lane[:pos] if x[4] is not None]
                after = [x[4] for x in lane[pos + 1:] if x[4] is not None]
                tau = before[-1] if before else (after[0] if after else 0.0)
            out.append((r[0], r[1], r[2], r[3], tau / 100.0))
    return sorted(out)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_fill_matches_literal_rule_and_keeps_observed_values(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    filled = tariffs.with_filled_tariff(df)
    got = sorted((r["exporter"], r["importer"], r["year"], r["hs6"], r["tau"]) for r in filled.collect())
    assert got == plain_fill(rows)
    observed = sorted((e, i, y, p, t / 100.0) for e, i, y, p, t in rows if t is not None)
    kept = sorted(
        (r["exporter"], r["importer"], r["year"], r["hs6"], r["tau"])
        for r in filled.where("origin = 'observed'").collect()
    )
    assert kept == observed


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_filling_a_filled_panel_changes_nothing_but_the_scale(spark, rows):
    once = tariffs.with_filled_tariff(spark.createDataFrame(rows, SCHEMA)).select(
        "exporter", "importer", "year", "hs6", "tau"
    )
    twice = tariffs.with_filled_tariff(once)
    assert twice.where("origin <> 'observed'").count() == 0
    first = sorted(tuple(r) for r in once.collect())
    second = sorted((r["exporter"], r["importer"], r["year"], r["hs6"], r["tau"] * 100.0) for r in twice.collect())
    assert len(first) == len(second)
    for a, b in zip(first, second):
        assert a[:4] == b[:4] and abs(a[4] - b[4]) <= 1e-12
