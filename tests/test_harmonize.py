"""Harmonization rules on small tables built here, one case per rule."""

import pytest

from corridor.functions.columns import period_matches, rank_caption
from corridor.operators import cleaning, tariffs, valuation
from corridor.sources.readers import load_freight_rates, load_raw_flows, load_tariff_lines
from corridor.sources.tables import SchemaMismatch, conform
from corridor.sources.schemas import TRADE_FLOWS

from builders import ALIASES, GROUPS, frame


def test_period_must_equal_delivery_year(spark):
    periods = ["2019", "2019.0", "20l9", None, "", "2018", "n/a", " 2019"]
    df = spark.createDataFrame([(2019, p) for p in periods], "batch_year int, period string")
    got = [r[0] for r in df.select(period_matches("period", "batch_year")).collect()]
    assert got == [True, True, False, False, False, False, False, True]


def test_declared_schema_rejects_mistyped_column(spark):
    bad = spark.createDataFrame([(1, "a")], "batch_year string, exporter string")
    with pytest.raises(SchemaMismatch):
        conform(bad, TRADE_FLOWS, "trade_flows")


def test_nan_becomes_null_on_read(spark):
    rows = [(2019, "A", "B", "2019", "010110", "x", float("nan"), 1.0)]
    df = conform(frame(spark, "trade_flows", rows), TRADE_FLOWS)
    assert df.first()["primary_value"] is None


def test_exclusion_is_exact_and_before_renaming(spark):
    rows = [
        (2019, "Andorra ", "France", "2019", "010110", None, 10.0, 1.0),
        (2019, "Andorra", "France", "2019", "010110", None, 10.0, 1.0),
        (2019, "USA", "World", "2019", "010110", None, 10.0, 1.0),
        (2019, "USA", "France", "2019", "010110", None, 10.0, 1.0),
        (2019, None, "France", "2019", "010110", None, 10.0, 1.0),
        (2019, "USA", "France", "2019", "010110", None, 10.0, 0.0),
        (2019, "USA", "France", "2019", "010110", None, None, 1.0),
        (2019, "USA", "France", "2019", "010110", None, -5.0, 2.0),
    ]
    raw = load_raw_flows(frame(spark, "trade_flows", rows))
    clean = cleaning.clean_flows(raw, frame(spark, "country_aliases", ALIASES), frame(spark, "country_groups", GROUPS))
    got = sorted((r["exporter"], r["importer"], r["primary_value"]) for r in clean.collect())
    assert got == [("Andorra", "France", 10.0), ("United States", "France", -5.0), ("United States", "France", 10.0)]


def test_tariff_lines_of_another_year_are_dropped(spark):
    rows = [(1, 2019, "A", "B", 2019, "010110", 5.0), (2, 2020, "A", "B", 2019, "010110", 6.0)]
    got = load_tariff_lines(frame(spark, "tariff_lines", rows)).collect()
    assert [r["line_id"] for r in got] == [1]


def test_freight_rates_renamed_and_limited_to_panel_years(spark):
    rows = [("United States of America", "Canada", 2019, "0101", 5.0), ("A", "B", 2015, "0101", 5.0)]
    got = load_freight_rates(frame(spark, "freight_rates", rows), frame(spark, "country_aliases", ALIASES)).collect()
    assert [(r["exporter"], r["hs4"]) for r in got] == [("United States", "0101")]


def _repair(spark, rows):
    lines = load_tariff_lines(frame(spark, "tariff_lines", rows))
    renamed = tariffs.renamed_tariff_lines(lines, frame(spark, "country_aliases", ALIASES))
    groups = frame(spark, "country_groups", GROUPS)
    zeroed = tariffs.zero_bloc_tariffs(renamed, groups)
    imputed = tariffs.impute_bloc_tariff(zeroed, groups)
    return zeroed, imputed, tariffs.repair_tariffs(imputed)


def test_bloc_zero_former_member_and_imputation(spark):
    rows = [
        (1, 2020, "France", "Germany", 2020, "010110", None),  # inside the union: 0
        (2, 2020, "United Kingdom", "Italy", 2020, "010110", 7.0),  # former member before exit: 0
        (3, 2021, "Italy", "United Kingdom", 2021, "010110", 7.0),  # exit year reached: kept
        (4, 2020, "Korea, Rep.", "France", 2020, "010110", 4.0),
        (5, 2020, "Korea, Rep.", "France", 2020, "010110", 4.0),  # a repeated line weighs twice
        (6, 2020, "Korea, Rep.", "Italy", 2020, "010110", 10.0),
        (7, 2020, "Korea, Rep.", "Germany", 2020, "010110", None),  # imputed: (4+4+10)/3
        (8, 2020, "Korea, Rep.", "Canada", 2020, "010110", None),  # not a union importer: stays null
    ]
    zeroed, imputed, repaired = _repair(spark, rows)
    z = {r["line_id"]: r["tau"] for r in zeroed.collect()}
    assert z[1] == 0.0 and z[2] == 0.0 and z[3] == 7.0
    i = {r["line_id"]: r["tau"] for r in imputed.collect()}
    assert i[7] == pytest.approx(6.0) and i[8] is None
    assert imputed.count() == len(rows)
    keys = {(r["exporter"], r["importer"]): r["line_id"] for r in repaired.collect()}
    assert keys[("South Korea", "France")] == 4


def test_first_line_wins_even_when_null(spark):
    rows = [
        (10, 2020, "A", "B", 2020, "010110", None),
        (11, 2020, "A", "B", 2020, "010110", 3.0),
        (12, 2020, "A ", "B", 2020, "010110", 9.0),
    ]
    _, _, repaired = _repair(spark, rows)
    got = sorted((r["exporter"], r["tau"], r["line_id"]) for r in repaired.collect())
    assert got == [("A", None, 10), ("A ", 9.0, 12)]
    report = tariffs.dedupe_tariff_lines(
        tariffs.renamed_tariff_lines(load_tariff_lines(frame(spark, "tariff_lines", rows)), frame(spark, "country_aliases", ALIASES))
    ).collect()
    assert len(report) == 1 and report[0]["lines"] == 2 and report[0]["kept_line_id"] == 10
    assert report[0]["distinct_taus"] == 1 and report[0]["has_conflict"] is True


def test_fob_and_freight_split(spark):
    clean = spark.createDataFrame(
        [
            ("United States", "France", 2020, "010110", None, 100.0, 1.0),
            ("United States", "Canada", 2020, "010110", None, 100.0, 1.0),
            ("France", "Canada", 2020, "010110", None, 100.0, 1.0),
        ],
        "exporter string, importer string, year int, hs6 string, hs6_desc string, primary_value double, kg double",
    )
    rates = spark.createDataFrame(
        [("United States", "France", 2020, "0101", 10.0), ("United States", "Canada", 2020, "0101", 20.0),
         ("United States", "Canada", 2020, "0101", 20.0), ("France", "Canada", 2020, "0101", 100.0)],
        "exporter string, importer string, year int, hs4 string, freight double",
    )
    repaired = spark.createDataFrame([], "exporter string, importer string, year int, hs6 string, tau double")
    valued = valuation.value_flows(clean, rates, repaired, frame(spark, "country_groups", GROUPS))
    got = sorted((r["importer"], r["exporter"], r["fob"], r["freight"]) for r in valued.collect())
    assert got[0] == ("Canada", "France", 100.0, None)  # a 100% rate to a FOB reporter
    assert got[1][2:] == (100.0, pytest.approx(25.0)) and got[2][2:] == (100.0, pytest.approx(25.0))  # two rate rows
    assert got[3][2:] == (pytest.approx(90.0), pytest.approx(10.0))
    check = valuation.flow_valuation_check(valued, frame(spark, "country_groups", GROUPS)).collect()
    assert [(r["exporter"], r["importer"]) for r in check] == [("France", "Canada")]


def test_world_totals_count_repeated_rows(spark):
    valued = spark.createDataFrame(
        [("A", "B", 2020, "010110", None, 1.0, 0.0, None, 5.0, 1.0)] * 2
        + [("A", "C", 2020, "010120", None, 1.0, 0.0, None, 7.0, 2.0)],
        "exporter string, importer string, year int, hs6 string, hs6_desc string, primary_value double, "
        "freight double, tau double, fob double, kg double",
    )
    rows = valuation.add_world_totals(valued).collect()
    assert len(rows) == 3
    first = [r for r in rows if r["importer"] == "B"][0]
    assert first["exp_prodvalue_toworld"] == 10.0 and first["exp_totalvalue_toworld"] == 17.0
    assert first["exp_totalvalue_toimp"] == 10.0 and first["imp_totalkg_fromworld"] == 2.0


def test_tariff_fill_forward_beats_backward(spark):
    schema = "exporter string, importer string, year int, hs6 string, tau double"
    rows = [
        ("A", "B", 2016, "x", None),  # nothing earlier: the smallest value of the earliest later year, 3
        ("A", "B", 2017, "x", 5.0),
        ("A", "B", 2017, "x", 3.0),
        ("A", "B", 2018, "x", None),  # the largest value of the latest earlier year, 5
        ("A", "B", 2019, "x", None),
        ("A", "B", 2020, "x", 1.0),
        ("A", "C", 2016, "x", None),  # never observed: 0
        ("A", "D", 2016, "x", None),  # same year: the smallest value of the year, 2
        ("A", "D", 2016, "x", 2.0),
        ("A", "D", 2016, "x", 4.0),
    ]
    df = spark.createDataFrame(rows, schema)
    got = sorted((r["importer"], r["year"], r["tau"], r["origin"]) for r in tariffs.with_filled_tariff(df).collect())
    assert got == [
        ("B", 2016, 0.03, "backward"), ("B", 2017, 0.03, "observed"), ("B", 2017, 0.05, "observed"),
        ("B", 2018, 0.05, "forward"), ("B", 2019, 0.05, "forward"), ("B", 2020, 0.01, "observed"),
        ("C", 2016, 0.0, "default"), ("D", 2016, 0.02, "backward"), ("D", 2016, 0.02, "observed"),
        ("D", 2016, 0.04, "observed"),
    ]


def test_rank_captions(spark):
    ranks = [1, 2, 3, 4, 11, 12, 13, 21, 22, 23, 101, 111, 112, 113, 121]
    df = spark.createDataFrame([(r,) for r in ranks], "r int")
    got = [row[0] for row in df.select(rank_caption("r", "HS6")).collect()]
    assert got[0] == "Most exported HS6 product"
    assert [g.split(" ")[0] for g in got[1:]] == [
        "2nd", "3rd", "4th", "11th", "12th", "13th", "21st", "22nd", "23rd", "101st", "111th", "112th", "113th",
        "121st",
    ]


def test_only_plain_decimal_periods_match(spark):
    periods = ["2019", "2019.0", " 2019 ", "2019d", "2019f", "0x7e3p0", "2019.5", "+", None]
    rows = spark.createDataFrame([(p, 2019) for p in periods], "period string, batch_year int")
    assert [r.period for r in rows.where(period_matches()).collect()] == ["2019", "2019.0", " 2019 "]
