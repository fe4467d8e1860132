"""Joins of rows to an aggregate: a key that holds half of all rows is split over several tasks."""

import pytest
from pyspark.sql import functions as F

from corridor.operators import cleaning, tariffs, valuation

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture()
def low_limits(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def split_joins(df) -> int:
    """Skew-split joins in the plan that ran."""
    df.write.format("noop").mode("overwrite").save()
    executed = df._jdf.queryExecution()
    executed.toRdd().count()
    return executed.executedPlan().toString().split("Initial Plan")[0].count("skew=true")


@pytest.fixture(scope="module")
def flows(spark, tmp_path_factory):
    """Made-up flows from several files; half of them share one exporter, importer and product."""
    hot = F.col("id") % 2 == 0
    rows = spark.range(0, 300_000, 1, 12).select(
        F.when(hot, "Canada").otherwise(F.concat(F.lit("E"), F.col("id") % 97)).alias("exporter"),
        F.when(hot, "Japan").otherwise(F.concat(F.lit("I"), F.col("id") % 89)).alias("importer"),
        F.lit(2020).alias("year"),
        F.when(hot, "010101").otherwise(F.lpad((F.col("id") % 9973).cast("string"), 6, "0")).alias("hs6"),
        F.sha2(F.col("id").cast("string"), 256).alias("hs6_desc"),
        *[(F.col("id") % n + 1).cast("double").alias(c) for n, c in ((7, "primary_value"), (5, "freight"), (3, "tau"), (11, "fob"), (13, "kg"))],
    )
    path = str(tmp_path_factory.mktemp("hot") / "flows")
    rows.write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture()
def groups(spark):
    return spark.createDataFrame([("customs_union", "Japan", None)], "group_name string, country string, until_year int")


def test_world_totals(low_limits, flows):
    assert split_joins(valuation.add_world_totals(flows)) == 3


def test_tariff_of_valued_flows(low_limits, flows, groups):
    rates = flows.select("exporter", "importer", "year", F.substring("hs6", 1, 4).alias("hs4")).distinct().withColumn("freight", F.lit(5.0))
    lines = flows.select("exporter", "importer", "year", F.col("hs6").alias("hs"), "tau", F.monotonically_increasing_id().alias("line_id"))
    clean = flows.select("exporter", "importer", "year", "hs6", "hs6_desc", "primary_value", "kg")
    assert split_joins(valuation.value_flows(clean, rates, tariffs.repair_tariffs(lines), groups)) >= 1


def test_bloc_mean(low_limits, flows, groups):
    tau = F.when(F.col("kg") > 2, F.col("tau"))
    lines = flows.select("exporter", "importer", "year", F.col("hs6").alias("hs"), tau.alias("tau"), F.xxhash64("hs6_desc").alias("line_id"))
    assert split_joins(tariffs.impute_bloc_tariff(lines, groups)) == 1


def test_rated_keys(low_limits, flows):
    rates = flows.select("exporter", "importer", "year", F.substring("hs6", 1, 4).alias("hs4"), "freight")
    flagged = flows.withColumn("hs4", F.substring("hs6", 1, 4)).join(
        cleaning.rated_keys(rates), ["exporter", "importer", "year", "hs4"], "left"
    )
    assert split_joins(flagged) == 1
