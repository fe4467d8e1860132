"""Next year's trade of every lane and product.

A lane's value is its own level times a yearly growth that all lanes share.
The growth is fitted within lanes, so lanes that come and go don't bend it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["exporter", "importer", "hs6"]


def forecast_lane_trade(clean: DataFrame, last_year: int) -> DataFrame:
    """Forecasts for the year after ``last_year`` ('next') and, as a test, for ``last_year`` from earlier years ('test')."""
    yearly = clean.groupBy(*KEY, "year").agg(F.sum("primary_value").alias("v"))
    points = yearly.where((F.col("v") > 0) & (F.col("year") <= last_year)).withColumns(
        {"t": (F.col("year") - last_year).cast("double"), "y": F.ln("v")}
    )

    def fit(rows):
        """Count and sums of time and log value over the years that ``rows`` allows."""
        total = lambda c: F.sum(F.when(rows, c))
        t, y = F.col("t"), F.col("y")
        return [total(F.lit(1)).alias("n"), total(t).alias("t"), total(y).alias("y"), total(t * y).alias("ty"), total(t * t).alias("tt")]

    actual = F.max(F.when(F.col("t") == 0, F.col("v")))
    lanes = points.groupBy(*KEY).agg(
        F.struct(F.lit("next").alias("kind"), F.lit(1).alias("ahead"), F.lit(None).cast("double").alias("actual"), *fit(F.lit(True))).alias("_next"),
        F.struct(F.lit("test").alias("kind"), F.lit(0).alias("ahead"), actual.alias("actual"), *fit(F.col("t") < 0)).alias("_test"),
    )
    fitted = lanes.select(*KEY, F.explode(F.array("_next", "_test")).alias("_f")).select(*KEY, "_f.*").where(F.col("n") > 0)
    within = F.sum(F.col("ty") - F.col("t") * F.col("y") / F.col("n")), F.sum(F.col("tt") - F.col("t") * F.col("t") / F.col("n"))
    growth = fitted.groupBy("kind").agg(F.coalesce(F.try_divide(*within), F.lit(0.0)).alias("growth"))
    level = F.col("y") / F.col("n") + F.col("growth") * (F.col("ahead") - F.col("t") / F.col("n"))
    wanted = (F.col("kind") == "next") | F.col("actual").isNotNull()
    return fitted.where(wanted).join(F.broadcast(growth), "kind").select(
        "kind", *KEY, (F.lit(last_year) + F.col("ahead")).cast("int").alias("year"), "actual", F.exp(level).alias("forecast")
    )
