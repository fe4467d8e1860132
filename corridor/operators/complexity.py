"""How complex exports are, and which products lie closest to what a country already exports strongly.

Both start from the products each exporter is strong in. That table has at most
one row per country, product and year, however many flows there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corridor.config import DEFAULT_RULES, Rules


def export_strength(flows: DataFrame) -> DataFrame:
    """Positive FOB sums per (year, exporter, hs6) with ``strong``.

    An exporter is strong in a product that has at least the share in its
    exports that it has in all exports of the year.
    """
    sales = flows.groupBy("year", "exporter", "hs6").agg(F.sum("fob").alias("fob")).where(F.col("fob") > 0)
    totals = sales.groupBy("year", "exporter").agg(F.sum("fob").alias("_own"))
    totals = totals.withColumn("_all", F.sum("_own").over(Window.partitionBy("year")))
    product = F.sum("fob").over(Window.partitionBy("year", "hs6"))
    strong = F.col("fob") / F.col("_own") >= F.col("_product") / F.col("_all")
    return sales.withColumn("_product", product).join(totals, ["year", "exporter"]).select(
        "year", "exporter", "hs6", "fob", strong.alias("strong")
    )


def _complexity_of_year(links: pd.DataFrame) -> pd.DataFrame:
    """Scaled second eigenvector of one year's exporter matrix, from its cells ``a``, ``b``, ``weight``.

    The matrix is ``weight`` divided by the row's number of strong products.
    Its symmetric form has the same eigenvalues; the largest belongs to a
    constant vector, which is moved out of the way. A lone exporter has none.
    """
    names, first = np.unique(links["a"], return_index=True)
    if len(names) < 2:
        return pd.DataFrame({"year": links["year"].iloc[0], "exporter": names, "complexity": np.nan})
    cells = np.zeros((len(names), len(names)))
    cells[np.searchsorted(names, links["a"]), np.searchsorted(names, links["b"])] = links["weight"]
    strong = links["a_strong"].to_numpy(dtype=float)[first]
    root = np.sqrt(strong)
    constant = root / np.linalg.norm(root)
    _, vectors = np.linalg.eigh(cells / np.outer(root, root) - 2 * np.outer(constant, constant))
    values = vectors[:, -1] / root
    values = (values - values.mean()) / values.std()
    if values @ (strong - strong.mean()) < 0:
        values = -values
    return pd.DataFrame({"year": links["year"].iloc[0], "exporter": names, "complexity": values})


def export_complexity(flows: DataFrame) -> DataFrame:
    """Complexity of exporters and of products per year, with the number of strong products or exporters.

    Spark sums the matrix of exporters product by product; what reaches one
    task is the finished matrix of a year, one cell per pair of countries.
    """
    strong = export_strength(flows).where("strong").select("year", "exporter", "hs6")
    strong = strong.withColumn("a_strong", F.count(F.lit(1)).over(Window.partitionBy("year", "exporter")))
    together = strong.groupBy("year", "hs6").agg(F.collect_list(F.struct("exporter", "a_strong")).alias("_e"))
    pairs = together.select("year", "_e", (1 / F.size("_e")).alias("_share"), F.explode("_e").alias("_a"))
    pairs = pairs.select("year", "_share", "_a", F.explode("_e.exporter").alias("b"))
    links = pairs.groupBy("year", F.col("_a.exporter").alias("a"), F.col("_a.a_strong").alias("a_strong"), "b").agg(F.sum("_share").alias("weight"))
    exporters = links.groupBy("year").applyInPandas(_complexity_of_year, "year int, exporter string, complexity double").dropna()
    scored = strong.join(exporters, ["year", "exporter"])
    kinds = F.explode(F.array(
        F.struct(F.lit("exporter").alias("kind"), F.col("exporter").alias("name")),
        F.struct(F.lit("product").alias("kind"), F.col("hs6").alias("name")),
    ))
    return scored.select("year", "complexity", kinds.alias("_k")).groupBy("year", "_k.kind", "_k.name").agg(
        F.count(F.lit(1)).alias("strong"), F.avg("complexity").alias("complexity")
    )


def next_export_products(flows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Products others are strong in and the focal country is not, with their closeness to its strong ones.

    Two products are as near as the exporters strong in both, divided by the
    larger number strong in either. No pair of products is formed: summed over
    products, each exporter strong in a product with ``k`` strong exporters
    adds 1/max(k, k') for each of its products, which running sums over its
    products' ``k'`` give for every ``k``.
    """
    sales = export_strength(flows)
    focal = F.col("exporter") == rules.focal
    product = Window.partitionBy("year", "hs6")
    sales = sales.select(
        "year", "exporter", "hs6", "strong",
        F.sum(F.col("strong").cast("int")).over(product).alias("k"),
        F.max(focal & F.col("strong")).over(product).cast("int").alias("_held"),
        F.sum("fob").over(product).alias("world_fob"),
        F.coalesce(F.sum(F.when(focal, F.col("fob"))).over(product), F.lit(0.0)).alias("focal_fob"),
    ).where("strong")
    steps = sales.groupBy("year", "exporter", "k").agg(F.count(F.lit(1)).alias("_all"), F.sum("_held").alias("_own"))
    exporter = Window.partitionBy("year", "exporter").orderBy("k")
    upto, above = exporter.rowsBetween(Window.unboundedPreceding, 0), exporter.rowsBetween(1, Window.unboundedFollowing)

    def nearness(c):
        return F.sum(c).over(upto) / F.col("k") + F.coalesce(F.sum(F.col(c) / F.col("k")).over(above), F.lit(0.0))

    steps = steps.select(
        "year", "exporter", "k", nearness("_all").alias("_near_all"), nearness("_own").alias("_near_own"),
        F.sum("_all").over(Window.partitionBy("year", "exporter")).alias("_products"),
    )
    near = sales.where(F.col("_held") == 0).join(steps, ["year", "exporter", "k"]).groupBy("year", "hs6").agg(
        F.sum("_near_own").alias("_own"), F.sum("_near_all").alias("_all"), F.max("_products").alias("_products"),
        F.first("world_fob").alias("world_fob"), F.first("focal_fob").alias("focal_fob"),
    )
    # The product itself is in the sum over all products, with a nearness of one.
    closeness = F.when(F.col("_products") > 1, F.col("_own") / (F.col("_all") - 1))
    return near.select("year", "hs6", closeness.alias("closeness"), "world_fob", "focal_fob")
