"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridor.llm.common import settled


def _to_smallest(near: DataFrame) -> DataFrame:
    """For rows (node, other): each node's smallest neighbour or itself, joined back to its rows.

    The aggregate is settled first, so that Spark can split the join at a node with very many neighbours.
    """
    smallest = settled(near.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root")))
    return near.join(smallest, "node")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).toDF("node", "other")
    return _to_smallest(both).where("other > node").selectExpr("other AS a", "root AS b")


def _small_star(links: DataFrame) -> DataFrame:
    down = links.selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
    joined = _to_smallest(down)
    return joined.selectExpr("other AS a", "root AS b").union(joined.selectExpr("node", "root")).where("a != b")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b): root is the smallest node that it is linked to.

    Repeated and reversed links and links of a node to itself do no harm. The
    links shrink to stars in a number of rounds that grows with the logarithm
    of the longest chain; only a count and a checksum of each round reach the
    driver.
    """
    stars = settled(links.where("a != b").distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.selectExpr("a AS node", "b AS root").union(stars.selectExpr("b", "b")).distinct()
        before = state
        stars = settled(_small_star(_large_star(stars)).distinct())
