"""Approximate nearest neighbours with a forest of random-projection trees.

The trees are fitted on a bounded sample and index every vector. A query goes
down all trees at once through one priority queue, which always continues at
the branch whose dividing planes are closest to the query, until it has
visited a set number of leaves. The vectors of those leaves are then ranked by
their exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corridor.llm.common import read_table, settled

SAMPLE = 20_000  # vectors that the trees are fitted on
TREES = 8
DEPTH = 6  # each tree has 2^DEPTH leaves
# Leaves that a query visits over all trees. With 64 dimensions and no clusters
# at all, this many find over nine of the ten nearest; clustered vectors need fewer.
VISITS = 160
BLOCK = 20_000  # vectors of one leaf that a task compares at once
NUMBERS = np.random.SeedSequence(7)


@dataclass
class Forest:
    """Trees as complete binary heaps: the children of node n are 2n + 1 and 2n + 2."""

    planes: np.ndarray  # tree, inner node, dimension
    limits: np.ndarray  # tree, inner node

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector in each tree."""
        found = np.zeros((len(self.planes), len(vectors)), np.int64)
        for tree, (planes, limits) in enumerate(zip(self.planes, self.limits)):
            node = np.zeros(len(vectors), np.int64)
            while len(planes) and len(vectors) and node[0] < len(planes):
                right = np.einsum("ij,ij->i", vectors, planes[node]) > limits[node]
                node = 2 * node + 1 + right
            found[tree] = node
        return found

    def search(self, vector: np.ndarray, visits: int) -> list[tuple[int, int]]:
        """(tree, leaf) of the `visits` leaves nearest to the vector, over all trees."""
        side = self.planes @ vector - self.limits
        queue, found = [(0.0, tree, 0) for tree in range(len(self.planes))], []
        while queue and len(found) < visits:
            away, tree, node = heapq.heappop(queue)
            while node < side.shape[1]:
                off = side[tree, node]
                near, far = (2 * node + 2, 2 * node + 1) if off > 0 else (2 * node + 1, 2 * node + 2)
                heapq.heappush(queue, (max(away, abs(off)), tree, far))
                node = near
            found.append((tree, node))
        return found


def fit_forest(sample: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Forest:
    """Each node divides its part of the sample at the median along the line between two random members."""
    random = np.random.default_rng(NUMBERS)
    planes, limits = np.zeros((trees, 2**depth - 1, sample.shape[1])), np.zeros((trees, 2**depth - 1))
    for tree in range(trees):
        parts = [np.arange(len(sample))]
        for node in range(2**depth - 1):
            part = parts[node]
            if len(part) > 1:
                a, b = sample[random.choice(part, 2, replace=False)]
                planes[tree, node] = (a - b) / (np.linalg.norm(a - b) or 1.0)
                along = sample[part] @ planes[tree, node]
                limits[tree, node] = np.median(along)
                right = along > limits[tree, node]
                parts += [part[~right], part[right]]
            else:
                parts += [part, part[:0]]
    return Forest(planes, limits)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def usable(vector: str) -> Column:
    """Whether a vector has no null or non-finite component and is neither null nor zero."""
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def _compare(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Nearest `k` of each visited block; its vectors (without a query_id) come first, in order of id."""
    block, ids, parts = None, [], []
    for rows in batches:
        keys = np.stack([rows[c].to_numpy() for c in ("tree", "leaf", "block")], 1)
        if not len(keys):
            continue
        vectors, numbers = _matrix(rows["vector"]), rows["id"].to_numpy()
        asks = rows["asks"].to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)])
        out = [[], [], []]
        for a, b in zip(cuts, np.r_[cuts[1:], len(keys)]):
            if block is None or (keys[a] != block).any():
                block, ids, parts = keys[a], [], []
            stored = a + int((~asks[a:b]).sum())
            if stored > a:
                ids.append(numbers[a:stored])
                parts.append(vectors[a:stored])
            if stored == b or not ids:
                continue
            ids, parts = [np.concatenate(ids)], [np.concatenate(parts)]
            for q in range(stored, b):
                distance = np.sqrt(((parts[0] - vectors[q]) ** 2).sum(1))
                first = np.argsort(distance, kind="stable")[:k]
                out[0].append(np.full(len(first), numbers[q]))
                out[1].append(ids[0][first])
                out[2].append(distance[first])
        if out[0]:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], names=["query", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, visits: int = VISITS) -> DataFrame:
    """The `k` nearest found of each row of `vectors` (vec_id, embedding) for which `is_query` holds.

    Returns query_id, rank (from 1), vec_id and score (Euclidean distance in
    double precision); ties go to the smaller vec_id. A row is no neighbour of
    itself. Rows without a vec_id and vectors that are null, zero or hold null
    or non-finite components take no part. All vectors have the same length.
    Equal vectors are as far from a query as each other, so only the k + 1
    smallest ids of each vector need comparing; equal queries are searched once.
    Without usable vectors there are no rows.
    """
    rows = vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"), is_query.alias("asks"))
    rows = rows.where(usable("vector"))
    copies = Window.partitionBy("vector").orderBy("id")
    stored = settled(rows.select("id", "vector").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"))
    asked = rows.where("asks").select("id", "vector")
    queries = settled(asked.groupBy("vector").agg(F.min("id").alias("query")))
    sample = stored.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()["vector"]
    if sample.empty:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    forest = fit_forest(np.array(sample.tolist(), np.float64).reshape(len(sample), -1))
    kind = vectors.schema["embedding"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in batches:
            if len(found):
                for tree, leaf in enumerate(forest.leaves(_matrix(found["vector"]))):
                    columns = [pa.array(np.full(len(found), tree)), pa.array(leaf), found["id"], found["vector"]]
                    yield pa.RecordBatch.from_arrays(columns, names=["tree", "leaf", "id", "vector"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in batches:
            visited = [(i, *leaf) for i, v in enumerate(_matrix(found["vector"]) if len(found) else []) for leaf in forest.search(v, visits)]
            row, tree, leaf = (pa.array(c, pa.int64()) for c in (zip(*visited) if visited else ((), (), ())))
            yield pa.RecordBatch.from_arrays([tree, leaf, found["query"].take(row), found["vector"].take(row)], names=["tree", "leaf", "id", "vector"])

    placed_schema = f"tree long, leaf long, id long, vector {kind}"
    placed = stored.mapInArrow(place, placed_schema)
    # A row for each leaf of the forest at most, whatever the number of vectors.
    sizes = settled(placed.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")))
    spread = placed.join(F.broadcast(sizes), ["tree", "leaf"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    visited = queries.mapInArrow(visit, placed_schema).join(F.broadcast(sizes), ["tree", "leaf"])
    visited = visited.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    columns = ["tree", "leaf", "block", "id", "vector", "asks"]
    both = spread.withColumn("asks", F.lit(False)).select(columns).union(visited.withColumn("asks", F.lit(True)).select(columns))
    dealt = both.repartition("tree", "leaf", "block").sortWithinPartitions("tree", "leaf", "block", "asks", "id")
    close = dealt.mapInArrow(lambda b: _compare(b, k + 1), "query long, vec_id long, score double").distinct()
    nearest = Window.partitionBy("query").orderBy("score", "vec_id")
    close = settled(close.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k + 1).drop("rank"))
    named = asked.join(queries, "vector").select(F.col("id").alias("query_id"), "query")
    own = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = named.join(close, "query").where("query_id != vec_id").withColumn("rank", F.row_number().over(own))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
