"""Ranked search for the documents that share the most telling terms with a query.

Documents are indexed in blocks. A block keeps, for each term of the queries,
a list of its documents by falling impact, the share of the score that the term
gives them. The lists are read from the top, all at the same depth. Each
document met is looked up in the other lists at once, and its positions there
count as seen too. In every list, the first position not seen yet limits what
an unseen document can still gain from that term (Best Position Algorithm).
Reading stops when these limits add up to less than the k-th best score. The
best of all blocks are then ranked together, so the result is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corridor.llm.common import byte_classes, in_parts, read_table, settled, split_terms

TERM_BYTES = byte_classes(r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F")
TERMS_AT_ONCE = 500_000  # query terms that every task knows; larger query sets are searched in turns
NO_ID = -(2**63)
FIRST_DEPTH = 16  # positions read before the first check; each further step doubles the depth

POSTINGS = "ids array<long>, sizes array<long>, terms array<int>, starts array<int>, rows array<int>, counts array<long>"


def index_blocks(docs: DataFrame, terms: pa.StringArray) -> DataFrame:
    """One row for each block of documents that hold a term, with the lists of the given terms.

    `ids` and `sizes` (number of terms) belong to the documents; `rows` and
    `counts` hold the documents of each of `terms` one after another, each
    list from its place in `starts` on.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for a, b in in_parts(rows["text"]):
                found, sizes = split_terms(rows["text"][a:b], TERM_BYTES)
                number = pc.index_in(found, terms)
                known = pc.is_valid(number).to_numpy(zero_copy_only=False)
                row = np.repeat(np.arange(b - a), sizes)[known]
                key, counts = np.unique(number.drop_null().to_numpy().astype(np.int64) * (b - a) + row, return_counts=True)
                term, row = np.divmod(key, b - a)
                present, starts = np.unique(term, return_index=True)
                filled = sizes > 0
                if filled.any():
                    place = np.cumsum(filled) - 1
                    columns = [rows["doc_id"][a:b].filter(pa.array(filled)), sizes[filled], present, starts, place[row], counts]
                    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64()]
                    lists = [pa.ListArray.from_arrays([0, len(c)], pa.array(c).cast(k)) for c, k in zip(columns, kinds)]
                    yield pa.RecordBatch.from_arrays(lists, names=["ids", "sizes", "terms", "starts", "rows", "counts"])

    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    kept = docs.select(doc_id, F.col("text").cast("string").alias("text"))
    return kept.mapInArrow(index, POSTINGS)


class ImpactList:
    """Documents of one term in one block, by row and by falling impact."""

    def __init__(self, rows: np.ndarray, impacts: np.ndarray):
        self.rows, self.impacts = rows, impacts
        self.order = np.argsort(-impacts, kind="stable")
        self.position = np.empty_like(self.order)
        self.position[self.order] = np.arange(len(rows))


def best_positions(lists: list[ImpactList], times: list[int], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of the `k` best documents of a block; equal scores by ascending id.

    A score is the sum of a document's impacts, each taken `times` times.
    """
    seen = [np.zeros(len(one.rows) + 1, bool) for one in lists]
    best = [0] * len(lists)  # first position not seen yet
    rows, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    done, depth = 0, FIRST_DEPTH
    met = np.zeros(len(ids), bool)
    while True:
        read = np.concatenate([one.rows[one.order[done:depth]] for one in lists])
        new = np.unique(read[~met[read]])
        met[new] = True
        gained = np.zeros(len(new), np.int64)
        limit = 0
        for i, one in enumerate(lists):
            at = np.minimum(np.searchsorted(one.rows, new), len(one.rows) - 1)
            there = one.rows[at] == new
            gained[there] += times[i] * one.impacts[at[there]]
            seen[i][one.position[at[there]]] = True
            best[i] += int(np.argmin(seen[i][best[i] :]))
            if best[i] < len(one.rows):
                limit += times[i] * int(one.impacts[one.order[best[i]]])
        gained[ids[new] == NO_ID] = 0
        rows, scores = np.r_[rows, new], np.r_[scores, gained]
        first = np.lexsort((ids[rows], -scores))[:k]
        rows, scores = rows[first], scores[first]
        if limit == 0 or (len(scores) == k and limit < scores[-1]):
            return rows[scores > 0], scores[scores > 0]
        done, depth = depth, 2 * depth


def search_blocks(blocks: DataFrame, queries: list[tuple[int, dict[int, int]]], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """item, doc_id and score of the `k` best documents of every block for each query (number, times of each term)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in batches:
            for block in range(len(found)):
                ids, sizes, terms, starts, rows, counts = (found[c][block].values.to_numpy() for c in found.schema.names)
                length = (25 + 75 * sizes * n_docs // n_terms)[rows]
                impacts = np.repeat(weights[terms], np.diff(np.r_[starts, len(rows)])) * (10**9 * counts // (1000 * counts + 8 * length))
                ends = [*starts[1:].tolist(), len(rows)]
                lists = {t: ImpactList(rows[a:b], impacts[a:b]) for t, a, b in zip(terms.tolist(), starts.tolist(), ends)}
                out = [[np.empty(0, np.int64)] for _ in range(3)]
                for item, times in queries:
                    own = [t for t in times if t in lists]
                    if own:
                        row, score = best_positions([lists[t] for t in own], [times[t] for t in own], ids, k)
                        for column, values in zip(out, (np.full(len(row), item), ids[row], score)):
                            column.append(values)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], names=["item", "doc_id", "score"])

    return blocks.mapInArrow(search, "item long, doc_id long, score long")


def query_parts(texts: list[str | None], most: int) -> Iterator[list[tuple[int, dict[str, int]]]]:
    """Queries as (number, times of each term), in parts of about `most` different terms."""
    part, terms = [], set()
    for number, text in enumerate(texts):
        times = Counter(split_terms(pa.array([text], pa.string()), TERM_BYTES)[0].to_pylist())
        if times:
            part.append((number, times))
            terms |= times.keys()
        if len(terms) >= most:
            yield part
            part, terms = [], set()
    if part:
        yield part


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10, terms_at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """The `k` best documents of `docs` (doc_id, text) for each row of `queries` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, only for scores above 0;
    equal scores by ascending doc_id. Rows of `docs` without a doc_id count in
    the corpus but are never found; repeated rows are found as often as they
    occur. Null and empty texts hold no terms, so they find nothing and are not
    found. Repeated queries are ranked once for each item_id; of several texts
    of one item the smallest is used. Other columns are not read. An empty
    table on either side gives no rows. The query set is the caller's own list
    and passes through the driver.
    """
    spark = docs.sparkSession
    asked = queries.groupBy("item_id").agg(F.min("text").alias("text")).orderBy("item_id").toPandas()
    items = asked["item_id"].tolist()
    found = None
    for part in query_parts(asked["text"].tolist(), terms_at_once):
        terms = sorted({t for _, times in part for t in times})
        number = {t: i for i, t in enumerate(terms)}
        blocks = settled(index_blocks(docs, pa.array(terms, pa.string())))
        sizes = blocks.select(F.size("ids").alias("docs"), F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x).alias("terms"))
        n_docs, n_terms = sizes.agg(F.sum("docs"), F.sum("terms")).first()
        if not n_docs:
            break
        ends = F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.size("rows")))
        holding = blocks.select(F.inline(F.arrays_zip("terms", "starts", ends.alias("ends"))))
        holding = holding.groupBy("terms").agg(F.sum(F.col("ends") - F.col("starts")).alias("holding")).toPandas()
        weights = np.zeros(len(terms), np.int64)
        weights[holding["terms"]] = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in holding["holding"].tolist()]
        plain = [(item, {number[t]: n for t, n in times.items()}) for item, times in part]
        best = search_blocks(blocks, plain, weights, n_docs, n_terms, k)
        found = best if found is None else found.union(best)
    if found is None:
        found = spark.createDataFrame([], "item long, doc_id long, score long")
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first))
    kind = queries.schema["item_id"].dataType.simpleString()
    names = spark.createDataFrame(list(enumerate(items)), f"item long, item_id {kind}")
    return ranked.where(F.col("rank") <= k).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item, where benchmark text in the corpus shows up first."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
