"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Two documents are linked when their 64-bit fingerprints differ in at most
`max_bits` bits. The bits are cut into `max_bits` + 4 blocks. Two such
fingerprints agree on all but `max_bits` of the blocks, so each choice of
agreeing blocks is a mask, and the fingerprints that share the bits under a
mask form one top node of the index. A top node holds at most 2^22 different
fingerprints whatever the size of the corpus. Inside it, fingerprints are
sorted by Gray rank, which puts similar ones side by side; runs of them form
nodes that keep the bits all their members share. A search adds up the bits
in which a fingerprint differs from the nodes on the way down and leaves out
every node whose sum exceeds the limit, with all that is below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corridor.llm.common import ROW_KEY, keeps_extra_columns, read_table, settled, with_row_key, without_rows
from corridor.llm.components import connected_components

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2
FANOUT = 16  # children of an index node
SEARCHED_AT_ONCE = 1 << 16  # fingerprint and node pairs that a search holds in memory
HASHED_AT_ONCE = 1 << 18  # shingles of one long text


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased text's word shingles, repeats included; 0 for a text without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(words) - shingle_words + 1)
    begin, end = starts[:n].tolist(), ends[-n:].tolist()
    digest, set_bits = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, HASHED_AT_ONCE):
        part = slice(at, at + HASHED_AT_ONCE)
        hashes = np.array([digest(joined[i:j], SEED) for i, j in zip(begin[part], end[part])], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, row key and bits (the fingerprint as a signed long) of every document."""
    kept = with_row_key(docs).select("doc_id", *ROW_KEY, F.col("text").cast("binary").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in rows["text"]], np.uint64)
            names = ["doc_id", *ROW_KEY]
            yield pa.RecordBatch.from_arrays([*map(rows.column, names), pa.array(bits.view(np.int64))], names=[*names, "bits"])

    return kept.mapInArrow(hashed, kept.drop("text").withColumn("bits", F.lit(0).cast("long")).schema)


def block_masks(max_bits: int) -> list[int]:
    """One mask for each way to leave out `max_bits` of `max_bits` + 4 blocks of the 64 bits."""
    edges = np.linspace(0, 64, max_bits + 5).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    return [sum(kept) for kept in combinations(blocks, 4)]


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Position of each 64-bit value in the reflected Gray code."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def build_levels(ranked: np.ndarray) -> list[list[np.ndarray]]:
    """(mask, pattern) arrays of the index over fingerprints in Gray order, from the leaves up.

    A node's mask has the bits that all of its members share, less those that
    its parent has taken over; the pattern holds their values.
    """
    shared = np.full(len(ranked), np.uint64(2**64 - 1))
    levels, values = [], ranked
    while True:
        levels.append([shared, values & shared])
        if len(values) == 1:
            break
        first = np.arange(0, len(values), FANOUT)
        both = np.bitwise_and.reduceat(shared, first)
        differ = np.bitwise_or.reduceat(values ^ np.repeat(values[first], np.diff(np.r_[first, len(values)])), first)
        shared, values = both & ~differ, values[first]
    for (mask, pattern), (above, _) in zip(levels, levels[1:]):
        mask &= ~np.repeat(above, FANOUT)[: len(mask)]
        pattern &= mask
    return levels


def linked_pairs(bits: np.ndarray, max_bits: int = MAX_BITS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of all different fingerprints at most `max_bits` apart, in blocks."""
    order = np.argsort(gray_rank(bits), kind="stable")
    ranked = bits[order]
    levels = build_levels(ranked)
    todo = [(len(levels) - 1, np.arange(len(bits)), np.zeros(len(bits), np.int64), np.zeros(len(bits), np.uint8))]
    while todo:
        level, query, node, apart = todo.pop()
        if len(query) > SEARCHED_AT_ONCE:
            half = len(query) // 2
            todo += [(level, query[:half], node[:half], apart[:half]), (level, query[half:], node[half:], apart[half:])]
            continue
        mask, pattern = levels[level]
        apart = apart + np.bitwise_count((ranked[query] ^ pattern[node]) & mask[node])
        near = apart <= max_bits
        query, node, apart = query[near], node[near], apart[near]
        if level == 0:
            yield order[query], order[node]
            continue
        below = len(levels[level - 1][0])
        child = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        there = child < below
        todo.append((level - 1, np.repeat(query, FANOUT)[there], child[there], np.repeat(apart, FANOUT)[there]))


def spanning_links(bits: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links from each fingerprint to one of its group: they join the same groups as all pairs do."""
    root = np.arange(len(bits))
    for i, j in linked_pairs(bits, max_bits):
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    linked = np.flatnonzero(root != np.arange(len(bits)))
    return linked, root[linked]


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between the values of column `bits` that join all those at most `max_bits` apart."""
    masks = block_masks(max_bits)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    tops = F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in signed])).alias("mask", "top")
    placed = distinct.select("bits", tops)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by top node; the rows of a node that a batch cuts off wait for the next one."""
        waiting: list[pd.DataFrame] = []
        for rows in batches:
            if rows.empty:
                continue
            last = (rows["mask"] == rows["mask"].iloc[-1]) & (rows["top"] == rows["top"].iloc[-1])
            if last.all() and waiting and (waiting[-1].iloc[-1][["mask", "top"]] == rows.iloc[-1][["mask", "top"]]).all():
                waiting.append(rows)
                continue
            yield _links_in(pd.concat([*waiting, rows[~last]]), max_bits)
            waiting = [rows[last]]
        if waiting:
            yield _links_in(pd.concat(waiting), max_bits)

    dealt = placed.repartition("mask", "top").sortWithinPartitions("mask", "top")
    return dealt.mapInPandas(search, "a long, b long").distinct()


def _links_in(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Spanning links inside each top node of rows sorted by (mask, top)."""
    found_a, found_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    if len(rows) > 1:
        mask, top, bits = (rows[c].to_numpy() for c in ("mask", "top", "bits"))
        first = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (top[1:] != top[:-1])])
        size = np.diff(np.r_[first, len(rows)])
        pairs = first[size == 2]
        close = np.bitwise_count((bits[pairs] ^ bits[pairs + 1]).view(np.uint64)) <= max_bits
        found_a.append(bits[pairs][close])
        found_b.append(bits[pairs + 1][close])
        for at, n in zip(first[size > 2].tolist(), size[size > 2].tolist()):
            members = bits[at : at + n]
            a, b = spanning_links(members.view(np.uint64), max_bits)
            found_a.append(members[a])
            found_b.append(members[b])
    return pd.DataFrame({"a": np.concatenate(found_a), "b": np.concatenate(found_b)})


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, row key, bits and component_id of every row of `docs` (doc_id, text).

    component_id is the smallest doc_id that can be reached over links between
    fingerprints at most `max_bits` bits apart, the row's own included. Null,
    empty and blank texts have fingerprint 0. Rows without a doc_id take part;
    they are never the smallest. An empty table gives no rows.
    """
    hashed = settled(fingerprints(docs, shingle_words))
    smallest = settled(hashed.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(smallest.select("bits"), max_bits))
    rooted = smallest.join(roots, smallest["bits"] == roots["node"], "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")
    )
    rooted = settled(rooted)
    groups = settled(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    classes = settled(rooted.join(groups, "root").select("bits", "component_id"))
    return hashed.join(classes, "bits").select("doc_id", *ROW_KEY, "bits", "component_id")


@keeps_extra_columns
def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group, that with the smallest doc_id, with all its columns.

    Rows that are equal in doc_id and text count as one document. A group
    whose rows all lack a doc_id keeps them.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    dropped = groups.where("component_id IS NOT NULL AND NOT doc_id <=> component_id")
    return without_rows(docs, dropped).dropDuplicates(ROW_KEY).select(docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
