"""Shards of equal size by k-d tree partitioning.

All documents start in one box. A box that is to become several shards is cut
at the weighted median along its widest metadata dimension, weighted by bytes;
with an odd number of shards the cut leaves each side its share. Documents of
one language, source and length thus end up together.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corridor.llm.common import ROW_KEY, read_table, running_totals, settled, with_row_key

SHARDS = 40
ROW_BYTES = 16  # beside the text


def _key(name: str) -> Column:
    """Bytes that sort like a string; null comes first."""
    return F.coalesce(F.concat(F.lit(b"\x01"), F.col(name).cast("binary")), F.lit(b""))


def _width(low: bytes | float, high: bytes | float) -> float:
    """How far apart two values are; of strings, only what follows their common start counts."""
    if not isinstance(low, (bytes, bytearray)):
        return high - low
    same = len(os.path.commonprefix([bytes(low), bytes(high)]))
    first, last = (int.from_bytes(bytes(x[same : same + 7]).ljust(7, b"\x00")) for x in (low, high))
    return float(last - first) or float(len(high) > len(low))


def kd_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The shard of every row of `docs` (doc_id, text, lang, source).

    Returns doc_id, row key, size (UTF-8 bytes of the text and ROW_BYTES),
    text_crc32, shard (0 to `shards` - 1) and slot (from 0 in each shard). Null
    texts have no bytes. A dimension in which many documents agree is cut
    among equal ones by the hash of their texts, so that copies stay together
    where the sizes allow it. An empty table gives no rows.
    """
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long")
    at = {"at0": _key("lang"), "at1": _key("source"), "at2": F.log2(size.cast("double"))}
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    boxed = settled(
        with_row_key(docs).select("doc_id", *ROW_KEY, size.alias("size"), crc.alias("text_crc32"), *[c.alias(n) for n, c in at.items()], F.lit(0).alias("shard"))
    )
    dimensions = range(3)
    # A box is named by its first shard; the driver holds only one entry for each box.
    boxes, scale = {0: shards}, None
    while max(boxes.values()) > 1:
        edges = [f(f"at{d}").alias(f"{n}{d}") for d in dimensions for n, f in (("low", F.min), ("high", F.max))]
        found = {r["shard"]: r for r in boxed.groupBy("shard").agg(F.sum("size").alias("bytes"), *edges).collect()}
        if not found:
            break
        width = {b: [_width(r[f"low{d}"], r[f"high{d}"]) for d in dimensions] for b, r in found.items()}
        scale = scale or [w or 1.0 for w in width[0]]
        axis, cut, right = [0] * shards, [2**62] * shards, [0] * shards
        for box, count in list(boxes.items()):
            if count > 1:
                boxes[box], boxes[box + count // 2] = count // 2, count - count // 2
                right[box] = box + count // 2
                if box in found:
                    axis[box] = max(dimensions, key=lambda d: width[box][d] / scale[d])
                    cut[box] = found[box]["bytes"] * (count // 2) // count
        chosen = lambda values: F.array(*map(F.lit, values))[F.col("shard")]
        along = [F.when(chosen(axis) == d, F.col(f"at{d}")) for d in dimensions]
        ordered = running_totals(boxed, ["shard"], [*along, F.col("_text_hash"), F.col("_id_hash")], "size", "before")
        left = F.col("before") + F.col("size") / 2 <= chosen(cut)
        boxed = ordered.withColumn("shard", F.when(left, F.col("shard")).otherwise(chosen(right))).drop("before")
    one = boxed.drop(*at).withColumn("one", F.lit(1).cast("long"))
    placed = running_totals(one, ["shard"], [F.col("_text_hash"), F.col("_id_hash")], "one", "slot")
    return placed.select("doc_id", *ROW_KEY, "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document; shards have nearly equal bytes."""
    placed = kd_shards(read_table(spark, folder, "documents"))
    none = F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", none)
