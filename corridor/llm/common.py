"""Steps that several corpus operators share."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from corridor.session import checkpoint_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder.

    Later steps read them from there, also after an executor is lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


DOCUMENT = ("doc_id", "text", "lang", "source")


def keeps_extra_columns(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a step on documents accept further columns of any name.

    They travel in one struct, so they can't clash with columns that the step
    adds for itself. A result column of the step replaces one of the same name.
    """

    @wraps(step)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        extra = [c for c in docs.columns if c not in DOCUMENT]
        if not extra:
            return step(docs, *args, **kwargs)
        packed = F.struct(*[F.col(f"`{c}`") for c in extra]).alias("extra_columns")
        done = step(docs.select(*[c for c in docs.columns if c in DOCUMENT], packed), *args, **kwargs)
        added = [c for c in done.columns if c not in (*DOCUMENT, "extra_columns")]
        kept = [c for c in docs.columns if c in done.columns or (c in extra and c not in added)]
        return done.select(*[F.col("extra_columns")[c].alias(c) if c in extra else c for c in kept if c not in added], *added)

    return run


ROW_KEY = ["_id_hash", "_text_hash"]


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add the never-null columns of ROW_KEY, equal for rows that are equal in doc_id and text."""
    return docs.withColumns({"_id_hash": F.xxhash64("doc_id"), "_text_hash": F.xxhash64("text")})


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of `docs` whose row key is not in `dropped`, still with their row key."""
    return with_row_key(docs).join(dropped.select(ROW_KEY).distinct(), ROW_KEY, "left_anti")


def running_totals(df: DataFrame, groups: list[str], order: list[Column], value: str, out: str) -> DataFrame:
    """Add column `out`: the sum of `value` over the earlier rows of the same group.

    Rows are dealt by ranges of (group, order), so a group of any size spreads
    over many tasks. Each task adds up its own range; the totals of the ranges,
    a row for each task and group, then give every range its start.
    """
    key = F.xxhash64(*groups) if groups else F.lit(0).cast("long")
    by = [F.col(g) for g in groups] + order
    ranged = df.withColumn("_group", key).repartitionByRange(*by).sortWithinPartitions(*by)
    schema = StructType([*ranged.schema.fields, StructField("_range", LongType()), StructField(out, LongType())])

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, group, total = TaskContext.get().partitionId(), None, 0
        for rows in batches:
            if rows.empty:
                continue
            keys, values = rows["_group"].to_numpy(), rows[value].to_numpy(np.int64)
            before = np.cumsum(values) - values
            first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            start = before[first]
            if keys[0] == group:
                start[0] -= total
            before = before - np.repeat(start, np.diff(np.r_[first, len(keys)]))
            group, total = keys[-1], int(before[-1] + values[-1])
            yield rows.assign(_range=task, **{out: before})

    parts = settled(ranged.mapInPandas(add_up, schema))
    totals = parts.groupBy("_group", "_range").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_group", "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    joined = parts.join(starts, ["_group", "_range"])
    return joined.withColumn(out, F.col(out) + F.col("_start")).select(*df.columns, out)


def byte_classes(separators: str) -> np.ndarray:
    """For each byte, whether it belongs to a term: all but those in `separators`, a set for a bytes pattern."""
    return np.array([not re.fullmatch(f"[{separators}]".encode(), bytes([b]), re.DOTALL) for b in range(256)])


WORD_BYTES = byte_classes(r"\x20\x09-\x0D")
SMALL_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def split_terms(texts: pa.Array, in_term: np.ndarray) -> tuple[pa.StringArray, np.ndarray]:
    """All terms of `texts` in a row, with only A-Z made small, and the number of terms of each text.

    A term is an unbroken run of bytes marked in `in_term`. Bytes above 127 are
    always marked, so no character is cut. Null texts have no terms.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    kept = in_term[data]
    first = kept.copy()
    first[1:] &= ~kept[:-1]
    starts = ends[:-1][np.diff(ends) > 0]
    first[starts] = kept[starts]
    at = np.r_[np.flatnonzero(first[kept]), kept.sum()].astype(np.int32)
    terms = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(SMALL_LETTERS[data[kept]]))
    return terms, np.diff(np.searchsorted(np.flatnonzero(first), ends))


def in_parts(texts: pa.Array, most: int = 1 << 26) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts have about `most` bytes together, so that long texts don't add up in memory."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(sizes // most, prepend=0)).tolist()
    yield from ((a, b) for a, b in zip([0, *cuts], [*cuts, len(texts)]) if b > a)


def written(df: DataFrame) -> DataFrame:
    """The same rows, read back from a new compressed table in the shared checkpoint folder."""
    path = f"{checkpoint_root(df.sparkSession)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
