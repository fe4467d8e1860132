"""Removing passages that repeat, found by difference-cover anchors.

A passage is a window of consecutive words that starts more than once in the
corpus. Hashing every window would multiply the corpus, so shorter runs of
words are hashed first, and only where their position modulo PERIOD is in
COVER. Any distance between two positions is a difference of two members of
COVER, so two equal windows, wherever they start, share at least one anchor at
the same place inside. Only windows around anchors that repeat are extended to
their full length and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from corridor.llm.common import read_table

WINDOW = 35
PERIOD = 21
COVER = (0, 1, 6, 8, 18)  # every remainder modulo 21 is a difference of two of these
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
KNOWN_WORDS = 1_000_000  # word hashes that a task remembers
ROWS = "key long, place long, n long, sure array<long>"


class WordHashes(dict):
    """64-bit hash of each word, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


class Powers:
    """Powers of BASE and of its inverse modulo 2^64, as many as the longest text so far needs."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def first(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            size = len(self.up)
            self.up = np.r_[self.up, self.up * np.uint64(pow(BASE, size, 2**64))]
            self.down = np.r_[self.down, self.down * np.uint64(pow(BASE, -size, 2**64))]
        return self.up[:n], self.down[:n]


def run_hashes(words: np.ndarray, length: int, powers: Powers) -> np.ndarray:
    """Hash of each run of `length` words, as signed longs, from the words' hashes."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.int64)
    up, down = powers.first(len(words))
    sums = np.r_[np.uint64(0), np.cumsum(words * up, dtype=np.uint64)]
    found = (sums[length:] - sums[:-length]) * down[:n]
    found ^= found >> np.uint64(29)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    return (found ^ (found >> np.uint64(32))).view(np.int64)


def anchor_places(n: int) -> np.ndarray:
    """Positions below `n` that COVER takes."""
    return np.flatnonzero(np.isin(np.arange(PERIOD), COVER)[np.arange(n) % PERIOD])


class Hasher:
    def __init__(self, window: int):
        self.known, self.powers, self.window = WordHashes(), Powers(), window

    def words(self, text: bytes | None) -> tuple[list[bytes], np.ndarray]:
        words = text.split() if text else []
        return words, np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))

    def anchors(self, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of a text's anchors."""
        runs = run_hashes(hashed, self.window - PERIOD + 1, self.powers)
        places = anchor_places(len(runs))
        return places, runs[places]

    def windows_around(self, hashed: np.ndarray, repeated: np.ndarray) -> np.ndarray:
        """Hashes of the windows that hold an anchor whose hash is among `repeated`."""
        places, anchors = self.anchors(hashed)
        windows = run_hashes(hashed, self.window, self.powers)
        near = np.zeros(len(hashed) + 1, np.int64)
        found = places[np.isin(anchors, repeated)]
        np.add.at(near, np.maximum(found - PERIOD + 1, 0), 1)
        np.add.at(near, found + 1, -1)
        return windows[np.cumsum(near)[: len(windows)] > 0]


def _counted(batch: pa.RecordBatch, found: list[np.ndarray]) -> pa.RecordBatch:
    """Rows for the hashes of a batch's texts.

    A hash that occurs more than once in the batch is known to repeat: its
    texts list it in `sure`, and a single row with its count tells the other
    batches. A hash of its own has a row with the text it is from. So however
    many documents share a passage, a batch sends one row for it.
    """
    text = np.repeat(np.arange(len(found)), list(map(len, found)))
    hashes = np.concatenate(found or [np.empty(0, np.int64)])
    different, place, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    owner = np.zeros(len(different), np.int64)
    owner[place] = text
    repeats = counts[place] > 1
    ends = np.cumsum(np.bincount(text[repeats], minlength=len(found)))
    sure = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(hashes[repeats]))
    with_sure = np.flatnonzero(np.diff(np.r_[0, ends]))
    columns = [
        pa.concat_arrays([pa.array(different), pa.array(with_sure)]),
        batch["place"].take(pa.array(np.r_[owner, with_sure])),
        pa.concat_arrays([pa.array(counts), pa.array(np.zeros(len(with_sure), np.int64))]),
        pa.concat_arrays([pa.nulls(len(different), sure.type), sure.take(pa.array(with_sure))]),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["key", "place", "n", "sure"])


def _repeated(rows: DataFrame) -> DataFrame:
    """place and those of its hashes that occur more than once in all texts."""
    same = Window.partitionBy("key", F.col("sure").isNull())
    told = rows.withColumn("total", F.sum("n").over(same)).where("sure IS NOT NULL OR (n = 1 AND total > 1)")
    lists = F.collect_list(F.coalesce("sure", F.array("key")))
    return told.groupBy("place").agg(F.flatten(lists).alias("hashes"))


def _place(docs: DataFrame) -> Column:
    """A number, never null, by which a text meets its hashes again: the id where that is a number.

    Texts may share a place: each then sees the other's hashes too, which it only looks up its own in.
    """
    number = isinstance(docs.schema["doc_id"].dataType, IntegralType)
    return F.coalesce(F.col("doc_id").cast("long") if number else F.xxhash64("doc_id", "text"), F.xxhash64("text"))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every row of `docs` (doc_id, text) without the words of passages that repeat.

    Returns doc_id, n_words, n_removed and kept (the words left, joined by one
    space). A word goes if it lies in a window of `window` words that also
    starts elsewhere, in the same text or another; all windows are judged on
    the input. Null texts have no words. Repeated rows are each other's copies.
    `window` must be longer than PERIOD. Windows are compared by 64-bit hashes:
    among 10^12 of them, about 3 in 10^8 are taken for another one.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), _place(docs).alias("place"))

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(window)
        for rows in batches:
            yield _counted(rows, [hasher.anchors(hasher.words(t.as_py())[1])[1] for t in rows["text"]])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(window)
        for rows in batches:
            pairs = zip(rows["text"], rows["hashes"])
            yield _counted(rows, [hasher.windows_around(hasher.words(t.as_py())[1], h.values.to_numpy()) for t, h in pairs])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(window)
        for rows in batches:
            sizes, removed, kept = [], [], []
            for text, hashes in zip(rows["text"], rows["hashes"]):
                words = (text.as_py() or b"").split()
                gone = np.zeros(len(words) + 1, np.int64)
                if hashes.is_valid:
                    runs = run_hashes(hasher.words(text.as_py())[1], window, hasher.powers)
                    starts = np.flatnonzero(np.isin(runs, hashes.values.to_numpy()))
                    np.add.at(gone, starts, 1)
                    np.add.at(gone, starts + window, -1)
                gone = np.cumsum(gone)[:-1] > 0
                sizes.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if removed[-1] else b" ".join(words))
            columns = [rows["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "kept"])

    # Both joins deal the texts by place; as parts of one plan they share that shuffle.
    anchored = texts.join(_repeated(texts.mapInArrow(find_anchors, ROWS)), "place")
    windows = texts.join(_repeated(anchored.mapInArrow(extend, ROWS)), "place", "left")
    cleaned = windows.mapInArrow(remove, f"doc_id {kind}, n_words long, n_removed long, kept binary")
    return cleaned.withColumn("kept", F.col("kept").cast("string"))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go, with a digest of the rest."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
