"""Packing documents into training sequences by power-of-two decomposition.

A document's token ids are cut into pieces whose lengths are the powers of two
in its length, the longest first; lengths beyond the longest sequence repeat
it. Every piece is a sequence of its own, so none crosses documents and none
needs padding. Sequences of one length form a bucket, from which batches of
equal shape are drawn; the pieces of a slice of documents leave bucket by
bucket.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corridor.llm.common import read_table

LONGEST = 1024
END_ID = 0

# How the vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space between two other white space characters belongs to their run, and no cut may be made there.
INSIDE_SPACES = r"[\s\v\x{85}\pZ] ([\s\v\x{85}\pZ]|$)"
KNOWN_WORDS = 1_000_000  # encodings that a worker remembers
SPLIT_AT_ONCE = 4_000_000  # characters
LONG_WORD = 400  # from here on merging by the word is slow, and the whole-text tokenizer takes over


class WordEncoder:
    """Token ids of many texts at once; a word that returns is encoded once.

    A space before a word always starts a new token, so the words between
    spaces can be encoded apart. `ranks` and `tokenizer_json` are two files of
    one vocabulary.
    """

    def __init__(self, ranks: bytes, tokenizer_json: str):
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.by_word = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        self.by_text = Tokenizer.from_str(tokenizer_json)
        self.by_text.encode_special_tokens = True
        self.known: dict[str, bytes] = {}

    @classmethod
    def of_worker(cls, vocabulary: tuple[bytes, str]) -> WordEncoder:
        """The encoder of this worker process, which keeps what it knows for the next tasks."""
        kept = getattr(cls, "kept", None)
        if kept is None or kept[0] != vocabulary:
            kept = cls.kept = (vocabulary, cls(*vocabulary))
        return kept[1]

    def _encode(self, text: str) -> bytes:
        if len(text) > LONG_WORD and len(max(text.split(), key=len, default="")) > LONG_WORD:
            return array("I", self.by_text.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self.by_word.encode_ordinary(text)).tobytes()

    def _word(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            ids = self._encode(" " + word)
            if len(word) <= LONG_WORD:
                self.known[word] = ids
        return ids

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start (with the end as last entry)."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        whole = pc.match_substring_regex(texts, INSIDE_SPACES)
        words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        coded = words.flatten().dictionary_encode()
        first = words.offsets.to_numpy()[:-1] - words.offsets[0].as_py()
        starts = pc.if_else(whole, texts, words.flatten().take(pa.array(first)))
        ids = list(map(self._word, coded.dictionary.to_numpy(zero_copy_only=False)))
        ids += map(self._encode, starts.to_pylist())
        codes = coded.indices.to_numpy().astype(np.int64)
        codes[first] = len(coded.dictionary) + np.arange(len(texts))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        length = sizes[codes]
        ends = np.cumsum(length)
        at = np.repeat((np.cumsum(sizes) - sizes)[codes] - (ends - length), length)
        at += np.arange(len(at))
        return flat[at], np.r_[(ends - length)[first], len(at)]


def in_slices(texts: pa.StringArray, characters: int = SPLIT_AT_ONCE) -> Iterator[pa.StringArray]:
    """Consecutive parts of an array with about `characters` bytes each; a longer text is a part of its own."""
    total = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + characters, "right")))
        yield texts[at:end]
        at = end


def piece_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """The powers of two, at most `longest`, that add up to `tokens`, in falling order."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << b for b in reversed(range(longest.bit_length())) if rest >> b & 1]


def pack_documents(docs: DataFrame, vocabulary: tuple[bytes, str], longest: int = LONGEST, end_id: int = END_ID) -> DataFrame:
    """One row for each piece of every row of `docs` (doc_id, text); `longest` is a power of two.

    Returns doc_id, start (ids of the document before the piece), length,
    doc_tokens (with `end_id`, which ends each document), sequence_id, offset
    (0: a sequence is one piece) and ids (little-endian unsigned 32-bit). Null
    and empty texts are documents of the end id alone; repeated rows are
    packed each. Sequence ids are unique in a result, not consecutive.
    """
    kept = docs.select("doc_id", "text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordEncoder.of_worker(vocabulary), np.array([end_id], "<u4").tobytes()
        for rows in batches:
            done = 0
            for texts in in_slices(rows["text"].fill_null("")):
                flat, bounds = encoder.encode(texts)
                row, start, length, total, ids = [], [], [], [], []
                for i, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
                    found, at, tokens = flat[a:b].astype("<u4").tobytes() + end, 0, b - a + 1
                    for n in piece_lengths(tokens, longest):
                        row.append(done + i)
                        start.append(at)
                        length.append(n)
                        total.append(tokens)
                        ids.append(found[4 * at : 4 * (at + n)])
                        at += n
                done += len(texts)
                numbers = (pa.array(c, pa.int64()) for c in (start, length, total))
                columns = [rows["doc_id"].take(pa.array(row, pa.int64())), *numbers, pa.array(ids, pa.binary())]
                pieces = pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "doc_tokens", "ids"])
                yield pieces.take(pa.array(np.argsort(-np.array(length), kind="stable")))

    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = kept.mapInArrow(pack, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary")
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k") -> tuple[bytes, str]:
    """The two files of a byte-level vocabulary; the folder defaults to the one named by TOKENIZER_DIR."""
    path = Path(folder or os.environ["TOKENIZER_DIR"])
    return (path / f"{name}.tiktoken").read_bytes(), (path / f"{name}.json").read_text(encoding="utf-8")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of every document, with a checksum of their ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), read_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
