"""Neighbours, shards and chat formats against plain versions. All rows are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from corridor.llm import chat_format, nearest_neighbours, sharding


def test_neighbours_reach_recall(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 16))
    vectors[700:760] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (5300, [None] * 16), (None, vectors[1].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()
    hits = 0
    for q in range(0, 1500, 50):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        nearest = [i for i in np.lexsort((np.arange(1500), distance)) if i != q][:10]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11)) and all(r.score == distance[r.vec_id] for r in own)
        hits += len(set(nearest) & {r.vec_id for r in own})
        if q in (0, 700, 750):
            assert [r.vec_id for r in own] == nearest
    assert len(found) == 300 and hits >= 270


def test_shards_have_equal_bytes(spark):
    rows = [(i, "x" * (i * 37 % 200) if i % 9 else None, ["en", "de", None][i % 3], f"s{i % 4}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = sharding.kd_shards(docs, 7).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 2000 and sorted(sizes.index) == list(range(7)) and sizes.max() - sizes.min() <= 3 * 216
    assert all(sorted(s) == list(range(len(s))) for _, s in found.groupby("shard")["slot"])
    assert sharding.kd_shards(docs.limit(0)).count() == 0


def test_shards_separate_sources_with_a_common_start(spark):
    starts = ["https://www.example.org/a", "https://www.example.org/b", "http://example.org/c", "http://example.org/d"]
    rows = [(i, f"{i:05d}" * 20, "en", starts[i % 4]) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = sharding.kd_shards(docs, 4).join(docs.select("doc_id", "source"), "doc_id")
    assert found.select("shard", "source").distinct().count() == 4


def read_back(table):
    chats = chat_format.format_chats(chat_format.canonical_turns(table))
    return [[tuple(t) for t in r.turns] for r in chats.select(chat_format.read_turns(chat_format.formatted_text()).alias("turns")).collect()]


def test_layouts_become_the_same_turns(spark):
    expected = [[("user", "</s>[INST] a\\b"), ("assistant", "<|x|>")]]
    a, b = expected[0][0][1], expected[0][1][1]
    tables = [
        spark.createDataFrame([(1, a, b, "extra")], "conv_id int, prompt string, completion string, role string"),
        spark.createDataFrame([(1, a, None, b)], "conv_id int, instruction string, input string, output string"),
        spark.createDataFrame([(1, [("user", a), ("assistant", b)])], "conv_id int, messages array<struct<role string, content string>>"),
        spark.createDataFrame([(1, [("user", a), ("assistant", b)])], "conv_id int, conversations array<struct<`from` string, value string>>"),
        spark.createDataFrame([(1, 5, "assistant", b), (1, 2, "user", a)], "conv_id int, turn int, role string, text string"),
    ]
    for table in tables:
        assert read_back(table) == expected
    # The conversation's key is no part of the fingerprint.
    paths = frozenset(chat_format.field_paths(tables[-1].schema)) - {"conv_id"}
    assert chat_format.MAPPINGS[chat_format.fingerprint(paths)] is chat_format.choose_layout(tables[-1].schema)
    with pytest.raises(ValueError):
        chat_format.canonical_turns(spark.range(1))


def test_escaping_is_reversible(spark):
    turns = [("ro|", "\\</s>\\"), ("|>", ">x</s"), ("assistant", "<"), ("s", "<|<|im|>\\\\<<SYS>><</SYS>>[[INST]"), ("", ""), ("\n", "$1\\$")]
    table = spark.createDataFrame([(1, turns), (2, [])], "conv_id int, messages array<struct<role string, content string>>")
    assert sorted(read_back(table)) == sorted([turns, []])
