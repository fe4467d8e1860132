"""Every stage and the whole pipeline on repeated rows, empty tables and columns named like internal ones. Texts are made up for the tests."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corridor.llm import mixing, nearest_neighbours, toxicity

NAMES = ["_size", "_taken", "_words", "_number", "_id_hash", "_text_hash", "_copies", "highest", "extra_columns", "kept", "a.b"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"`{n}` string" for n in NAMES)


def text(seed, words=120):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text(i), "en", "ab"[i % 2], 0, *NAMES) for i in range(40)]
    rows += [rows[0], rows[0], (50, None, None, None, None, *NAMES), (51, "", "en", "a", 0, *[None] * len(NAMES)), (None, text(99), "en", "a", 0, *NAMES)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_on_odd_tables(spark, docs, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(spark, docs.limit(0), "").count() == 0
    found = stage(spark, docs, "")
    if name != "packing":
        assert found.columns == docs.columns
        assert all(r[5:] in (tuple(NAMES), (None,) * len(NAMES)) for r in map(tuple, found.collect()))
    assert found.count() > 0


def test_pipeline(spark, docs, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    sequences = corpus_pipeline.run(spark, scratch_dir)
    kept = {r.doc_id for r in sequences.select("doc_id").distinct().collect()}
    # The mix takes one and a half times the words there are, so all good documents are used.
    assert set(range(40)) <= kept and not kept & {50, 51}


def test_repeated_rows_get_all_words_of_the_mix(docs):
    taken = Counter()
    for r in mixing.mix_sources(docs).collect():
        taken[r.doc_id] += r.taken
    used = mixing.mixed_documents(docs).groupBy("doc_id").agg(F.sum(mixing.word_count()).alias("n")).collect()
    assert {r.doc_id: r.n for r in used} == {i: n for i, n in taken.items() if n}


def test_columns_named_like_scores(docs):
    found = toxicity.toxicity_scores(docs.withColumn("score", F.lit("old")), None)
    assert found.columns == [c for c in docs.columns if c != "text"] + ["score", "predicted"]


def test_no_neighbours_without_vectors(spark):
    vectors = spark.createDataFrame([(1, None), (2, [0.0, 0.0]), (3, [float("nan"), 1.0])], "vec_id long, embedding array<float>")
    for table in (vectors, vectors.limit(0)):
        assert nearest_neighbours.nearest_neighbours(table, F.lit(True)).count() == 0
