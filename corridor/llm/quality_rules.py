"""Quality rules: fixed limits, then robust outliers among documents of one language and source.

Each document becomes a short vector of transformed text statistics. For each
language and source a minimum covariance determinant estimate is fitted: the
mean and covariance of the most central half of its documents. Concentration
steps refine several starts, and the one that ends with the smallest
determinant is taken. A document whose Mahalanobis distance from
that centre is beyond the cutoff is rejected. The junk that the estimate is
meant to find does not shift it, as long as it is a minority.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corridor.llm.common import ROW_KEY, keeps_extra_columns, read_table, settled, with_row_key, without_rows

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
LATER_BYTES = bytes(range(0x80, 0xC0))  # bytes of a UTF-8 character after its first

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_exclaim"]

# Transformed statistics: (name, column expression, least standard deviation).
# A statistic may be constant in clean text; the least deviation keeps the
# covariance invertible and says how far from such a constant is still normal.
FEATURES = [
    ("word_length", "ln((word_chars + 5) / (n_words + 1))", 0.05),
    ("symbols", "sqrt(n_symbols / (n_words + 1))", 0.05),
    ("dup_lines", "sqrt(n_dup_lines / (n_lines + 1))", 0.15),
    ("repeats", "sqrt(n_repeat_words / (n_words + 1))", 0.15),
    ("upper", "sqrt(n_upper / (word_chars + 1))", 0.05),
    ("exclaim", "sqrt(n_exclaim / (n_words + 1))", 0.05),
]
CENTRAL_SHARE = 0.5
MIDDLE_HALF = 1.349  # width of the middle half of a normal distribution, in standard deviations
STEPS = 3
PRIOR_DOCUMENTS = 50  # weight of the whole language in the estimate of one source
CUTOFF = 60.0  # squared distance


def repeated_window_words(words: list[bytes], size: int = 3) -> int:
    """Number of words that lie in a window of `size` words found more than once in the text."""
    if len(words) <= size:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    if len(known) == len(words):
        return 0
    n = len(words) - size + 1
    window = ids[:n]
    for k in range(1, size):
        if int(window.max()) * len(known) >= 2**62:
            window = np.unique(window, return_inverse=True)[1]
        window = window * len(known) + ids[k : k + n]
    order = np.argsort(window)
    ranked = window[order]
    equal = ranked[1:] == ranked[:-1]
    repeated = np.zeros(n, bool)
    repeated[order[1:][equal]] = True
    repeated[order[:-1][equal]] = True
    covered = np.zeros(len(words), bool)
    for k in range(size):
        covered[k : k + n] |= repeated
    return int(covered.sum())


def count_text(text: bytes | None) -> tuple[int, ...]:
    """The counts named in COUNTS; a null text counts as an empty one."""
    if not text:
        return (0,) * len(COUNTS)
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip(SPACES)]
    return (
        len(words),
        len(text.translate(None, SPACES + LATER_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        len(lines),
        len(text) - len(text.translate(None, UPPER)),
        text.count(b"!"),
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, row key, lang, source and the counts of each document's whole text."""
    kept = with_row_key(docs).select("doc_id", *ROW_KEY, "lang", "source", F.col("text").cast("binary").alias("text"))
    named = kept.drop("text").schema
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in named) + "".join(f", {c} long" for c in COUNTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            counted = np.array([count_text(t.as_py()) for t in rows["text"]], np.int64).reshape(-1, len(COUNTS))
            columns = [rows[f.name] for f in named] + [pa.array(c) for c in counted.T]
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in named] + COUNTS)

    return kept.mapInArrow(count, schema)


def _distance(size: int) -> F.Column:
    """Squared Mahalanobis distance of x from `centre` under `inverse` (row-major)."""
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(size)]
    return sum(F.col("inverse")[i * size + j] * off[i] * off[j] for i in range(size) for j in range(size))


def _measured(vectors: DataFrame, model: DataFrame, size: int) -> DataFrame:
    """`vectors` with their distance from the centre of their language and source, once for each start in `model`."""
    near = vectors["lang"].eqNullSafe(model["m_lang"]) & vectors["source"].eqNullSafe(model["m_source"])
    return vectors.join(model, near, "left").withColumn("distance", _distance(size)).drop("m_lang", "m_source", "centre", "inverse", "log_det")


def _starts(passed: DataFrame, floors: list[float]) -> DataFrame:
    """Three first guesses for each language and source, without correlations.

    Medians with the least deviations, medians with the spread of the middle
    half, and plain means and deviations.
    """
    x = [F.col("x")[i] for i in range(len(floors))]
    found = passed.groupBy(F.col("lang").alias("m_lang"), F.col("source").alias("m_source")).agg(
        F.array(*[F.percentile_approx(v, [0.25, 0.5, 0.75], 1000) for v in x]).alias("q"),
        F.array(*map(F.avg, x)).alias("mean"), F.array(*map(F.stddev_pop, x)).alias("deviation"),
    )
    zero, size = F.lit(0.0), len(floors)

    def start(name: str, centre: Column, deviations: list[Column]) -> Column:
        inverse = [1 / (d * d) if i == j else zero for i, d in enumerate(deviations) for j in range(size)]
        return F.struct(F.lit(name).alias("start"), centre.alias("centre"), F.array(*inverse).alias("inverse"))

    least, medians = list(map(F.lit, floors)), F.transform("q", lambda q: q[1])
    middle = [F.greatest(f, (F.col("q")[i][2] - F.col("q")[i][0]) / MIDDLE_HALF) for i, f in enumerate(least)]
    plain = [F.greatest(f, F.col("deviation")[i]) for i, f in enumerate(least)]
    starts = [start("least", medians, least), start("middle", medians, middle), start("plain", F.col("mean"), plain)]
    return settled(found.select("m_lang", "m_source", F.explode(F.array(*starts)).alias("s")).select("m_lang", "m_source", "s.*"))


def _fitted(central: DataFrame, floors: list[float]) -> DataFrame:
    """One row for each language, source and start: centre and inverse covariance of its central documents.

    The language's central documents count as PRIOR_DOCUMENTS further ones,
    so a source with few documents leans on its language.
    """
    size = len(floors)
    x = [F.col("x")[i] for i in range(size)]
    products = [x[i] * x[j] for i in range(size) for j in range(size)]
    sums = central.groupBy("lang", "source", "start").agg(
        F.count("*").cast("double").alias("n"), F.array(*map(F.sum, x)).alias("s"), F.array(*map(F.sum, products)).alias("q")
    )
    language = Window.partitionBy("lang", "start")
    total = F.sum("n").over(language)
    pooled = lambda c, k: F.array(*[F.sum(F.col(c)[i]).over(language) / total for i in range(k)])
    moments = sums.withColumns({"ls": pooled("s", size), "lq": pooled("q", size * size)})
    least = np.diag(np.square(floors))

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for r in rows.itertuples():
                weight = r.n + PRIOR_DOCUMENTS
                centre = (np.array(r.s) + PRIOR_DOCUMENTS * np.array(r.ls)) / weight
                second = (np.array(r.q) + PRIOR_DOCUMENTS * np.array(r.lq)) / weight
                spread = second.reshape(size, size) - np.outer(centre, centre) + least
                out.append((r.lang, r.source, r.start, centre, np.linalg.inv(spread).ravel(), np.linalg.slogdet(spread)[1]))
            yield pd.DataFrame(out, columns=["m_lang", "m_source", "start", "centre", "inverse", "log_det"])

    kinds = {f.name: f.dataType.simpleString() for f in central.select("lang", "source").schema}
    schema = f"m_lang {kinds['lang']}, m_source {kinds['source']}, start string, centre array<double>, inverse array<double>, log_det double"
    return settled(moments.mapInPandas(invert, schema))


def judge_documents(docs: DataFrame, cutoff: float = CUTOFF, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """A verdict on every row of `docs` (doc_id, text, lang, source).

    Returns doc_id, row key, the counts, base_failed (under `min_words`
    words, or more than `max_repeat_percent` percent of them in repeated
    three-word windows), distance (squared, robust) and kept. A null text is
    an empty one; null languages and sources form groups of their own;
    repeated rows each get the same verdict; an empty table gives no rows.
    The estimates use the documents that pass the fixed limits.
    """
    floors = [least for *_, least in FEATURES]
    size = len(FEATURES)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    vectors = settled(
        text_statistics(docs)
        .withColumn("base_failed", failed)
        .withColumn("x", F.array(*[F.expr(e).cast("double") for _, e, _ in FEATURES]))
    )
    passed = vectors.where(~F.col("base_failed"))
    model = _starts(passed, floors)
    for _ in range(STEPS):
        measured = _measured(passed, model, size)
        limits = settled(
            measured.groupBy(F.col("lang").alias("m_lang"), F.col("source").alias("m_source"), F.col("start").alias("m_start")).agg(
                F.percentile_approx("distance", CENTRAL_SHARE, 1000).alias("limit")
            )
        )
        near = measured["lang"].eqNullSafe(limits["m_lang"]) & measured["source"].eqNullSafe(limits["m_source"]) & (F.col("start") == F.col("m_start"))
        model = _fitted(measured.join(limits, near).where("distance <= limit"), floors)
    tightest = F.min_by(F.struct("centre", "inverse"), F.struct("log_det", "start")).alias("best")
    model = settled(model.groupBy("m_lang", "m_source").agg(tightest)).select("m_lang", "m_source", "best.*")
    judged = _measured(vectors, model, size).select("doc_id", *ROW_KEY, *COUNTS, "base_failed", "distance")
    return judged.withColumn("kept", F.coalesce(~F.col("base_failed") & (F.col("distance") <= cutoff), F.lit(False)))


@keeps_extra_columns
def keep_good_documents(docs: DataFrame, **limits: float) -> DataFrame:
    """The rows of `docs` that the rules keep, with all their columns."""
    return without_rows(docs, judge_documents(docs, **limits).where("not kept")).select(docs.columns)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    judged = judge_documents(read_table(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "distance")
