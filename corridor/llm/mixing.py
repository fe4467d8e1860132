"""Mixing sources to target weights by weighted random order.

Every document draws an exponential number that is divided by its quality
weight (Efraimidis and Spirakis). Sorted by that number, any first part of a
source is a random sample in which better documents come first more often.
A source whose target exceeds its size is taken whole as often as it fits;
the rest of the target is filled from the start of the random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corridor.llm.common import ROW_KEY, keeps_extra_columns, read_table, running_totals, settled, with_row_key

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>{}\[\]!]"
WEIGHTS = (5, 2, 1)  # by rank of the source's name, repeating
SHARE = 1.5  # words of the mix for each word of the input
MOST = 2.0  # times that a document may be used
SEED = 17


def word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Add `target` to one row per source (source, source_size).

    Sources share `share` times all words by weight. None gets more than
    `most` times its size; what it can't take goes to the others by weight.
    The source that reaches its limit first has the least size for its
    weight, so running sums in that order tell which ones do.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    pick = F.array(*map(F.lit, weights))[((F.row_number().over(named) - 1) % len(weights)).cast("int")]
    weighed = sizes.withColumn("weight", pick.cast("double")).withColumn("most", most * F.col("source_size"))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    so_far, everything = order.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy()
    words = share * F.sum("source_size").over(everything)
    lighter = F.sum("weight").over(everything) - F.sum("weight").over(so_far)
    full = F.sum("most").over(so_far) + F.col("most") / F.col("weight") * lighter <= words
    marked = weighed.withColumns({"words": words, "full": full})
    left = F.col("words") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    shared = F.col("weight") * left / F.nullif(open_weight, F.lit(0.0))
    target = F.when(F.col("full"), F.col("most")).otherwise(F.least("most", shared))
    return marked.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """How many words of every row of `docs` (doc_id, text, source) the mix takes.

    Returns doc_id, row key, source, size (words), source_size, target and
    taken; repeats count. The document at which a source reaches its target is
    taken in part. The order depends on the seed, the id and the text alone, so
    reruns agree. Null sources form a source of their own, the last by name; a
    null or empty text has no words; an empty table gives no rows.
    """
    symbols = F.coalesce(F.regexp_count("text", F.lit(SYMBOL)), F.lit(0))
    sized = settled(
        with_row_key(docs)
        .select("doc_id", *ROW_KEY, "source", word_count().alias("size"), symbols.alias("symbols"))
        .withColumn("quality", (F.col("size") + 1) / (F.col("size") + F.col("symbols") + 1))
        .withColumn("uniform", (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *ROW_KEY), 11) + 0.5) / 2.0**53)
        .withColumn("draw", -F.log("uniform") / F.col("quality"))
        .drop("symbols", "quality", "uniform")
    )
    targets = settled(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))
    ordered = running_totals(sized, ["source"], [F.col("draw"), *map(F.col, ROW_KEY)], "size", "before")
    named = targets.withColumnRenamed("source", "_source")
    joined = ordered.join(named, ordered["source"].eqNullSafe(named["_source"]))
    goal = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0).cast("long")
    part = F.greatest(F.lit(0), F.least("size", goal - epochs * F.col("source_size") - F.col("before")))
    taken = (epochs * F.col("size") + part).alias("taken")
    return joined.select("doc_id", *ROW_KEY, "source", "size", "source_size", "target", taken)


@keeps_extra_columns
def mixed_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """`docs` with all its columns, each row as often as the mix uses it; a part used is the text's first words.

    Rows that are equal in doc_id, text and source share out evenly what the mix takes of them.
    """
    key = [*ROW_KEY, "_source_hash"]
    source = F.xxhash64("source").alias("_source_hash")
    taken = mix_sources(docs, seed).groupBy(*ROW_KEY, source).agg(
        F.max("size").alias("_size"), F.sum("taken").alias("_all"), F.count("*").alias("_copies")
    )
    used = with_row_key(docs).withColumn("_source_hash", F.xxhash64("source")).join(taken.where("_all > 0"), key)
    # The copies are numbered in any order: only how many there are of them matters.
    number = F.when(F.col("_copies") == 1, 0).otherwise(F.row_number().over(Window.partitionBy(key).orderBy(F.lit(0))) - 1)
    used = used.withColumn("_taken", F.expr("_all div _copies")).withColumn("_number", number)
    used = used.withColumn("_taken", F.col("_taken") + (F.col("_number") < F.col("_all") % F.col("_copies")).cast("long")).where("_taken > 0")
    whole = F.expr("transform(sequence(1, ceil(_taken / _size)), i -> least(_size, _taken - (i - 1) * _size))")
    cut = f"array_join(slice(regexp_extract_all(text, r'{WORD}[\\x20\\x09-\\x0D]*', 0), 1, cast(_words AS int)), '')"
    text = F.when(F.col("_words") == F.col("_size"), F.col("text")).otherwise(F.expr(cut))
    return used.withColumn("_words", F.explode(whole)).withColumn("text", text).select(docs.columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document."""
    return mix_sources(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")
