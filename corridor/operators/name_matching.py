"""Harmonized names for country spellings that no alias covers.

Such a spelling matches nothing in the other sources, so its trade drops out
without a trace. The job only reads the audit of spellings, a few hundred rows
whatever the size of the deliveries.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from corridor.config import DEFAULT_RULES, Rules

# One wrong character in a shorter name may well be another country.
MIN_MISSPELT = 5


def fold_name(name: str) -> str:
    """``name`` in lower case, without combining marks and without spare white space."""
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).casefold())
    return " ".join("".join(c for c in folded if not unicodedata.category(c).startswith("M")).split())


@F.pandas_udf(StringType())
def folded(names: pd.Series) -> pd.Series:
    return names.map(fold_name, na_action="ignore")


def _one_character_less(text: str) -> Column:
    """``text`` itself and every string left when one character is taken out.

    Two texts that differ by one character have one of these in common.
    """
    return F.expr(
        f"array_distinct(concat(array({text}), transform(sequence(1, greatest(length({text}), 1)), "
        f"i -> concat(substring({text}, 1, i - 1), substring({text}, i + 1)))))"
    )


def known_names(aliases: DataFrame, groups: DataFrame, codes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct harmonized ``name``: names of aliases, members of groups, and coded names that are no alias."""
    excluded = groups.where(F.col("group_name") == rules.excluded_group).select(F.col("country").alias("name"))
    coded = codes.select("name").join(aliases.select(F.col("alias").alias("name")), "name", "left_anti").join(excluded, "name", "left_anti")
    members = groups.where(F.col("group_name") != rules.excluded_group).select(F.col("country").alias("name"))
    return aliases.select("name").union(members).union(coded).distinct()


def country_name_matches(
    audit: DataFrame, aliases: DataFrame, groups: DataFrame, codes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """A proposed name for each audited spelling that is not excluded, known or an alias of its source.

    ``kind`` tells how it was found: the same spelling but for case, accents
    and white space ('same'), an excluded area so spelt ('excluded'), or a
    spelling one character away ('misspelt'). Spellings that fit several names
    get none.
    """
    known = known_names(aliases, groups, codes, rules)
    aliased = aliases.select("source", F.col("alias").alias("raw_name"))
    unmatched = (
        audit.where(~F.col("excluded")).select("source", "raw_name", "rows")
        .join(known.withColumnRenamed("name", "raw_name"), "raw_name", "left_anti")
        .join(aliased, ["source", "raw_name"], "left_anti")
        .withColumn("folded", folded("raw_name"))
    )
    spellings = known.select(F.col("name").alias("spelling"), "name").union(aliases.select("alias", "name"))
    spellings = spellings.select(folded("spelling").alias("spelling"), "name").distinct()
    excluded = groups.where(F.col("group_name") == rules.excluded_group).select(folded("country").alias("spelling"), F.col("country").alias("name"))

    same = unmatched.join(spellings, F.col("folded") == F.col("spelling")).withColumn("step", F.lit(1))
    outside = unmatched.join(excluded, F.col("folded") == F.col("spelling")).withColumn("step", F.lit(2))
    close = (
        unmatched.where(F.length("folded") >= MIN_MISSPELT).withColumn("part", F.explode(_one_character_less("folded")))
        .join(spellings.withColumn("part", F.explode(_one_character_less("spelling"))), "part")
        .where(F.levenshtein("folded", "spelling") == 1)
        .withColumn("step", F.lit(3))
    )
    columns = ["source", "raw_name", "step", "name"]
    found = same.select(columns).union(outside.select(columns)).union(close.select(columns))
    by_step = found.groupBy("source", "raw_name", "step").agg(F.min("name").alias("match"), F.max("name").alias("_other"))
    first = by_step.groupBy("source", "raw_name").agg(F.min(F.struct("step", "match", "_other")).alias("_first"))
    single = F.col("_first.match") == F.col("_first._other")
    kinds = F.element_at(F.array(F.lit("same"), F.lit("excluded"), F.lit("misspelt")), F.col("_first.step"))
    return unmatched.join(first, ["source", "raw_name"], "left").select(
        "source", "raw_name",
        F.when(single, kinds).otherwise("none").alias("kind"),
        F.when(single, F.col("_first.match")).alias("match"),
        "rows",
    )
