"""Country names: per-source aliases, group membership and ISO codes.

Country names are the join keys of the whole panel and are compared exactly:
case, spaces and Unicode form all matter. The dimension tables used here are of
fixed size, so they are broadcast to the fact tables instead of shuffling them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridor.config import DEFAULT_RULES, Rules


def alias_map(aliases: DataFrame, source: str) -> DataFrame:
    """(alias, name) pairs of one source; rows repeated in the table are copies."""
    return aliases.where(F.col("source") == source).select("alias", "name").distinct()


def rename_countries(
    df: DataFrame, aliases: DataFrame, source: str, columns: Iterable[str] = ("exporter", "importer")
) -> DataFrame:
    """Replace whole names equal to an alias of ``source``; other names pass unchanged.

    Every column is looked up in the same alias map, so Spark builds its
    broadcast once and reuses it for each column.
    """
    mapping = F.broadcast(alias_map(aliases, source))
    out = df
    for c in columns:
        left, right = out.alias("_l"), mapping.alias("_m")
        joined = left.join(right, F.col(f"_l.{c}") == F.col("_m.alias"), "left")
        out = joined.select(
            *[
                F.coalesce(F.col("_m.name"), F.col(f"_l.{x}")).alias(x) if x == c else F.col(f"_l.{x}").alias(x)
                for x in out.columns
            ]
        )
    return out


def group_members(groups: DataFrame, group: str) -> DataFrame:
    """Distinct countries of one group, as a one-column ``country`` frame."""
    return groups.where(F.col("group_name") == group).select("country").distinct()


def membership(groups: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per listed country with its group flags.

    Columns: country, customs_union, fob_reporter, bypass, excluded (booleans)
    and former_until (first year no longer a member, NULL if never one).
    """
    g = F.col("group_name")
    return groups.groupBy("country").agg(
        F.max(g == rules.customs_union_group).alias("customs_union"),
        F.max(g == rules.fob_reporter_group).alias("fob_reporter"),
        F.max(g == rules.bypass_group).alias("bypass"),
        F.max(g == rules.excluded_group).alias("excluded"),
        F.min(F.when(g == rules.former_member_group, F.col("until_year"))).alias("former_until"),
    )


def with_flags(
    df: DataFrame,
    groups: DataFrame,
    column: str,
    prefix: str,
    flags: Iterable[str],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add ``{prefix}{flag}`` columns describing the country in ``column``.

    Boolean flags of unlisted countries are False; ``former_until`` is NULL.
    All calls join the same membership table, whose broadcast Spark reuses.
    """
    flags = list(flags)
    left, right = df.alias("_l"), F.broadcast(membership(groups, rules)).alias("_g")
    joined = left.join(right, F.col(f"_l.{column}") == F.col("_g.country"), "left")
    added = []
    for f in flags:
        value = F.col(f"_g.{f}")
        if f != "former_until":
            value = F.coalesce(value, F.lit(False))
        added.append(value.alias(f"{prefix}{f}"))
    return joined.select(*[F.col(f"_l.{x}").alias(x) for x in df.columns], *added)


def is_member(df: DataFrame, groups: DataFrame, column: str, group: str, name: str) -> DataFrame:
    """Add a boolean column ``name``: is ``column`` a member of ``group``."""
    members = F.broadcast(group_members(groups, group)).alias("_g")
    joined = df.alias("_l").join(members, F.col(f"_l.{column}") == F.col("_g.country"), "left")
    return joined.select(
        *[F.col(f"_l.{x}").alias(x) for x in df.columns], F.col("_g.country").isNotNull().alias(name)
    )


def drop_members(df: DataFrame, groups: DataFrame, columns: Iterable[str], group: str) -> DataFrame:
    """Drop rows where any of ``columns`` equals, exactly, a country of ``group``."""
    members = F.broadcast(group_members(groups, group)).alias("_g")
    out = df
    for c in columns:
        out = out.alias("_l").join(members, F.col(f"_l.{c}") == F.col("_g.country"), "left_anti")
    return out


def iso_lookup(codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Exact and case-folded lookup tables of ISO alpha-3 codes.

    Several names may fold to the same lower-case form; the smallest code wins.
    """
    exact = codes.select(F.col("name").alias("_iso_name"), F.col("iso3").alias("_iso_exact"))
    folded = codes.groupBy(F.lower("name").alias("_iso_lower")).agg(F.min("iso3").alias("_iso_case"))
    return exact, folded


def with_iso3(df: DataFrame, codes: DataFrame, column: str, out: str, matched: str | None = None) -> DataFrame:
    """Add ``out`` = ISO code of ``column``: exact name match, else ignoring case, else NULL."""
    exact, folded = iso_lookup(codes)
    res = (
        df.join(F.broadcast(exact), df[column] == F.col("_iso_name"), "left")
        .join(F.broadcast(folded), F.lower(df[column]) == F.col("_iso_lower"), "left")
        .withColumn(out, F.coalesce(F.col("_iso_exact"), F.col("_iso_case")))
    )
    if matched:
        res = res.withColumn(
            matched,
            F.when(F.col("_iso_exact").isNotNull(), F.lit("exact"))
            .when(F.col("_iso_case").isNotNull(), F.lit("case"))
            .otherwise(F.lit("none")),
        )
    return res.drop("_iso_name", "_iso_exact", "_iso_lower", "_iso_case")
