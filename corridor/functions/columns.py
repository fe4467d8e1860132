"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def heading(hs6="hs6") -> Column:
    """HS4 heading: the first four characters of the product code, as stored."""
    return F.substring(col(hs6), 1, 4)


def reported_year(period="period") -> Column:
    """The reported period as a year, if it is a plain decimal number and whole: ``'2019'`` or ``'2019.0'``."""
    plain = F.col(period).cast("string").rlike(r"^\s*[0-9]+([.][0-9]*)?\s*$")
    number = F.when(plain, F.expr(f"try_cast({period} AS DOUBLE)"))
    return F.when((number == F.floor(number)) & (number < 10_000), number.cast("int"))


def period_matches(period="period", batch_year="batch_year") -> Column:
    """True when the reported period, read as a number, equals the delivery year.

    ``'2019'`` and ``'2019.0'`` both match 2019; junk, null and other years do
    not. Only plain decimal numbers are read: a cast alone would also take
    ``'2019d'`` or a hexadecimal number. The comparison is on doubles, so only
    whole numbers can match.
    """
    as_number = period
    if isinstance(period, str):
        plain = F.col(period).cast("string").rlike(r"^\s*[0-9]+([.][0-9]*)?\s*$")
        as_number = F.when(plain, F.expr(f"try_cast({period} AS DOUBLE)"))
    return F.coalesce(as_number == col(batch_year).cast("double"), F.lit(False))


def per_kg(value, kg="kg") -> Column:
    """Value per kilogram; NULL when the weight is zero or missing."""
    return F.try_divide(col(value), col(kg))


def ordinal_suffix(n) -> Column:
    """English ordinal suffix: 1st, 2nd, 3rd, 4th, 11th, 12th, 13th, 21st, 112th."""
    n = col(n)
    return (
        F.when((n % 100 >= 11) & (n % 100 <= 13), F.lit("th"))
        .when(n % 10 == 1, F.lit("st"))
        .when(n % 10 == 2, F.lit("nd"))
        .when(n % 10 == 3, F.lit("rd"))
        .otherwise(F.lit("th"))
    )


def rank_caption(rank, level: str) -> Column:
    """'Most exported HS6 product' for rank 1, else e.g. '2nd most exported HS6 product'."""
    rank = col(rank)
    tail = f" most exported {level} product"
    return F.when(rank == 1, F.lit(f"Most exported {level} product")).otherwise(
        F.concat(rank.cast("string"), ordinal_suffix(rank), F.lit(tail))
    )


def split_ready(aggregate: DataFrame, column: str) -> DataFrame:
    """An aggregate whose join on its own keys adaptive execution can split.

    Spark joins an aggregate right where it was computed, without a shuffle in
    between, and then leaves a hot key of the other side in one task. Writing
    the string key ``column`` as an expression hides that the rows are already
    in place, so they get a shuffle of their own. Only the aggregate, one row
    per key, is moved once more.
    """
    return aggregate.withColumn(column, F.concat(column, F.lit("")))
