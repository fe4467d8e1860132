"""The focal country's export totals, ranks and yearly basket of headings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corridor.config import DEFAULT_RULES, Rules
from corridor.functions.columns import heading, rank_caption


def focal_product_totals(final: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Focal country's FOB exports per (year, hs6), all importers and repeated rows included."""
    return (
        final.where(F.col("exporter") == rules.focal)
        .groupBy("year", "hs6")
        .agg(F.sum("fob").alias("fob"))
    )


def focal_heading_totals(final: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Focal country's FOB exports per (year, hs4), heading 9999 included."""
    return (
        final.where(F.col("exporter") == rules.focal)
        .groupBy("year", heading("hs6").alias("hs4"))
        .agg(F.sum("fob").alias("fob"))
    )


def _yearly_order(code: str):
    # Descending value, ties by ascending code; one row per product and year,
    # so a year's partition holds at most one row per product code.
    return Window.partitionBy("year").orderBy(F.col("fob").desc_nulls_last(), F.col(code).asc())


def product_ranks(product_totals: DataFrame) -> DataFrame:
    """Rank of each focal HS6 export in its year, with a caption."""
    ranked = product_totals.withColumn("hs6_rank", F.row_number().over(_yearly_order("hs6")))
    return ranked.select("year", "hs6", "fob", "hs6_rank", rank_caption("hs6_rank", "HS6").alias("caption"))


def heading_ranks(heading_totals: DataFrame) -> DataFrame:
    """Rank of each focal HS4 export in its year (heading 9999 included), with a caption."""
    ranked = heading_totals.withColumn("hs4_rank", F.row_number().over(_yearly_order("hs4")))
    return ranked.select("year", "hs4", "fob", "hs4_rank", rank_caption("hs4_rank", "HS4").alias("caption"))


def export_basket(heading_totals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each year's ``basket_size`` largest focal export headings, excluded headings left out.

    The cut is a per-year top-k, which Spark plans as a window group limit:
    each task keeps only its k best rows per year before the exchange.
    """
    ranked = heading_totals.where(~F.col("hs4").isin(list(rules.excluded_headings))).withColumn(
        "basket_rank", F.row_number().over(_yearly_order("hs4"))
    )
    return ranked.where(F.col("basket_rank") <= rules.basket_size).select("year", "hs4", "fob", "basket_rank")


def basket_flows(final: DataFrame, basket: DataFrame) -> DataFrame:
    """Final flows of every exporter under the year's basket headings, with hs4 and cif.

    The basket holds at most ``basket_size`` rows a year, so it is broadcast.
    """
    keys = F.broadcast(basket.select("year", "hs4"))
    return (
        final.withColumn("hs4", heading("hs6"))
        .join(keys, ["year", "hs4"], "left_semi")
        .select(
            "exporter", "importer", "year", "hs6", "hs6_desc", "freight", "tau", "fob", "kg", "hs4",
            (F.col("fob") + F.col("freight")).alias("cif"),
        )
    )


def basket_changes(basket: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Headings entering or leaving the basket between consecutive years."""
    after = basket.select("year", "hs4", F.col("basket_rank").alias("rank_after"))
    before = basket.select((F.col("year") + 1).alias("year"), "hs4", F.col("basket_rank").alias("rank_before"))
    first, last = min(rules.years), max(rules.years)
    both = before.join(after, ["year", "hs4"], "full_outer")
    changed = both.where(
        (F.col("year") > first) & (F.col("year") <= last)
        & (F.col("rank_before").isNull() != F.col("rank_after").isNull())
    )
    return changed.select(
        "year",
        "hs4",
        F.when(F.col("rank_before").isNull(), F.lit("entered")).otherwise(F.lit("left")).alias("change"),
        "rank_before",
        "rank_after",
    )


def focal_export_growth(heading_totals: DataFrame) -> DataFrame:
    """Year-on-year change of the focal country's exports per heading."""
    prev = heading_totals.select((F.col("year") + 1).alias("year"), "hs4", F.col("fob").alias("fob_prev"))
    df = heading_totals.join(prev, ["year", "hs4"], "left")
    growth = F.when(F.col("fob_prev") > 0, F.col("fob") / F.col("fob_prev") - F.lit(1.0))
    return df.select("year", "hs4", "fob", "fob_prev", growth.alias("growth"))


def product_descriptions(basket_rows: DataFrame) -> DataFrame:
    """One text per (year, hs6): that of the row with the smallest (exporter, importer).

    Among rows sharing that pair, the smallest non-null text wins, NULL only if
    all are NULL. A ``min`` over a struct is combined map-side, so a product
    sold on many lanes never gathers its rows in one place.
    """
    pick = F.min(F.struct("exporter", "importer", F.col("hs6_desc").isNull().alias("_null"), "hs6_desc"))
    return (
        basket_rows.groupBy("year", "hs6")
        .agg(pick.alias("_p"))
        .select("year", "hs6", F.col("_p.hs6_desc").alias("hs6_desc"))
    )
