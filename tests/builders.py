"""Small input tables built in the tests, written as a folder the queries can read.

The group memberships, aliases, labels and codes below are made up for the tests.
"""

import os

from corridor.sources.schemas import INPUT_SCHEMAS

GROUPS = [
    ("excluded", "World", None),
    ("excluded", "Andorra ", None),
    ("customs_union", "France", None),
    ("customs_union", "Germany", None),
    ("customs_union", "Italy", None),
    ("former_member", "United Kingdom", 2021),
    ("fob_reporter", "Canada", None),
    ("bypass", "Rest of World", None),
]

ALIASES = [
    ("flows", "USA", "United States"),
    ("flows", "USA", "United States"),
    ("tariffs", "Korea, Rep.", "South Korea"),
    ("freight", "United States of America", "United States"),
]


def frame(spark, table, rows):
    return spark.createDataFrame(rows, INPUT_SCHEMAS[table])


def write_tables(spark, folder, **tables):
    """Write each given table (rows in declared column order) plus defaults for the rest."""
    defaults = {
        "heading_labels": [("0101", "Live horses")],
        "product_labels": [("010110", "Horses")],
        "country_codes": [("United States", "USA"), ("Canada", "CAN"), ("france", "FRA")],
        "country_aliases": ALIASES,
        "country_groups": GROUPS,
        "trade_flows": [],
        "tariff_lines": [],
        "freight_rates": [],
    }
    defaults.update(tables)
    for name, rows in defaults.items():
        df = frame(spark, name, rows)
        if name == "trade_flows":
            from pyspark.sql import functions as F

            df = df.withColumn("flow_code", F.lit("M")).withColumn("qty_unit", F.lit("kg")).withColumn(
                "qty", F.lit(None).cast("double")
            )
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
