"""Year-partitioned Parquet sinks.

Stage outputs (harmonized flows, final flows, scores) are tables partitioned
by ``year``. A job replaces only the years it computed: the writer uses
dynamic partition overwrite, so partitions of other years are left as they
are. A requested year that yields no rows must not keep its old rows either,
so each requested year is first overwritten with an empty partition and then
filled by the data write. Both steps are ordinary Spark overwrites; the
library never deletes files itself.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

OPEN_FILES = 32  # of one task; with more values than this it sorts its rows
ROW_GROUP_BYTES = 32 << 20


def _without(schema: StructType, column: str) -> StructType:
    return StructType([f for f in schema.fields if f.name != column])


def write_in_place(df: DataFrame, path: str, column: str = "year", overwrite: str | None = None) -> None:
    """Write ``df`` as a table at ``path``, partitioned by ``column``, from the tasks that compute it.

    The table is a new one, or ``overwrite`` says what is replaced: ``static``
    for all of it, ``dynamic`` for the partitions that ``df`` has rows for.

    Each task keeps a file open for every value it meets, so rows are neither
    shuffled nor sorted once more: a stage table can be far larger than what it
    is computed from. Small row groups bound the memory of the open files.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    writer = df.write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(column)
    if overwrite:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", overwrite)
    conf.set(setting, OPEN_FILES)
    try:
        writer.parquet(path)
    finally:
        conf.set(setting, before)


def clear_partitions(df: DataFrame, path: str, values: Iterable[int], column: str = "year") -> None:
    """Overwrite the partitions ``column=value`` of ``path`` with empty ones."""
    spark = df.sparkSession
    empty = spark.createDataFrame([], _without(df.schema, column))
    for v in sorted(set(int(x) for x in values)):
        empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={v}")


def replace_table(df: DataFrame, path: str, column: str = "year") -> None:
    """Write ``df`` as the whole table at ``path``, partitioned by ``column``.

    Used when a job computes every partition of a table: one static
    overwrite replaces all of them, and a value without rows leaves none.
    """
    write_in_place(df, path, column, overwrite="static")


def replace_partitions(
    df: DataFrame, path: str, values: Iterable[int] | None = None, column: str = "year"
) -> None:
    """Write ``df`` partitioned by ``column``, replacing only the partitions it covers.

    With ``values``, each listed partition is emptied first, so a listed value
    without rows in ``df`` ends up empty instead of keeping stale rows.
    """
    if values is not None:
        clear_partitions(df, path, values, column)
    write_in_place(df, path, column, overwrite="dynamic")


def read_partitioned(spark, path: str, columns: list[str], schema: StructType | None = None) -> DataFrame:
    """Read a year-partitioned table back with its columns in their original order.

    Partition discovery puts the partition column last; the select restores
    the order the table was written with.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path).select(*columns)
