"""Written stage tables, keyed by what they were computed from.

Harmonized flows, final flows and scores feed most queries. Rather than
recomputing them inside every query plan, each is written once as a Parquet
table partitioned by year, in the shared checkpoint folder, and read back.
That also cuts the lineage between stages: a lost executor only costs the
tasks of the stage that is running.

A folder of stage tables belongs to one input folder and one set of rules; new
deliveries and new code bring the same tables up to date. Rows are never
written over: each write makes a new folder, and the record of the stage, one
small file added after the data, says which folder holds which year. So a
reader sees the old rows of a year or the new ones, never a part of them, a
DataFrame read earlier keeps its rows, and a stopped job leaves the last
complete state in place. A record also holds a token that names the completed
run and the token of the stage it was computed from, so that redoing an earlier
stage makes every later one stale. Folders that no record names any more are
left to the retention rules of the shared folder.
"""

from __future__ import annotations

import hashlib
import json
import pathlib
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from corridor.config import Rules
from corridor.session import checkpoint_root
from corridor.sources.writers import write_in_place

MARKER_SCHEMA = "stage string, number long, token string, upstream string, detail string, versions string, columns string"

# What the stage tables are computed with.
STAGE_CODE = ("config.py", "functions/*.py", "operators/*.py", "plans/*.py", "sources/*.py")


@lru_cache(maxsize=1)
def code_version() -> str:
    """Digest of the source files behind the stages, so that a code change invalidates stored stages."""
    root = pathlib.Path(__file__).resolve().parents[1]
    h = hashlib.sha1()
    for f in sorted(f for pattern in STAGE_CODE for f in root.glob(pattern)):
        h.update(str(f.relative_to(root)).encode())
        h.update(f.read_bytes())
    return h.hexdigest()[:16]


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the input files' paths, sizes and modification times.

    The listing is aggregated by Spark (file contents are not read), so only
    one row reaches the driver however many files the inputs hold.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
        .select("path", "modificationTime", "length")
    )
    row = listing.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("path", "modificationTime", "length")).alias("x"),
    ).first()
    return hashlib.sha1(f"{row['n']}:{row['x']}".encode()).hexdigest()[:16]


def year_digests(facts: list[tuple[DataFrame, str]]) -> dict[str, str]:
    """A digest of the rows of each year over tables given with their year column, whatever the row order."""
    hashed = [
        df.select(F.col(year).cast("int").alias("year"), F.xxhash64(F.lit(i), *df.columns).cast("decimal(38,0)").alias("hash"))
        for i, (df, year) in enumerate(facts)
    ]
    rows = reduce(DataFrame.unionAll, hashed).where("year IS NOT NULL").groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), F.sum("hash").alias("x")
    )
    return {str(r["year"]): f"{r['n']}:{r['x']}" for r in rows.collect()}


def new_token() -> str:
    return uuid.uuid4().hex[:16]


@dataclass(frozen=True)
class Written:
    """A stage table by year: the version folder of each year, and the columns as a schema in JSON."""

    versions: dict[str, str]
    columns: str

    def with_years(self, newer: Written, years: Iterable[int]) -> Written:
        """This table with ``years`` taken from ``newer``; a year without rows there is gone."""
        years = {str(y) for y in years}
        kept = {y: v for y, v in self.versions.items() if y not in years}
        return Written(kept | {y: v for y, v in newer.versions.items() if y in years}, newer.columns)


class StageStore:
    """Stage tables and the records of their completion under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[str, dict | None] = {}  # records read or written, so that one run reads each once

    @classmethod
    def for_inputs(cls, spark: SparkSession, base: str, rules: Rules, root: str | None = None) -> "StageStore":
        digest = hashlib.sha1(f"{base}|{rules!r}".encode()).hexdigest()[:16]
        base = (root or f"{checkpoint_root(spark)}/corridor-store").rstrip("/")
        return cls(spark, f"{base}/{digest}")

    def path(self, stage: str) -> str:
        return f"{self.root}/{stage}"

    # ------------------------------------------------------------------- data
    def write_years(self, df: DataFrame, stage: str) -> Written:
        """Write ``df`` by year to a new folder of ``stage``. Readers see it once ``mark`` names it."""
        version = new_token()
        path = f"{self.path(stage)}/version={version}"
        write_in_place(df, path)
        years = self.spark.read.schema(df.schema).parquet(path).select("year").distinct().collect()
        return Written({str(r["year"]): version for r in years}, df.schema.json())

    def read_years(self, stage: str, written: Written, years: Iterable[int] | None = None) -> DataFrame:
        """The rows of a stage table, of all its years or of some."""
        schema = StructType.fromJson(json.loads(written.columns))
        wanted = written.versions.keys() if years is None else {str(y) for y in years} & written.versions.keys()
        paths = [f"{self.path(stage)}/version={written.versions[y]}/year={y}" for y in sorted(wanted)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path(stage)).parquet(*paths).select(*schema.names)

    # ---------------------------------------------------------------- records
    def _marker(self, stage: str) -> str:
        return f"{self.root}/_stages/{stage}"

    def marker(self, stage: str) -> dict | None:
        """The record of ``stage``'s last completion, or None if it never completed."""
        path = self._marker(stage)
        if self._known.get(path) is not None:
            return self._known[path]
        try:
            rows = self.spark.read.schema(MARKER_SCHEMA).json(path).orderBy(F.desc("number"), "token").limit(1).collect()
        except AnalysisException:
            return None
        found = rows[0].asDict() if rows else None
        self._known[path] = found
        return found

    def written(self, stage: str) -> Written:
        """The table that the last record of ``stage`` names."""
        found = self.marker(stage)
        return Written(json.loads(found["versions"]), found["columns"])

    def mark(self, stage: str, upstream: str = "", detail: str = "", token: str | None = None, written: Written | None = None) -> str:
        """Record ``stage`` as complete and return its token, a new one unless given.

        Called only after the stage's data is written. The record is one added
        file, so the switch from the last state to this one is atomic.
        """
        token = token or new_token()
        before = self.marker(stage)
        number = before["number"] + 1 if before else 0
        written = written or Written({}, "")
        row = (stage, number, token, upstream, detail, json.dumps(written.versions), written.columns)
        marker = self.spark.createDataFrame([row], MARKER_SCHEMA)
        marker.coalesce(1).write.mode("append").json(self._marker(stage))
        self._known[self._marker(stage)] = dict(zip(marker.columns, row))
        return token
