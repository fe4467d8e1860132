"""Spark session settings and the shared working folder of the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings the jobs rely on. Adaptive execution re-plans joins at run time:
# it broadcasts a side once its measured size is under the threshold, splits
# skewed partitions of sort-merge joins, and coalesces small partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    # Partition sizes rather than counts: scans split files and adaptive
    # execution merges or splits shuffle partitions towards a size, so the
    # number of tasks follows the data.
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Shuffle partitions before adaptive execution merges small ones. It merges
# but never adds any to an aggregation, so a cluster starts with many.
LOCAL_PARTITIONS = 8
CLUSTER_PARTITIONS = 4000
INPUT_OF_PARTITION = 8 << 20  # bytes of compressed input files
MERGED_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def is_local(master: str) -> bool:
    """Whether all tasks run in the driver's own process."""
    return master == "local" or master.startswith("local[")


def fit_partitions(spark: SparkSession, paths: list[str]) -> None:
    """Let shuffles of this session start with enough partitions for the input files at ``paths``.

    The number is only ever raised. A task's aggregations and sorts then stay
    the same size however large the input is. Only the listing is read.
    Compressed rows take many times their size in an aggregation, so small
    partitions are merged up to the recommended size only, not to Spark's
    default, unless the session has a size of its own.
    """
    if spark.conf.get(MERGED_SIZE, None) is None:
        spark.conf.set(MERGED_SIZE, RECOMMENDED_CONF[MERGED_SIZE])
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    needed = -(-(files.agg(F.sum("length")).first()[0] or 0) // INPUT_OF_PARTITION)
    if needed > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", needed)


def build_session(
    master: str = "local[*]", app: str = "corridor", shuffle_partitions: int | None = None, driver_memory: str = "16g", **conf
) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    shuffle_partitions = shuffle_partitions or (LOCAL_PARTITIONS if is_local(master) else CLUSTER_PARTITIONS)
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.driver.memory"] = driver_memory
    settings.update({k: str(v) for k, v in conf.items()})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and stream progress.

    It is the cluster's ``spark.checkpoint.dir``; a cluster without one is an
    error, since executors do not share local folders. A local session without
    one uses a folder under its warehouse location, registered as the checkpoint
    directory, so that ``DataFrame.checkpoint`` writes there too.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not is_local(sc.master):
        raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")
    root = f"{warehouse}/corridor-checkpoints"
    sc.setCheckpointDir(root)
    return root
