"""Where intermediate tables go, and how they are written."""

from types import SimpleNamespace

import pytest

from corridor import session
from corridor.session import checkpoint_root
from corridor.sources.writers import write_in_place


def made_up_session(master, folder=None):
    """Only what the function reads of a session; made up for the test."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: folder, setCheckpointDir=lambda path: None)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda name, default=None: default))


def test_cluster_needs_a_shared_folder():
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            checkpoint_root(made_up_session(master))
        assert checkpoint_root(made_up_session(master, "/shared/work/")) == "/shared/work"
    assert checkpoint_root(made_up_session("local[4]")).endswith("corridor-checkpoints")


def test_partitions_follow_the_input(spark, scratch_dir, monkeypatch):
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.range(1000).write.parquet(f"{scratch_dir}/rows")
    try:
        session.fit_partitions(spark, [f"{scratch_dir}/rows"])
        assert spark.conf.get(setting) == before
        monkeypatch.setattr(session, "INPUT_OF_PARTITION", 50)
        session.fit_partitions(spark, [f"{scratch_dir}/rows"])
        assert int(spark.conf.get(setting)) > int(before)
    finally:
        spark.conf.set(setting, before)


def test_merged_partitions_stay_small(spark, scratch_dir):
    before = spark.conf.get(session.MERGED_SIZE, None)
    spark.range(1000).write.parquet(f"{scratch_dir}/rows")
    try:
        spark.conf.unset(session.MERGED_SIZE)
        session.fit_partitions(spark, [f"{scratch_dir}/rows"])
        assert spark.conf.get(session.MERGED_SIZE) == "16MB"
        spark.conf.set(session.MERGED_SIZE, "5MB")
        session.fit_partitions(spark, [f"{scratch_dir}/rows"])
        assert spark.conf.get(session.MERGED_SIZE) == "5MB"
    finally:
        spark.conf.unset(session.MERGED_SIZE) if before is None else spark.conf.set(session.MERGED_SIZE, before)


def test_stages_are_written_by_the_tasks_that_compute_them(spark, scratch_dir):
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    rows = spark.range(0, 400, 1, 4).selectExpr("id", "cast(id % 2 + 2020 as int) AS year")
    write_in_place(rows, f"{scratch_dir}/stage")
    written = spark.read.parquet(f"{scratch_dir}/stage")
    assert len(written.inputFiles()) == 8 and written.count() == 400  # a file for each task and year
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
