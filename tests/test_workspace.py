"""Tests for checkpoint directories, scratch paths and temporary Spark configuration."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from bayflow.session import configured
from bayflow.workspace import (
    CHECKPOINT_DIR_KEY,
    checkpoint_dataframe,
    new_scratch_path,
    ensure_checkpoint_dir,
)


def make_stub_session(master: str, conf: dict[str, str]):
    """Return a stub SparkSession, since a real session's master cannot be changed."""
    context = SimpleNamespace(master=master, chosen=[])
    context.getCheckpointDir = lambda: context.chosen[-1] if context.chosen else None
    context.setCheckpointDir = context.chosen.append
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_use_configured_checkpoint_dir():
    spark = make_stub_session("yarn", {CHECKPOINT_DIR_KEY: "hdfs://shared/work/"})
    assert new_scratch_path(spark, "job").startswith("hdfs://shared/work/job-")
    assert new_scratch_path(spark, "job") != new_scratch_path(spark, "job")
    assert spark.sparkContext.chosen == ["hdfs://shared/work/"]


def test_missing_checkpoint_dir_raises_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        ensure_checkpoint_dir(make_stub_session("yarn", {}))


def test_checkpoint_dataframe_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.rglob("rdd-*"))
    assert checkpoint_dataframe(spark.range(3)).count() == 3
    assert set(checkpoint_dir.rglob("rdd-*")) - existing_checkpoints


def test_spark_conf_is_restored_after_exception(spark):
    original_conf = spark.conf.getAll
    with (
        pytest.raises(ZeroDivisionError),
        configured(
            spark,
            {"spark.sql.shuffle.partitions": "3", "spark.sql.ansi.enabled": "false"},
        ),
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf
