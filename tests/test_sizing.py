"""Tests that the task count scales with the archive while the rows per task stay bounded."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayflow import sizing
from bayflow.catalog import discover_queries
from bayflow.session import configured


def rows_per_task(plan) -> list[float]:
    """Return the mean rows per task of each executed shuffle, on the side (map or reduce) with fewer tasks."""
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return rows_per_task(plan.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return rows_per_task(plan.plan())
    child_task_sizes = [
        size
        for index in range(plan.children().size())
        for size in rows_per_task(plan.children().apply(index))
    ]
    if node_type != "ShuffleExchangeExec":
        return child_task_sizes
    n_rows = plan.metrics().apply("shuffleRecordsWritten").value()
    return [
        n_rows and n_rows / min(plan.numMappers(), plan.numPartitions()),
        *child_task_sizes,
    ]


@pytest.fixture
def run_bounded(spark, many_readings, monkeypatch):
    """Return a runner that collects a named query and checks the task sizes in its final and checkpointed plans."""
    df_class = type(spark.range(0))
    checkpointed_dfs = []

    def record_checkpoint(df: DataFrame, checkpoint=df_class.checkpoint) -> DataFrame:
        checkpointed_dfs.append(df)
        return checkpoint(df)

    def run_query(name: str) -> list:
        with configured(
            spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
        ):
            result_df = discover_queries()[name](spark, many_readings)
            rows = result_df.collect()
        plans = [
            df._jdf.queryExecution().executedPlan()
            for df in (*checkpointed_dfs, result_df)
        ]
        assert (
            max(size for plan in plans for size in rows_per_task(plan))
            <= 2 * sizing.ROWS_PER_TASK
        )
        return rows

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    return run_query


def test_bounded_tasks_keeps_higher_shuffle_partition_count_and_restores_conf(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "5000"}):
        original_conf = spark.conf.getAll
        with pytest.raises(ZeroDivisionError), sizing.bounded_tasks(spark.range(10)):
            assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
            raise ZeroDivisionError
        assert spark.conf.getAll == original_conf


def test_scan_tasks_stay_bounded_with_skewed_file_sizes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 50_000)
    for n_rows, n_files in ((400_000, 8), (32, 32)):
        spark.range(0, n_rows, 1, n_files).selectExpr(
            "xxhash64(id) as n"
        ).write.parquet(str(tmp_path), mode="append")
    df = spark.read.parquet(str(tmp_path))
    with sizing.bounded_tasks(df):
        partition_sizes = df.groupBy(F.spark_partition_id()).count().collect()
    assert max(n_rows for _, n_rows in partition_sizes) <= 2 * sizing.ROWS_PER_TASK


def test_series_are_repaired_in_bounded_tasks(run_bounded):
    assert [row.flag for row in run_bounded("curated_series")] == ["stuck"] * 40_000


@pytest.mark.parametrize(
    "name, n_rows", [("stuck_counters", 200), ("status_episodes", 40)]
)
def test_runs_are_detected_in_bounded_tasks(run_bounded, name, n_rows):
    assert len(run_bounded(name)) == n_rows


def test_duplicates_are_counted_in_bounded_tasks(run_bounded):
    assert [
        (row.n_rows, row.n_repeats) for row in run_bounded("archive_quality_profile")
    ] == [(1000, 0)] * 40
