"""Tests for data skew: a hot facility key must not overload a shuffle or a single task."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayflow.operators.hourly import average_groups
from bayflow.plans.archive import housekeeping
from bayflow.plans.models import clusters, trends
from bayflow.plans.quality import faults, profiles
from bayflow.plans.register import history
from bayflow.plans.usage import averages, fullness, patterns, resampling
from bayflow.schemas import ARCHIVE_SCHEMA, FREE, HOURLY_SCHEMA
from bayflow.session import configured
from bayflow.sources.archive import Archive
from bayflow.streaming.baseline import compare_to_baseline
from tests.builders import make_df, make_hourly_row, reading
from tests.compare import get_physical_plan

NUM_COPIES = 40_000
NUM_TASKS = 4

# Scale the adaptive query execution (AQE) size thresholds down to match the test data.
LOW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture(scope="module")
def flood(spark, tmp_path_factory) -> DataFrame:
    """Return many duplicates of one reading, stored across several files.

    The reading has no free spaces, so no report's plan is pruned as empty.
    """
    path = str(tmp_path_factory.mktemp("skew") / "flood")
    full_reading = reading(**{FREE: 0})
    columns = [
        F.lit(full_reading[field.name]).cast(field.dataType).alias(field.name)
        for field in ARCHIVE_SCHEMA
    ]
    spark.range(NUM_COPIES, numPartitions=NUM_TASKS).select(*columns).write.parquet(
        path
    )
    return spark.read.parquet(path)


def get_shuffle_row_counts(plan) -> list[int]:
    """Return the number of rows written by each shuffle in an executed plan."""
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return get_shuffle_row_counts(plan.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return get_shuffle_row_counts(plan.plan())
    node_row_counts = (
        [plan.metrics().apply("shuffleRecordsWritten").value()]
        if node_type == "ShuffleExchangeExec"
        else []
    )
    children = [plan.children().apply(index) for index in range(plan.children().size())]
    return node_row_counts + [
        count for child in children for count in get_shuffle_row_counts(child)
    ]


@pytest.mark.parametrize(
    "report",
    [
        average_groups,
        housekeeping.folder_inventory,
        profiles.fault_counts,
        profiles.arrival_ages,
        faults.spikes,
        history.versions,
        history.status_periods,
        averages.by_calendar_period,
        averages.by_sensor_hour,
        averages.time_weighted,
        resampling.on_grid,
        resampling.network_totals,
        resampling.trailing_statistics,
        fullness.full_periods,
        fullness.daily_turnover,
        patterns.weekly_profile,
        patterns.percent_distribution,
        patterns.against_last_week,
        patterns.hour_scores,
        trends.adaptive_baseline,
        clusters.day_shapes,
    ],
)
def test_duplicates_are_aggregated_before_first_shuffle(flood, report):
    result_df = report(flood)
    result_df.collect()
    assert (
        max(get_shuffle_row_counts(result_df._jdf.queryExecution().executedPlan()))
        <= 2 * NUM_TASKS
    )


def test_skewed_archive_partition_is_written_by_multiple_tasks(spark, flood, tmp_path):
    with configured(spark, LOW_THRESHOLD_CONF):
        Archive(spark, str(tmp_path)).append(flood)
    assert len(list(tmp_path.glob("heure=10/jour=27/*.parquet"))) > 1


def test_baseline_comparison_uses_skew_join_for_hot_key(spark, flood):
    with configured(spark, LOW_THRESHOLD_CONF):
        result_df = compare_to_baseline(
            flood, make_df(spark, [make_hourly_row(7, 20.0)], HOURLY_SCHEMA)
        ).select("deviation")
        assert [row.deviation for row in result_df.collect()] == [30.0] * NUM_COPIES
    assert "skew=true" in get_physical_plan(result_df)
