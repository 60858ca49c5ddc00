"""Shared model helpers: calendar features and shrinkage estimators for sparse groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayflow.functions.clock import (
    HOUR,
    QUARTER_HOUR,
    floor_time,
    iso_weekday,
    local_day,
    local_hour,
    shift_time,
)

# Backtests hold out this many days at the end of the archive.
TEST_DAYS = 7


def with_calendar_features(hours: DataFrame, zone: str) -> DataFrame:
    """Add ``local_hour``, ``weekday`` and ``is_weekend`` from ``hour_start``. Usage patterns follow local time."""
    weekday = iso_weekday(local_day("hour_start", zone))
    return hours.withColumns(
        {
            "local_hour": local_hour("hour_start", zone),
            "weekday": weekday,
            "is_weekend": weekday > 5,
        }
    )


def in_last_quarter() -> Column:
    """Return whether ``date`` falls in the last 15 minutes of its hour."""
    return F.col("date") >= shift_time(floor_time("date", HOUR), HOUR - QUARTER_HOUR)


def closing_mean(value: Column) -> Column:
    """Average ``value`` over the last 15 minutes of an hour, falling back to the mean of the whole hour."""
    return F.coalesce(F.avg(F.when(in_last_quarter(), value)), F.avg(value))


def shrunk_mean(
    total: Column, count: Column, prior: Column, prior_weight: float
) -> Column:
    """Return the group mean shrunk towards ``prior``, which counts as ``prior_weight`` pseudo-observations."""
    return (F.coalesce(total, F.lit(0.0)) + prior_weight * prior) / (
        count + prior_weight
    )


def leave_one_out_count(value_col: str, group_cols: Sequence[str]) -> Column:
    """Count the non-null values of ``value_col`` in the group, excluding the current row."""
    return F.count(value_col).over(Window.partitionBy(*group_cols)) - F.col(
        value_col
    ).isNotNull().cast("int")


def hierarchical_mean(
    value_col: str, levels: Sequence[tuple[Sequence[str], float]], prior: Column
) -> Column:
    """Estimate ``value_col`` for each row as a leave-one-out mean with hierarchical shrinkage.

    ``levels`` are (group columns, prior weight) pairs from coarse to fine; each group's mean is shrunk towards the
    previous level's estimate. Excluding the current row avoids target leakage, so training errors are comparable to
    test errors. Test rows must have a null value. Use hourly rows and include the facility in every group, so that
    window partitions stay small and nested groups share one shuffle.
    """
    estimate = prior
    for group_cols, prior_weight in levels:
        leave_one_out_sum = F.sum(value_col).over(
            Window.partitionBy(*group_cols)
        ) - F.coalesce(value_col, F.lit(0.0))
        estimate = shrunk_mean(
            leave_one_out_sum,
            leave_one_out_count(value_col, group_cols),
            estimate,
            prior_weight,
        )
    return estimate
