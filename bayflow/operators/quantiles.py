"""Exact quantiles of large groups.

Equal values are counted before the shuffle, and ranks come from a sort that can spill to disk, so no task holds a
whole group in memory. Call ``value_counts``, group its result by the same columns, and aggregate with the functions
below.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNT_COLUMN = "copies"


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return distinct rows with their count (``copies``), ranked by ``value_col`` per group. Nulls are not ranked."""
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    non_null_count = F.sum(F.when(F.col(value_col).isNotNull(), F.col(COUNT_COLUMN)))
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias(COUNT_COLUMN))
        .withColumns(
            {
                "_rank": non_null_count.over(
                    window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
                ),
                "_total": non_null_count.over(
                    window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )
    )


def nearest_rank_percentile(value_col: str, percent: int) -> Column:
    """Return the smallest value with at least ``percent`` percent of the group's values at or below it."""
    return F.min(
        F.when(100 * F.col("_rank") >= percent * F.col("_total"), F.col(value_col))
    )


def interpolated_quantile(value_col: str, quantile: float) -> Column:
    """Return the linearly interpolated value at position ``quantile * (n - 1)`` of the group's sorted values."""
    position = quantile * (F.col("_total") - 1)
    lower = F.min(
        F.when(F.col("_rank") > F.floor(position), F.col(value_col).cast("double"))
    )
    upper = F.min(
        F.when(F.col("_rank") > F.ceil(position), F.col(value_col).cast("double"))
    )
    return lower + (upper - lower) * F.min(position - F.floor(position))


def median_of_array(values: Column) -> Column:
    """Return the median of a small, sorted, non-empty array, averaging the middle two values if its size is even."""
    size = F.array_size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)).cast("double")
        + F.get(values, F.shiftright(size, 1))
    ) / 2
