"""Full-occupancy periods and rankings, and vehicle turnover inferred from free counts."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bayflow.functions.clock import (
    MINUTE,
    elapsed,
    period_number,
    utc_day,
    is_within_duration,
)
from bayflow.functions.measures import MAX_AGE, clamp_non_negative
from bayflow.operators.readings import free_spaces_series
from bayflow.operators.series import BLOCK, with_bounded_window_columns
from bayflow.schemas import ID

# A facility needs at least an hour's worth of polls on a day to be ranked.
MIN_RANKED_POINTS = 12


def full_periods(readings: DataFrame) -> DataFrame:
    """Find periods in which a facility had no free spaces. ``cleared_at`` is null if it stopped reporting while full.

    After looking up each point's next reading, only full points are kept. They are merged into periods within time
    blocks, then across blocks.
    """
    next_point = F.lead(F.struct("date", "free"))
    with_next = with_bounded_window_columns(
        free_spaces_series(readings),
        lambda window: {"next": next_point.over(window)},
        after=MAX_AGE,
    )
    stays_full = F.when(
        is_within_duration("date", "next.date", MAX_AGE), F.col("next.free") <= 0
    )
    periods = with_next.filter(F.col("free") <= 0).select(
        ID,
        period_number("date", BLOCK).alias("block"),
        F.col("date").alias("started_at"),
        F.col("date").alias("last_full_at"),
        F.when(~stays_full, F.col("next.date")).alias("cleared_at"),
        F.lit(1).alias("n_points"),
        (~stays_full.eqNullSafe(True)).alias("ends"),
    )
    for partition_cols in ([ID, "block"], [ID]):
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy("started_at")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        periods = (
            periods.withColumn("episode", F.count_if("ends").over(preceding_window))
            .groupBy(*partition_cols, "episode")
            .agg(
                F.min("started_at").alias("started_at"),
                *[
                    F.max(name).alias(name)
                    for name in ("last_full_at", "cleared_at", "ends")
                ],
                F.sum("n_points").alias("n_points"),
            )
        )
    minutes = elapsed("started_at", F.coalesce("cleared_at", "last_full_at"), MINUTE)
    return periods.drop("episode", "ends").withColumn("minutes", minutes)


def daily_turnover(readings: DataFrame) -> DataFrame:
    """Compute the range of free spaces, peak occupancy time, and vehicle entries and exits per facility and day.

    Only changes between points at most 15 minutes apart count as traffic, so entries and exits are lower bounds.
    """

    def compute_delta(window: WindowSpec) -> dict[str, Column]:
        is_contiguous = is_within_duration(F.lag("date").over(window), "date", MAX_AGE)
        return {
            "step": F.when(is_contiguous, F.col("free") - F.lag("free").over(window))
        }

    points = with_bounded_window_columns(
        free_spaces_series(readings).withColumn("free", clamp_non_negative("free")),
        compute_delta,
        before=MAX_AGE,
    )
    return points.groupBy(ID, utc_day("date").alias("day")).agg(
        F.count("*").alias("n_points"),
        F.min_by("free", "date").alias("first_free"),
        F.max_by("free", "date").alias("last_free"),
        F.min("free").alias("lowest_free"),
        F.max("free").alias("highest_free"),
        F.min(F.struct("free", "date"))["date"].alias("peak_at"),
        F.sum(clamp_non_negative(-F.col("step"))).alias("cars_in"),
        F.sum(clamp_non_negative("step")).alias("cars_out"),
    )


def rank_by_full_share(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` facilities, ranked by the fraction of points at which they were full."""
    daily_stats = (
        free_spaces_series(readings)
        .groupBy(utc_day("date").alias("day"), ID)
        .agg(
            F.count("*").alias("n_points"),
            F.count_if(F.col("free") <= 0).alias("n_full"),
        )
        .filter((F.col("n_points") >= MIN_RANKED_POINTS) & (F.col("n_full") > 0))
        .withColumn("share_full", F.col("n_full") / F.col("n_points"))
    )
    rank_window = Window.partitionBy("day").orderBy(
        F.desc("share_full"), F.desc("n_points"), ID
    )
    ranked = daily_stats.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    return ranked.select("day", "place", ID, "n_points", "n_full", "share_full")
