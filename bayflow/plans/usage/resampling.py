"""Resampling and rolling statistics for irregularly spaced readings."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayflow.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    QUARTER_HOUR,
    elapsed,
    period_number,
    period_start,
    shift_time,
)
from bayflow.functions.measures import MAX_AGE, clamp_non_negative
from bayflow.operators.readings import free_spaces_series, filter_has_capacity
from bayflow.operators.series import periods_between, with_next_date
from bayflow.schemas import CAPACITY, FREE, ID

GRID_STEP = 5 * MINUTE

_MINUTES_PER_DAY = DAY // MINUTE
_MINUTES_PER_HOUR = HOUR // MINUTE


def _explode_to_time_grid(
    df: DataFrame, end_time: Column, step: timedelta
) -> DataFrame:
    """Explode each row to one per ``mark``, a multiple of ``step``, from its ``date`` to ``end_time`` inclusive."""
    periods = periods_between(
        period_number(shift_time("date", -MICROSECOND), step) + 1,
        period_number(end_time, step),
    )
    return df.withColumn("mark", periods).withColumn(
        "mark", period_start(F.col("mark"), step)
    )


def on_grid(readings: DataFrame, step: timedelta = GRID_STEP) -> DataFrame:
    """Resample each facility's free count to multiples of ``step``, forward-filling for at most 15 minutes."""
    end_time = F.least(
        shift_time("next_date", -MICROSECOND), shift_time("date", MAX_AGE)
    )
    grid_df = _explode_to_time_grid(
        with_next_date(free_spaces_series(readings)), end_time, step
    )
    return grid_df.select(
        ID,
        "mark",
        "free",
        elapsed("date", "mark", MINUTE).cast("int").alias("age_minutes"),
    )


def network_totals(readings: DataFrame, step: timedelta = QUARTER_HOUR) -> DataFrame:
    """Sum free spaces and capacity at every multiple of ``step``, using each facility's latest fresh reading.

    Ties between readings in the same minute go to the one with the fewest free spaces.
    """
    latest_first = F.struct((-F.unix_micros("date")).alias("recency"), FREE, CAPACITY)
    latest_df = (
        _explode_to_time_grid(
            filter_has_capacity(readings), shift_time("date", MAX_AGE), step
        )
        .groupBy("mark", ID)
        .agg(F.min(latest_first).alias("reading"))
        .select("mark", "reading.*")
    )
    totals_df = latest_df.groupBy("mark").agg(
        F.count("*").alias("n_facilities"),
        F.count_if(F.col(FREE) <= 0).alias("n_full"),
        F.sum(clamp_non_negative(FREE)).alias("total_free"),
        F.sum(CAPACITY).alias("total_capacity"),
    )
    return totals_df.withColumn(
        "percent_free", 100.0 * F.col("total_free") / F.col("total_capacity")
    )


def trailing_statistics(readings: DataFrame) -> DataFrame:
    """Compute the trailing one-hour count and mean, and the trailing 24-hour mean, min and max, at every point.

    A sliding window frame would rescan a full day of rows for every row. Instead, the last 24 hours are split into
    today up to the current time of day and yesterday after it. Each row is duplicated into the next day, so both parts
    become running aggregates partitioned by facility and day, and the main cost is a sort.
    """
    minute = period_number("date", MINUTE)
    exploded_df = free_spaces_series(readings).withColumn(
        "days_ago", F.explode(F.array(F.lit(0), F.lit(1)))
    )
    aligned_df = exploded_df.withColumns(
        {
            "day": period_number("date", DAY) + F.col("days_ago"),
            "minute": minute,
            "time_of_day": F.pmod(minute, F.lit(_MINUTES_PER_DAY)),
            "today": F.when(F.col("days_ago") == 0, F.col("free")),
            "yesterday": F.when(F.col("days_ago") == 1, F.col("free")),
        }
    )
    day_window = Window.partitionBy(ID, "day")
    rest_of_day_window = day_window.orderBy(F.desc("time_of_day")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    running_window = day_window.orderBy("minute").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_hour_window = day_window.orderBy("minute").rangeBetween(
        1 - _MINUTES_PER_HOUR, Window.currentRow
    )

    def build_partial_aggs(agg_func: Callable[[str], Column]) -> tuple[Column, Column]:
        return agg_func("today").over(running_window), agg_func("yesterday").over(
            rest_of_day_window
        )

    sum_24h = sum(
        F.coalesce(partial_sum, F.lit(0)) for partial_sum in build_partial_aggs(F.sum)
    )
    statistics = {
        "n_1h": F.count("*").over(last_hour_window),
        "mean_1h": F.avg("free").over(last_hour_window),
        "mean_24h": F.try_divide(sum_24h, sum(build_partial_aggs(F.count))),
        "lowest_24h": F.least(*build_partial_aggs(F.min)),
        "highest_24h": F.greatest(*build_partial_aggs(F.max)),
    }
    return (
        aligned_df.withColumns(statistics)
        .filter(F.col("days_ago") == 0)
        .select(ID, "date", "free", *statistics)
    )
