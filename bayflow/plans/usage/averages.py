"""Averages that avoid the hourly table's biases: mixed months, arrival time and uneven reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayflow.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    elapsed,
    floor_time,
    month_start,
    period_number,
    period_start,
    shift_time,
)
from bayflow.functions.measures import MAX_AGE, clamp_non_negative, sensor_time
from bayflow.operators.readings import free_spaces_series
from bayflow.operators.relational import with_columns_evaluated_once
from bayflow.operators.series import periods_between, with_next_date
from bayflow.schemas import AVAILABILITY, ID, MEAN


def by_calendar_period(readings: DataFrame) -> DataFrame:
    """Compute mean, minimum and maximum availability per facility and calendar hour, day and month.

    Days and months are rolled up from hourly sums and counts, so the readings are scanned and shuffled once.
    """
    hourly_stats = (
        readings.dropna(subset=[ID, AVAILABILITY])
        .groupBy(ID, floor_time("date", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("n_values"),
            F.sum(AVAILABILITY).alias("total"),
            F.min(AVAILABILITY).alias("lowest"),
            F.max(AVAILABILITY).alias("highest"),
        )
    )
    starts = {
        "hour": F.col("hour"),
        "day": floor_time("hour", DAY),
        "month": month_start("hour"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return (
        hourly_stats.select("*", F.inline(F.array(*periods)))
        .groupBy(ID, "grain", "period_start")
        .agg(
            F.sum("n_values").alias("n_values"),
            (F.sum("total") / F.sum("n_values")).alias(MEAN),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
    )


def by_sensor_hour(readings: DataFrame) -> DataFrame:
    """Compute mean availability per facility and event-time hour, deduplicating repeatedly polled measurements.

    If a measurement was corrected, the latest value by arrival time is used.
    """
    measurements = (
        with_columns_evaluated_once(
            readings.dropna(subset=[ID, AVAILABILITY]), {"measured_at": sensor_time()}
        )
        .filter(F.col("measured_at").isNotNull())
        .groupBy(ID, "measured_at")
        .agg(
            F.max(F.struct("date", AVAILABILITY))[AVAILABILITY].alias("value"),
            F.count("*").alias("n_rows"),
        )
    )
    return measurements.groupBy(
        ID, floor_time("measured_at", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("n_measurements"),
        F.sum("n_rows").alias("n_rows"),
        F.avg("value").alias(MEAN),
    )


def time_weighted(readings: DataFrame) -> DataFrame:
    """Compute the time-weighted mean of free spaces per facility and hour.

    Each value is carried forward until the next reading, for at most ``MAX_AGE``.
    """
    intervals = with_next_date(free_spaces_series(readings)).withColumn(
        "until", F.coalesce("next_date", shift_time("date", MAX_AGE))
    )
    hours = periods_between(
        period_number("date", HOUR), period_number(shift_time("until", -MINUTE), HOUR)
    )
    overlap_minutes = elapsed(
        F.greatest("date", "hour_start"),
        F.least("until", shift_time("hour_start", HOUR)),
        MINUTE,
    )
    minutes = F.col("minutes")
    return (
        intervals.withColumn("hour", hours)
        .withColumn("hour_start", period_start(F.col("hour"), HOUR))
        .withColumn("minutes", overlap_minutes)
        .groupBy(ID, "hour_start")
        .agg(
            F.sum(minutes).cast("int").alias("covered_minutes"),
            (F.sum(minutes * clamp_non_negative("free")) / F.sum(minutes)).alias(
                "mean_free"
            ),
            F.sum(F.when(F.col("free") <= 0, minutes).otherwise(0))
            .cast("int")
            .alias("full_minutes"),
        )
    )
