"""Data quality and freshness metrics per facility."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayflow.functions.clock import MINUTE, SECOND, elapsed, floor_time, utc_day
from bayflow.functions.geo import has_valid_position
from bayflow.functions.measures import MAX_AGE, clamp_non_negative, sensor_time
from bayflow.operators.quantiles import (
    COUNT_COLUMN,
    nearest_rank_percentile,
    value_counts,
)
from bayflow.operators.readings import filter_identified
from bayflow.schemas import (
    ARCHIVE_SCHEMA,
    AVAILABILITY,
    CAPACITY,
    FREE,
    ID,
    NAME,
    STATUS,
)


def fault_counts(readings: DataFrame) -> DataFrame:
    """Count total rows, duplicate rows, rows with each fault type, and distinct names per id."""
    free, capacity = F.col(FREE), F.col(CAPACITY)
    faults = {
        "n_inactive": clamp_non_negative(STATUS) == 0,
        "n_no_count": free.isNull(),
        "n_negative": free < 0,
        "n_over_capacity": (capacity > 0) & (free > capacity),
        "n_no_capacity": clamp_non_negative(capacity) == 0,
        "n_counts_differ": free != F.col(AVAILABILITY),
        "n_unlocated": ~has_valid_position(),
    }
    row_count = F.col("count")
    per_name = (
        readings.groupBy(*ARCHIVE_SCHEMA.names)
        .count()
        .groupBy(ID, NAME)
        .agg(
            F.sum(row_count).alias("n_rows"),
            F.sum(row_count - 1).alias("n_repeats"),
            *[
                F.sum(F.when(is_faulty, row_count).otherwise(0)).alias(name)
                for name, is_faulty in faults.items()
            ],
        )
    )
    totals = [F.sum(name).alias(name) for name in ("n_rows", "n_repeats", *faults)]
    return per_name.groupBy(ID).agg(*totals, F.count(NAME).alias("n_names"))


def arrival_ages(readings: DataFrame) -> DataFrame:
    """Summarise ingestion latency per id and day, with exact quantiles in seconds.

    Arrival time has minute precision, so a sensor's clock counts as ahead only when latency is below -60 seconds.
    """
    age = elapsed("measured_at", floor_time("date", MINUTE), SECOND)
    with_sensor_time = filter_identified(readings).withColumn(
        "measured_at", sensor_time()
    )
    age_counts = value_counts(
        with_sensor_time.select(ID, utc_day("date").alias("day"), age.alias("age")),
        [ID, "day"],
        "age",
    )
    conditions = {
        "n_unparsed": F.col("age").isNull(),
        "n_stale": F.col("age") > MAX_AGE // SECOND,
        "n_ahead": F.col("age") < -(MINUTE // SECOND),
    }
    return age_counts.groupBy(ID, "day").agg(
        F.sum(COUNT_COLUMN).alias("n_rows"),
        *[
            F.sum(F.when(condition, F.col(COUNT_COLUMN)).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ],
        nearest_rank_percentile("age", 50).alias("median_age_s"),
        nearest_rank_percentile("age", 95).alias("p95_age_s"),
        F.max("age").alias("max_age_s"),
    )
