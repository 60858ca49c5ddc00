"""Approximate distinct counts of reporting facilities and measurements, using daily HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayflow.functions.clock import utc_day
from bayflow.operators.readings import filter_identified
from bayflow.schemas import ID, SENSOR_TIME_TEXT
from bayflow.sources.tables import Layout, StoredTable

SKETCH_LAYOUT = Layout(
    {
        "day": "date",
        "n_rows": "bigint",
        "facilities": "binary",
        "measurements": "binary",
    },
    key=("day",),
)

# 2**15 HyperLogLog registers: at most 32 KB per sketch, with a standard error of 0.6%.
_REGISTER_BITS = 15
_SKETCH_COLUMNS = ("facilities", "measurements")
_DAYS_PER_WEEK = 7


def open_sketch_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the daily sketch table at ``path``, creating it if it doesn't exist."""
    return StoredTable.create(spark, path, SKETCH_LAYOUT)


def store_daily_sketches(readings: DataFrame, table: StoredTable) -> None:
    """Upsert sketches for each day in ``readings``, which must contain complete days. Other days are unchanged."""
    # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
    hashes = {
        "facilities": F.xxhash64(ID),
        "measurements": F.xxhash64(ID, SENSOR_TIME_TEXT),
    }
    by_day = (
        filter_identified(readings)
        .filter(F.col(SENSOR_TIME_TEXT).isNotNull())
        .groupBy(utc_day("date").alias("day"))
    )
    sketches = [
        F.hll_sketch_agg(hashes[name], _REGISTER_BITS).alias(name)
        for name in _SKETCH_COLUMNS
    ]
    table.upsert(by_day.agg(F.count("*").alias("n_rows"), *sketches))


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct facilities and measurements for each stored day and its trailing seven-day window."""
    is_same_day = F.col("days_ago") == 0
    exploded = sketches.withColumn(
        "days_ago", F.explode(F.sequence(F.lit(0), F.lit(_DAYS_PER_WEEK - 1)))
    )
    counts = exploded.groupBy(F.date_add("day", "days_ago").alias("day")).agg(
        F.max(F.when(is_same_day, F.col("n_rows"))).alias("n_rows"),
        *[
            F.max(F.when(is_same_day, F.hll_sketch_estimate(name))).alias(f"{name}_1d")
            for name in _SKETCH_COLUMNS
        ],
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_7d")
            for name in _SKETCH_COLUMNS
        ],
    )
    return counts.filter(F.col("n_rows").isNotNull())
