"""Facility usage baselines and hourly anomaly detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bayflow.functions.clock import (
    HOUR,
    LOCAL_ZONE,
    WEEK,
    floor_time,
    iso_weekday,
    local_day,
    local_hour,
    period_number,
    shift_time,
    utc_day,
    utc_hour,
)
from bayflow.functions.measures import percent_free
from bayflow.operators.quantiles import (
    COUNT_COLUMN,
    interpolated_quantile,
    value_counts,
)
from bayflow.operators.readings import filter_has_availability, filter_has_capacity
from bayflow.schemas import AVAILABILITY, ID

MIN_PEERS = 3
ANOMALY_SCORE_THRESHOLD = 5

# The sketch's rank error is 1 / accuracy: 0.4% of a group's rows.
_QUANTILE_ACCURACY = 250
_SKETCHED_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
_QUARTILES = {"p25_percent": 0.25, "median_percent": 0.5, "p75_percent": 0.75}


def weekly_profile(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Aggregate percent free by facility, weekday and hour in ``zone``: mean, exact quartiles and fraction full."""
    day = local_day("date", zone)
    group_keys = [ID, "weekday", "local_hour"]
    percent_df = filter_has_capacity(readings).select(
        ID,
        iso_weekday(day).alias("weekday"),
        local_hour("date", zone).alias("local_hour"),
        day.alias("day"),
        percent_free().alias("percent"),
    )
    frequency = F.col(COUNT_COLUMN)
    return (
        value_counts(percent_df, group_keys, "percent")
        .groupBy(*group_keys)
        .agg(
            F.sum(frequency).alias("n_rows"),
            F.count_distinct("day").alias("n_days"),
            (F.sum(frequency * F.col("percent")) / F.sum(frequency)).alias(
                "mean_percent"
            ),
            *[
                interpolated_quantile("percent", quantile).alias(name)
                for name, quantile in _QUARTILES.items()
            ],
            (
                F.sum(F.when(F.col("percent") == 0, frequency).otherwise(0))
                / F.sum(frequency)
            ).alias("share_full"),
        )
    )


def percent_distribution(readings: DataFrame) -> DataFrame:
    """Compute approximate quantiles of percent free per facility and network-wide, using sketches in a single scan."""
    quantiles = F.percentile_approx(
        "percent", list(_SKETCHED_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    rollup_df = (
        filter_has_capacity(readings)
        .select(ID, percent_free().alias("percent"))
        .rollup(ID)
        .agg(F.count("*").alias("n_rows"), quantiles.alias("quantiles"))
    )
    return rollup_df.select(
        F.when(F.col(ID).isNull(), "network").otherwise("facility").alias("scope"),
        F.coalesce(ID, F.lit("")).alias(ID),
        "n_rows",
        *[
            F.get("quantiles", index).alias(name)
            for index, name in enumerate(_SKETCHED_QUANTILES)
        ],
    )


def against_last_week(readings: DataFrame) -> DataFrame:
    """Compare each facility's hourly mean availability with the same hour exactly one week earlier."""
    hourly_groups = filter_has_availability(readings).groupBy(
        ID, floor_time("date", HOUR).alias("hour_start")
    )
    hour_of_week = F.pmod(period_number("hour_start", HOUR), F.lit(WEEK // HOUR))
    weekly_window = Window.partitionBy(ID, hour_of_week).orderBy("hour_start")
    previous = F.lag(F.struct("hour_start", "mean_now")).over(weekly_window)
    is_week_ago = F.col("previous.hour_start") == shift_time("hour_start", -WEEK)
    current = F.col("mean_now")
    week_ago = F.col("mean_week_ago")
    return (
        hourly_groups.agg(F.avg(AVAILABILITY).alias("mean_now"))
        .withColumn("previous", previous)
        .select(
            ID,
            "hour_start",
            current,
            F.when(is_week_ago, F.col("previous.mean_now")).alias("mean_week_ago"),
        )
        .withColumns(
            {
                "change": current - week_ago,
                "ratio": F.when(week_ago > 0, F.try_divide(current, week_ago)),
            }
        )
    )


def hour_scores(readings: DataFrame) -> DataFrame:
    """Score each facility hour against its peer group: the same hour of day and day type (weekday or weekend).

    The score is a robust z-score based on the median absolute deviation, so outliers don't skew the baseline. Each
    peer group has one row per day.
    """
    group_keys = [ID, "hour_start"]
    valid_df = filter_has_availability(readings).select(
        ID, floor_time("date", HOUR).alias("hour_start"), AVAILABILITY
    )
    hourly_df = (
        value_counts(valid_df, group_keys, AVAILABILITY)
        .groupBy(*group_keys)
        .agg(interpolated_quantile(AVAILABILITY, 0.5).alias("observed"))
    )
    peer_keys = {
        "hour_of_day": utc_hour("hour_start"),
        "is_weekend": iso_weekday(utc_day("hour_start")) > 5,
    }
    peer_window = Window.partitionBy(ID, *peer_keys)
    deviation = F.col("observed") - F.col("usual")
    return (
        hourly_df.withColumns(peer_keys)
        .withColumns(
            {
                "n_peers": F.count("*").over(peer_window),
                "usual": F.median("observed").over(peer_window),
            }
        )
        .withColumn("spread", F.median(F.abs(deviation)).over(peer_window))
        .withColumn(
            "score",
            F.when(
                F.col("n_peers") >= MIN_PEERS,
                deviation / F.greatest("spread", F.lit(1.0)),
            ),
        )
        .withColumn("unusual", F.abs("score") > ANOMALY_SCORE_THRESHOLD)
        .drop(*peer_keys)
    )
