"""Usage reports that run against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from bayflow.functions.clock import LOCAL_ZONE
from bayflow.plans.usage import averages, fullness, patterns, resampling
from bayflow.sources.dataset import archive_readings


def calendar_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean availability by calendar hour, day and month.

    Unlike the hourly table, this doesn't merge different months. ``grain`` identifies each row's period type. At every
    grain the mean is computed directly from the readings.
    """
    return averages.by_calendar_period(archive_readings(spark, data_dir))


def sensor_time_hourly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly mean availability by sensor event time.

    When a sensor updates infrequently, each measurement is polled many times. These duplicates count once, and
    ``n_rows`` is the number of readings before deduplication.
    """
    return averages.by_sensor_hour(archive_readings(spark, data_dir))


def time_weighted_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted hourly mean of free spaces.

    Values are weighted by duration, so a burst of readings adds no extra weight. ``covered_minutes`` is the part of the
    hour with a fresh value, and ``full_minutes`` is the part with no free spaces.
    """
    return averages.time_weighted(archive_readings(spark, data_dir))


def five_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each facility's free spaces to a shared five-minute grid.

    Each row holds a facility's latest count as of the grid timestamp ``mark``, and the age of that count. Counts are
    forward-filled for at most 15 minutes and never interpolated.
    """
    return resampling.on_grid(archive_readings(spark, data_dir))


def rolling_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing one-hour and 24-hour statistics at every reported minute.

    The windows are time-based rather than row-based and include the current minute. After a gap in the data, they
    aggregate whichever readings are in range.
    """
    return resampling.trailing_statistics(archive_readings(spark, data_dir))


def network_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network-wide free spaces and capacity at 15-minute intervals.

    At each ``mark``, every active facility with a fresh reading contributes once, regardless of reporting frequency.
    ``n_full`` counts the facilities with no free spaces.
    """
    return resampling.network_totals(archive_readings(spark, data_dir))


def full_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every period in which a facility was full.

    A period runs from the first reading with no free spaces to ``cleared_at``, when spaces became available again. If
    the facility stopped reporting instead, it ends at ``last_full_at``.
    """
    return fullness.full_periods(archive_readings(spark, data_dir))


def daily_peak_and_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each facility's daily peak occupancy time, arrivals and departures.

    ``peak_at`` is the first time the day's lowest free count was reached. Decreases in the count add to ``cars_in`` and
    increases add to ``cars_out``; spikes aren't filtered out.
    """
    return fullness.daily_turnover(archive_readings(spark, data_dir))


def tightest_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten facilities that were full most often on each day.

    Facilities are ranked by the fraction of their reported minutes with no free spaces. Those with fewer than twelve
    reported minutes that day, or that were never full, are excluded.
    """
    return fullness.rank_by_full_share(archive_readings(spark, data_dir))


def weekly_profile_local_time(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute each facility's weekly usage profile in local time.

    There is one row per facility, weekday (1 is Monday) and hour, with the mean and quartiles of percent free.
    ``share_full`` is the fraction of readings with no free spaces.
    """
    return patterns.weekly_profile(archive_readings(spark, data_dir), zone)


def approx_percent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of percent free, per facility and overall.

    The 5th, 50th and 95th percentiles are each within one percent of their true rank. The row whose ``scope`` is
    ``network`` covers all facilities and has an empty ID.
    """
    return patterns.percent_distribution(archive_readings(spark, data_dir))


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly availability with the same hour one week earlier.

    ``change`` and ``ratio`` are null if the earlier hour has no readings; there is no fallback to another hour.
    """
    return patterns.against_last_week(archive_readings(spark, data_dir))


def unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each facility hour against the facility's baseline to detect events and closures.

    ``observed`` is the hour's median availability, ``usual`` is the median for that hour of day and day type, and
    ``spread`` is the median absolute deviation. An hour is ``unusual`` if its absolute score exceeds five. The score is
    null if the peer group has fewer than three rows.
    """
    return patterns.hour_scores(archive_readings(spark, data_dir))
