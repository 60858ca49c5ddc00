"""Common filters and enrichments that jobs apply to their input readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayflow.functions.clock import (
    DAY,
    MINUTE,
    floor_time,
    format_iso_timestamp,
    period_number,
    period_start,
)
from bayflow.functions.measures import (
    clamp_percent,
    is_active,
    is_fresh,
    percent_free,
    sensor_time,
)
from bayflow.schemas import (
    AVAILABILITY,
    CAPACITY,
    FREE,
    FRESH,
    ID,
    PERCENT,
    SENSOR_TIME_TEXT,
)


def filter_identified(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null facility id."""
    return readings.filter(F.col(ID).isNotNull())


def filter_has_availability(readings: DataFrame) -> DataFrame:
    """Keep active readings with a non-null facility id and availability."""
    return filter_identified(readings).filter(
        is_active() & F.col(AVAILABILITY).isNotNull()
    )


def filter_has_free_count(readings: DataFrame) -> DataFrame:
    """Keep active readings with a non-null facility id and free-space count."""
    return filter_identified(readings).filter(is_active() & F.col(FREE).isNotNull())


def filter_has_capacity(readings: DataFrame) -> DataFrame:
    """Keep active readings with a facility id, a free-space count and a positive capacity."""
    return filter_has_free_count(readings).filter(F.col(CAPACITY) > 0)


def clamped_percent_free(readings: DataFrame) -> DataFrame:
    """Return id, ``date`` and ``percent`` free, clamped to 0-100 so that a faulty counter can't distort a model."""
    percent = clamp_percent(F.try_divide(100.0 * F.col(FREE), CAPACITY))
    return filter_has_capacity(readings).select(ID, "date", percent.alias("percent"))


def min_per_minute(readings: DataFrame, column: str, alias: str) -> DataFrame:
    """Downsample to one point per facility and minute (``date``), taking the minimum of ``column``.

    Partial aggregation does this before the shuffle, so downstream steps see at most 1,440 rows per facility per day,
    however often it reports.
    """
    return readings.groupBy(ID, floor_time("date", MINUTE).alias("date")).agg(
        F.min(column).alias(alias)
    )


def free_spaces_series(readings: DataFrame) -> DataFrame:
    """Return each active facility's time series of ``free`` spaces, with one point per reported minute."""
    return min_per_minute(filter_has_free_count(readings), FREE, "free")


def enrich_active(readings: DataFrame, clock: Column) -> DataFrame:
    """Keep the active readings and enrich them for the live table.

    Adds ``sensor_time``, percent free and a freshness flag as of ``clock``, and normalises the sensor's timestamp
    string to UTC. Stale readings are flagged, not dropped.
    """
    active_readings = readings.filter(is_active()).withColumn(
        "sensor_time", sensor_time()
    )
    return active_readings.withColumns(
        {
            SENSOR_TIME_TEXT: format_iso_timestamp("sensor_time"),
            PERCENT: percent_free(),
            FRESH: is_fresh("sensor_time", clock),
        }
    )


def latest_date(readings: DataFrame) -> Column:
    """Return the maximum ``date`` of all readings as a scalar subquery."""
    return readings.agg(F.max("date")).scalar()


def in_date_range_of(readings: DataFrame) -> Column:
    """Check whether a row's ``date`` is between the earliest and latest date of ``readings``, inclusive."""
    return F.col("date").between(
        readings.agg(F.min("date")).scalar(), latest_date(readings)
    )


def start_of_last_days(readings: DataFrame, days: int) -> Column:
    """Return midnight at the start of the last ``days`` UTC calendar days of the readings.

    The value is computed eagerly and returned as a constant, so that it can be reused across plans and pushed down
    to the file scan.
    """
    last_day = readings.agg(period_number(F.max("date"), DAY)).first()[0] or 0
    return period_start(F.lit(last_day - days + 1), DAY)
