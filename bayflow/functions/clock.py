"""Time arithmetic in UTC.

Spark's built-in ``hour``, ``date_trunc`` and interval arithmetic depend on the session time zone. These functions use
epoch time instead, so stored keys are consistent across sessions.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

HOURS_OF_DAY = range(24)
LOCAL_ZONE = "Europe/Paris"


def _floor_div(dividend: Column, divisor: int) -> Column:
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the epoch and ``timestamp``."""
    return _floor_div(F.unix_micros(timestamp), period // MICROSECOND)


def period_start(number: Column, period: timedelta) -> Column:
    """Return the start timestamp of the period with the given ``period_number``."""
    return F.timestamp_micros(number.cast("bigint") * (period // MICROSECOND))


def floor_time(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its period."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(period // MICROSECOND)))


def shift_time(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift ``timestamp`` by an exact duration, regardless of DST transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + offset // MICROSECOND)


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` in whole units, rounded down."""
    return _floor_div(F.unix_micros(end) - F.unix_micros(start), unit // MICROSECOND)


def is_within_duration(
    start: Column | str, end: Column | str, max_duration: timedelta
) -> Column:
    """Check whether ``end`` is at most ``max_duration`` after ``start``. Also true if ``end`` precedes ``start``."""
    return F.unix_micros(end) - F.unix_micros(start) <= max_duration // MICROSECOND


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of ``timestamp``, from 0 to 23."""
    return F.pmod(period_number(timestamp, HOUR), F.lit(24)).cast("int")


def month_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC calendar month."""
    return period_start(F.unix_date(F.trunc(utc_day(timestamp), "month")), DAY)


def local_day(timestamp: Column | str, time_zone: str) -> Column:
    """Return the date of ``timestamp`` in ``time_zone``."""
    return utc_day(F.from_utc_timestamp(timestamp, time_zone))


def local_hour(timestamp: Column | str, time_zone: str) -> Column:
    """Return the hour of ``timestamp`` in ``time_zone``."""
    return utc_hour(F.from_utc_timestamp(timestamp, time_zone))


def iso_weekday(date: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date) + 1


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-ddTHH:mm:ssZ``."""
    utc_ntz = F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.concat(
        F.replace(utc_ntz.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )


def slot_columns(timestamp: Column | str) -> dict[str, Column]:
    """Derive ``heure`` (hour of day) and ``jour`` (day of month) from ``timestamp``, for use in ``withColumns``."""
    return {"heure": utc_hour(timestamp), "jour": F.dayofmonth(utc_day(timestamp))}
