"""Derived columns for readings: sensor time, freshness, percent free and numeric facility ID."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from bayflow.functions.clock import is_within_duration
from bayflow.schemas import CAPACITY, FREE, ID, SENSOR_TIME_TEXT, STATUS

# Readings older than this are stale. It is also the longest interval between readings that doesn't count as a gap.
MAX_AGE = timedelta(minutes=15)

# Minimum free spaces needed to clear a facility's alert or to route cars to it.
MIN_FREE_SPACES = 10

# yyyy-MM-ddTHH:mm:ss, then Z or an offset of at most 18 hours.
_SENSOR_TIME_FORMAT = r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))\z"


def sensor_time(col_name: str = SENSOR_TIME_TEXT) -> Column:
    """Parse the sensor timestamp. Returns null unless the text matches the exact format and is a valid time."""
    return F.when(
        F.col(col_name).rlike(_SENSOR_TIME_FORMAT),
        F.col(col_name).try_cast("timestamp"),
    )


def is_fresh(
    measured_at: Column | str, as_of: Column | str, max_age: timedelta = MAX_AGE
) -> Column:
    """Check whether a measurement is at most ``max_age`` old. Future timestamps count as fresh; nulls propagate."""
    return is_within_duration(measured_at, as_of, max_age)


def is_active(status_col: str = STATUS) -> Column:
    """Check whether the facility is in service."""
    return F.col(status_col) > 0


def clamp_non_negative(count: Column | str) -> Column:
    """Replace negative and null space counts with 0."""
    return F.greatest(count, F.lit(0))


def percent_free(
    free_spaces: Column | str = FREE, capacity: Column | str = CAPACITY
) -> Column:
    """Return free spaces as an uncapped percentage of capacity, or null if the capacity is null or 0."""
    return 100 * F.try_divide(clamp_non_negative(free_spaces), capacity)


def clamp_percent(percent: Column) -> Column:
    """Clamp a non-null percentage to the range 0 to 100."""
    return F.least(F.greatest(percent, F.lit(0.0)), F.lit(100.0))


def parse_facility_id(id_col: str = ID) -> Column:
    """Cast an ID of 1 to 18 ASCII digits to bigint, so ``007`` and ``7`` match. Returns null for any other ID."""
    return F.when(
        F.col(id_col).rlike(r"\A[0-9]{1,18}\z"), F.col(id_col).try_cast("bigint")
    )


def is_finite(value: Column | str) -> Column:
    """Check whether a double is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(col_name: str) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(is_finite(col_name), F.col(col_name))


def zero_if_negligible(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace values smaller in magnitude than ``tolerance`` with 0 to suppress floating-point error."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)
