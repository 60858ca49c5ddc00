"""Change history of each facility's attributes and status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayflow.functions.clock import MINUTE, elapsed
from bayflow.functions.measures import MAX_AGE, is_active
from bayflow.operators.readings import min_per_minute
from bayflow.operators.relational import latest_per_key
from bayflow.operators.series import run_window, runs
from bayflow.schemas import CAPACITY, ID, NAME, STATUS

TRACKED_ATTRIBUTES = (NAME, CAPACITY, "latitude", "longitude")


def versions(readings: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension of each facility's name, capacity and position.

    A version remains valid across reporting gaps until the next one begins.
    """
    attributes = readings.dropna(subset=[ID, NAME, CAPACITY]).select(
        ID, "date", *TRACKED_ATTRIBUTES
    )
    return runs(
        latest_per_key(attributes, [ID, "date"], TRACKED_ATTRIBUTES), TRACKED_ATTRIBUTES
    ).select(
        ID,
        F.row_number().over(run_window()).alias("version"),
        *TRACKED_ATTRIBUTES,
        F.col("started_at").alias("valid_from"),
        F.lead("started_at").over(run_window()).alias("valid_to"),
        F.col("n_points").alias("n_dates"),
    )


def status_periods(readings: DataFrame) -> DataFrame:
    """Return the periods in which a facility's status code was unchanged.

    Periods span reporting gaps, so ``observed_minutes`` gives the time actually covered by readings.
    """
    points = min_per_minute(readings.dropna(subset=[ID, STATUS]), STATUS, STATUS)
    periods = runs(points, [STATUS]).withColumns(
        {
            "ended_at": F.lead("started_at").over(run_window()),
            "previous_status": F.lag(STATUS).over(run_window()),
        }
    )
    trailing_minutes = F.least(
        elapsed("last_seen", F.coalesce("ended_at", "last_seen"), MINUTE),
        F.lit(MAX_AGE // MINUTE),
    )
    return periods.select(
        ID,
        "started_at",
        "last_seen",
        "ended_at",
        STATUS,
        is_active().alias("active"),
        "previous_status",
        "n_points",
        (F.col("covered_minutes") + trailing_minutes).alias("observed_minutes"),
    )
