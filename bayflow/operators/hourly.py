"""Hourly averages and key conflict resolution for the hourly table.

Readings are grouped by slot, id, name and position, but the table is keyed only by slot and numeric id. If a facility
is renamed, moves or has its id formatted differently within an hour, several groups map to the same key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayflow.functions.measures import parse_facility_id
from bayflow.operators.relational import latest_per_key
from bayflow.schemas import AVAILABILITY, ID, MEAN, NAME, SLOT_COLUMNS

FACILITY_COLUMNS = (ID, NAME, "latitude", "longitude")
KEY = (*SLOT_COLUMNS, ID)

# When several groups share a key, the one that sorts highest by these columns is kept.
PRECEDENCE = ("last_date", NAME, "latitude", "longitude", "id_text")


def average_groups(
    readings: DataFrame, period: Sequence[str] = SLOT_COLUMNS
) -> DataFrame:
    """Compute each group's mean availability, row counts and ``last_date``, for batch or streaming input.

    Inactive readings are included. The default ``period`` has no month column, so the same day of different months
    falls into one group.
    """
    return readings.groupBy(*period, *FACILITY_COLUMNS).agg(
        F.avg(AVAILABILITY).alias(MEAN),
        F.count("*").alias("n_rows"),
        F.count(AVAILABILITY).alias("n_values"),
        F.max("date").alias("last_date"),
    )


def to_upsert_candidates(groups: DataFrame) -> DataFrame:
    """Parse the id to the table's numeric type (null if invalid) and keep the original as ``id_text``."""
    return groups.withColumns({"id_text": F.col(ID), ID: parse_facility_id()})


def resolve_key_conflicts(candidates: DataFrame) -> DataFrame:
    """Keep the highest-precedence candidate for each key, dropping candidates without a valid id."""
    return latest_per_key(candidates.filter(F.col(ID).isNotNull()), KEY, PRECEDENCE)
