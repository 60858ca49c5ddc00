"""Live and hourly serving tables for dashboards."""

from pyspark.sql import SparkSession

from bayflow.schemas import (
    HOURLY_SCHEMA,
    ID,
    LIVE_SCHEMA,
    MESSAGE_SCHEMA,
    SEND_ORDER,
    SLOT_COLUMNS,
    column_types,
)
from bayflow.sources.tables import SHORT_LOG_MAX_COMMITS, Layout, StoredTable

# One row per facility and minute. The most recently sent message takes precedence, regardless of write order.
LIVE_LAYOUT = Layout(
    columns=column_types(LIVE_SCHEMA),
    key=(ID, "date"),
    hidden={name: column_types(MESSAGE_SCHEMA)[name] for name in SEND_ORDER},
    precedence=SEND_ORDER,
    folder="date",
    max_commits=SHORT_LOG_MAX_COMMITS,
)

# One row per hour of day, day of month and facility number. last_date is the time of the latest reading in the mean.
HOURLY_LAYOUT = Layout(
    columns=column_types(HOURLY_SCHEMA),
    key=(*SLOT_COLUMNS, ID),
    hidden={"last_date": "timestamp"},
    folder="jour",
    max_commits=SHORT_LOG_MAX_COMMITS,
)


def open_live_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the live table at ``path``, creating it if it does not exist."""
    return StoredTable.create(spark, path, LIVE_LAYOUT)


def open_hourly_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the hourly table at ``path``, creating it if it does not exist."""
    return StoredTable.create(spark, path, HOURLY_LAYOUT)
