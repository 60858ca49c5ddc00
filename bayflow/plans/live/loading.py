"""Batch loads into the live table, from a message backlog or from the archive."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayflow.functions.measures import is_active
from bayflow.operators.readings import (
    enrich_active,
    filter_identified,
    in_date_range_of,
)
from bayflow.operators.relational import latest_per_key
from bayflow.schemas import AVAILABILITY, CAPACITY, FREE, LIVE_SCHEMA
from bayflow.sources.serving import LIVE_LAYOUT
from bayflow.sources.tables import Table, WriteCounts

log = logging.getLogger(__name__)


def upsert_readings(
    messages: DataFrame, live_table: Table, clock: Column, once: str = ""
) -> WriteCounts:
    """Upsert the active decoded messages into the live table, evaluating freshness as of ``clock``."""
    counts = live_table.upsert(enrich_active(messages, clock), once)
    log.info(
        "Live table: wrote %d readings and set aside %d without an id",
        counts.written,
        counts.set_aside,
    )
    return counts


def expected_live_readings(readings: DataFrame, live_df: DataFrame) -> DataFrame:
    """Return the archived readings that are active, have an id and fall within the live table's date range."""
    return filter_identified(readings).filter(is_active() & in_date_range_of(live_df))


def backfill(readings: DataFrame, live_table: Table) -> int:
    """Backfill keys missed during live job downtime from the archive, and return the number of rows inserted.

    The archive does not preserve message order, so readings in the same minute are deduplicated by latest sensor
    time. Freshness is evaluated as of the arrival minute. Existing rows are never updated.
    """
    existing = live_table.read()
    key = list(LIVE_LAYOUT.key)
    expected = enrich_active(
        expected_live_readings(readings, existing), clock=F.col("date")
    )
    order_by = dict.fromkeys(
        ["sensor_time", FREE, CAPACITY, AVAILABILITY, *LIVE_SCHEMA.names]
    )
    n_inserted = live_table.upsert(
        latest_per_key(expected, key, list(order_by)).join(existing, key, "left_anti")
    ).written
    log.info("Live table: restored %d rows from the archive", n_inserted)
    return n_inserted
