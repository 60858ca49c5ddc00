"""Warnings when a facility's free spaces drop by at least 10% of its capacity within 30 minutes.

The job keeps one fixed-size state row per facility and 30-minute block, holding per-minute aggregates for that block
and the previous one. A block's warnings depend only on that row, so a batch recomputes them from just the rows that
it updates, even for late messages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bayflow.functions.clock import MINUTE, period_number, period_start
from bayflow.functions.measures import clamp_non_negative
from bayflow.operators.codec import decode_records
from bayflow.operators.readings import filter_has_capacity
from bayflow.schemas import CAPACITY, FREE, ID
from bayflow.sources.tables import (
    TOMBSTONE_COLUMN,
    SHORT_LOG_MAX_COMMITS,
    Layout,
    StoredTable,
)
from bayflow.streaming.incremental import IncrementalAggregation, elementwise
from bayflow.streaming.runner import IMMEDIATE_TRIGGER, Batch, Trigger, start_sink

LOOKBACK_MINUTES = 30
CAPACITY_DROP_DIVISOR = 10

WARNING_LAYOUT = Layout(
    {
        ID: "string",
        "block_start": "timestamp",
        "warnings": "array<struct<date:timestamp,free:int,capacity:int,earlier_date:timestamp,earlier_free:int>>",
    },
    key=(ID, "block_start"),
    folder="block_start",
    max_commits=SHORT_LOG_MAX_COMMITS,
)


def start_warnings(
    messages: DataFrame,
    table: StoredTable,
    progress: str,
    trigger: Trigger = IMMEDIATE_TRIGGER,
) -> StreamingQuery:
    """Incrementally maintain a ``WARNING_LAYOUT`` table; use ``read_warnings`` to read it."""
    columns = [
        ID,
        _index_to_timestamp(F.lit(LOOKBACK_MINUTES)).alias("block_start"),
        _detect_rapid_fills().alias("warnings"),
    ]

    def write_batch(blocks: DataFrame, batch: Batch) -> None:
        table.upsert(
            blocks.select(*columns).withColumn(
                TOMBSTONE_COLUMN, F.array_size("warnings") == 0
            ),
            once=batch.tag,
        )

    merge_functions = {
        "free": elementwise(F.least),
        "capacity": elementwise(F.greatest),
    }
    merge_and_write = IncrementalAggregation(
        _build_minute_blocks, "window_start", merge_functions
    ).writer(f"{progress}/minute_totals", write_batch)
    readings = filter_has_capacity(decode_records(messages)).select(
        ID, "timestamp", FREE, CAPACITY
    )
    return start_sink(readings, merge_and_write, "rapid_fill", progress, trigger)


def read_warnings(table: StoredTable) -> DataFrame:
    """Return one row per facility and minute with a warning."""
    return table.read().select(ID, F.inline("warnings"))


def _build_minute_blocks(readings: DataFrame) -> DataFrame:
    """Build per-minute arrays of the minimum ``free`` count and maximum ``capacity`` for each facility and block.

    Each window spans a block and its lookback period. ``free`` covers the whole window, ``capacity`` only the block.
    """
    window = F.window(
        "timestamp", f"{2 * LOOKBACK_MINUTES} minutes", f"{LOOKBACK_MINUTES} minutes"
    )
    elapsed_seconds = F.unix_seconds("timestamp") - F.unix_seconds("window_start")
    indexed = readings.withColumn("window_start", window["start"]).select(
        ID,
        "window_start",
        F.floor(elapsed_seconds / MINUTE.seconds).alias("index"),
        clamp_non_negative(FREE).alias("free"),
        F.col(CAPACITY).alias("capacity"),
    )
    block_indices = range(LOOKBACK_MINUTES, 2 * LOOKBACK_MINUTES)
    return indexed.groupBy(ID, "window_start").agg(
        F.array(
            *[
                F.expr(f"min(if(index = {index}, free, null))")
                for index in range(block_indices.stop)
            ]
        ).alias("free"),
        F.array(
            *[
                F.expr(f"max(if(index = {index}, capacity, null))")
                for index in block_indices
            ]
        ).alias("capacity"),
    )


def _index_to_timestamp(index: Column) -> Column:
    return period_start(period_number("window_start", MINUTE) + index, MINUTE)


def _detect_rapid_fills() -> Column:
    def build_candidate(capacity: Column, minute: Column) -> Column:
        """Pair the block's zero-based ``minute`` with the peak free count in its lookback; ties go to the latest."""
        index = minute + LOOKBACK_MINUTES
        reversed_lookback = F.reverse(F.slice("free", minute + 1, LOOKBACK_MINUTES))
        max_free = F.array_max(reversed_lookback)
        return F.when(
            capacity.isNotNull(),
            F.struct(
                _index_to_timestamp(index).alias("date"),
                F.get("free", index).alias("free"),
                capacity.alias("capacity"),
                _index_to_timestamp(
                    index - F.array_position(reversed_lookback, max_free)
                ).alias("earlier_date"),
                max_free.alias("earlier_free"),
            ),
        )

    def is_rapid_fill(candidate: Column) -> Column:
        return (
            CAPACITY_DROP_DIVISOR
            * (candidate["earlier_free"] - candidate["free"]).cast("bigint")
            >= candidate["capacity"]
        )

    return F.filter(F.transform("capacity", build_candidate), is_rapid_fill)
