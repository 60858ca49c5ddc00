"""Alerts for full facilities, with hysteresis: an alert clears only once enough spaces are free, to prevent flapping.

A signal is a message that reports a facility as full or available, and an alert is a signal that changes that state.
In-order signals need only their facility's current state row. A late signal can create, move and renumber alerts,
so the facility's signals for that day are reprocessed. On later days only the first signal can gain or lose alert
status, so the stored alerts and each day's first signal are enough to recompute those days.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bayflow.functions.clock import QUARTER_HOUR, floor_time, utc_day
from bayflow.functions.measures import MIN_FREE_SPACES
from bayflow.operators.codec import decode_records
from bayflow.operators.ordered import with_range_blocks
from bayflow.operators.readings import filter_has_free_count
from bayflow.operators.relational import broadcast_if_small, union_by_name
from bayflow.schemas import FREE, ID, SEND_ORDER
from bayflow.sources.tables import (
    DAY_PARTITION_COLUMN,
    SHORT_LOG_MAX_COMMITS,
    Layout,
    StoredTable,
    build_day_filter,
)
from bayflow.streaming.incremental import compute_changeset, read_stored_since
from bayflow.streaming.runner import IMMEDIATE_TRIGGER, Batch, Trigger, start_sink
from bayflow.workspace import cached, checkpoint_dataframe

MAX_BLOCK_SIGNALS = 100_000

_SIGNALS_LAYOUT = Layout(
    {
        "partition": "int",
        "offset": "bigint",
        ID: "string",
        "timestamp": "timestamp",
        FREE: "int",
    },
    folder="timestamp",
    sort=(ID, "timestamp"),
    max_commits=SHORT_LOG_MAX_COMMITS,
)
_ALERTS_LAYOUT = Layout(
    {**_SIGNALS_LAYOUT.columns, "alert": "string", "alert_number": "bigint"},
    key=(ID, *SEND_ORDER),
    folder="timestamp",
    max_commits=SHORT_LOG_MAX_COMMITS,
)
_FACILITY_STATE_LAYOUT = Layout(
    {
        ID: "string",
        "n_alerts": "bigint",
        "last_alert_at": "timestamp",
        "last_signal_at": "timestamp",
    },
    key=(ID,),
    max_commits=SHORT_LOG_MAX_COMMITS,
)


@dataclass(frozen=True)
class AlertTables:
    """Tables for alerts, all signals, the first signal per facility and day, and each facility's current state."""

    alerts: StoredTable
    signals: StoredTable
    openers: StoredTable
    facilities: StoredTable

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> "AlertTables":
        layouts = {
            "alerts": _ALERTS_LAYOUT,
            "signals": _SIGNALS_LAYOUT,
            "openers": _SIGNALS_LAYOUT,
            "facilities": _FACILITY_STATE_LAYOUT,
        }
        return cls(
            **{
                name: StoredTable.create(spark, f"{path}/{name}", layout)
                for name, layout in layouts.items()
            }
        )


def start_alerts(
    messages: DataFrame,
    tables: AlertTables,
    progress: str,
    trigger: Trigger = IMMEDIATE_TRIGGER,
    min_room: int = MIN_FREE_SPACES,
) -> StreamingQuery:
    """Emit ``full`` when a facility has no free spaces, and ``cleared`` when it has at least ``min_room`` again."""

    def write_batch(signals: DataFrame, batch: Batch) -> None:
        with cached(signals):
            facilities = checkpoint_dataframe(
                _load_facility_state(signals, tables, batch)
            )
            alerts = _recompute_alerts(signals, facilities, tables, batch)
            tables.signals.append(signals, once=batch.tag)
            tables.openers.append(
                _get_first_daily_signals(signals, facilities), once=batch.tag
            )
            tables.facilities.upsert(
                _update_facility_state(facilities, alerts), once=batch.tag
            )

    readings = filter_has_free_count(decode_records(messages))
    signals = readings.filter((F.col(FREE) <= 0) | (F.col(FREE) >= min_room)).select(
        *_SIGNALS_LAYOUT.columns
    )
    return start_sink(signals, write_batch, "alerts", progress, trigger)


def _load_facility_state(
    signals: DataFrame, tables: AlertTables, batch: Batch
) -> DataFrame:
    """Return the batch's facilities with their prior state and signal time range (``since`` to ``until``)."""
    signal_summary = signals.groupBy(ID).agg(
        F.min("timestamp").alias("since"),
        F.max("timestamp").alias("until"),
        (F.min(FREE) <= 0).alias("says_full"),
    )
    return signal_summary.join(
        tables.facilities.read(before=batch.tag), ID, "left"
    ).fillna(0, "n_alerts")


def _recompute_alerts(
    signals: DataFrame, facilities: DataFrame, tables: AlertTables, batch: Batch
) -> DataFrame:
    """Recompute each facility's alerts from its earliest new signal, upsert the changes, and return those alerts.

    Most facilities are skipped: they were available throughout, and the new signals don't change that state.
    """
    since = F.col("since")
    affected = facilities.filter(
        F.col("says_full")
        | (F.col("n_alerts") % 2 == 1)
        | (F.col("last_alert_at") >= since)
    )
    late_facilities = affected.filter(F.col("last_signal_at") >= since)
    late_signals = signals.join(late_facilities, ID, "left_semi")
    late_days = late_signals.select(
        ID, utc_day("timestamp").alias(DAY_PARTITION_COLUMN)
    ).distinct()
    stored_signals = tables.signals.read(
        folders=build_day_filter(late_signals, "timestamp"),
        keys=late_days,
        before=batch.tag,
    )
    stale_alerts = checkpoint_dataframe(
        read_stored_since(tables.alerts, late_facilities, batch)
    )

    n_settled = (F.col("n_alerts") - F.coalesce("count", F.lit(0))).alias("n_settled")
    start_states = checkpoint_dataframe(
        affected.join(stale_alerts.groupBy(ID).count(), ID, "left").select(
            ID, since, n_settled
        )
    )
    signal_dfs = [
        signals,
        stored_signals,
        read_stored_since(tables.openers, late_facilities, batch),
        stale_alerts.select(*signals.columns),
    ]
    with cached(
        union_by_name(signal_dfs)
        .join(broadcast_if_small(start_states), ID)
        .filter(F.col("timestamp") >= since)
    ) as candidates:
        alerts = checkpoint_dataframe(
            _number_alerts(_find_transitions(_assign_blocks(candidates))).select(
                *stale_alerts.columns
            )
        )
    tables.alerts.upsert(
        compute_changeset(stale_alerts, alerts, _ALERTS_LAYOUT.key), once=batch.tag
    )
    return alerts


def _get_first_daily_signals(signals: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return the batch's first signal per facility and day, unless that day is known to have an earlier one."""
    by_day = signals.groupBy(ID, utc_day("timestamp"))
    first_signals = by_day.agg(
        F.min_by(F.struct("*"), F.struct(*SEND_ORDER)).alias("first")
    ).select("first.*")
    has_earlier_signal = (utc_day("timestamp") == utc_day("last_signal_at")) & (
        F.col("timestamp") > F.col("last_signal_at")
    )
    return first_signals.join(facilities, ID).filter(
        ~has_earlier_signal.eqNullSafe(True)
    )


def _update_facility_state(facilities: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return each facility's state after the batch. Adding signals never decreases the alert count."""
    latest_alerts = alerts.groupBy(ID).agg(
        F.max("alert_number").alias("number"), F.max("timestamp").alias("raised_at")
    )
    return facilities.join(latest_alerts, ID, "left").select(
        ID,
        F.greatest("n_alerts", "number").alias("n_alerts"),
        F.coalesce("raised_at", "last_alert_at").alias("last_alert_at"),
        F.greatest("last_signal_at", "until").alias("last_signal_at"),
    )


def _assign_blocks(signals: DataFrame) -> DataFrame:
    """Add a ``block`` column so that a skewed facility's signals can be sorted across many tasks.

    Blocks are 15-minute buckets, or evenly sized ranges if any facility exceeds ``MAX_BLOCK_SIGNALS`` in a bucket.
    """
    bucketed = signals.withColumn("block", floor_time("timestamp", QUARTER_HOUR))
    oversized_blocks = (
        bucketed.groupBy(ID, "block").count().filter(F.col("count") > MAX_BLOCK_SIGNALS)
    )
    return (
        bucketed
        if oversized_blocks.isEmpty()
        else with_range_blocks(signals, [ID, *SEND_ORDER])
    )


def _find_transitions(signals: DataFrame) -> DataFrame:
    """Return the first signal and every state change within each facility and block."""
    block_window = Window.partitionBy(ID, "block").orderBy(*SEND_ORDER)
    return (
        signals.withColumn("is_full", F.col(FREE) <= 0)
        .withColumn("was_full", F.lag("is_full").over(block_window))
        .filter(~F.col("is_full").eqNullSafe(F.col("was_full")))
        .withColumn("turn", F.row_number().over(block_window))
    )


def _number_alerts(transitions: DataFrame) -> DataFrame:
    """Convert transitions to alerts, numbered from ``n_settled + 1`` using one summary row per block.

    A block's first transition is dropped if the facility was already in that state. Odd-numbered alerts are ``full``.
    """
    block_summary = transitions.groupBy(ID, "block").agg(
        F.min("n_settled").alias("n_settled"),
        F.min_by("is_full", "turn").alias("starts_full"),
        F.max_by("is_full", "turn").alias("ends_full"),
        F.count("*").alias("n_turns"),
    )
    facility_window = Window.partitionBy(ID).orderBy("block")
    was_full = F.coalesce(
        F.lag("ends_full").over(facility_window), F.col("n_settled") % 2 == 1
    )
    running_alert_count = F.col("n_settled") + F.sum(
        F.col("n_turns") - F.col("n_idle")
    ).over(facility_window)
    block_offsets = block_summary.withColumn(
        "n_idle", (F.col("starts_full") == was_full).cast("int")
    ).select(
        ID,
        "block",
        "n_idle",
        (running_alert_count - F.col("n_turns")).alias("number_before"),
    )
    return (
        transitions.join(block_offsets, [ID, "block"])
        .filter(F.col("turn") > F.col("n_idle"))
        .withColumn("alert", F.when(F.col("is_full"), "full").otherwise("cleared"))
        .withColumn("alert_number", F.col("number_before") + F.col("turn"))
    )
