"""Sessionize each facility's messages into periods of continuous reporting.

Spark's session windows either wait for a watermark or emit all sessions in every batch. This job merges each batch
into the stored sessions instead, so open sessions are visible and messages can arrive arbitrarily late. In-order
messages affect only their facility's latest session. Earlier sessions are partitioned by end date and read only as
far back as a late message requires.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bayflow.functions.clock import shift_time, is_within_duration
from bayflow.functions.measures import MAX_AGE
from bayflow.operators.codec import decode_records
from bayflow.operators.readings import filter_identified
from bayflow.operators.series import merge_spans, quarter_hour_spans, run_window
from bayflow.schemas import ID
from bayflow.sources.tables import SHORT_LOG_MAX_COMMITS, Layout, StoredTable
from bayflow.streaming.incremental import compute_changeset, read_stored_since
from bayflow.streaming.runner import IMMEDIATE_TRIGGER, Batch, Trigger, start_sink
from bayflow.workspace import cached, checkpoint_dataframe

_SESSIONS_LAYOUT = Layout(
    {
        ID: "string",
        "started_at": "timestamp",
        "last_seen": "timestamp",
        "n_messages": "bigint",
        "state": "string",
    },
    key=(ID, "last_seen"),
    folder="last_seen",
    max_commits=SHORT_LOG_MAX_COMMITS,
)
_LATEST_SESSIONS_LAYOUT = Layout(
    _SESSIONS_LAYOUT.columns, key=(ID,), max_commits=SHORT_LOG_MAX_COMMITS
)
_MAX_EVENT_TIME_LAYOUT = Layout({"last_seen": "timestamp"})


@dataclass(frozen=True)
class SessionTables:
    """Tables holding all sessions, a copy of each facility's latest session, and the feed's maximum event time."""

    sessions: StoredTable
    latest: StoredTable
    clock: StoredTable

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> "SessionTables":
        layouts = {
            "sessions": _SESSIONS_LAYOUT,
            "latest": _LATEST_SESSIONS_LAYOUT,
            "clock": _MAX_EVENT_TIME_LAYOUT,
        }
        return cls(
            **{
                name: StoredTable.create(spark, f"{path}/{name}", layout)
                for name, layout in layouts.items()
            }
        )


def start_sessions(
    messages: DataFrame,
    tables: SessionTables,
    progress: str,
    trigger: Trigger = IMMEDIATE_TRIGGER,
) -> StreamingQuery:
    """Start upserting sessions. A facility's latest is ``open`` or ``silent``; earlier ones are ``resumed``."""

    def upsert_sessions(batch_df: DataFrame, batch: Batch) -> None:
        with cached(quarter_hour_spans(batch_df, "timestamp")) as spans_df:
            event_times_df = spans_df.unionByName(
                tables.clock.read(), allowMissingColumns=True
            )
            max_event_time = F.timestamp_micros(
                F.lit(
                    event_times_df.agg(F.unix_micros(F.max("last_seen"))).first()[0]
                ).cast("bigint")
            )
            tables.clock.replace(
                batch_df.sparkSession.range(1, numPartitions=1).select(
                    max_event_time.alias("last_seen")
                )
            )

            existing_df = checkpoint_dataframe(
                _load_affected_sessions(spans_df, tables, batch)
            )
            changes_df = checkpoint_dataframe(
                compute_changeset(
                    existing_df,
                    _merge_sessions(
                        existing_df, filter_identified(spans_df), max_event_time
                    ),
                    _SESSIONS_LAYOUT.key,
                )
            )
        tables.sessions.upsert(changes_df, once=batch.tag)
        tables.latest.upsert(
            changes_df.filter(F.col("state") != "resumed"), once=batch.tag
        )

    return start_sink(
        decode_records(messages).select(ID, "timestamp"),
        upsert_sessions,
        "sessions",
        progress,
        trigger,
    )


def _load_affected_sessions(
    spans_df: DataFrame, tables: SessionTables, batch: Batch
) -> DataFrame:
    """Load every facility's latest session, plus any earlier sessions that late-arriving spans could affect."""
    latest_df = tables.latest.read(before=batch.tag)
    earliest_starts_df = spans_df.groupBy(ID).agg(F.min("started_at").alias("first"))
    late_arrivals_df = earliest_starts_df.join(latest_df, ID).filter(
        F.col("first") < F.col("started_at")
    )
    lower_bounds_df = checkpoint_dataframe(
        late_arrivals_df.select(ID, shift_time("first", -MAX_AGE).alias("since"))
    )
    return latest_df.unionByName(
        read_stored_since(tables.sessions, lower_bounds_df, batch).filter(
            F.col("state") == "resumed"
        )
    )


def _merge_sessions(
    existing_df: DataFrame, spans_df: DataFrame, max_event_time: Column
) -> DataFrame:
    combined_df = spans_df.unionByName(
        existing_df.withColumnRenamed("n_messages", "n_points"),
        allowMissingColumns=True,
    )
    state = (
        F.when(F.lead("started_at").over(run_window()).isNotNull(), "resumed")
        .when(is_within_duration("last_seen", max_event_time, MAX_AGE), "open")
        .otherwise("silent")
    )
    sessions_df = merge_spans(combined_df, [ID], max_gap=MAX_AGE).withColumnRenamed(
        "n_points", "n_messages"
    )
    return sessions_df.withColumn("state", state).select(*existing_df.columns)
