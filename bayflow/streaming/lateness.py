"""Hourly means with and without late messages, to measure the effect of a lateness threshold.

Spark's watermark is global and advances once per batch, so the rows it drops depend on batch boundaries.
Here the maximum event time is tracked per partition and updated with every message, so the result is reproducible.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bayflow.functions.clock import HOUR, floor_time, is_within_duration
from bayflow.functions.measures import MAX_AGE
from bayflow.operators.codec import decode_records
from bayflow.operators.ordered import with_max_at_lower_offsets
from bayflow.operators.readings import filter_identified
from bayflow.schemas import AVAILABILITY, ID, MESSAGE_SCHEMA, column_types
from bayflow.sources.tables import SHORT_LOG_MAX_COMMITS, Layout, StoredTable
from bayflow.streaming.runner import IMMEDIATE_TRIGGER, Batch, Trigger, start_sink
from bayflow.workspace import cached

_SENTINEL_OFFSET = -(2**63)
_SUM_COLUMNS = (
    "n_on_time",
    "n_late",
    "values_on_time",
    "total_on_time",
    "values_all",
    "total_all",
)

_HOURLY_SUMS_LAYOUT = Layout(
    {ID: "string", "hour_start": "timestamp", **dict.fromkeys(_SUM_COLUMNS, "bigint")},
    folder="hour_start",
    max_commits=SHORT_LOG_MAX_COMMITS,
)
_LATE_MESSAGES_LAYOUT = Layout(
    column_types(MESSAGE_SCHEMA),
    folder="timestamp",
    sort=("partition", "offset"),
    max_commits=SHORT_LOG_MAX_COMMITS,
)
_MAX_EVENT_TIMES_LAYOUT = Layout(
    {"partition": "int", "timestamp": "timestamp"},
    key=("partition",),
    precedence=("timestamp",),
    max_commits=SHORT_LOG_MAX_COMMITS,
)


@dataclass(frozen=True)
class LatenessTables:
    """Tables for per-batch sums by facility and hour, late messages, and each partition's maximum event time."""

    hours: StoredTable
    late: StoredTable
    clocks: StoredTable

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> "LatenessTables":
        layouts = {
            "hours": _HOURLY_SUMS_LAYOUT,
            "late": _LATE_MESSAGES_LAYOUT,
            "clocks": _MAX_EVENT_TIMES_LAYOUT,
        }
        return cls(
            **{
                name: StoredTable.create(spark, f"{path}/{name}", layout)
                for name, layout in layouts.items()
            }
        )

    def means(self) -> DataFrame:
        """Return on-time and late counts per facility and hour, with the means excluding and including late messages."""
        return (
            self.hours.read()
            .groupBy(ID, "hour_start")
            .agg(
                F.sum("n_on_time").alias("n_on_time"),
                F.sum("n_late").alias("n_late"),
                F.try_divide(F.sum("total_on_time"), F.sum("values_on_time")).alias(
                    "mean_on_time"
                ),
                F.try_divide(F.sum("total_all"), F.sum("values_all")).alias("mean_all"),
            )
        )


def start_lateness(
    messages: DataFrame,
    tables: LatenessTables,
    progress: str,
    trigger: Trigger = IMMEDIATE_TRIGGER,
    grace: timedelta = MAX_AGE,
) -> StreamingQuery:
    """Track late messages: those more than ``grace`` older than a message at a lower offset in the same partition."""

    def write_batch(decoded: DataFrame, batch: Batch) -> None:
        with cached(decoded), cached(
            _flag_late_readings(decoded.drop("value"), tables.clocks.read(), grace)
        ) as flagged:
            late_messages = decoded.join(
                flagged.filter("is_late"), ["partition", "offset"], "left_semi"
            )
            tables.late.append(late_messages, once=batch.tag)
            tables.hours.append(_aggregate_hourly_sums(flagged), once=batch.tag)

            # Update the maximum event times last, so a batch that fails earlier is retried against the same values.
            max_event_times = flagged.groupBy("partition").agg(
                F.max("timestamp").alias("timestamp")
            )
            tables.clocks.upsert(max_event_times, once=batch.tag)

    decoded = decode_records(messages).select(*MESSAGE_SCHEMA.names, ID, AVAILABILITY)
    return start_sink(decoded, write_batch, "lateness", progress, trigger)


def _flag_late_readings(
    readings: DataFrame, max_event_times: DataFrame, grace: timedelta
) -> DataFrame:
    """Add ``is_late``. Each partition's stored maximum event time seeds the running maximum as a sentinel row."""
    sentinel_rows = max_event_times.withColumn("offset", F.lit(_SENTINEL_OFFSET))
    with_running_max = with_max_at_lower_offsets(
        readings.unionByName(sentinel_rows, allowMissingColumns=True),
        clock=F.col("timestamp"),
    )
    is_late = ~is_within_duration("timestamp", F.coalesce("clock", "timestamp"), grace)
    return with_running_max.filter(F.col("offset") > _SENTINEL_OFFSET).select(
        *readings.columns, is_late.alias("is_late")
    )


def _aggregate_hourly_sums(flagged: DataFrame) -> DataFrame:
    on_time_value = F.when(~F.col("is_late"), F.col(AVAILABILITY))
    return (
        filter_identified(flagged)
        .groupBy(ID, floor_time("timestamp", HOUR).alias("hour_start"))
        .agg(
            F.count_if(~F.col("is_late")).alias("n_on_time"),
            F.count_if("is_late").alias("n_late"),
            F.count(on_time_value).alias("values_on_time"),
            F.sum(on_time_value).alias("total_on_time"),
            F.count(AVAILABILITY).alias("values_all"),
            F.sum(AVAILABILITY).alias("total_all"),
        )
    )
