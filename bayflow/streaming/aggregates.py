"""Tables maintained by streaming aggregations.

Each job pre-aggregates a hot facility's messages before the shuffle and writes only the keys that a batch changed. Late
messages update their rows however late they arrive. Jobs with a bounded key space use Spark's state store; those whose
key space grows over time store their running totals in a table alongside their checkpoints.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bayflow.functions.measures import is_active, is_fresh, percent_free, sensor_time
from bayflow.operators.codec import decode_messages
from bayflow.operators.hourly import KEY, PRECEDENCE, to_upsert_candidates
from bayflow.operators.readings import filter_identified
from bayflow.operators.relational import latest_per_key, observe_metrics
from bayflow.plans.models.next_hour import NextHourModel, compute_pair_means, pair_sums
from bayflow.schemas import (
    AVAILABILITY,
    FREE,
    ID,
    MEAN,
    NAME,
    PERCENT,
    SEND_ORDER,
    STATUS,
)
from bayflow.sources.tables import (
    SHORT_LOG_MAX_COMMITS,
    Layout,
    StoredTable,
    Table,
    build_day_filter,
)
from bayflow.streaming.incremental import IncrementalAggregation
from bayflow.streaming.runner import (
    IMMEDIATE_TRIGGER,
    Batch,
    BatchWriter,
    Trigger,
    start_sink,
)
from bayflow.workspace import cached

log = logging.getLogger(__name__)

CURRENT_STATE_LAYOUT = Layout(
    {
        ID: "string",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
        "n_messages": "bigint",
        NAME: "string",
        STATUS: "int",
        FREE: "int",
        PERCENT: "double",
    },
    key=(ID,),
    max_commits=SHORT_LOG_MAX_COMMITS,
)

SLIDING_LAYOUT = Layout(
    {
        ID: "string",
        "window_start": "timestamp",
        "n_messages": "bigint",
        "n_fresh": "bigint",
        "mean_percent": "double",
        "lowest_percent": "double",
        "highest_percent": "double",
    },
    key=(ID, "window_start"),
    folder="window_start",
    max_commits=SHORT_LOG_MAX_COMMITS,
)

FORECAST_LAYOUT = Layout(
    {
        ID: "string",
        "hour_start": "timestamp",
        "current_percent": "double",
        "next_percent": "double",
        "predicted_percent": "double",
    },
    key=(ID, "hour_start"),
    folder="hour_start",
    max_commits=SHORT_LOG_MAX_COMMITS,
)

MEASUREMENT_LAYOUT = Layout(
    {
        ID: "string",
        "sensor_time": "timestamp",
        STATUS: "int",
        FREE: "int",
        AVAILABILITY: "int",
    },
    folder="sensor_time",
    sort=(ID, "sensor_time"),
    max_commits=SHORT_LOG_MAX_COMMITS,
)


def _make_upsert_writer(table: Table) -> BatchWriter:
    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.upsert(batch_df, once=batch.tag)

    return write_batch


def start_hourly_table(
    messages: DataFrame,
    hourly: Table,
    progress: str,
    trigger: Trigger = IMMEDIATE_TRIGGER,
) -> StreamingQuery:
    """Maintain the hourly table so that it matches a batch run over all messages received so far.

    The state holds each group's mean and rank, and each key's maximum rank. An updated group is written only if it has
    that rank, so the table is never read. Keys repeat every month, so the state stops growing after the first month.
    """
    candidates = to_upsert_candidates(decode_messages(messages)).withColumn(
        "last_date", F.col("date")
    )
    group_columns = [*KEY, NAME, "latitude", "longitude", "id_text"]
    ranked_df = (
        candidates.withColumn("rank", F.struct(*PRECEDENCE))
        .groupingSets([group_columns, list(KEY)], *group_columns)
        .agg(
            F.avg(AVAILABILITY).alias(MEAN),
            F.max("rank").alias("rank"),
            (F.grouping_id() == 0).alias("is_group"),
        )
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        observed_df, get_metrics = observe_metrics(
            batch_df, set_aside=F.count_if(F.col("is_group") & F.col(ID).isNull())
        )
        top_ranked_df = latest_per_key(
            filter_identified(observed_df), KEY, ["rank", "is_group"]
        )
        updates = top_ranked_df.filter("is_group").withColumn(
            "last_date", F.col("rank.last_date")
        )
        n_written = hourly.upsert(updates, once=batch.tag).written
        log.info(
            "Hourly table: wrote %d means and set aside %d groups for their id",
            n_written,
            get_metrics()["set_aside"],
        )

    return start_sink(ranked_df, write_batch, "hourly", progress, trigger, "update")


def start_current_state(
    messages: DataFrame,
    table: Table,
    progress: str,
    trigger: Trigger = IMMEDIATE_TRIGGER,
) -> StreamingQuery:
    """Maintain each facility's latest state by send order, so a late-arriving message can't overwrite newer values."""
    state = F.struct(
        NAME, STATUS, FREE, F.when(is_active(), percent_free()).alias(PERCENT)
    )
    facilities = (
        filter_identified(decode_messages(messages))
        .groupBy(ID)
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.count("*").alias("n_messages"),
            F.max_by(state, F.struct(*SEND_ORDER)).alias("current"),
        )
        .select("*", "current.*")
    )
    return start_sink(
        facilities,
        _make_upsert_writer(table),
        "current_state",
        progress,
        trigger,
        "update",
    )


def start_sliding_availability(
    messages: DataFrame,
    table: Table,
    progress: str,
    trigger: Trigger = IMMEDIATE_TRIGGER,
) -> StreamingQuery:
    """Aggregate each facility's percent free over one-hour windows that slide every 15 minutes."""
    active_df = filter_identified(decode_messages(messages)).filter(is_active())
    measures = active_df.select(
        ID,
        "timestamp",
        percent_free().alias(PERCENT),
        is_fresh(sensor_time(), "timestamp").alias("fresh"),
    )
    aggregation = IncrementalAggregation(
        _aggregate_windows,
        "window_start",
        {"lowest_percent": F.least, "highest_percent": F.greatest},
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.upsert(
            batch_df.withColumn(
                "mean_percent", F.try_divide("total_percent", "n_percents")
            ),
            once=batch.tag,
        )

    return start_sink(
        measures,
        aggregation.writer(f"{progress}/sliding_totals", write_batch),
        "sliding",
        progress,
        trigger,
    )


def _aggregate_windows(measures: DataFrame) -> DataFrame:
    windowed_df = measures.withColumn(
        "window_start", F.window("timestamp", "60 minutes", "15 minutes")["start"]
    )
    return windowed_df.groupBy(ID, "window_start").agg(
        F.count("*").alias("n_messages"),
        F.count_if("fresh").alias("n_fresh"),
        F.count(PERCENT).alias("n_percents"),
        F.sum(PERCENT).alias("total_percent"),
        F.min(PERCENT).alias("lowest_percent"),
        F.max(PERCENT).alias("highest_percent"),
    )


def start_forecasts(
    messages: DataFrame,
    model_path: str,
    table: Table,
    progress: str,
    trigger: Trigger = IMMEDIATE_TRIGGER,
) -> StreamingQuery:
    """Forecast each facility's next hour with a saved ``NextHourModel``, and backfill actuals as they arrive."""
    model = NextHourModel.load(messages.sparkSession, model_path)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.upsert(model.forecast(compute_pair_means(batch_df)), once=batch.tag)

    merge_and_write = IncrementalAggregation(pair_sums, "hour_start").writer(
        f"{progress}/forecast_totals", write_batch
    )
    return start_sink(
        decode_messages(messages), merge_and_write, "forecasts", progress, trigger
    )


def start_distinct_measurements(
    messages: DataFrame,
    table: StoredTable,
    progress: str,
    trigger: Trigger = IMMEDIATE_TRIGGER,
) -> StreamingQuery:
    """Append each measurement once, dropping duplicates from repeated polls and retries however late they arrive.

    The table itself is the deduplication state: each batch's distinct measurements are compared with those already
    stored in the same day partitions.
    """
    columns = list(MEASUREMENT_LAYOUT.columns)
    join_keys = [ID, "sensor_time"]
    is_valid = F.col(ID).isNotNull() & F.col("sensor_time").isNotNull()

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df.groupBy(*columns).count()) as measurement_counts:
            n_invalid = (
                measurement_counts.filter(~is_valid).agg(F.sum("count")).first()[0] or 0
            )
            valid_df = measurement_counts.filter(is_valid).select(*columns)
            existing_df = table.read(
                folders=build_day_filter(valid_df, "sensor_time"),
                keys=valid_df.select(*join_keys),
                before=batch.tag,
            )
            n_new = table.append(valid_df.subtract(existing_df), once=batch.tag)
        log.info(
            "%d new measurements; %d messages had no id or sensor time",
            n_new,
            n_invalid,
        )

    measurements = (
        decode_messages(messages)
        .withColumn("sensor_time", sensor_time())
        .select(*columns)
    )
    return start_sink(measurements, write_batch, "measurements", progress, trigger)
