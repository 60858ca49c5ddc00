"""Run the streaming jobs against a dataset directory.

Each query replays the dataset's messages to a job in several deliveries. The job stops after each one and resumes
from its checkpoint for the next. The query returns the final contents of the job's sinks.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bayflow.operators.codec import decode_records
from bayflow.plans.feed.publishing import HEADERS
from bayflow.plans.models.next_hour import NextHourModel
from bayflow.schemas import (
    FREE,
    FRESH,
    ID,
    LIVE_SCHEMA,
    PERCENT,
    RECORD_COLUMNS,
    SLOT_COLUMNS,
)
from bayflow.sources import dataset
from bayflow.sources.archive import Archive
from bayflow.sources.feed import EARLIEST, FolderFeed
from bayflow.sources.serving import open_hourly_table, open_live_table
from bayflow.sources.tables import Layout, StoredTable
from bayflow.streaming import (
    aggregates,
    alerts,
    baseline,
    ingest,
    lateness,
    producer,
    rapid_fill,
    recovery,
    sessions,
)
from bayflow.streaming.monitor import LagMonitor
from bayflow.streaming.replay import NUM_DELIVERIES, Replay
from bayflow.streaming.runner import AVAILABLE_NOW_TRIGGER, await_all
from bayflow.workspace import new_scratch_path

REPROCESS_FROM = datetime(2025, 4, 28, tzinfo=UTC)


def _create_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(
        dataset.open_feed(spark, data_dir).read(), new_scratch_path(spark, "replay")
    )


def _create_table(spark: SparkSession, layout: Layout) -> StoredTable:
    return StoredTable.create(spark, new_scratch_path(spark, "table"), layout)


def _create_sinks(spark: SparkSession) -> tuple[StoredTable, Archive]:
    return (
        open_live_table(spark, new_scratch_path(spark, "live")),
        Archive(spark, new_scratch_path(spark, "archive")).create(),
    )


def _run_ingest_job(
    spark: SparkSession, data_dir: str, start_job: Callable, *outputs, **settings
) -> None:
    """Run an ingest job, which opens the feed itself."""
    checkpoint_dir, settings = new_scratch_path(spark, "progress"), {
        "start": EARLIEST,
        "trigger": AVAILABLE_NOW_TRIGGER,
        **settings,
    }
    _create_replay(spark, data_dir).run(
        lambda feed: start_job(feed, *outputs, checkpoint_dir, **settings)
    )


def _run_message_job(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[..., StreamingQuery],
    *arguments
) -> None:
    """Run a job that takes a stream of messages."""
    checkpoint_dir = new_scratch_path(spark, "progress")
    _create_replay(spark, data_dir).run(
        lambda feed: start_job(
            feed.stream(), *arguments, checkpoint_dir, AVAILABLE_NOW_TRIGGER
        )
    )


def stream_publish_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer on the landed API responses and return the published messages, decoded.

    Each row is one element of a response's results, identified by ``snapshot_id`` and ``position``.
    """
    feed = FolderFeed(spark, new_scratch_path(spark, "feed")).create()
    responses = producer.read_response_stream(
        spark, dataset.table_path(data_dir, "api_snapshots")
    )
    await_all(
        producer.start_producer(
            responses, feed, new_scratch_path(spark, "progress"), AVAILABLE_NOW_TRIGGER
        )
    )
    return decode_records(feed.read(*HEADERS)).select(
        "snapshot_id", "position", "timestamp", *RECORD_COLUMNS
    )


def stream_live_and_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job and return all rows of the live table and the archive, labelled by ``sink``.

    The archive has every message once, with its ``heure`` and ``jour``. The live table has the latest active message
    per facility and minute, with percent free and its freshness at send time.
    """
    live, archive = _create_sinks(spark)
    _run_ingest_job(
        spark, data_dir, ingest.start_ingest, live, archive, clock=F.col("timestamp")
    )
    live_df = live.read().withColumn("sink", F.lit(ingest.LIVE_OUTPUT))
    archive_df = archive.read().withColumn("sink", F.lit(ingest.ARCHIVE_OUTPUT))
    return live_df.unionByName(archive_df, allowMissingColumns=True).select(
        "sink", *LIVE_SCHEMA.names, *SLOT_COLUMNS
    )


def stream_archive_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the archive-only job and return one archived row per message.

    Malformed, inactive, late and resent messages are all kept, partitioned by arrival hour and with the
    sensor's raw text unchanged.
    """
    archive = Archive(spark, new_scratch_path(spark, "archive")).create()
    _run_ingest_job(spark, data_dir, ingest.start_archiver, archive)
    return archive.read()


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job through a crash and restart, and return both sinks' totals per minute.

    Both sinks fail after writing their second batch, before Spark commits it, and the rest of the feed arrives
    while they are down. The totals match those of an uninterrupted run.
    """
    live, archive = _create_sinks(spark)
    recovery.run_recovery_drill(
        _create_replay(spark, data_dir),
        live,
        archive,
        new_scratch_path(spark, "progress"),
    )
    return recovery.totals_per_minute(archive.read(), live.read())


def stream_reprocess_from_time(
    spark: SparkSession, data_dir: str, start: datetime = REPROCESS_FROM
) -> DataFrame:
    """Backfill a new live table from ``start`` and return its rows with their source partition and offset.

    Each partition is read from its first message with a timestamp at or after ``start``, so late messages after that
    offset are included even if they are older.
    """
    live = open_live_table(spark, new_scratch_path(spark, "live"))
    _run_ingest_job(
        spark, data_dir, ingest.start_live, live, clock=F.col("timestamp"), start=start
    )
    return live.read(hidden=True).select(
        ID, "date", "partition", "offset", FREE, PERCENT, FRESH
    )


def stream_lag_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's row count, duration and remaining backlog as the main job catches up with the feed.

    All messages are published first, and each trigger is limited to a third of the feed's files. Each row is one
    batch of the live or archive sink. ``backlog`` counts the unprocessed offsets, ``worst_partition`` is the
    partition with the highest lag, and ``behind`` flags the batches that logged a warning.
    """
    messages = dataset.open_feed(spark, data_dir).read()
    checkpoint_dir = new_scratch_path(spark, "progress")
    files_per_batch = spark.sparkContext.defaultParallelism
    options = {"maxFilesPerTrigger": str(files_per_batch)}
    feed = FolderFeed(
        spark,
        new_scratch_path(spark, "feed"),
        options,
        partitions=NUM_DELIVERIES * files_per_batch,
    ).create()
    if not messages.isEmpty():
        feed.publish(messages.select("timestamp", "value"))
    monitor = LagMonitor(
        spark, new_scratch_path(spark, "monitor"), feed, checkpoint_dir
    )
    settings = {
        "start": EARLIEST,
        "trigger": AVAILABLE_NOW_TRIGGER,
        "middleware": monitor,
    }
    await_all(
        ingest.start_ingest(feed, *_create_sinks(spark), checkpoint_dir, **settings)
    )
    return monitor.batches(ingest.LIVE_OUTPUT, ingest.ARCHIVE_OUTPUT)


def stream_hourly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly table, maintained incrementally from the stream.

    It starts empty and ends up matching the batch job's output. A late message corrects its hour's mean, and can
    change the row's name and position.
    """
    hourly = open_hourly_table(spark, new_scratch_path(spark, "hourly"))
    _run_message_job(spark, data_dir, aggregates.start_hourly_table, hourly)
    return hourly.read()


def stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each facility, one row per facility.

    Values come from the latest message by send time, regardless of status or arrival order. Percent free is null
    while the facility is inactive.
    """
    table = _create_table(spark, aggregates.CURRENT_STATE_LAYOUT)
    _run_message_job(spark, data_dir, aggregates.start_current_state, table)
    return table.read()


def stream_distinct_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated sensor measurements.

    The deduplication key is the id, sensor time, status and both counts, so a correction with the same sensor time
    is a new measurement. Messages without an id or a sensor time are dropped, and their count is logged.
    """
    table = _create_table(spark, aggregates.MEASUREMENT_LAYOUT)
    _run_message_job(spark, data_dir, aggregates.start_distinct_measurements, table)
    return table.read()


def stream_sliding_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's percent free over one-hour windows that slide every 15 minutes.

    Each row covers one facility and window, with its active and fresh message counts and the mean, minimum and
    maximum percent free. Windows that are still open are included.
    """
    table = _create_table(spark, aggregates.SLIDING_LAYOUT)
    _run_message_job(spark, data_dir, aggregates.start_sliding_availability, table)
    return table.read()


def stream_next_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each facility's next hour from the stream, using a model trained on the archive.

    Each row covers one facility and hour, with its mean percent free and the next hour's forecast. ``next_percent``
    is filled in as that hour's readings arrive, and is not an input to the forecast.
    """
    model_path = new_scratch_path(spark, "model")
    table = _create_table(spark, aggregates.FORECAST_LAYOUT)
    NextHourModel.train(dataset.archive_readings(spark, data_dir)).save(model_path)
    _run_message_job(spark, data_dir, aggregates.start_forecasts, model_path, table)
    return table.read()


def stream_against_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every active reading joined to the stored mean for its facility, hour and day.

    A negative ``deviation`` means that the facility is busier than ``usual``. Readings without a stored mean are
    kept, with ``matched`` set to false.
    """
    table = _create_table(spark, baseline.COMPARISON_LAYOUT)
    _run_message_job(
        spark,
        data_dir,
        baseline.start_comparison,
        dataset.hourly_means(spark, data_dir),
        table,
    )
    return table.read()


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly means with and without late messages.

    A message is late if it is over 15 minutes behind its partition's maximum event time so far. Late messages are also
    kept in a side table with their raw payload; the difference between the means shows the effect of dropping them.
    """
    tables = lateness.LatenessTables.create(spark, new_scratch_path(spark, "lateness"))
    _run_message_job(spark, data_dir, lateness.start_lateness, tables)
    return tables.means()


def stream_full_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised when facilities fill up and cleared when they have free spaces again.

    Each row is the message that triggered an alert. A facility's alerts alternate between ``full`` (no free spaces)
    and ``cleared`` (ten or more), in send order rather than arrival order.
    """
    tables = alerts.AlertTables.create(spark, new_scratch_path(spark, "alerts"))
    _run_message_job(spark, data_dir, alerts.start_alerts, tables)
    return tables.alerts.read()


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's reporting sessions, and whether it has stopped reporting.

    A session allows gaps of up to 15 minutes. Its ``state`` is ``resumed`` if a later session exists, ``silent`` if
    the feed has advanced past the session gap, and ``open`` otherwise.
    """
    tables = sessions.SessionTables.create(spark, new_scratch_path(spark, "sessions"))
    _run_message_job(spark, data_dir, sessions.start_sessions, tables)
    return tables.sessions.read()


def stream_rapid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes at which a facility's free spaces had dropped by at least 10% of capacity within 30 minutes.

    ``earlier_free`` and ``earlier_date`` give the peak of that lookback window, from which the drop is measured.
    Late messages can add and retract warnings.
    """
    table = _create_table(spark, rapid_fill.WARNING_LAYOUT)
    _run_message_job(spark, data_dir, rapid_fill.start_warnings, table)
    return rapid_fill.read_warnings(table)
