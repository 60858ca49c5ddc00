"""Streaming jobs that ingest the feed into the archive and the live table."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bayflow.operators.codec import decode_messages
from bayflow.plans.live.loading import upsert_readings
from bayflow.sources.archive import Archive
from bayflow.sources.feed import LATEST, Feed, Start, validate_start
from bayflow.sources.tables import Table
from bayflow.streaming.rewind import make_start_time_writer
from bayflow.streaming.runner import (
    IMMEDIATE_TRIGGER,
    Batch,
    BatchWriter,
    Trigger,
    processing_time_trigger,
    start_sink,
)
from bayflow.workspace import cached

log = logging.getLogger(__name__)

ARCHIVE_OUTPUT = "archive"
LIVE_OUTPUT = "live"

ARCHIVE_INTERVAL_SECONDS = 600
ARCHIVE_TRIGGER = processing_time_trigger(ARCHIVE_INTERVAL_SECONDS)
PREVIEW_ROWS = 5

# Wraps each sink's batch writer, for instance to time it.
Middleware = Callable[[BatchWriter], BatchWriter]


def start_ingest(
    feed: Feed,
    live: Table,
    archive: Archive,
    progress: str,
    *,
    clock: Column | None = None,
    start: Start = LATEST,
    trigger: Trigger = IMMEDIATE_TRIGGER,
    preview: bool = False,
    middleware: Middleware = lambda writer: writer,
) -> list[StreamingQuery]:
    """Start the main job, which archives every message and upserts active readings into the live table.

    The two sinks run and checkpoint independently; ``await_all`` fails the job if either one fails.
    Freshness is evaluated at ``clock``, which defaults to processing time. Pass ``col("timestamp")`` to use send
    time, which gives the same flags regardless of processing delay.
    """
    decoded = _read_decoded_stream(feed, start, progress)
    writers = {
        LIVE_OUTPUT: _make_live_writer(live, clock),
        ARCHIVE_OUTPUT: _make_archive_writer(archive.create(), preview),
    }
    queries = []
    try:
        for name, writer in writers.items():
            queries.append(
                start_sink(
                    decoded,
                    middleware(_apply_start_position(start, writer, progress)),
                    name,
                    progress,
                    trigger,
                )
            )
    except BaseException:
        for query in queries:
            query.stop()
        raise
    return queries


def start_archiver(
    feed: Feed,
    archive: Archive,
    progress: str,
    *,
    start: Start = LATEST,
    trigger: Trigger = ARCHIVE_TRIGGER,
    preview: bool = False,
) -> StreamingQuery:
    """Start only the archive sink. The long default trigger interval produces fewer, larger files."""
    writer = _apply_start_position(
        start, _make_archive_writer(archive.create(), preview), progress
    )
    return start_sink(
        _read_decoded_stream(feed, start, progress),
        writer,
        ARCHIVE_OUTPUT,
        progress,
        trigger,
    )


def start_live(
    feed: Feed,
    live: Table,
    progress: str,
    *,
    clock: Column | None = None,
    start: Start = LATEST,
    trigger: Trigger = IMMEDIATE_TRIGGER,
) -> StreamingQuery:
    """Start only the live sink.

    To rebuild the table after a fix, pass a new table, a new checkpoint directory (``progress``) and a start time.
    """
    writer = _apply_start_position(start, _make_live_writer(live, clock), progress)
    return start_sink(
        _read_decoded_stream(feed, start, progress),
        writer,
        LIVE_OUTPUT,
        progress,
        trigger,
    )


def _apply_start_position(
    start: Start, writer: BatchWriter, progress: str
) -> BatchWriter:
    return (
        make_start_time_writer(writer, validate_start(start), progress)
        if isinstance(start, datetime)
        else writer
    )


def _read_decoded_stream(feed: Feed, start: Start, progress: str) -> DataFrame:
    return decode_messages(feed.stream(start, progress)).drop("value")


def _make_live_writer(live: Table, clock: Column | None) -> BatchWriter:
    def write_batch(decoded: DataFrame, batch: Batch) -> None:
        upsert_readings(
            decoded,
            live,
            F.current_timestamp() if clock is None else clock,
            once=batch.tag,
        )

    return write_batch


def _make_archive_writer(archive: Archive, preview: bool) -> BatchWriter:
    """Return a writer that appends to the archive, checking for already written rows only on a replayed batch."""

    def write_batch(decoded: DataFrame, batch: Batch) -> None:
        if batch.is_replay or preview:
            with cached(decoded):
                n_rows = (
                    archive.append_missing(decoded)
                    if batch.is_replay
                    else archive.append(decoded)
                )
                if preview:
                    decoded.show(PREVIEW_ROWS)
        else:
            n_rows = archive.append(decoded)
        log.info("Archive: batch %d added %d readings", batch.number, n_rows)

    return write_batch
