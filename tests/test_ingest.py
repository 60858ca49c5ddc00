"""Tests for the ingest jobs: starting offsets, triggers, failure handling and monitoring."""

import inspect
import logging

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from bayflow.schemas import FRESH, MESSAGE_SCHEMA
from bayflow.sources import dataset
from bayflow.sources.archive import Archive
from bayflow.sources.feed import EARLIEST, FolderFeed
from bayflow.sources.serving import open_live_table
from bayflow.streaming.ingest import start_archiver, start_ingest, start_live
from bayflow.streaming.monitor import LagMonitor
from bayflow.streaming.queries import stream_lag_monitor
from bayflow.streaming.recovery import run_recovery_drill
from bayflow.streaming.replay import Replay
from bayflow.streaming.runner import AVAILABLE_NOW_TRIGGER, await_all
from tests.builders import utc_time, make_df, message, naive_time
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture
def feed(spark, tmp_path):
    return FolderFeed(spark, str(tmp_path / "feed")).create()


@pytest.fixture
def send(spark, feed):
    return (
        lambda *messages: make_df(spark, messages, MESSAGE_SCHEMA)
        .coalesce(1)
        .write.mode("append")
        .parquet(feed.path)
    )


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path / "archive"))


@pytest.fixture
def live(spark, tmp_path):
    return open_live_table(spark, str(tmp_path / "live"))


@pytest.fixture
def progress(tmp_path):
    return str(tmp_path / "progress")


def test_replay_delivers_each_message_once_in_offset_order(spark, data_dirs, tmp_path):
    messages = dataset.feed_messages(spark, data_dirs["awkward"])
    replay = Replay(messages, str(tmp_path), deliveries=4)
    delivered_counts = []
    while replay.deliver():
        expected_df = messages.join(replay.feed.offset_ranges(), "partition").filter(
            F.col("offset") < F.col("end_offset")
        )
        assert_same_rows(replay.feed.read(), expected_df.select(*MESSAGE_SCHEMA.names))
        delivered_counts.append(expected_df.count())
    assert len(set(delivered_counts)) == 4 and delivered_counts[-1] == messages.count()


def test_start_from_latest_skips_history_but_resumes_after_downtime(
    feed, send, archive, progress
):
    send(message(0, utc_time(0)), message(1, utc_time(1)))
    await_all(start_archiver(feed, archive, progress, trigger=AVAILABLE_NOW_TRIGGER))
    send(message(2, utc_time(2)), message(0, utc_time(3), partition=1))
    for _ in range(2):
        await_all(
            start_archiver(feed, archive, progress, trigger=AVAILABLE_NOW_TRIGGER)
        )
        assert collect_sorted_rows(archive.read().select("date")) == [
            (naive_time(2),),
            (naive_time(3),),
        ]


def test_start_timestamp_is_resolved_to_offsets_once(
    feed, send, live, progress, caplog
):
    caplog.set_level(logging.INFO, "bayflow")
    send(
        message(0, utc_time(0)),
        message(1, utc_time(10)),
        message(2, utc_time(1)),
        message(5, utc_time(2), partition=1),
    )
    await_all(
        start_live(
            feed, live, progress, start=utc_time(10), trigger=AVAILABLE_NOW_TRIGGER
        )
    )
    assert "{0: 1, 1: None}" in caplog.text

    send(
        message(3, utc_time(3)),
        *[
            message(offset, utc_time(minute), partition=1)
            for offset, minute in [(6, 4), (7, 11), (8, 5)]
        ],
    )
    await_all(
        start_live(
            feed, live, progress, start=utc_time(10), trigger=AVAILABLE_NOW_TRIGGER
        )
    )
    assert collect_sorted_rows(live.read().select("date")) == [
        (naive_time(minute),) for minute in (1, 3, 5, 10, 11)
    ]
    assert len(live.commits.current()) == 2


def test_running_job_keeps_late_messages_after_partition_reaches_start_timestamp(
    feed, send, live, progress
):
    send(message(0, utc_time(-40)))
    query = start_live(feed, live, progress, start=utc_time(0))
    try:
        for batch in ([(1, -35), (2, 1), (3, -30)], [(4, -20)]):
            send(*[message(offset, utc_time(minute)) for offset, minute in batch])
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(live.read().select("date")) == [
        (naive_time(minute),) for minute in (-30, -20, 1)
    ]


def test_skipped_offsets_do_not_count_as_backlog(
    spark, feed, send, live, archive, progress, tmp_path
):
    monitor = LagMonitor(spark, str(tmp_path / "monitor"), feed, progress)
    for messages in ([message(0), message(5000)], [message(0, partition=1)]):
        send(*messages)
        await_all(
            start_ingest(
                feed,
                live,
                archive,
                progress,
                trigger=AVAILABLE_NOW_TRIGGER,
                middleware=monitor,
            )
        )
    assert set(
        collect_sorted_rows(
            monitor.batches("live", "archive").select("backlog", "behind")
        )
    ) == {(0, False)}


def test_archiver_defaults_to_ten_minute_trigger_and_supports_preview(
    feed, send, archive, progress, capsys, caplog
):
    caplog.set_level(logging.INFO, "bayflow")
    assert inspect.signature(start_archiver).parameters["trigger"].default == {
        "processingTime": "600 seconds"
    }
    send(*[message(offset) for offset in range(7)])
    await_all(
        start_archiver(
            feed,
            archive,
            progress,
            start=EARLIEST,
            trigger=AVAILABLE_NOW_TRIGGER,
            preview=True,
        )
    )
    assert capsys.readouterr().out.count("North") == 5
    assert "batch 0 added 7 readings" in caplog.text


def test_running_job_ingests_on_arrival_and_uses_wall_clock_for_freshness(
    spark, feed, send, live, archive, progress
):
    original_conf = spark.conf.getAll
    send(message(0))
    queries = start_ingest(feed, live, archive, progress, start=EARLIEST)
    try:
        for query in queries:
            query.processAllAvailable()
        assert all(query.isActive for query in queries)
    finally:
        for query in queries:
            query.stop()
    assert collect_sorted_rows(live.read().select(FRESH)) == [(False,)]
    assert archive.read().count() == 1
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("failing", ["live", "archive"])
def test_failure_in_either_sink_stops_all_queries(
    feed, send, live, archive, progress, failing
):
    def inject_failure(write):
        def fail_selected_sink(df, batch):
            if batch.output == failing:
                raise OSError("storage is down")

        return fail_selected_sink

    send(message(0))
    queries = start_ingest(
        feed, live, archive, progress, start=EARLIEST, middleware=inject_failure
    )
    with pytest.raises(StreamingQueryException, match="storage is down"):
        await_all(queries)
    assert not any(query.isActive for query in queries)


def test_recovery_drill_replays_only_failed_batch_per_sink(
    spark, tmp_path, live, archive, progress, caplog
):
    caplog.set_level(logging.INFO, "bayflow")
    messages = make_df(
        spark,
        [message(offset, utc_time(offset)) for offset in range(9)],
        MESSAGE_SCHEMA,
    )
    run_recovery_drill(
        Replay(messages, str(tmp_path / "replay")), live, archive, progress
    )
    for sink in ("live", "archive"):
        log_lines = [
            line.removeprefix(f"{sink}: ")
            for line in caplog.messages
            if line.startswith(f"{sink}: ")
        ]
        assert log_lines == [
            "writing batch 0",
            "writing batch 1",
            "replaying batch 1",
            "writing batch 2",
        ]
    assert archive.read().count() == live.read().count() == 9


def test_lag_monitor_logs_every_batch_and_warns_on_lag(spark, data_dirs, caplog):
    feed = dataset.open_feed(spark, data_dirs["sample"])
    entries = stream_lag_monitor(spark, data_dirs["sample"]).orderBy("batch").collect()
    for sink in ("live", "archive"):
        batches, remaining = [
            entry for entry in entries if entry.output == sink
        ], feed.read().count()
        assert [(entry.batch, entry.behind) for entry in batches] == [
            (0, True),
            (1, True),
            (2, False),
        ]
        for entry in batches:
            remaining -= entry.n_rows
            assert entry.backlog == remaining and entry.duration_ms > 0
        assert (remaining, batches[-1].backlog, batches[-1].worst_partition) == (
            0,
            0,
            None,
        )
    assert (
        sum(
            record.levelno == logging.WARNING and "offsets behind" in record.message
            for record in caplog.records
        )
        == 4
    )
