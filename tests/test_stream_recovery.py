"""Test that stateful streaming results are independent of micro-batch boundaries and of crashes at any write."""

import pytest
from pyspark.errors import StreamingQueryException

from bayflow.catalog import load_sql_spec
from bayflow.schemas import (
    FREE,
    HOURLY_SCHEMA,
    ID,
    MEAN,
    MESSAGE_SCHEMA,
    NAME,
    SENSOR_TIME_TEXT,
)
from bayflow.session import configured
from bayflow.sources.feed import FolderFeed
from bayflow.sources.serving import open_hourly_table
from bayflow.sources.tables import StoredTable
from bayflow.streaming import aggregates, alerts, queries, rapid_fill, sessions
from bayflow.streaming.replay import Replay
from bayflow.streaming.runner import AVAILABLE_NOW_TRIGGER, await_all
from tests.builders import (
    utc_time,
    make_df,
    make_hourly_row,
    message,
    corrupt_parquet_files,
    naive_time,
)
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql

MINUTES_PER_DAY = 24 * 60


def assert_matches_sql_spec(spark, data_dir: str, query_name: str) -> None:
    assert_same_rows(
        getattr(queries, query_name)(spark, data_dir),
        run_sql(data_dir, load_sql_spec(query_name)),
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that runs a job on the given messages as its next micro-batch and waits for it to stop."""
    feed = FolderFeed(spark, str(tmp_path / "feed"))

    def run_batch(start_job, sink, *messages):
        make_df(spark, messages, MESSAGE_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(feed.path)
        query = start_job(
            feed.stream(), sink, str(tmp_path / "progress"), AVAILABLE_NOW_TRIGGER
        )
        await_all(query)
        return query

    return run_batch


@pytest.mark.parametrize(
    "name, n_writes",
    [
        ("stream_hourly_table", 1),
        ("stream_distinct_measurements", 1),
        ("stream_against_baseline", 1),
        ("stream_sliding_availability", 2),
        ("stream_reporting_sessions", 2),
        ("stream_full_alerts", 4),
        ("stream_late_arrivals", 3),
    ],
)
def test_recovers_from_crash_after_each_write_in_last_batch(
    spark, data_dirs, monkeypatch, name, n_writes
):
    original_upsert = StoredTable.upsert
    crashed_paths = set()

    def upsert_and_crash(table, df, once=""):
        write_counts = original_upsert(table, df, once)
        if once.endswith("-1") and table.path not in crashed_paths:
            crashed_paths.add(table.path)
            raise OSError("planned crash")
        return write_counts

    class RestartingReplay(Replay):
        def __init__(self, messages, folder):
            super().__init__(messages, folder, deliveries=2)

        def run(self, start_job):
            self.deliver()
            await_all(start_job(self.feed))
            self.deliver()
            for _ in range(n_writes):
                with pytest.raises(StreamingQueryException, match="planned crash"):
                    await_all(start_job(self.feed))
            await_all(start_job(self.feed))

    monkeypatch.setattr(StoredTable, "upsert", upsert_and_crash)
    monkeypatch.setattr(queries, "Replay", RestartingReplay)
    assert_matches_sql_spec(spark, data_dirs["awkward"], name)


@pytest.mark.parametrize(
    "name", ["stream_hourly_table", "stream_late_arrivals", "stream_publish_snapshots"]
)
def test_results_do_not_depend_on_caching(spark, data_dirs, monkeypatch, name):
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda df: df)
    assert_matches_sql_spec(spark, data_dirs["awkward"], name)


def test_alerts_match_spec_when_signals_are_split_into_ranges(
    spark, data_dirs, monkeypatch
):
    monkeypatch.setattr(alerts, "MAX_BLOCK_SIGNALS", 1)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_matches_sql_spec(spark, data_dirs["awkward"], "stream_full_alerts")


def test_late_message_updates_superseded_group_without_overwriting_latest(
    spark, tmp_path, deliver
):
    table = open_hourly_table(spark, str(tmp_path / "table"))
    table.upsert(
        make_df(
            spark,
            [make_hourly_row(7, 1.0, **{NAME: "Stored"}), make_hourly_row(8, 2.0)],
            HOURLY_SCHEMA,
        )
    )
    snapshots = []
    for offset, (minute, name, value) in enumerate(
        [(30, "New", 10), (20, "Old", 20), (40, "Old", 40)]
    ):
        deliver(
            aggregates.start_hourly_table,
            table,
            message(offset, utc_time(minute), grp_nom=name, disponibilite=value),
        )
        snapshots.append(collect_sorted_rows(table.read().select(ID, NAME, MEAN)))
    assert snapshots == [
        [(7, name, mean), (8, "North", 2.0)]
        for name, mean in [("New", 10.0), ("New", 10.0), ("Old", 30.0)]
    ]


def test_late_signal_inserts_and_renumbers_alerts(spark, tmp_path, deliver):
    tables = alerts.AlertTables.create(spark, str(tmp_path / "tables"))
    free_counts = [(0, 50), (20, 10), (1500, 0), (1505, 9), (1510, -1), (1515, 10)]
    deliver(
        alerts.start_alerts,
        tables,
        *[
            message(offset, utc_time(minute), **{FREE: free})
            for offset, (minute, free) in enumerate(free_counts)
        ],
    )
    assert collect_sorted_rows(
        tables.alerts.read().select("alert_number", "alert", "offset")
    ) == [
        (1, "full", 2),
        (2, "cleared", 5),
    ]

    deliver(alerts.start_alerts, tables, message(6, utc_time(5), **{FREE: 0}))
    expected = [(1, "full", 6), (2, "cleared", 1), (3, "full", 2), (4, "cleared", 5)]
    assert (
        collect_sorted_rows(
            tables.alerts.read().select("alert_number", "alert", "offset")
        )
        == expected
    )


def test_late_message_merges_sessions_and_any_message_advances_event_time(
    spark, tmp_path, deliver
):
    tables = sessions.SessionTables.create(spark, str(tmp_path / "tables"))
    deliver(
        sessions.start_sessions,
        tables,
        message(0, utc_time(0)),
        message(1, utc_time(30)),
    )
    assert collect_sorted_rows(tables.sessions.read().drop(ID)) == [
        (naive_time(0), naive_time(0), 1, "resumed"),
        (naive_time(30), naive_time(30), 1, "open"),
    ]
    deliver(sessions.start_sessions, tables, message(2, utc_time(45, 1), value=None))
    deliver(sessions.start_sessions, tables, message(3, utc_time(15)))
    assert collect_sorted_rows(tables.sessions.read().drop(ID)) == [
        (naive_time(0), naive_time(30), 3, "silent")
    ]


def test_late_lower_count_retracts_warning(spark, tmp_path, deliver):
    table = StoredTable.create(
        spark, str(tmp_path / "table"), rapid_fill.WARNING_LAYOUT
    )
    deliver(
        rapid_fill.start_warnings,
        table,
        message(0, utc_time(1), **{FREE: 70}),
        message(1, utc_time(31)),
        message(2, utc_time(32)),
    )
    assert collect_sorted_rows(rapid_fill.read_warnings(table)) == [
        ("007", naive_time(31), 50, 200, naive_time(1), 70)
    ]
    deliver(rapid_fill.start_warnings, table, message(3, utc_time(1, 30), **{FREE: 69}))
    assert collect_sorted_rows(rapid_fill.read_warnings(table)) == []


def test_far_future_timestamp_does_not_drop_on_time_or_late_messages(
    spark, tmp_path, deliver
):
    table = StoredTable.create(
        spark, str(tmp_path / "table"), aggregates.SLIDING_LAYOUT
    )
    start_job = aggregates.start_sliding_availability
    deliver(
        start_job,
        table,
        message(0, utc_time(-7 * MINUTES_PER_DAY)),
        message(1, utc_time(0)),
        message(2, utc_time(365 * MINUTES_PER_DAY)),
    )
    query = deliver(
        start_job,
        table,
        message(3, utc_time(1)),
        message(4, utc_time(1 - 7 * MINUTES_PER_DAY)),
    )
    assert (
        collect_sorted_rows(table.read().select("n_messages"))
        == [(1,)] * 4 + [(2,)] * 8
    )
    assert query.lastProgress.stateOperators == []


def test_alerts_reread_only_day_partition_of_late_signal(spark, tmp_path, deliver):
    tables = alerts.AlertTables.create(spark, str(tmp_path / "tables"))
    daily_messages = [
        message(day, utc_time((day - 27) * MINUTES_PER_DAY), **{FREE: 50 * (day % 2)})
        for day in range(30)
    ]
    deliver(
        alerts.start_alerts,
        tables,
        *daily_messages,
        message(30, utc_time(5 * MINUTES_PER_DAY)),
        message(31, utc_time(6 * MINUTES_PER_DAY)),
    )
    corrupt_parquet_files(tmp_path / "tables", "day=2025-0[23]-*/*.parquet")
    corrupt_parquet_files(tmp_path / "tables/signals", "day=2025-04-02/*.parquet")
    deliver(
        alerts.start_alerts,
        tables,
        message(32, utc_time(7 * MINUTES_PER_DAY), **{FREE: 0}),
    )
    deliver(
        alerts.start_alerts,
        tables,
        message(33, utc_time(5 * MINUTES_PER_DAY + 1), **{FREE: 0}),
    )
    april_df = tables.alerts.read(folders=lambda day: day >= "2025-04").select(
        "alert_number", "alert", "offset"
    )
    assert collect_sorted_rows(april_df) == [
        (31, "full", 33),
        (32, "cleared", 31),
        (33, "full", 32),
    ]


def test_sessions_prune_partitions_older_than_late_message_lookback(
    spark, tmp_path, deliver
):
    tables = sessions.SessionTables.create(spark, str(tmp_path / "tables"))
    deliver(
        sessions.start_sessions,
        tables,
        *[message(day, utc_time((day - 25) * MINUTES_PER_DAY)) for day in range(32)],
    )
    corrupt_parquet_files(tmp_path / "tables", "day=2025-03-*/*.parquet")
    deliver(
        sessions.start_sessions,
        tables,
        message(32, utc_time(6 * MINUTES_PER_DAY + 15)),
        message(33, utc_time(5 * MINUTES_PER_DAY + 15)),
    )
    april_df = tables.sessions.read(folders=lambda day: day >= "2025-04").select(
        "last_seen", "n_messages", "state"
    )
    assert collect_sorted_rows(april_df) == [
        (naive_time(5 * MINUTES_PER_DAY + 15), 2, "resumed"),
        (naive_time(6 * MINUTES_PER_DAY + 15), 2, "open"),
    ]


def test_messages_without_id_or_sensor_time_are_counted_per_batch(
    spark, tmp_path, deliver, caplog
):
    caplog.set_level("INFO", "bayflow")
    table = StoredTable.create(
        spark, str(tmp_path / "table"), aggregates.MEASUREMENT_LAYOUT
    )
    start_job = aggregates.start_distinct_measurements
    deliver(
        start_job,
        table,
        message(0),
        message(1, **{ID: None}),
        message(2, **{SENSOR_TIME_TEXT: "n/a"}),
    )
    deliver(
        start_job,
        table,
        message(3, **{SENSOR_TIME_TEXT: "2025-03-27T11:00:00+01:00"}),
        message(4, value=None),
    )
    assert [line for line in caplog.messages if "new measurements" in line] == [
        "1 new measurements; 2 messages had no id or sensor time",
        "0 new measurements; 1 messages had no id or sensor time",
    ]
