"""Tests for keyed tables backed by Parquet or a Spark connector."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from bayflow.plans.maps.points import map_points
from bayflow.schemas import FREE, HOURLY_SCHEMA, ID, MEAN
from bayflow.sources.archive import in_slots
from bayflow.sources.commits import CommitLog
from bayflow.sources.connector import ConnectorTable
from bayflow.sources.files import HadoopFileSystem
from bayflow.sources.locks import FolderLockedError
from bayflow.sources.serving import LIVE_LAYOUT, open_hourly_table, open_live_table
from bayflow.sources.tables import (
    TOMBSTONE_COLUMN,
    SHORT_LOG_MAX_COMMITS,
    Layout,
    StoredTable,
    WriteCounts,
    save_result,
)
from tests.builders import (
    utc_time,
    make_df,
    make_hourly_row,
    reading,
    corrupt_parquet_files,
)
from tests.compare import get_physical_plan, collect_sorted_rows

KEY_VALUE_LAYOUT = Layout({"key": "int", "value": "string"}, key=("key",))
LIVE_ROWS_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, sql_type in LIVE_LAYOUT.stored_columns.items()
)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable.create(spark, str(tmp_path / "a table"), KEY_VALUE_LAYOUT)


@pytest.fixture
def pairs(spark):
    def make_key_value_df(*rows):
        return make_df(
            spark,
            [dict(zip(["key", "value", TOMBSTONE_COLUMN], row)) for row in rows],
            f"key string, value string, {TOMBSTONE_COLUMN} boolean",
        )

    return make_key_value_df


def test_upsert_replaces_entire_row(table, pairs):
    assert collect_sorted_rows(table.read()) == []
    table.upsert(pairs(("1", "old"), ("2", "kept")))
    table.upsert(pairs(("1", None), ("3", "new")))
    assert collect_sorted_rows(table.read()) == [(1, None), (2, "kept"), (3, "new")]


def test_rows_with_invalid_keys_are_rejected_and_counted(table, pairs):
    assert table.upsert(pairs(("007", "a"), (None, "b"), ("abc", "c"))) == WriteCounts(
        written=1, set_aside=2
    )
    assert table.upsert(pairs((None, "d"))) == WriteCounts(written=0, set_aside=1)
    assert collect_sorted_rows(table.read()) == [(7, "a")]


def test_create_is_idempotent_and_rejects_layout_mismatch(spark, table, pairs):
    table.upsert(pairs(("1", "a")))
    assert collect_sorted_rows(
        StoredTable.create(spark, table.path, KEY_VALUE_LAYOUT).read()
    ) == [(1, "a")]
    assert StoredTable.open(spark, table.path).layout.key == ("key",)
    with pytest.raises(ValueError, match="another layout"):
        StoredTable.create(spark, table.path, replace(KEY_VALUE_LAYOUT, key=("value",)))
    with pytest.raises(FileNotFoundError):
        StoredTable.open(spark, f"{table.path}/elsewhere")


def test_tagged_write_is_idempotent_after_compaction(table, pairs):
    table.upsert(pairs(("1", "first")), once="batch-0")
    table.compact()
    table.upsert(pairs(("1", "second")), once="batch-0")
    assert collect_sorted_rows(table.read()) == [(1, "first")]
    assert table.commits.superseded() == []


def test_failed_or_uncommitted_write_is_not_visible(table, pairs):
    table.upsert(pairs(("1", "kept")))
    with pytest.raises(Exception, match="broken row"):
        table.upsert(
            pairs(("1", "lost")).withColumn("value", F.raise_error("broken row"))
        )
    with pytest.raises(KeyboardInterrupt), table.commits.adding() as path:
        KEY_VALUE_LAYOUT.conform(pairs(("1", "lost"))).write.parquet(path)
        raise KeyboardInterrupt
    table.upsert(pairs(("2", "later")))
    assert collect_sorted_rows(table.read()) == [(1, "kept"), (2, "later")]


def test_tombstone_hides_key_until_reinserted(table, pairs):
    table.upsert(pairs(("1", "a"), ("2", "b")))
    table.upsert(pairs(("1", None, True), ("2", None, True)))
    table.upsert(pairs(("2", "back", False)))
    assert collect_sorted_rows(table.read()) == [(2, "back")]


def test_compaction_avoids_shuffle_on_read_and_retains_old_files(table, pairs):
    table.upsert(pairs(("1", "a"), ("2", "b")))
    table.upsert(pairs(("1", "c"), ("2", None, True)))
    files_before = set(Path(table.path).rglob("*"))
    pre_compaction_df = table.read()
    table.compact()
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(pre_compaction_df)
        == [(1, "c")]
    )
    assert "Exchange" not in get_physical_plan(table.read())
    assert files_before < set(Path(table.path).rglob("*"))
    assert table.commits.superseded() == [
        commit.path for commit in table.commits.finished()[:2]
    ]


def test_upsert_during_compaction_takes_precedence(table, pairs):
    table.upsert(pairs(("1", "before"), ("2", "before")))
    with table.commits.replacing(through=1) as path:
        table.read().write.parquet(path)
        table.upsert(pairs(("1", "meanwhile")))
    assert collect_sorted_rows(table.read()) == [(1, "meanwhile"), (2, "before")]


@pytest.mark.parametrize("write", ["adding", "replacing"])
def test_concurrent_write_that_commits_last_fails_and_can_be_retried(
    table, pairs, write
):
    with pytest.raises(FolderLockedError), getattr(table.commits, write)() as path:
        KEY_VALUE_LAYOUT.conform(pairs(("1", "slow"), ("2", "slow"))).write.parquet(
            path
        )
        table.upsert(pairs(("1", "quick")))
    assert collect_sorted_rows(table.read()) == [(1, "quick")]
    table.upsert(pairs(("2", "slow")))
    assert collect_sorted_rows(table.read()) == [(1, "quick"), (2, "slow")]


def test_versions_distinguish_updates_from_inserts_without_join(table, pairs):
    table.replace(pairs(("1", "old"), ("2", "old")))
    table.upsert(pairs(("2", "new"), ("3", "new")))
    assert collect_sorted_rows(table.read_with_versions()) == [
        (1, "old", 1),
        (2, "new", 2),
        (3, "new", 1),
    ]
    assert "Join" not in get_physical_plan(table.read_with_versions())


def test_replay_reads_pre_batch_snapshot_after_compaction(spark, table, pairs):
    table.upsert(pairs(("1", "first"), ("2", "other")), once="batch-0")
    table.upsert(pairs(("1", "second")), once="batch-1")
    table.compact()
    assert collect_sorted_rows(
        table.read(keys=spark.range(2).toDF("key"), before="batch-1")
    ) == [(1, "first")]
    assert collect_sorted_rows(table.read(before="batch-2")) == [
        (1, "second"),
        (2, "other"),
    ]
    assert table.commits.superseded() == []


def test_live_table_current_commit_count_stays_bounded(spark, tmp_path, monkeypatch):
    """Simulate 12 polls a day for 25 days. Only commit metadata is under test, so writes create empty directories."""
    table = open_live_table(spark, str(tmp_path))
    empty_df = make_df(spark, [], LIVE_ROWS_SCHEMA)
    poll_days = []
    monkeypatch.setattr(
        "bayflow.sources.tables.keyed_rows", lambda *_: (empty_df, lambda: None)
    )

    def create_partition_dirs(_, path: str) -> None:
        for day in (
            set(poll_days[-SHORT_LOG_MAX_COMMITS:-1])
            if ".full." in path
            else poll_days[-1:]
        ):
            Path(path, f"day=2025-03-{day:02}").mkdir(parents=True)

    monkeypatch.setattr(table, "_write", create_partition_dirs)
    for poll in range(300):
        poll_days.append(1 + poll // 12)
        table.upsert(empty_df)
    assert (
        len(table.commits.finished()) > 300
        and len(table.commits.current()) <= SHORT_LOG_MAX_COMMITS
    )
    partition_dirs = table.commits.subfolders(table.commits.current(), "day=*")
    assert (
        len({name[-10:] for name in partition_dirs}) == 25
        and len(partition_dirs) <= 25 + SHORT_LOG_MAX_COMMITS
    )


def test_current_commit_lookup_does_not_list_old_markers(spark, tmp_path, monkeypatch):
    commits = CommitLog(spark, str(tmp_path))
    glob_patterns = []
    original_glob = HadoopFileSystem.glob
    with commits.adding("oldest"):
        pass
    for commit_number in (150, 9_998):
        with commits.replacing(through=commit_number):
            pass
    for tag in "abc":
        with commits.adding(tag):
            pass

    monkeypatch.setattr(
        HadoopFileSystem,
        "glob",
        lambda fs, pattern: glob_patterns.append(pattern) or original_glob(fs, pattern),
    )
    assert [commit.number for commit in commits.current()] == [
        9_998,
        9_999,
        10_000,
        10_001,
    ]
    assert [commit.tag for commit in commits.current(before="b")] == ["", "a"]
    assert (
        commits.has_tag("oldest")
        and not commits.has_tag("d")
        and commits.last_tag() == "c"
    )
    assert not [
        pattern
        for pattern in glob_patterns
        if "/000000/00/" in pattern or "/000000/01/" in pattern
    ]
    assert [commit.number for commit in commits.finished()][:3] == [1, 150, 9_998]


def test_tagged_write_can_be_retried_after_crash_before_commit_marker(
    table, pairs, monkeypatch
):
    def crash(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(HadoopFileSystem, "move", crash)
        table.upsert(pairs(("1", "lost")), once="batch-0")
    table.upsert(pairs(("1", "repeated")), once="batch-0")
    assert collect_sorted_rows(table.read()) == [(1, "repeated")]


def test_concurrent_write_fails_between_conflict_check_and_commit_marker(
    spark, tmp_path, monkeypatch
):
    commits = CommitLog(spark, str(tmp_path))
    original_move = HadoopFileSystem.move
    errors = []

    def add_commit(tag: str) -> None:
        with commits.adding(tag):
            pass

    def move_after_concurrent_write(*args) -> None:
        monkeypatch.setattr(HadoopFileSystem, "move", original_move)
        with ThreadPoolExecutor() as pool:
            errors.append(pool.submit(add_commit, "rival").exception())
        original_move(*args)

    monkeypatch.setattr(HadoopFileSystem, "move", move_after_concurrent_write)
    add_commit("first")
    assert isinstance(errors[0], FolderLockedError) and [
        commit.tag for commit in commits.finished()
    ] == ["first"]


def test_compaction_skips_unchanged_partitions(spark, tmp_path):
    table = open_live_table(spark, str(tmp_path))
    for free, days in enumerate([(0, 1, 2), (1,), (2, 3)]):
        table.upsert(
            make_df(
                spark,
                [reading(utc_time(1440 * day), **{FREE: free}) for day in days],
                LIVE_ROWS_SCHEMA,
            )
        )
        table.compact()
        assert len(list(Path(table.commits.latest()).glob("day=*"))) == len(days)
    for commit_dir in table.commits.superseded():
        corrupt_parquet_files(Path(commit_dir))
    assert [
        free for _, free in collect_sorted_rows(table.read().select("date", FREE))
    ] == [0, 1, 2, 2]
    assert len(table.commits.superseded()) == 5 and "Exchange" not in get_physical_plan(
        table.read()
    )


def test_auto_compaction_enforces_max_commits(spark, tmp_path, pairs):
    table = StoredTable.create(
        spark, str(tmp_path), replace(KEY_VALUE_LAYOUT, max_commits=2)
    )
    for i in range(5):
        table.upsert(pairs((str(i % 2), str(i))))
        assert len(table.commits.current()) <= 2
    assert collect_sorted_rows(table.read()) == [(0, "4"), (1, "3")]


def test_save_result_overwrites_previous_result(spark, tmp_path):
    save_result(spark.range(3), str(tmp_path))
    assert collect_sorted_rows(save_result(spark.range(7, 8), str(tmp_path))) == [(7,)]


def test_live_table_keeps_latest_message_per_key_regardless_of_write_order(
    spark, tmp_path
):
    table = open_live_table(spark, str(tmp_path))
    for free, seconds, partition, offset in [
        (1, 10, 9, 9),
        (2, 50, 1, 0),
        (3, 50, 0, 7),
    ]:
        table.upsert(
            make_df(
                spark,
                [
                    reading(
                        timestamp=utc_time(0, seconds),
                        partition=partition,
                        offset=offset,
                        **{FREE: free},
                    )
                ],
                LIVE_ROWS_SCHEMA,
            )
        )
        table.compact()
    table.upsert(make_df(spark, [reading(**{FREE: 4})], LIVE_ROWS_SCHEMA))
    assert collect_sorted_rows(table.read().select(FREE)) == [(2,)]


def test_report_reads_only_requested_day_partition(spark, tmp_path):
    table = open_hourly_table(spark, str(tmp_path))
    table.upsert(
        make_df(
            spark,
            [
                make_hourly_row(1, 5.0),
                make_hourly_row(2, 6.0),
                make_hourly_row(1, 7.0, day=28),
            ],
            HOURLY_SCHEMA,
        )
    )
    # Corrupt the other day's partition so the test fails if it is not pruned.
    next(tmp_path.glob("*/jour=28/*.parquet")).write_bytes(b"not parquet")
    assert table.read().filter(in_slots([(10, 27)])).count() == 2
    assert collect_sorted_rows(
        map_points(table.read(), day=27, hour=10).select(ID)
    ) == [(1,), (2,)]


def test_partition_filter_prunes_earlier_days(spark, tmp_path):
    table = open_live_table(spark, str(tmp_path))
    table.upsert(
        make_df(
            spark,
            [
                reading(utc_time(minute), **{FREE: minute})
                for minute in (-1440, 0, 1, 1440)
            ],
            LIVE_ROWS_SCHEMA,
        )
    )
    # Corrupt the earlier day's partition so the test fails if it is not pruned.
    next(tmp_path.glob("*/day=2025-03-26/*.parquet")).write_bytes(b"not parquet")
    assert collect_sorted_rows(
        table.read(folders=lambda day: day >= "2025-03-27").select(FREE)
    ) == [(0,), (1,), (1440,)]


def test_read_combines_changed_and_unchanged_partitions(spark, tmp_path):
    table = open_hourly_table(spark, str(tmp_path))
    table.replace(
        make_df(
            spark, [make_hourly_row(1, 1.0, day=day) for day in (1, 2)], HOURLY_SCHEMA
        )
    )
    table.upsert(make_df(spark, [], HOURLY_SCHEMA))
    assert collect_sorted_rows(table.read().select("jour", MEAN)) == [
        (1, 1.0),
        (2, 1.0),
    ]
    table.upsert(
        make_df(
            spark, [make_hourly_row(1, 2.0, day=day) for day in (2, 3)], HOURLY_SCHEMA
        )
    )
    assert collect_sorted_rows(table.read().select("jour", MEAN)) == [
        (1, 1.0),
        (2, 2.0),
        (3, 2.0),
    ]


def test_connector_writes_one_typed_row_per_key_with_message_timestamp_as_writetime(
    spark, tmp_path, monkeypatch
):
    captured_options = {}
    original_options = DataFrameWriter.options
    monkeypatch.setattr(
        DataFrameWriter,
        "options",
        lambda writer, **kwargs: captured_options.update(kwargs)
        or original_options(writer, **kwargs),
    )
    table = ConnectorTable(
        spark, LIVE_LAYOUT, "parquet", {"path": str(tmp_path / "database")}
    )
    rows = [
        reading(timestamp=utc_time(0, seconds), **{FREE: seconds})
        for seconds in (50, 10)
    ] + [reading(**{ID: None})]
    assert table.upsert(make_df(spark, rows, LIVE_ROWS_SCHEMA)) == WriteCounts(
        written=2, set_aside=1
    )
    written_df = spark.read.parquet(str(tmp_path / "database"))
    assert written_df.drop(captured_options["writetime"]).dtypes == list(
        LIVE_LAYOUT.columns.items()
    )
    assert collect_sorted_rows(written_df.select(captured_options["writetime"])) == [
        (utc_time(0, 50).timestamp() * 1_000_000,)
    ]
    assert collect_sorted_rows(table.read().select(ID, FREE)) == [("007", 50)]
