"""Tests for archive storage and maintenance jobs."""

import os
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bayflow import sizing
from bayflow.operators.codec import decode_messages
from bayflow.operators.hourly import average_groups
from bayflow.plans.archive import housekeeping, merging
from bayflow.plans.hourly.averaging import run_hourly
from bayflow.schemas import ARCHIVE_SCHEMA, AVAILABILITY, ID, MEAN, MESSAGE_SCHEMA
from bayflow.sources import dataset
from bayflow.sources.archive import Archive, in_slots
from bayflow.sources.feed import EARLIEST, FolderFeed
from bayflow.sources.locks import FolderLockedError
from bayflow.sources.serving import open_hourly_table
from bayflow.streaming.ingest import start_archiver
from bayflow.streaming.runner import AVAILABLE_NOW_TRIGGER, await_all
from tests.builders import (
    STANDBY_SCHEMA,
    utc_time,
    make_df,
    message,
    reading,
    corrupt_parquet_files,
    naive_time,
)
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_rows

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path / "archive")).create()


def test_read_allows_empty_archive_but_raises_for_missing_path(spark, archive):
    Path(archive.path, "heure=3/jour=4").mkdir(parents=True)
    Path(archive.path, "heure=3/jour=4/notes.txt").write_text("not data")
    assert archive.read().schema == ARCHIVE_SCHEMA
    assert archive.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        Archive(spark, f"{archive.path}/missing").read()


def test_append_writes_one_file_per_hour_and_day_partition(spark, archive):
    readings = make_df(
        spark,
        [
            reading(utc_time(minute))
            for minute in (0, 0, 1, 59, 60, 31 * MINUTES_PER_DAY)
        ],
        ARCHIVE_SCHEMA,
    )
    assert archive.append(readings.repartition(4)) == 6
    partition_dirs = sorted(
        str(file.parent.relative_to(archive.path))
        for file in Path(archive.path).rglob("*.parquet")
    )
    assert partition_dirs == ["heure=10/jour=27", "heure=11/jour=27"]
    assert_same_rows(archive.read(), readings)


def test_append_clusters_readings_by_facility(spark, archive):
    polls = [
        reading(utc_time(minute), **{ID: facility})
        for minute in range(3)
        for facility in "abc"
    ]
    archive.append(make_df(spark, polls, ARCHIVE_SCHEMA).coalesce(1))
    (file,) = Path(archive.path).rglob("*.parquet")
    assert "".join(pq.read_table(file)[ID].to_pylist()) == "aaabbbccc"


@pytest.mark.parametrize("n_late", [0, 3])
def test_copy_archive_shuffles_only_late_readings(spark, tmp_path, monkeypatch, n_late):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1000)
    path = dataset.table_path(tmp_path, "archive_readings")
    for start in (0, 30, 60, 90):
        polls = [
            reading(utc_time(start + minute), **{ID: facility})
            for minute in range(30)
            for facility in ("a", "a", None)
        ]
        late_readings = [reading(utc_time(start - 60))] * n_late
        make_df(spark, polls + late_readings, ARCHIVE_SCHEMA).coalesce(1).write.parquet(
            path, mode="append"
        )

    archive_copy = dataset.copy_archive(spark, str(tmp_path))

    def get_file_row_counts(hour):
        return sorted(
            pq.read_metadata(file).num_rows
            for file in Path(archive_copy.path).glob(f"heure={hour}/*/*.parquet")
        )

    late_row_counts = [2 * n_late] if n_late else []
    assert [get_file_row_counts(hour) for hour in (9, 10, 11)] == [
        late_row_counts,
        [*late_row_counts, 90, 90],
        [90, 90],
    ]
    assert_same_rows(archive_copy.read(), spark.read.parquet(path))


@pytest.mark.parametrize("source", ["files", "folders", "maintained"])
def test_stored_readings_are_all_appended_and_counted_once(
    spark, archive, tmp_path, monkeypatch, source
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    readings = make_df(
        spark,
        [
            reading(utc_time(minute // 2))
            for minute in (*range(242), 0, 2 * MINUTES_PER_DAY)
        ],
        ARCHIVE_SCHEMA,
    )
    path = dataset.table_path(tmp_path, "archive_readings")
    readings.coalesce(1).write.parquet(
        path, partitionBy=None if source == "files" else ["heure", "jour"]
    )
    if source == "maintained":
        housekeeping.maintain_archive(
            Archive(spark, path), raw_days=None, distinct=False
        )
    assert (
        archive.append(dataset.archive_readings(spark, str(tmp_path)), stored=True)
        == 244
    )
    assert_same_rows(archive.read(), readings)


def test_appended_and_compacted_files_are_compressed_with_zstd(spark, archive):
    archive.append(make_df(spark, [reading()], ARCHIVE_SCHEMA))
    (appended_file,) = archive.read().inputFiles()
    housekeeping.maintain_archive(archive, raw_days=None)
    (compacted_file,) = archive.read().inputFiles()
    assert [
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in (appended_file, compacted_file)
    ] == ["ZSTD"] * 2


def test_maintenance_deduplicates_days_spanning_multiple_tasks(
    spark, archive, many_readings
):
    readings = dataset.archive_readings(spark, many_readings)
    for _ in range(2):
        archive.append(readings)
    report = housekeeping.maintain_archive(archive, raw_days=1)
    assert (report.n_readings, report.n_summaries) == (160 * 40, 14 * 40)
    assert len(archive.read().inputFiles()) == 13
    assert_same_rows(
        housekeeping.read_tiered_series(archive).drop("tier"),
        housekeeping.hourly_summaries(readings),
    )


def test_averaging_uses_one_pruned_scan_and_one_shuffle(spark, archive):
    archive.append(make_df(spark, [reading(), reading(utc_time(60))], ARCHIVE_SCHEMA))
    # Corrupt the other hour's partition so the read fails unless it is pruned.
    next(Path(archive.path).glob("heure=11/*/*.parquet")).write_bytes(b"not parquet")
    groups = average_groups(archive.read().filter(in_slots([(10, 27)])))
    plan = get_physical_plan(groups)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "partial_avg" in plan and "grp_horodatage" not in plan
    assert groups.count() == 1


def test_append_missing_avoids_duplicates_after_crashed_write(spark, archive, tmp_path):
    decoded = decode_messages(
        make_df(
            spark,
            [message(offset, utc_time(40 * offset)) for offset in range(4)],
            MESSAGE_SCHEMA,
        )
    )
    archive.append(decoded.filter("offset = 0"))
    task_output = Archive(spark, str(tmp_path / "task"))
    task_output.append(decoded.filter("offset in (1, 2)"))
    shutil.copytree(
        task_output.path, f"{archive.path}/_temporary/0/task_1_0001_m_000000"
    )

    assert archive.append_missing(decoded) == 1
    assert archive.append_missing(decoded) == 0
    assert_same_rows(archive.read(), decoded.select(*ARCHIVE_SCHEMA.names))


def test_consolidation_keeps_max_duplicate_count_and_is_idempotent(spark, archive):
    archive.append(
        make_df(
            spark,
            [reading(utc_time(minute)) for minute in (0, 5, 5, 10)],
            ARCHIVE_SCHEMA,
        )
    )
    standby_readings = make_df(
        spark,
        [reading(utc_time(minute), heure="x", jour="y") for minute in (5, 10, 10, 70)],
        STANDBY_SCHEMA,
    )
    assert [merging.consolidate(archive, standby_readings) for _ in range(2)] == [2, 0]
    expected = [
        (naive_time(minute), 10 + minute // 60, 27) for minute in (0, 5, 5, 10, 10, 70)
    ]
    assert (
        collect_sorted_rows(archive.read().select("date", "heure", "jour")) == expected
    )


def test_compaction_partitions_distinct_rows_by_day_and_is_idempotent(spark, archive):
    readings = make_df(
        spark,
        [
            reading(),
            reading(),
            reading(**{AVAILABILITY: None}),
            reading(utc_time(31 * MINUTES_PER_DAY)),
        ],
        ARCHIVE_SCHEMA,
    )
    archive.append(readings)
    assert housekeeping.maintain_archive(archive, raw_days=None).superseded == [
        f"{archive.path}/heure=10"
    ]
    assert sorted(file.split("/")[-2] for file in archive.read().inputFiles()) == [
        "day=2025-03-27",
        "day=2025-04-27",
    ]
    assert (
        housekeeping.maintain_archive(archive, raw_days=None)
        == housekeeping.MaintenanceReport()
    )
    assert_same_rows(archive.read(), readings.distinct())


def test_compaction_sorts_by_facility_before_single_shuffle(
    spark, archive, monkeypatch
):
    plans = []
    original_write = housekeeping._file_by_day

    def capture_plan_and_write(df, *args):
        plans.append(get_physical_plan(df))
        return original_write(df, *args)

    monkeypatch.setattr(housekeeping, "_file_by_day", capture_plan_and_write)
    archive.append(
        make_df(
            spark,
            [reading(), reading(), reading(utc_time(MINUTES_PER_DAY))],
            ARCHIVE_SCHEMA,
        )
    )
    assert housekeeping.maintain_archive(archive, raw_days=None).n_readings == 2
    after_shuffle, before_shuffle = plans[0].split("Exchange")
    assert "Aggregate" in after_shuffle and f"Sort [{ID}" in before_shuffle


def test_retention_preserves_series_and_rewrites_only_changed_partitions(
    spark, archive
):
    def make_readings(*days):
        return make_df(
            spark,
            [
                reading(utc_time(day * MINUTES_PER_DAY), **{AVAILABILITY: day})
                for day in days
            ],
            ARCHIVE_SCHEMA,
        )

    archive.append(make_readings(0, 17, 18, 31, 31))
    housekeeping.maintain_archive(archive, distinct=False)
    assert collect_sorted_rows(archive.read().select(AVAILABILITY)) == [
        (18,),
        (31,),
        (31,),
    ]
    assert (
        housekeeping.maintain_archive(archive, distinct=False)
        == housekeeping.MaintenanceReport()
    )

    archive.append(make_readings(0, 40))
    report = housekeeping.maintain_archive(archive, distinct=False)
    assert (report.n_readings, report.n_summaries) == (1, 2)
    for folder in archive.superseded():
        corrupt_parquet_files(Path(folder))
    assert collect_sorted_rows(archive.read().select(AVAILABILITY)) == [
        (31,),
        (31,),
        (40,),
    ]
    expected = housekeeping.hourly_summaries(make_readings(0, 17, 18, 31, 31, 0, 40))
    assert_same_rows(housekeeping.read_tiered_series(archive).drop("tier"), expected)


def test_interrupted_maintenance_leaves_archive_unchanged(spark, archive, monkeypatch):
    readings = make_df(
        spark, [reading(), reading(utc_time(31 * MINUTES_PER_DAY))] * 2, ARCHIVE_SCHEMA
    )
    original_write = housekeeping._file_by_day
    archive.append(readings)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            housekeeping, "_file_by_day", lambda *args: original_write(*args) / 0
        )
        housekeeping.maintain_archive(archive)
    assert_same_rows(archive.read(), readings)
    housekeeping.maintain_archive(archive)
    assert collect_sorted_rows(
        housekeeping.read_tiered_series(archive).select("tier", "n_rows")
    ) == [("raw", 1), ("summary", 1)]


def test_ingest_maintenance_and_averaging_share_archive_path(spark, archive, tmp_path):
    feed = FolderFeed(spark, str(tmp_path / "feed"), partitions=2)
    hourly = open_hourly_table(spark, str(tmp_path / "hourly"))

    def ingest(*day_values):
        messages = [
            message(0, utc_time(day * MINUTES_PER_DAY), **{AVAILABILITY: value})
            for day, value in day_values
        ]
        feed.publish(
            make_df(spark, messages, MESSAGE_SCHEMA).select("timestamp", "value")
        )
        await_all(
            start_archiver(
                feed,
                archive,
                str(tmp_path / "progress"),
                start=EARLIEST,
                trigger=AVAILABLE_NOW_TRIGGER,
            )
        )

    ingest((0, 1), (20, 10), (20, 10))
    for options in ({"raw_days": None}, {"raw_days": None}, {"distinct": False}):
        housekeeping.maintain_archive(archive, **options)
    ingest((20, 40))
    assert archive.append_missing(decode_messages(feed.read())) == 0
    run_hourly(archive, hourly)
    assert collect_sorted_rows(hourly.read().select(MEAN)) == [(25.0,)]
    assert collect_sorted_rows(
        housekeeping.read_tiered_series(archive).select("tier", "total")
    ) == [("raw", 50), ("summary", 1)]


def test_concurrent_writer_fails_but_stale_lock_expires(spark, archive):
    readings = make_df(spark, [reading()], ARCHIVE_SCHEMA)
    lock_file = Path(archive.path, "_writer")
    with archive.exclusive(), ThreadPoolExecutor(1) as pool, pytest.raises(
        FolderLockedError
    ):
        pool.submit(archive.append, readings).result()
    lock_file.touch(exist_ok=False)
    os.utime(lock_file, (0, 0))
    assert archive.append(readings) == archive.read().count() == 1
