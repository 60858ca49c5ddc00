"""Tests for batch job results and idempotency."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bayflow.functions.clock import utc_day
from bayflow.operators.codec import decode_messages
from bayflow.operators.hourly import average_groups
from bayflow.plans.hourly.averaging import HourlyReport, refresh_hourly, run_hourly
from bayflow.plans.hourly.profiles import day_profile
from bayflow.plans.live.loading import backfill, upsert_readings
from bayflow.plans.maps.chain import run_pipeline
from bayflow.plans.maps.layers import export_layers, read_layers
from bayflow.schemas import (
    ARCHIVE_SCHEMA,
    AVAILABILITY,
    FREE,
    FRESH,
    HOURLY_SCHEMA,
    ID,
    LIVE_SCHEMA,
    MEAN,
    MESSAGE_SCHEMA,
    NAME,
    SNAPSHOT_SCHEMA,
    STATUS,
)
from bayflow.sources import dataset
from bayflow.sources.archive import Archive
from bayflow.sources.serving import open_hourly_table, open_live_table
from bayflow.sources.tables import WriteCounts
from tests.builders import (
    utc_time,
    make_df,
    make_hourly_row,
    message,
    reading,
    make_record,
    make_snapshot,
    naive_time,
)
from tests.compare import collect_sorted_rows

MINUTES_PER_MONTH = 31 * 24 * 60


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path / "archive")).create()


@pytest.fixture
def hourly(spark, tmp_path):
    table = open_hourly_table(spark, str(tmp_path / "hourly"))
    table.upsert(
        make_df(
            spark, [make_hourly_row(7, 1.0), make_hourly_row(8, 2.0)], HOURLY_SCHEMA
        )
    )
    return table


def test_run_hourly_upserts_latest_group_per_key_and_preserves_other_rows(
    spark, archive, hourly, capsys
):
    readings = [
        reading(utc_time(5), **{AVAILABILITY: 99}),
        reading(utc_time(35), **{NAME: "North 2", AVAILABILITY: 10, STATUS: 0}),
        reading(utc_time(MINUTES_PER_MONTH), **{NAME: "North 2", AVAILABILITY: 30}),
        reading(utc_time(60), **{ID: "abc"}),
        reading(**{ID: None}),
    ]
    archive.append(make_df(spark, readings, ARCHIVE_SCHEMA))
    for preview in (False, True):
        report = run_hourly(archive, hourly, preview)
        assert report == HourlyReport(
            n_readings=5, n_groups=4, n_hours=2, n_set_aside=2, n_written=1
        )
        assert collect_sorted_rows(hourly.read().select(ID, NAME, MEAN)) == [
            (7, "North 2", 20.0),
            (8, "North", 2.0),
        ]
        assert (MEAN in capsys.readouterr().out) == preview


def test_run_hourly_is_noop_for_empty_archive(archive, hourly):
    assert run_hourly(archive, hourly) == HourlyReport(0, 0, 0, 0, 0)
    assert collect_sorted_rows(hourly.read().select(ID, MEAN)) == [(7, 1.0), (8, 2.0)]


def test_grouping_by_calendar_date_separates_months(spark):
    readings = make_df(
        spark, [reading(), reading(utc_time(MINUTES_PER_MONTH))], ARCHIVE_SCHEMA
    ).withColumn("day", utc_day("date"))
    assert (
        average_groups(readings).count(),
        average_groups(readings, ["day", "heure"]).count(),
    ) == (1, 2)


def test_refresh_is_idempotent_and_updates_only_affected_hours(spark, archive, hourly):
    archive.append(
        make_df(
            spark,
            [reading(**{AVAILABILITY: 20}), reading(utc_time(60))],
            ARCHIVE_SCHEMA,
        )
    )
    resent_messages = make_df(
        spark,
        [
            message(0, utc_time(MINUTES_PER_MONTH)),
            message(1, utc_time(MINUTES_PER_MONTH)),
        ],
        MESSAGE_SCHEMA,
    )
    for _ in range(2):
        assert refresh_hourly(resent_messages, archive, hourly).n_readings == 3
        assert archive.read().count() == 4
        assert collect_sorted_rows(hourly.read().select("heure", ID, MEAN)) == [
            (10, 7, 40.0),
            (10, 8, 2.0),
        ]


def test_upsert_readings_is_idempotent(spark, tmp_path):
    live = open_live_table(spark, str(tmp_path))
    messages = [
        message(0, utc_time(0, 50), **{FREE: 60}),
        message(1, utc_time(0, 10)),
        message(2, utc_time(0, 55), **{STATUS: 0}),
        message(3, **{ID: None}),
    ]
    for _ in range(2):
        counts = upsert_readings(
            decode_messages(make_df(spark, messages, MESSAGE_SCHEMA)),
            live,
            F.col("timestamp"),
        )
        assert counts == WriteCounts(written=2, set_aside=1)
        assert collect_sorted_rows(live.read().select("date", FREE, FRESH)) == [
            (naive_time(), 60, True)
        ]


def test_backfill_fills_only_gaps_and_is_idempotent(spark, tmp_path):
    live = open_live_table(spark, str(tmp_path))
    live.upsert(
        make_df(
            spark,
            [reading(utc_time(minute), **{FREE: 1}) for minute in (5, 15)],
            LIVE_SCHEMA,
        )
    )
    readings = make_df(
        spark,
        [reading(utc_time(minute)) for minute in (0, 5, 10, 10, 15, 20)],
        ARCHIVE_SCHEMA,
    )
    assert [backfill(readings, live) for _ in range(2)] == [1, 0]
    assert collect_sorted_rows(live.read().select("date", NAME, FREE)) == [
        (naive_time(5), "North", 1),
        (naive_time(10), "North", 50),
        (naive_time(15), "North", 1),
    ]


def test_day_profile_is_sorted_by_hour_and_facility(spark):
    rows = [
        make_hourly_row(2, 1.0, hour=10),
        make_hourly_row(1, None, hour=10),
        make_hourly_row(1, 3.0, hour=9),
        make_hourly_row(1, 4.0, day=28),
    ]
    profile = day_profile(
        make_df(
            spark, [*rows, make_hourly_row(3, 5.0, **{NAME: "north"})], HOURLY_SCHEMA
        ),
        "North",
        27,
    )
    assert [tuple(row) for row in profile.collect()] == [
        (9, 1, 3.0, 1),
        (10, 1, None, 2),
        (10, 2, 1.0, 3),
    ]


def test_pipeline_ingests_only_new_responses(spark, tmp_path):
    first = make_snapshot(1, [make_record(**{AVAILABILITY: 2})])
    second = make_snapshot(2, [make_record(**{AVAILABILITY: 7})], utc_time(5))
    outcomes = []
    for responses in ([first], [first, second], [first, second]):
        result = run_pipeline(make_df(spark, responses, SNAPSHOT_SCHEMA), str(tmp_path))
        outcomes.append(
            (
                result.published.n_messages,
                result.averaged.n_readings,
                *collect_sorted_rows(result.points.select(AVAILABILITY)),
            )
        )
    assert outcomes == [(1, 1, (2,)), (1, 2, (4,)), (0, 0, (4,))]


def test_each_layer_is_one_valid_geojson_document(spark, data_dirs, tmp_path):
    export_dir = Path(
        export_layers(dataset.hourly_means(spark, data_dirs["awkward"]), str(tmp_path))
    )
    n_features = 0
    for layer_dir in export_dir.glob("jour=*/heure=*"):
        (part_file,) = layer_dir.glob("part-*")
        collection = json.loads(part_file.read_text(encoding="utf-8"))
        ids = [feature["properties"][ID] for feature in collection["features"]]
        assert collection["type"] == "FeatureCollection" and ids == sorted(ids)
        n_features += len(ids)
    assert n_features == read_layers(spark, str(tmp_path)).count() > 0


def test_export_overwrites_all_layers(spark, tmp_path):
    export_layers(
        make_df(spark, [make_hourly_row(1, 1.0, hour=3)], HOURLY_SCHEMA), str(tmp_path)
    )
    export_dir = Path(
        export_layers(
            make_df(spark, [make_hourly_row(2, None)], HOURLY_SCHEMA), str(tmp_path)
        )
    )
    assert collect_sorted_rows(
        read_layers(spark, str(tmp_path)).select("heure", ID)
    ) == [(10, 2)]
    assert json.loads(next(export_dir.glob("jour=27/heure=10/part-*")).read_text())[
        "features"
    ] == [
        {
            "type": "Feature",
            "geometry": {"type": "Point", "coordinates": [-1.5, 47.25]},
            "properties": {ID: 2, "nom": "North", AVAILABILITY: None, "label": None},
        }
    ]
