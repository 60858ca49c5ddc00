"""Edge case tests for column expressions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from bayflow.functions import clock, geo, json_text, labels, measures
from tests.builders import utc_time, make_df

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression over ``schema`` against ``(*inputs, expected)`` cases."""

    def assert_expression_results(expression, schema: str, cases: list[tuple]) -> None:
        column_names = [column.split()[0] for column in schema.split(",")]
        df = make_df(spark, [dict(zip(column_names, case)) for case in cases], schema)
        results = df.select(expression).toArrow().column(0).to_pylist()
        assert [(*case[:-1], result) for case, result in zip(cases, results)] == cases

    return assert_expression_results


def test_sensor_time_requires_exact_format_and_valid_timestamp(check):
    invalid_timestamps = [
        None,
        "",
        "n/a",
        "2025-03-27T10:00:00",
        "2025-03-27 10:00:00Z",
        "2025-03-27T10:00:00.0Z",
        "2025-03-27T10:00:00+0100",
        "2025-03-27T10:00:00+18:01",
        "2025-03-27T10:00:00Z\n",
        "2025-03-27T24:00:00Z",
        "2025-04-31T10:00:00Z",
        "2025-02-29T10:00:00Z",
    ]
    valid_timestamps = [
        "2025-03-27T10:00:00Z",
        "2025-03-27T11:00:00+01:00",
        "2025-03-26T16:00:00-18:00",
    ]
    check(
        measures.sensor_time("text"),
        "text string",
        [(text, None) for text in invalid_timestamps]
        + [(text, utc_time()) for text in valid_timestamps],
    )


def test_is_fresh_includes_fifteen_minute_boundary_and_future_timestamps(check):
    cases = [
        (utc_time(), utc_time(15), True),
        (utc_time(), utc_time(15, 1e-6), False),
        (utc_time(120), utc_time(), True),
        (None, utc_time(), None),
    ]
    check(
        measures.is_fresh("measured", "now"), "measured timestamp, now timestamp", cases
    )


def test_percent_free_is_uncapped_and_never_raises(check):
    cases = [
        (50, 200, 25.0),
        (-3, 200, 0.0),
        (None, 200, 0.0),
        (250, 200, 125.0),
        (5, 0, None),
        (5, None, None),
        (5, -1, -500.0),
    ]
    check(measures.percent_free("free", "capacity"), "free int, capacity int", cases)


def test_parse_facility_id_accepts_only_ascii_digits(check):
    valid_cases = [("007", 7), ("0", 0), ("9" * 18, 10**18 - 1)]
    invalid_cases = [
        (text, None)
        for text in (None, "", " 7", "7\n", "+7", "-7", "7.0", "P-8", "٣", "1" * 19)
    ]
    check(measures.parse_facility_id("id"), "id string", valid_cases + invalid_cases)


def test_round_spaces_rounds_half_to_even(check):
    cases = [(2.5, 2), (3.5, 4), (-2.5, -2), (-0.4, 0), (-(2.0**63), -(2**63))]
    null_cases = [(mean, None) for mean in (None, NAN, INFINITY, 2.0**63)]
    check(labels.round_spaces("mean"), "mean double", cases + null_cases)


def test_marker_label_requires_name_and_count(check):
    cases = [
        ("100% Nord", 9, -2, "100% Nord - Places disponibles en moyenne à 9h:-2"),
        (None, 9, 2, None),
        ("Nord", 9, None, None),
    ]
    check(
        labels.marker_label(F.col("name"), F.col("hour"), F.col("n")),
        "name string, hour int, n bigint",
        cases,
    )


def test_timestamps_are_floored_in_utc_including_before_epoch(check):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
    check(
        clock.floor_time("t", clock.HOUR),
        "t timestamp",
        [
            (pre_epoch, datetime(1969, 12, 31, 23, tzinfo=UTC)),
            (utc_time(59), utc_time()),
        ],
    )
    check(clock.utc_day("t"), "t timestamp", [(pre_epoch, date(1969, 12, 31))])
    check(clock.utc_hour("t"), "t timestamp", [(pre_epoch, 23), (utc_time(), 10)])
    check(
        clock.month_start("t"),
        "t timestamp",
        [(utc_time(), datetime(2025, 3, 1, tzinfo=UTC))],
    )


def test_format_iso_timestamp_handles_session_timezone_dst_gap(check):
    check(
        clock.format_iso_timestamp("t"),
        "t timestamp",
        [
            (datetime(2025, 10, 5, 2, 30, tzinfo=UTC), "2025-10-05T02:30:00Z"),
            (None, None),
        ],
    )


def test_local_hour_handles_dst_transition(check):
    cases = [
        (datetime(2025, 3, 30, 0, 59, tzinfo=UTC), 1),
        (datetime(2025, 3, 30, 1, 0, tzinfo=UTC), 3),
    ]
    check(clock.local_hour("t", "Europe/Paris"), "t timestamp", cases)


def test_distance_handles_antimeridian_and_pole(check):
    cases = [
        (0.0, 179.9995, 0.0, -179.9995, 111),
        (89.999, 0.0, 89.999, 180.0, 222),
        (0.0, 0.0, 0.0, 180.0, 20_015_087),
    ]
    check(
        geo.distance_m("a", "b", "c", "d"),
        "a double, b double, c double, d double",
        cases,
    )


def test_is_object_accepts_only_single_valid_json_object(check):
    valid_inputs = ["{}", ' {"a": [1, {"b": null}]}\n']
    invalid_inputs = [
        None,
        "",
        "null",
        "[{}]",
        '"{}"',
        "{} x",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": "\\q"}',
    ]
    check(
        json_text.is_object(F.col("text")),
        "text string",
        [(text, text in valid_inputs) for text in valid_inputs + invalid_inputs],
    )


def test_blank_strings_preserves_keys_and_non_string_values(check):
    cases = [
        (
            '{"a\\"": "x\\": \\\\", "b" : ["y", 1.5, {"c": "z"}]}',
            '{"a\\"": "", "b" : ["", 1.5, {"c": ""}]}',
        )
    ]
    check(json_text.blank_strings(F.col("text")), "text string", cases)
