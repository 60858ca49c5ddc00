"""Test each report against hand-computed results for edge cases: 15-minute limits, midnight, ties and nulls.

Times are minute offsets from 10:00 UTC on Thursday 27 March 2025. One millidegree of latitude is 111.2 metres.
"""

from datetime import date

import pytest

from bayflow.catalog import discover_queries
from bayflow.schemas import (
    AVAILABILITY,
    CAPACITY,
    FREE,
    ID,
    MEAN,
    NAME,
    OBJECT_ID,
    SENSOR_TIME_TEXT,
    STATUS,
)
from tests.builders import (
    utc_time,
    make_hourly_row,
    message,
    reading,
    make_record,
    make_snapshot,
    naive_time,
    write_dataset,
)
from tests.compare import collect_sorted_rows

DAY, MIDNIGHT = 24 * 60, 14 * 60
THURSDAY = date(2025, 3, 27)
FRIDAY = date(2025, 3, 28)
NAN = float("nan")


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query and collects sorted rows, omitting the id unless ``columns`` lists it."""

    def run_query(name: str, readings=(), columns: str = "", **tables) -> list[tuple]:
        result_df = discover_queries()[name](
            spark, write_dataset(tmp_path, {"archive_readings": readings, **tables})
        )
        return collect_sorted_rows(
            result_df.select(*columns.split()) if columns else result_df.drop(ID)
        )

    return run_query


def counts(*points: tuple[float, int | None], **overrides) -> list[dict]:
    return [
        reading(utc_time(minute), **{FREE: value, AVAILABILITY: value, **overrides})
        for minute, value in points
    ]


def make_sensor_time_field(minutes: float = 0, seconds: float = 0) -> dict:
    return {SENSOR_TIME_TEXT: utc_time(minutes, seconds).isoformat()}


def make_location_fields(
    name: str, lat_millidegrees: float | None, **overrides
) -> dict:
    return {
        ID: name,
        "latitude": None if lat_millidegrees is None else lat_millidegrees / 1000,
        **overrides,
    }


def test_calendar_averages_are_row_weighted_and_split_at_month_boundary(run):
    april_start = MIDNIGHT + 4 * DAY
    readings = counts(
        (april_start - 61, -3),
        (april_start - 1, 6),
        (april_start - 1, 6),
        (april_start, 8),
        (0, None),
    )
    assert run("calendar_averages", readings) == [
        ("day", naive_time(april_start - DAY), 3, 3, -3, 6),
        ("day", naive_time(april_start), 1, 8, 8, 8),
        ("hour", naive_time(april_start - 120), 1, -3, -3, -3),
        ("hour", naive_time(april_start - 60), 2, 6, 6, 6),
        ("hour", naive_time(april_start), 1, 8, 8, 8),
        ("month", naive_time(april_start - 31 * DAY), 3, 3, -3, 6),
        ("month", naive_time(april_start), 1, 8, 8, 8),
    ]


def test_measurement_deduplication_keeps_latest_then_greatest_value(run):
    local_time_duplicates = counts(
        (95, 10), (95, 20), **{SENSOR_TIME_TEXT: "2025-03-27T11:00:00+01:00"}
    )
    other_readings = counts((99, -4), **make_sensor_time_field(59, 59)) + counts(
        (99, 7), **{SENSOR_TIME_TEXT: "n/a"}
    )
    assert run(
        "sensor_time_hourly_average",
        counts((90, 99)) + local_time_duplicates + other_readings,
    ) == [(naive_time(), 2, 4, 8)]


def test_time_weighted_average_forward_fills_up_to_15_minutes_across_hours(run):
    expected = [(naive_time(), 25, 10, 15), (naive_time(60), 10, 40, 0)]
    assert (
        run("time_weighted_hourly", counts((0, -2), (50, 10), (55, 40), (55, 90)))
        == expected
    )


def test_grid_forward_fills_up_to_15_minutes_inclusive(run):
    expected = [(naive_time(age), -1, age) for age in (0, 5, 10, 15)] + [
        (naive_time(21 + age), 7, age) for age in (4, 9, 14)
    ]
    assert run("five_minute_grid", counts((0, -1), (0, 5), (21, 7))) == expected


def test_rolling_window_excludes_lower_bound(run):
    assert run(
        "rolling_availability", counts((0, 10), (59, 20), (60, 60), (DAY, -5))
    ) == [
        (naive_time(), 10, 1, 10, 10, 10, 10),
        (naive_time(59), 20, 2, 15, 15, 10, 20),
        (naive_time(60), 60, 2, 40, 30, 10, 60),
        (naive_time(DAY), -5, 1, -5, 25, -5, 60),
    ]


def test_network_availability_counts_each_facility_once_per_grid_timestamp(run):
    readings = counts((0, -5), (0, 30)) + counts((1, 9), (14, 100), **{ID: "8"})
    readings += counts((0, 9), **{ID: "9", CAPACITY: 0})
    assert run("network_availability", readings) == [
        (naive_time(), 1, 1, 0, 200, 0),
        (naive_time(15), 2, 1, 100, 400, 25),
    ]


def test_weekly_profile_handles_dst_transition(run):
    readings = counts((0, -1), (5, 100), (7 * DAY - 60, 200), (7 * DAY - 1, 500))
    assert run("weekly_profile_local_time", readings) == [
        (4, 11, 4, 2, 100, 37.5, 75, 137.5, 0.25)
    ]


def test_full_episode_spans_midnight_and_gap_of_exactly_15_minutes(run):
    readings = counts(
        *[
            (MIDNIGHT + minute, free)
            for minute, free in [(-5, 0), (10, -1), (25, 1), (30, 0), (46, 9)]
        ]
    )
    assert run("full_episodes", readings) == [
        (
            naive_time(MIDNIGHT - 5),
            naive_time(MIDNIGHT + 10),
            naive_time(MIDNIGHT + 25),
            2,
            30,
        ),
        (naive_time(MIDNIGHT + 30), naive_time(MIDNIGHT + 30), None, 1, 0),
    ]


def test_turnover_across_midnight_is_attributed_to_later_day(run):
    readings = counts(
        *[
            (MIDNIGHT + minute, free)
            for minute, free in [(-15, 8), (0, -3), (5, 6), (21, 0)]
        ]
    )
    assert run("daily_peak_and_turnover", readings) == [
        (THURSDAY, 1, 8, 8, 8, 8, naive_time(MIDNIGHT - 15), 0, 0),
        (FRIDAY, 3, 0, 0, 0, 6, naive_time(MIDNIGHT), 8, 6),
    ]


def test_share_full_ranking_breaks_ties_by_point_count_then_id(run):
    counts_by_id = {
        "b": (12, 3),
        "B": (12, 3),
        "c": (24, 6),
        "few": (11, 11),
        "roomy": (12, 0),
    }
    readings = [
        reading(utc_time(n), **{ID: facility_id, FREE: int(n >= n_full)})
        for facility_id, (n_points, n_full) in counts_by_id.items()
        for n in range(n_points)
    ]
    expected = [(1, "c", 0.25), (2, "B", 0.25), (3, "b", 0.25)]
    assert run("tightest_facilities", readings, f"place {ID} share_full") == expected


def test_week_over_week_compares_only_same_hour_of_previous_week(run):
    readings = counts(
        (0, 8), (60, 0), (7 * DAY + 59, 10), (7 * DAY + 60, 3), (7 * DAY + 120, 1)
    )
    assert run("week_over_week", readings)[2:] == [
        (naive_time(7 * DAY), 10, 8, 2, 1.25),
        (naive_time(7 * DAY + 60), 3, 0, 3, None),
        (naive_time(7 * DAY + 120), 1, None, None, None),
    ]


def test_hourly_anomaly_requires_absolute_score_above_five_and_three_peers_of_same_day_type(
    run,
):
    values_by_day = {-1: 10, 0: 10, 1: 10, 2: 99, 4: 15, 5: 4}
    readings = counts(*[(day * DAY, value) for day, value in values_by_day.items()])
    scores = run("unusual_hours", readings, "observed score unusual")
    assert scores == [
        (4, -6, True),
        *[(10, 0, False)] * 3,
        (15, 5, False),
        (99, None, None),
    ]


def test_quality_profile_counts_each_issue_type(run):
    issues = [
        {STATUS: None, FREE: None},
        {FREE: -1, CAPACITY: 0},
        {FREE: 201, NAME: "north"},
        {FREE: 200, "latitude": NAN},
    ]
    readings = [reading(**{ID: None, **issue}) for issue in [*issues, issues[0]]]
    assert run("archive_quality_profile", readings) == [(5, 1, 2, 2, 1, 1, 1, 3, 1, 2)]


def test_freshness_flags_readings_over_900_seconds_old_or_60_seconds_ahead(run):
    readings = [
        reading(**make_sensor_time_field(0, -age)) for age in (-61, -60, 900, 901)
    ] + [reading(**{SENSOR_TIME_TEXT: None})]
    assert run("sensor_freshness", readings) == [(THURSDAY, 5, 1, 1, 1, -60, 901, 901)]


def test_gap_must_exceed_15_minutes_and_any_row_counts_as_feed_activity(run):
    readings = counts((0, 1), (15, 1), (31, 1)) + counts((40, 1), (47, 1), **{ID: None})
    assert run("reporting_gaps", readings) == [
        (naive_time(15), naive_time(31), 16, True),
        (naive_time(31), None, 16, False),
    ]


def test_counter_is_stuck_after_exactly_two_hours_unless_full(run):
    constant_points = [(minute, 7) for minute in range(0, 121, 15)]
    other_readings = counts(*constant_points[:-1], (119, 7), **{ID: "short"})
    other_readings += counts(
        *[(minute, 0) for minute, _ in constant_points], **{ID: "full"}
    )
    assert run("stuck_counters", counts(*constant_points) + other_readings) == [
        (naive_time(), naive_time(120), 7, 9, 120)
    ]


def test_spike_requires_deviation_over_20_spaces_and_five_points_within_15_minutes(run):
    baseline = [(-15, 49), (-5, 50), (5, 50), (15, 51)]
    other_readings = counts(*baseline, (0, 70), **{ID: "mild"}) + counts(
        *baseline[1:], (0, 500), **{ID: "few"}
    )
    assert run("count_spikes", counts(*baseline, (0, 71)) + other_readings) == [
        (naive_time(), 71, 5, 50, 1)
    ]


def test_reverting_to_earlier_attributes_creates_new_version(run):
    names = [
        (0, "A"),
        (20 * DAY, "A"),
        (20 * DAY + 1, "A"),
        (20 * DAY + 1, "B"),
        (20 * DAY + 2, None),
        (30 * DAY, "A"),
    ]
    readings = [reading(utc_time(minute), **{NAME: name}) for minute, name in names]
    assert run(
        "facility_history", readings, f"version {NAME} valid_from valid_to n_dates"
    ) == [
        (1, "A", naive_time(), naive_time(20 * DAY + 1), 2),
        (2, "B", naive_time(20 * DAY + 1), naive_time(30 * DAY), 1),
        (3, "A", naive_time(30 * DAY), None, 1),
    ]


def test_status_episode_spans_gaps_but_excludes_them_from_observed_time(run):
    readings = [
        reading(utc_time(minute), **{STATUS: status})
        for minute, status in [(0, 5), (60, 5), (65, 5), (65, 0), (70, None)]
    ]
    assert run("status_episodes", readings) == [
        (naive_time(), naive_time(60), naive_time(65), 5, True, None, 2, 20),
        (naive_time(65), naive_time(65), None, 0, False, 5, 1, 0),
    ]


def test_ids_are_linked_transitively_by_numeric_id_and_object_id_ignoring_empty_values(
    run,
):
    id_pairs = [("007", ""), ("7", "x"), ("P-8", "x"), (" 7", ""), ("", "x")]
    readings = [
        reading(utc_time(n), **{ID: facility_id, OBJECT_ID: object_id})
        for n, (facility_id, object_id) in enumerate(id_pairs)
    ]
    expected = [
        (" 7", 1, naive_time(3), naive_time(3)),
        *[("007", 3, naive_time(), naive_time(2))] * 3,
    ]
    assert run("facility_identity_groups", readings) == expected


def test_curated_series_applies_quality_checks_across_id_change(run):
    stuck_readings = [
        reading(utc_time(minute), **{ID: "007" if minute < 60 else "7", FREE: 999})
        for minute in range(0, 121, 15)
    ]
    later_readings = counts(
        (200, 50),
        (201, 51),
        (202, 9999),
        (203, 50),
        (204, 50),
        (300, -1),
        (300, 5),
        (400, 201),
    )
    series = run(
        "curated_series",
        stuck_readings + later_readings + counts((0, 1), **{ID: ""}),
        "facility_id flag free",
    )
    expected_points = [
        ("clamped", 0),
        ("clamped", 200),
        *[("ok", 50)] * 3,
        ("ok", 51),
        ("spike", 50),
        *[("stuck", None)] * 9,
    ]
    assert series == [("007", *point) for point in expected_points]


def test_trend_counts_missing_days_as_elapsed_time(run):
    readings = counts((0, -8), (DAY, 20), (DAY, 60), (5 * DAY, 999)) + counts(
        (0, 1), (DAY, 2), **{ID: "short"}
    )
    assert run("facility_trend", readings) == [pytest.approx((3, 40, 20, 1))]


def test_nearest_facilities_break_ties_by_id_within_2000_metre_radius(run):
    sites = {"a": 0, "c": 1, "b": -1, "edge": 18.99, "far": -19, "lost": None}
    live_rows = [
        reading(**make_location_fields(facility_id, lat_millidegrees))
        for facility_id, lat_millidegrees in sites.items()
    ] + [reading(utc_time(5), **make_location_fields("a", None))]
    nearest = run(
        "nearest_facilities",
        columns=f"{ID} place neighbour_id distance_m",
        live_readings=live_rows,
    )
    expected = [("a", 1, "b", 111), ("a", 2, "c", 111), ("edge", 1, "c", 2000)]
    assert [row for row in nearest if row[0] not in "bc"] == expected


def test_overflow_alternative_requires_ten_spaces_in_latest_reading_within_15_minutes(
    run,
):
    readings = counts((15, 0), (16, 0), **make_location_fields("full", 0)) + counts(
        (0, 50), (10, 9), **make_location_fields("filled", 1)
    )
    readings += counts((0, 10), **make_location_fields("b", 2)) + counts(
        (0, 99), **make_location_fields("c", -2)
    )
    readings += counts((16, 99), **make_location_fields("far", 9))
    assert run("overflow_alternatives", readings) == [
        (naive_time(15), "b", 222, 10),
        (naive_time(16), None, None, None),
    ]


def test_correlation_requires_twelve_shared_hours_and_nonzero_variance(run):
    means_by_id = {
        1: list(range(12)),
        2: list(range(24, 0, -2)),
        3: [5] * 12,
        4: [*range(11), NAN],
    }
    hourly_rows = [
        make_hourly_row(facility_id, mean, hour)
        for facility_id, series in means_by_id.items()
        for hour, mean in enumerate(series)
    ]
    expected = [
        (1, 2, 0, 12, pytest.approx(-1)),
        (1, 3, 0, 12, None),
        (2, 3, 0, 12, None),
    ]
    assert run("neighbour_correlation", hourly_means=hourly_rows) == expected


def test_districts_are_connected_components_of_facilities_within_400_metres(run):
    sites = [("c", 0, 10), ("a", 3.6, None), ("b", 7.2, -1), ("d", 10.81, 5)]
    live_rows = [
        reading(
            **make_location_fields(
                facility_id, lat_millidegrees, **{CAPACITY: capacity}
            )
        )
        for facility_id, lat_millidegrees, capacity in sites
    ]
    expected = [("a", 1, 3, 10), ("a", 1, 3, 10), ("a", 2, 3, 10), ("d", 0, 1, 5)]
    assert run("parking_districts", live_readings=live_rows) == expected


def test_poll_health_compares_consecutive_polls_across_midnight(run):
    polls = [
        (1, [1, None], -5),
        (2, [1, None], 0),
        (2, [1, None], 0),
        (3, None, 7),
        (4, None, 8),
        (5, [], 9),
    ]
    responses = [
        make_snapshot(snapshot_id, body, utc_time(MIDNIGHT + minute))
        for snapshot_id, body, minute in polls
    ]
    expected = [(1, THURSDAY, 1, 0, 0, 2, 0, None), (1, FRIDAY, 4, 2, 1, 2, 1, 420_000)]
    assert run("poll_health", api_snapshots=responses) == expected


def test_snapshot_changes_skip_empty_responses_and_use_last_record_per_id(run):
    bodies = [
        [make_record(**{FREE: 1}), make_record()],
        [],
        [make_record(**{NAME: "New"})],
        [make_record(**{FREE: None})],
        [None],
    ]
    responses = [
        make_snapshot(snapshot_id, body) for snapshot_id, body in enumerate(bodies)
    ]
    assert run(
        "snapshot_changes",
        columns="snapshot_id change old_free new_free",
        api_snapshots=responses,
    ) == [
        (0, "appeared", None, 50),
        (3, "changed", 50, None),
        (4, "vanished", None, None),
    ]


def test_partition_health_compares_messages_across_hours_and_partitions(run):
    message_specs = [
        (5, 60, 0, b"ab"),
        (8, 59, 0, None),
        (9, 59, 0, None),
        (10, 60, 0, b"c"),
        (0, 60, 1, b"ab"),
    ]
    messages = [
        message(offset, utc_time(minute), partition, value)
        for offset, minute, partition, value in message_specs
    ]
    assert run("feed_partition_health", feed_messages=messages) == [
        (0, naive_time(), 2, 0, 8, 9, 2, 2, 0),
        (0, naive_time(60), 2, 3, 5, 10, 0, 0, 0),
        (1, naive_time(60), 1, 2, 0, 0, 0, 0, 1),
    ]


def test_board_uses_inclusive_15_minute_freshness_and_30_to_60_minute_lookback(run):
    live_rows = counts((-60, 1), (-30, 20), (-29, 3), (0, 50)) + counts(
        (-46, 1), (15, 5), **{ID: "8"}, **make_sensor_time_field(0, -1)
    )
    board = run(
        "current_availability_board",
        columns="age_minutes fresh_now trend",
        live_readings=live_rows,
    )
    assert board == [(0, False, None), (15, True, 30)]


def test_every_hourly_group_is_written_rejected_or_overwritten(run):
    readings = (
        counts((0, 10), (5, 20))
        + counts((5, 40), **{ID: "7"})
        + counts((4, None), **{NAME: "Zed"})
    )
    readings += counts((60, 1), **{ID: None}) + counts((60, 2), **{ID: " 7"})
    assert run("hourly_run_summary", readings) == [(6, 5, 2, 2, 1, 2)]
    assert run("hourly_lost_groups", readings, f"{ID} {MEAN} reason winner_mean") == [
        (None, 1, "no_id", None),
        (" 7", 2, "bad_id", None),
        ("007", None, "overwritten", 40),
        ("007", 15, "overwritten", 40),
    ]


def test_day_profile_leaves_missing_hours_null_and_breaks_ties_by_earliest_hour(run):
    hourly_values = [(0, 5, "A"), (1, NAN, "B"), (23, 5, None), (24, 1, "C")]
    hourly_rows = [
        make_hourly_row(1, mean, hour, **{NAME: name})
        for hour, mean, name in hourly_values
    ]
    assert run("all_day_profiles", hourly_means=hourly_rows) == [
        (27, "B", (5, *[None] * 22, 5), 2, 0, 0)
    ]


def test_day_profile_report_orders_by_hour_then_facility(run):
    hourly_rows = [
        make_hourly_row(facility_id, None, hour, **{NAME: "Gare Nord"})
        for hour, facility_id in [(10, 2), (9, 5), (10, 1), (23, 1)]
    ]
    positions = run(
        "day_profile_report",
        columns=f"position heure {ID}",
        hourly_means=[*hourly_rows, make_hourly_row(3, 1.0)],
    )
    assert positions == [(1, 9, 5), (2, 10, 1), (3, 10, 2), (4, 23, 1)]


def test_union_keeps_duplicates_and_nulls_overlong_partition_values(run):
    standby_rows = [reading(heure="07", jour="027")]
    union_rows = run(
        "archives_union",
        [reading()] * 2,
        "origin heure jour",
        standby_readings=standby_rows,
    )
    assert union_rows == [("main", 10, 27), ("main", 10, 27), ("standby", 7, None)]


def test_heat_cells_floor_coordinates_and_break_best_facility_ties_by_lowest_id(run):
    hourly_rows = [
        make_hourly_row(facility_id, mean, longitude=-0.001)
        for facility_id, mean in [(3, 8), (2, 8), (1, -5), (4, NAN)]
    ]
    expected = [
        (27, 10, size, -1, row, 3, 16, 2)
        for size, row in [(2, 94), (16, 756), (128, 6048)]
    ]
    assert run("map_heat_cells", hourly_means=hourly_rows) == expected


def test_connector_setup_generates_ddl_even_for_empty_tables(run):
    hourly_setup, live_setup = run(
        "connector_table_setup",
        live_readings=counts((0, 1), (5, 1)) + counts((0, 1), **{ID: ""}),
    )
    columns = f"heure int,jour int,{ID} bigint,{NAME} text,latitude double,longitude double,{MEAN} double"
    statement = f'CREATE TABLE IF NOT EXISTS "bayflow"."hourly" ({columns},PRIMARY KEY ((heure,jour),{ID}));'
    assert hourly_setup == (
        "hourly",
        columns,
        "heure,jour",
        ID,
        statement.replace(",", ", "),
        0,
        0,
        0,
    )
    assert (live_setup[0], *live_setup[2:4], *live_setup[5:]) == (
        "live",
        ID,
        "date",
        3,
        2,
        2,
    )
