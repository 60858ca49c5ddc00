"""A small synthetic test dataset dominated by malformed rows and edge cases.

It includes deliberately corrupted payloads, inconsistently formatted IDs, NaN and extreme values, coordinates at the
poles and on both sides of the antimeridian, gaps of exactly and just over 15 minutes, and time series that cross
midnight, a DST transition and a weekly block boundary.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone

from bayflow.schemas import (
    AVAILABILITY,
    CAPACITY,
    FREE,
    FRESH,
    ID,
    NAME,
    OBJECT_ID,
    PERCENT,
    SENSOR_TIME_TEXT,
    STATUS,
)
from tests.builders import make_hourly_row, message, reading, make_record, make_snapshot

NAN, INFINITY = float("nan"), float("inf")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

FACILITY_COORDINATES = {
    "001": (47.2000, -0.0010),
    "1": (47.2000, -0.0010),
    "002": (47.2020, 0.0010),
    "003": (47.2050, 0.0020),
    " 003": (47.2080, 0.0030),
    "004": (-16.5000, 179.9990),
    "005": (-16.5000, -179.9990),
    "P-8": (89.9995, 10.0),
    "": (90.0, -120.0),
    "999999999999999999": (0.0, 0.0),
    "1000000000000000000": (0.0, 0.0),
    "٣": (0.0, 0.0),
    "9\n": (None, None),
}
FACILITY_NAMES = [
    "Gare Nord",
    "gare nord",
    "Gare Nord ",
    "Cité",
    "Cité",
    'Le "Quai"\\',
    "\U0001f17f",
    "￮",
    "",
    None,
]
EDGE_CASE_COUNTS = [None, -3, 0, 9, 10, 9999, INT_MIN, INT_MAX]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2025-04-31T10:00:00Z",
    "2025-03-27T24:00:00Z",
    "2025-03-27T10:00:60Z",
    "2025-03-27T10:00:00",
    "2025-03-27T10:00:00.5Z",
    "2025-03-27T10:00:00+0100",
    "2025-03-27T10:00:00+18:00",
    "2025-03-27T10:00:00-18:01",
    "2025-03-27T10:00:00Z\n",
    "1969-12-31T23:59:59Z",
]
EDGE_CASE_PAYLOADS = [
    None,
    b" ",
    b"{bad",
    b"null",
    b"42",
    b'"{}"',
    b"{}",
    b"\x1f\x8b\x08\xff\xfe",
    b'[{"grp_identifiant": "001", "grp_statut": 5}]',
    b'{"grp_identifiant": "001", "grp_statut": 5} trailing',
    b'{"grp_identifiant": "001", "grp_statut": 5},{"grp_identifiant": "002"}',
    b'{"grp_identifiant": "001", "grp_statut": 5}]}',
    b'{"grp_identifiant": "001", "grp_statut": 5,}',
    b'{"grp_identifiant": "001", "grp_statut": 5, "grp_nom": "a\xffb"}',
    b'{"grp_identifiant": "001", "grp_statut": 5, "location": {"lon": NaN}}',
    b"{'grp_identifiant': '001', 'grp_statut': 5}",
    b'{"grp_identifiant": "001", "grp_statut": 5, "grp_statut": "5", "GRP_NOM": "x"}',
    b'{"grp_identifiant": 2, "grp_statut": "5", "grp_statut": 1, "grp_nom": {"a": [1, "x"]}, "idobj": true}',
    b'{"grp_identifiant": "002", "location": {"lon": 1, "lat": 2}, "location": [1, 2]}',
    b'{"grp_identifiant": "002", "location": {"lon": 1}, "location.lon": 2}',
    b'{"grp_identifiant": "002", "location": "{\\"lon\\": 1, \\"lat\\": 2}", "a\\u0062": null, "": 1e3}',
    b'{"grp_identifiant": "002", "location": {"lon": "1", "lat": 2, "lat": 3, "alt": []}, "grp_complet": 5.0}',
    b'\n{"grp_identifiant": "002", "grp_statut": 2, "grp_disponible": 2147483648, "disponibilite": true}\n',
]
EDGE_CASE_BODIES = [
    None,
    "<html>503</html>",
    '{"results": null}',
    '{"results": []}',
    '{"results": {"grp_identifiant": "001"}}',
    '{"error": "quota"}',
    '{"results": [{"grp_identifiant": "001"}',
    '{"results": [{"grp_identifiant": "001"}]} trailing',
    '{"results": [null, 0, true, [1], "text", "{\\"grp_identifiant\\": \\"001\\"}"]}',
    '{"results": 1, "results": [{"grp_identifiant": "001"}]}',
    '{"results": [{"grp_identifiant": "001"}], "results": 1}',
]

# The Wednesday evening series cross a weekly block boundary, and the Saturday, March 29 series crosses a DST transition.
EVENING_START_TIMES = [
    datetime(2025, month, day, 21, tzinfo=UTC)
    for month, day in [(3, 26), (3, 27), (3, 29), (4, 2), (4, 9), (4, 26)]
]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    archive_rows = [
        row for start in EVENING_START_TIMES for row in _generate_readings(rng, start)
    ]
    archive_rows += rng.sample(archive_rows, 150)
    overlap_rows = [
        row for row in archive_rows if row["date"] >= EVENING_START_TIMES[-1]
    ]
    standby_rows = (
        rng.choices(overlap_rows, k=300)
        + _generate_readings(rng, EVENING_START_TIMES[-1] + timedelta(hours=4))[:200]
    )
    live_rows_by_key = {
        (row[ID], row["date"]): {
            **row,
            FREE: rng.choice([row[FREE]] * 9 + [1]),
            PERCENT: rng.choice([None, NAN, 25.0]),
            FRESH: True,
        }
        for row in standby_rows
        if row.get(ID) is not None
    }
    return {
        "archive_readings": archive_rows,
        "standby_readings": [
            {**row, "heure": rng.choice(["7", "07", "123", " 7", "x"]), "jour": "26"}
            for row in standby_rows
        ],
        "live_readings": list(live_rows_by_key.values()),
        "feed_messages": _generate_messages(rng),
        "api_snapshots": _generate_snapshots(rng),
        "hourly_means": _generate_hourly_rows(rng),
    }


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.03
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_readings(
    rng: random.Random, start: datetime, duration: timedelta = timedelta(hours=6)
) -> list[dict]:
    rows = []
    for index, (facility_id, (latitude, longitude)) in enumerate(
        FACILITY_COORDINATES.items()
    ):
        time = start
        free_spaces = rng.randint(0, 40)
        status = 5
        is_stuck = rng.random() < 0.3
        while time < start + duration:
            if not is_stuck:
                free_spaces = max(
                    -2, free_spaces + rng.choice([-12, -5, -1, 0, 0, 1, 4, 11])
                )
                status = _maybe_edge_case(rng, status, [0, 1, 2, 5, 5])
            sensor_time = (
                time - timedelta(seconds=rng.choice([-61, -60, 30, 900, 901]))
            ).astimezone(timezone(timedelta(hours=index % 3 - 1)))
            overrides = {
                ID: _maybe_edge_case(rng, facility_id, [None], 0.01),
                NAME: _maybe_edge_case(rng, FACILITY_NAMES[index % 4], FACILITY_NAMES),
                STATUS: _maybe_edge_case(rng, status, [None, -1], 0.01),
                FREE: _maybe_edge_case(
                    rng, free_spaces, EDGE_CASE_COUNTS, 0.01 if is_stuck else 0.05
                ),
                CAPACITY: _maybe_edge_case(rng, 100, [None, 0, -1, 90, INT_MAX]),
                SENSOR_TIME_TEXT: _maybe_edge_case(
                    rng, sensor_time.isoformat(), EDGE_CASE_TIMESTAMPS, 0.1
                ),
                OBJECT_ID: _maybe_edge_case(
                    rng, f"o{index}", [None, "", f"o{index + 1}" if index % 4 else None]
                ),
                "latitude": _maybe_edge_case(rng, latitude, [None, NAN, 95.0, 0.0]),
                "longitude": _maybe_edge_case(rng, longitude, [None, INFINITY, 0.0]),
                AVAILABILITY: _maybe_edge_case(rng, free_spaces, EDGE_CASE_COUNTS, 0.1),
            }
            rows.append(reading(time, **overrides))
            time += timedelta(
                minutes=_maybe_edge_case(
                    rng, rng.choice([0, 1, 2, 5, 5, 5, 14, 15]), [16, 30, 61]
                )
            )
        rows.append({"date": time, "heure": time.hour, "jour": time.day})
    return rows


def _to_record(row: dict) -> dict:
    coordinates = {"lon": row.get("longitude"), "lat": row.get("latitude")}
    location = {
        key: value
        for key, value in coordinates.items()
        if value is None or abs(value) < INFINITY
    }
    return {**{name: row.get(name) for name in make_record()}, "location": location}


def _generate_messages(rng: random.Random) -> list[dict]:
    events = [
        (
            row["date"] + timedelta(microseconds=rng.choice([0, 0, 0, 1, 30_000_000])),
            json.dumps(_to_record(row)).encode(),
        )
        for row in _generate_readings(rng, datetime(2025, 4, 27, 21, tzinfo=UTC))
    ]
    events += [
        (rng.choice(events)[0], payload) for payload in EDGE_CASE_PAYLOADS * 2
    ] + rng.sample(events, 30)
    events.sort(
        key=lambda event: event[0]
        + timedelta(minutes=_maybe_edge_case(rng, 0, [15, 16, 60, 500], 0.15))
    )
    offsets = {0: 2**32 - 200, 1: 0, 5: 65_500}
    rows = []
    for time, payload in events:
        partition = rng.choice([0, 0, 1, 5])
        offsets[partition] += _maybe_edge_case(rng, 1, [2, 70_000])
        rows.append(message(offsets[partition], time, partition, payload))
    return [*rows, message(0, events[0][0], partition=9)]


def _generate_snapshots(rng: random.Random) -> list[dict]:
    start = datetime(2025, 5, 4, 22, tzinfo=UTC)
    rows = []
    records = [
        _to_record(row) for row in _generate_readings(rng, start, timedelta(minutes=10))
    ]
    for snapshot_id in rng.sample(range(1000), 120):
        fetched_at = start + timedelta(
            minutes=5 * rng.randrange(50), microseconds=rng.choice([0, 1999])
        )
        body = _maybe_edge_case(
            rng, rng.sample(records, 12), [records[:5], *EDGE_CASE_BODIES], 0.3
        )
        rows.append(
            make_snapshot(
                snapshot_id,
                _maybe_edge_case(rng, body, [records[:5]], 0.2),
                fetched_at,
                source=rng.choice([1, 1, 2]),
            )
        )
    rows += [
        make_snapshot(1000 + index, body, start, source=3)
        for index, body in enumerate(EDGE_CASE_BODIES)
    ]
    return rows + rng.sample(rows, 10)


def _generate_hourly_rows(rng: random.Random) -> list[dict]:
    edge_case_means = [None, NAN, INFINITY, -INFINITY, 2.5, 3.5, -2.5, -0.4]
    return [
        make_hourly_row(
            index - 2,
            (
                7.0
                if index == 2
                else _maybe_edge_case(rng, rng.randrange(400) / 4, edge_case_means, 0.3)
            ),
            hour,
            day,
            **{
                NAME: _maybe_edge_case(
                    rng, FACILITY_NAMES[index % 4], FACILITY_NAMES, 0.2
                ),
                "latitude": _maybe_edge_case(rng, latitude, [None, NAN, 95.0], 0.1),
                "longitude": longitude,
            },
        )
        for index, (latitude, longitude) in enumerate(FACILITY_COORDINATES.values())
        for day in (1, 27, 28)
        for hour in range(-1, 25)
        if rng.random() < 0.85
    ] + [
        make_hourly_row(2**63 - 1, 1e19),
        make_hourly_row(-(2**63), -(2.0**63), hour=3, day=5),
    ]
