"""Tests for message decoding and publish/decode round trips, using Python's JSON parser as the reference."""

import json
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bayflow.functions import json_text
from bayflow.functions.measures import finite_or_null
from bayflow.operators.codec import WELL_FORMED, decode_messages, decode_records
from bayflow.operators.snapshots import with_records
from bayflow.plans.feed.queries import archive_replay_to_feed, publish_snapshots
from bayflow.plans.feed.topic import profile_fields
from bayflow.schemas import (
    ARCHIVE_SCHEMA,
    AVAILABILITY,
    ID,
    MESSAGE_SCHEMA,
    RECORD_COLUMNS,
    column_types,
)
from bayflow.sources import dataset
from tests.awkward import EDGE_CASE_PAYLOADS
from tests.builders import utc_time, make_df, message, make_record, naive_time
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_rows

# Synthetic test data: valid JSON that exceeds Spark's parser limits, and numbers that don't round-trip through a double.
OVERSIZED_JSON_VALUES = [
    "9" * 1100,
    "0." + "0" * 1100,
    '[1,{"a":' * 600 + '",]"' + "}]" * 600,
    f'{{"{"k" * 51_000}": 1}}',
]
NUMERIC_PRECISION_CASES = [
    "12345678901234567890.5",
    "0.12345678901234567890123",
    "1e400",
    "-0",
    "1.50",
    '[1E2,{"a b":1e-400}]',
]


def strict_json(payload: bytes | str | None):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            payload.decode() if isinstance(payload, bytes) else payload,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return None


def reference_decode(payload: bytes | None) -> dict:
    document = strict_json(payload)
    fields = document if isinstance(document, dict) else {}
    location = fields["location"] if isinstance(fields.get("location"), dict) else {}
    fields = {
        **fields,
        "longitude": location.get("lon"),
        "latitude": location.get("lat"),
    }
    converters = {
        "int": lambda value: (
            value if type(value) is int and -(2**31) <= value < 2**31 else None
        ),
        "double": lambda value: float(value) if type(value) in (int, float) else None,
        "string": lambda value: (
            value
            if value is None or type(value) is str
            else json.dumps(value, separators=(",", ":"))
        ),
    }
    types = column_types(ARCHIVE_SCHEMA)
    return {
        **{name: converters[types[name]](fields.get(name)) for name in RECORD_COLUMNS},
        WELL_FORMED: isinstance(document, dict),
    }


def test_decoding_truncates_arrival_time_to_minute(spark):
    decoded = decode_messages(
        make_df(spark, [message(0, utc_time(5, 42))], MESSAGE_SCHEMA)
    ).select(*ARCHIVE_SCHEMA.names)
    expected = (
        naive_time(5),
        "007",
        "North",
        5,
        50,
        200,
        5,
        "2025-03-27T10:00:00+00:00",
        "1007",
        -1.5,
        47.25,
        50,
        10,
        27,
    )
    assert collect_sorted_rows(decoded) == [expected]


@pytest.fixture(scope="module")
def payloads() -> list[bytes | None]:
    """Return synthetic payloads fuzzed by randomly replacing, inserting and deleting bytes."""
    rng = random.Random(5)
    valid_payload = json.dumps(make_record(extra=[{"a": 'é"'}])).encode()
    payloads = [*EDGE_CASE_PAYLOADS, b""]
    for _ in range(4000):
        position = rng.randrange(len(valid_payload) + 1)
        replacement = rng.choice(
            [
                b"",
                b'"',
                b"{",
                b"}",
                b"[",
                b"]",
                b",",
                b":",
                b"\\",
                b"0",
                b".",
                b"-",
                b" ",
                b"\n",
                b"\xff",
            ]
        )
        payloads.append(
            valid_payload[:position]
            + replacement
            + valid_payload[position + rng.choice([0, 0, 1, 1, 5, 30, 500]) :]
        )
    return payloads


def test_decoding_matches_python_parser_on_fuzzed_payloads(spark, payloads):
    df = make_df(spark, [{"value": payload} for payload in payloads], "value binary")
    for row in decode_records(df).toArrow().to_pylist():
        assert row == {"value": row["value"], **reference_decode(row["value"])}


def test_is_object_matches_python_parser_on_random_tokens(spark):
    rng = random.Random(8)
    tokens = [*"{}[],:; v(", '"a"', '"a":', "1", "null", '{"a":', "[1", "1]", "1}"]
    texts = [
        f'{{"big": {"9" * 1100}, "x": {"".join(rng.choices(tokens, k=rng.randint(1, 5)))}}}'
        for _ in range(3000)
    ]
    df = make_df(spark, [{"text": text} for text in texts], "text string")
    for text, is_object in df.select(
        "text", json_text.is_object(F.col("text"))
    ).collect():
        assert is_object == (strict_json(text) is not None), text[1110:]


def test_decoding_ignores_oversized_unknown_fields_and_preserves_numeric_literals(
    spark,
):
    texts = [
        f'{{"unknown": {value}, "{ID}": "a\\tb", "{AVAILABILITY}": 5}}'
        for value in OVERSIZED_JSON_VALUES
    ]
    texts += [
        f'{{"{ID}" : {value.replace(",", " , ")}, "{AVAILABILITY}": 5}}'
        for value in NUMERIC_PRECISION_CASES
    ]
    decoded = decode_records(
        make_df(spark, [{"value": text.encode()} for text in texts], "value binary")
    )
    expected = [
        (text, 5)
        for text in ["a\tb"] * len(OVERSIZED_JSON_VALUES) + NUMERIC_PRECISION_CASES
    ]
    assert [
        tuple(row) for row in decoded.select(ID, AVAILABILITY).collect()
    ] == expected


def test_with_records_preserves_raw_json_regardless_of_size(spark):
    elements = [
        *OVERSIZED_JSON_VALUES,
        *NUMERIC_PRECISION_CASES,
        '"a, \\"b\\" ]"',
        "null",
        "{ }",
    ]
    body = (
        '{"results": 1, "res\\u0075lts" : [ '
        + " ,\n".join(elements)
        + f' ], "more": {OVERSIZED_JSON_VALUES[2]}}}'
    )
    assert (
        with_records(make_df(spark, [{"body": body}], "body string")).first().records
        == elements
    )


def test_profile_fields_matches_python_parser_on_fuzzed_payloads(spark, payloads):
    json_types = {
        bool: "boolean",
        int: "integer",
        float: "decimal",
        str: "string",
        list: "array",
        dict: "object",
    }
    expected = Counter()
    for document in map(strict_json, payloads):
        if isinstance(document, dict):
            location = (
                document["location"]
                if isinstance(document.get("location"), dict)
                else {}
            )
            members = [
                *document.items(),
                *((f"location.{key}", value) for key, value in location.items()),
            ]
            expected.update(
                {
                    (field, json_types.get(type(value), "null"))
                    for field, value in members
                }
            )
    profile = profile_fields(
        make_df(
            spark,
            [{"timestamp": utc_time(), "value": payload} for payload in payloads],
            MESSAGE_SCHEMA,
        )
    )
    assert {
        (field, json_type): count
        for field, json_type, count, *_ in collect_sorted_rows(profile)
    } == expected


def test_filters_do_not_reparse_payload(spark, data_dirs):
    decoded = decode_messages(dataset.feed_messages(spark, data_dirs["tiny"]))
    filtered = decoded.filter("grp_statut > 0 and grp_identifiant is not null")
    assert get_physical_plan(filtered).count("from_json") == get_physical_plan(
        decoded
    ).count("from_json")


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_valid_response_elements_are_published_unchanged(spark, data_dirs, data):
    expected = {}
    for response in pq.read_table(
        dataset.table_path(data_dirs[data], "api_snapshots")
    ).to_pylist():
        body = strict_json(response["body"])
        if isinstance(body, dict) and isinstance(body.get("results"), list):
            for position, element in enumerate(body["results"]):
                fields = reference_decode(json.dumps(element).encode())
                n_keys = len(element) if isinstance(element, dict) else None
                row_values = (
                    response["fetched_at"],
                    json.dumps(element),
                    n_keys,
                    fields[ID],
                    fields[AVAILABILITY],
                )
                expected[response["snapshot_id"], position] = row_values

    published = publish_snapshots(spark, data_dirs[data]).toArrow().to_pylist()
    assert len(published) == len(expected)
    for row in published:
        row_values = (
            row["timestamp"],
            json.dumps(json.loads(row["value"])),
            row["n_keys"],
            row[ID],
            row[AVAILABILITY],
        )
        assert row_values == expected[row["snapshot_id"], row["position"]]


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_republished_readings_round_trip(spark, data_dirs, data):
    readings = dataset.archive_readings(spark, data_dirs[data])
    cleaned_readings = readings.withColumns(
        {name: finite_or_null(name) for name in ("latitude", "longitude")}
    )
    expected = cleaned_readings.select(
        F.col("date").alias("timestamp"), *RECORD_COLUMNS
    )
    assert_same_rows(
        archive_replay_to_feed(spark, data_dirs[data]).drop("value"), expected
    )
