"""Builders for synthetic test data."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from bayflow import schemas
from bayflow.schemas import (
    AVAILABILITY,
    CAPACITY,
    FREE,
    FULL_THRESHOLD,
    ID,
    MEAN,
    NAME,
    OBJECT_ID,
    SENSOR_TIME_TEXT,
    STATUS,
)
from bayflow.sources import dataset

BASE_TIME = datetime(2025, 3, 27, 10, tzinfo=UTC)

STANDBY_SCHEMA = StructType(
    [
        *sorted(schemas.READING_SCHEMA, key=lambda field: field.name),
        StructField("jour", StringType()),
        StructField("heure", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "api_snapshots": schemas.SNAPSHOT_SCHEMA,
    "feed_messages": schemas.MESSAGE_SCHEMA,
    "archive_readings": schemas.ARCHIVE_SCHEMA,
    "standby_readings": STANDBY_SCHEMA,
    "live_readings": schemas.LIVE_SCHEMA,
    "hourly_means": schemas.HOURLY_SCHEMA,
}


def utc_time(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from ``BASE_TIME`` (2025-03-27 10:00 UTC)."""
    return BASE_TIME + timedelta(minutes=minutes, seconds=seconds)


def naive_time(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return ``utc_time`` as a naive datetime, matching the output of ``collect_sorted_rows``."""
    return utc_time(minutes, seconds).replace(tzinfo=None)


def make_record(**overrides) -> dict:
    """Build a valid record for an active facility, with optional field overrides."""
    return {
        ID: "007",
        NAME: "North",
        STATUS: 5,
        FREE: 50,
        CAPACITY: 200,
        FULL_THRESHOLD: 5,
        SENSOR_TIME_TEXT: "2025-03-27T10:00:00+00:00",
        OBJECT_ID: "1007",
        "location": {"lon": -1.5, "lat": 47.25},
        AVAILABILITY: 50,
        **overrides,
    }


def message(
    offset: int,
    time: datetime = BASE_TIME,
    partition: int = 0,
    value: bytes | None = b"",
    **overrides
) -> dict:
    """Build a feed message whose payload is ``value`` or, by default, ``make_record(**overrides)`` as JSON."""
    payload = json.dumps(make_record(**overrides)).encode() if value == b"" else value
    return {
        "partition": partition,
        "offset": offset,
        "timestamp": time,
        "value": payload,
    }


def reading(time: datetime = BASE_TIME, **overrides) -> dict:
    """Build an archive row."""
    return {
        **make_record(),
        "date": time,
        "longitude": -1.5,
        "latitude": 47.25,
        "heure": time.hour,
        "jour": time.day,
        **overrides,
    }


def make_hourly_row(
    facility_id: int, mean: float | None, hour: int = 10, day: int = 27, **overrides
) -> dict:
    """Build a row of the hourly means table."""
    return {
        "heure": hour,
        "jour": day,
        ID: facility_id,
        NAME: "North",
        "latitude": 47.25,
        "longitude": -1.5,
        MEAN: mean,
        **overrides,
    }


def make_snapshot(
    snapshot_id: int,
    body: str | list | None,
    fetched_at: datetime = BASE_TIME,
    source: int = 1,
) -> dict:
    """Build an API snapshot row. A list ``body`` is serialized as the ``results`` of a JSON response."""
    body_text = (
        json.dumps({"total_count": len(body), "results": body})
        if isinstance(body, list)
        else body
    )
    return {
        "snapshot_id": snapshot_id,
        "source_id": source,
        "fetched_at": fetched_at,
        "body": body_text,
    }


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dicts. Missing columns are null and extra keys are ignored."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_dataset(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write a Parquet dataset and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema),
            dataset.table_path(str(data_dir), name),
        )
    return str(data_dir)


def corrupt_parquet_files(directory: Path, pattern: str = "*.parquet") -> None:
    """Deliberately corrupt the Parquet files under a directory, so that a test fails if anything reads them."""
    for file in directory.rglob(pattern):
        file.write_bytes(b"not parquet")
