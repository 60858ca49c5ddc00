"""Decode message payloads into typed readings and encode them back. Supports batch and streaming, without a shuffle."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bayflow.functions import json_text
from bayflow.functions.clock import MINUTE, floor_time, slot_columns
from bayflow.functions.measures import finite_or_null
from bayflow.operators.relational import with_columns_evaluated_once
from bayflow.schemas import RECORD_SCHEMA, RECORD_COLUMNS

WELL_FORMED = "well_formed"

_COORDINATE_KEYS = {"longitude": "lon", "latitude": "lat"}
_TEXT_FIELDS = [field.name for field in RECORD_SCHEMA if field.dataType == StringType()]
# Prefixes of string fields the typed parse may have reformatted: arrays, objects, overflows, decimals or negative zero.
_REFORMATTED_VALUE = r'(?m)^(?:[\[{"]|-?\d++\.|0$)'


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the archive columns to each message, deriving ``date``, ``heure`` and ``jour`` from its ``timestamp``."""
    arrival_columns = {
        "date": floor_time("timestamp", MINUTE),
        **slot_columns("timestamp"),
    }
    return decode_records(messages).withColumns(arrival_columns)


def decode_records(df: DataFrame) -> DataFrame:
    """Parse ``value`` and add the record's eleven flattened columns and a ``well_formed`` flag. No rows are dropped.

    A payload that isn't a single well-formed JSON object yields all nulls. Otherwise only missing, null and mistyped
    fields are null, and duplicate keys resolve to the last value. Nearly all payloads need just one typed parse;
    those that it rejects or may have reformatted fall back to extracting raw values from the text.
    """
    parse_columns, record_columns = _build_decoder_columns()
    for name, column in parse_columns.items():
        df = df.withColumn(name, column)
    return with_columns_evaluated_once(df, record_columns).drop(*parse_columns)


@cache
def _build_decoder_columns() -> tuple[dict[str, Column], dict[str, Column]]:
    """Build the intermediate parse columns, in dependency order, and the record's output columns.

    Cached because building these expressions takes many JVM calls.
    """
    text = F.col("value").cast("string")
    is_parsed = F.col("_typed").isNotNull()
    has_raw_values = F.col("_raw").isNotNull()
    maybe_reformatted = F.concat_ws(
        "\n", *[f"_typed.{name}" for name in _TEXT_FIELDS]
    ).rlike(_REFORMATTED_VALUE)
    needs_fallback = F.when(is_parsed, maybe_reformatted).otherwise(
        json_text.is_object(text)
    )
    parse_columns = {
        "_typed": json_text.parse_strict(text, RECORD_SCHEMA),
        "_raw": F.when(
            needs_fallback, json_text.extract_raw_values(text, RECORD_SCHEMA.names)
        ),
        "_texts": F.transform("_raw", json_text.as_text),
        "_location": F.when(
            has_raw_values,
            json_text.extract_raw_values(
                _get_raw_value("_raw", "location"), list(_COORDINATE_KEYS.values())
            ),
        ),
    }
    return parse_columns, {
        **{name: _decode_field(name) for name in RECORD_COLUMNS},
        WELL_FORMED: is_parsed | has_raw_values,
    }


def _get_raw_value(array_column: str, name: str) -> Column:
    return F.col(array_column)[RECORD_SCHEMA.names.index(name)]


def _decode_field(name: str) -> Column:
    """Decode a flattened column from its raw value if available, otherwise from the typed parse.

    Raw strings keep their quotes, so they never cast to numbers.
    """
    if name in _COORDINATE_KEYS:
        raw = F.col("_location")[list(_COORDINATE_KEYS).index(name)]
        return F.coalesce(
            raw.try_cast("double"), F.col(f"_typed.location.{_COORDINATE_KEYS[name]}")
        )
    value = (
        _get_raw_value("_texts", name)
        if name in _TEXT_FIELDS
        else _get_raw_value("_raw", name).try_cast("int")
    )
    return F.coalesce(value, f"_typed.{name}")


def encode_record() -> Column:
    """Serialise a reading's flattened columns to UTF-8 JSON. Non-finite coordinates, invalid in JSON, become null."""
    location = F.struct(
        *[finite_or_null(name).alias(key) for name, key in _COORDINATE_KEYS.items()]
    )
    fields = [
        location.alias(name) if name == "location" else F.col(name)
        for name in RECORD_SCHEMA.names
    ]
    return F.to_json(F.struct(*fields)).cast("binary")
