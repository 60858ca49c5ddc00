"""Topic monitoring: partition load, message ordering, schema drift and heavy hitters."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayflow.functions import json_text
from bayflow.functions.clock import HOUR, floor_time, utc_day
from bayflow.operators.codec import decode_records
from bayflow.operators.ordered import with_max_at_lower_offsets
from bayflow.operators.readings import filter_identified
from bayflow.schemas import ID, RECORD_SCHEMA, SEND_ORDER

DECLARED_FIELDS = (
    *RECORD_SCHEMA.names,
    *(f"location.{name}" for name in RECORD_SCHEMA["location"].dataType.names),
)

# A frequent-items sketch of this size miscounts an id by about 0.1% of the day's messages at most.
_MAX_TRACKED_SENDERS = 3000


def partition_health(messages: DataFrame) -> DataFrame:
    """Compute load, skipped offsets, and out-of-order and duplicate message counts per partition and hour."""
    group_cols = ["partition", floor_time("timestamp", HOUR).alias("hour_start")]
    metadata = messages.select(*SEND_ORDER, F.octet_length("value").alias("size"))
    partition_stats = (
        with_max_at_lower_offsets(
            metadata, lower_offset=F.col("offset"), clock=F.col("timestamp")
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_messages"),
            F.sum("size").alias("n_bytes"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.sum(F.col("offset") - F.col("lower_offset") - 1).alias("n_skipped"),
            F.count_if(F.col("timestamp") < F.col("clock")).alias("n_out_of_order"),
            F.count("size").alias("n_payloads"),
        )
    )
    # Duplicates fall in the same hour, so counting each payload's first occurrence is enough: the rest are resends.
    first_occurrences = (
        messages.filter(F.col("value").isNotNull())
        .groupBy("timestamp", F.unhex(F.sha2("value", 256)))
        .agg(F.min("partition").alias("partition"))
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n_first"))
    )
    return (
        partition_stats.join(first_occurrences, ["partition", "hour_start"], "left")
        .fillna(0, ["n_bytes", "n_skipped", "n_first"])
        .withColumn("n_resent", F.col("n_payloads") - F.col("n_first"))
        .drop("n_payloads", "n_first")
    )


def _reversed_entries(blanked_json: Column) -> Column:
    """Parse a JSON object into (key, value) structs, reversed because a duplicate key's last value takes precedence."""
    return F.reverse(
        F.map_entries(json_text.parse(blanked_json, "map<string, string>"))
    )


def _deduplicate_entries(entries: Column) -> Column:
    """Keep the first entry for each key."""
    keys = entries["key"]
    deduplicated = F.filter(
        entries, lambda entry, index: F.array_position(keys, entry["key"]) == index + 1
    )
    return F.when(
        F.array_size(F.array_distinct(keys)) == F.array_size(keys), entries
    ).otherwise(deduplicated)


def profile_fields(messages: DataFrame) -> DataFrame:
    """List each field and JSON type in well-formed messages, when it was seen, and whether the schema declares it.

    Decoding silently drops unexpected fields and types, so this is how upstream schema drift is detected. Messages
    are grouped by JSON shape first, so that only the distinct shapes are parsed.
    """
    shapes = messages.groupBy(
        json_text.shape(F.col("value").cast("string")).alias("shape")
    ).agg(
        F.count("*").alias("n_messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return (
        _explode_fields(shapes, F.col("shape"))
        .groupBy("field", "json_type")
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("declared", F.col("field").isin(*DECLARED_FIELDS))
    )


def _explode_fields(df: DataFrame, json_col: Column) -> DataFrame:
    """Explode the object in ``json_col`` and its nested location into one row per ``field`` and ``json_type``."""
    entries = F.when(
        json_text.is_object(json_col),
        _reversed_entries(json_text.blank_strings(json_col)),
    )
    top_level = F.col("top")
    location = F.col("location")
    location_json = F.get(
        top_level["value"],
        (F.array_position(top_level["key"], "location") - 1).cast("int"),
    )
    nested = F.transform(
        _deduplicate_entries(location),
        lambda entry: entry.withField(
            "key", F.concat(F.lit("location."), entry["key"])
        ),
    )
    field_types = F.transform(
        F.concat(_deduplicate_entries(top_level), F.coalesce(nested, F.array())),
        lambda entry: F.struct(entry["key"], json_text.infer_json_type(entry["value"])),
    )
    parsed = df.withColumn("top", entries).withColumn(
        "location", _reversed_entries(location_json)
    )
    return parsed.select(
        *df.columns, F.inline(F.array_distinct(field_types)).alias("field", "json_type")
    )


def find_heavy_hitters(messages: DataFrame, min_share: float = 0.045) -> DataFrame:
    """Return the ids estimated to send at least ``min_share`` of a day's messages.

    Each task keeps one fixed-size sketch per day, and only the sketches are shuffled. With the default share, every id
    at 5% is reported and none below 4%.
    """
    if not 0.005 <= min_share <= 1:
        raise ValueError(f"The sketch resolves shares from 0.005 to 1, not {min_share}")
    top_k = F.call_function(
        "approx_top_k",
        F.col(ID),
        F.lit(math.ceil(2 / min_share)),
        F.lit(_MAX_TRACKED_SENDERS),
    )
    return (
        filter_identified(decode_records(messages))
        .groupBy(utc_day("timestamp").alias("day"))
        .agg(F.count("*").alias("n_day"), top_k.alias("leaders"))
        .select("day", "n_day", F.inline("leaders").alias(ID, "estimated_messages"))
        .filter(F.col("estimated_messages") >= min_share * F.col("n_day"))
        .select("day", ID, "n_day", "estimated_messages")
    )
