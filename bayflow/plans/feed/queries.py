"""Feed jobs that run against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayflow.functions.json_text import count_keys
from bayflow.operators.codec import decode_messages, decode_records
from bayflow.operators.relational import spread
from bayflow.plans.feed import polls, publishing, topic
from bayflow.plans.feed.validation import validate_messages
from bayflow.schemas import ARCHIVE_SCHEMA, AVAILABILITY, ID, RECORD_COLUMNS
from bayflow.sources import dataset
from bayflow.sources.feed import FolderFeed
from bayflow.workspace import new_scratch_path


def publish_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the API responses into one message per facility, publish them, and read them back.

    Return one row per record in a response's results, with its ``position`` and the poll's timestamp. ``value`` is the
    raw JSON, including any invalid fields, and ``n_keys`` is its field count. Error pages and truncated bodies
    produce no rows.
    """
    feed = FolderFeed(spark, new_scratch_path(spark, "feed"))
    publishing.publish_responses(dataset.api_snapshots(spark, data_dir), feed)
    published = spread(feed.read(*publishing.HEADERS), "offset")
    messages = decode_records(published).withColumn(
        "value", F.col("value").cast("string")
    )
    n_keys = count_keys(F.col("value")).alias("n_keys")
    return messages.select(
        "snapshot_id", "position", "timestamp", "value", n_keys, ID, AVAILABILITY
    )


def archive_replay_to_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the archived readings as messages, then read them back and decode them.

    This lets streaming jobs reprocess history. Each row has the message's ``timestamp`` and JSON ``value`` along with
    the decoded columns, which match the archived ones except that non-finite coordinates become null.
    """
    feed = FolderFeed(spark, new_scratch_path(spark, "feed"))
    publishing.republish_readings(
        spread(dataset.archive_readings(spark, data_dir)), feed
    )
    return decode_records(feed.read()).select(
        "timestamp", F.col("value").cast("string"), *RECORD_COLUMNS
    )


def feed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message into a flat, typed reading; malformed payloads produce nulls.

    No message is dropped, so ``partition`` and ``offset`` identify a row. A mistyped field becomes null without
    affecting the others. ``date``, ``heure`` and ``jour`` derive from the message timestamp, not the sensor time.
    """
    return decode_messages(dataset.feed_messages(spark, data_dir)).select(
        "partition", "offset", *ARCHIVE_SCHEMA.names
    )


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every message, and list the quarantined ones with their reasons.

    ``reasons`` is a comma-separated list of failed rules: malformed, no_id, bad_id, missing_field, bad_capacity,
    bad_time, bad_location. The quarantine keeps the original bytes so that a message can be fixed and republished;
    accepted readings are written to a separate directory.
    """
    output_dir = new_scratch_path(spark, "validation")
    validation = validate_messages(
        dataset.feed_messages(spark, data_dir),
        f"{output_dir}/accepted",
        f"{output_dir}/quarantine",
    )
    n_bytes = F.octet_length("value").alias("n_bytes")
    return validation.quarantined.select(
        "partition", "offset", "timestamp", n_bytes, "reasons"
    )


def feed_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load, offset gaps, and out-of-order and duplicate messages per topic partition and hour.

    ``n_skipped`` counts missing offsets, ``n_out_of_order`` the messages timestamped before one at a lower offset
    in the partition, and ``n_resent`` the exact duplicates of an earlier message anywhere on the topic.
    """
    return topic.partition_health(dataset.open_feed(spark, data_dir).read())


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in the feed.

    Return one row per field and JSON type, with its message count and the first and last time seen. Keys nested in
    ``location`` appear as ``location.lon`` and so on. ``declared`` is false for the fields that decoding ignores.
    """
    return topic.profile_fields(dataset.feed_messages(spark, data_dir))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy-hitter facilities by message count.

    An id is listed when it sends about 5% or more of the day's ``n_day`` messages that have an id.
    ``estimated_messages`` comes from a sketch, so memory doesn't grow with the number of facilities.
    """
    return topic.find_heavy_hitters(dataset.feed_messages(spark, data_dir))


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report poll, failure and record counts and the longest poll interval per source API and day.

    A poll has failed if its body has no results array. ``n_unchanged`` counts responses identical to the previous one,
    which suggests a cache in front of the API. A response ingested twice is counted once.
    """
    return polls.daily_poll_health(dataset.api_snapshots(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the API responses into a change feed.

    Each row is a facility that was added, removed or changed between two consecutive responses from its source, with
    its old and new status and free count. Every facility in a source's first response is marked ``appeared``.
    """
    return polls.changes_between_polls(dataset.api_snapshots(spark, data_dir))
