"""Feed producer that publishes API responses or archived readings as messages."""

import logging
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField

from bayflow.operators.codec import encode_record
from bayflow.operators.relational import observe_metrics
from bayflow.operators.snapshots import explode_records, with_records
from bayflow.schemas import SNAPSHOT_SCHEMA
from bayflow.sizing import bounded_tasks
from bayflow.sources.feed import Feed, FolderFeed
from bayflow.sources.tables import (
    SHORT_LOG_MAX_COMMITS,
    Layout,
    StoredTable,
    build_partition_filter,
)
from bayflow.workspace import cached, checkpoint_dataframe

log = logging.getLogger(__name__)

# Message headers that identify the source response and the record's position within it.
HEADERS = (SNAPSHOT_SCHEMA["snapshot_id"], StructField("position", IntegerType()))

# Index of the response ids published to a folder feed, partitioned into blocks of 2^24 consecutive ids.
_PUBLISHED_LAYOUT = Layout(
    {"snapshot_id": "bigint", "block": "int"},
    folder="block",
    max_commits=SHORT_LOG_MAX_COMMITS,
)
_BLOCK_BITS, _BLOCKS = 24, 1024


@dataclass(frozen=True)
class PublishReport:
    """Metrics for a producer run. ``per_response`` holds ``n_records`` per ``snapshot_id``, null if skipped."""

    n_responses: int
    n_unusable: int
    n_messages: int
    fewest_records: int | None
    most_records: int | None
    per_response: DataFrame = field(repr=False)


def publish_responses(snapshots: DataFrame, feed: Feed) -> PublishReport:
    """Publish each record of each valid response as a message with the poll's timestamp.

    Records are published as is, including unknown and mistyped fields. Responses are deduplicated by ``snapshot_id``.
    """
    parsed = with_records(
        snapshots.select("snapshot_id", F.col("fetched_at").alias("timestamp"), "body")
    )
    with cached(parsed.dropDuplicates(["snapshot_id"])) as responses:
        record_counts, get_metrics = observe_metrics(
            responses.select("snapshot_id", F.array_size("records").alias("n_records")),
            n_responses=F.count("*"),
            n_unusable=F.count_if(F.col("n_records").isNull()),
            n_messages=F.coalesce(F.sum("n_records"), F.lit(0)),
            fewest_records=F.min("n_records"),
            most_records=F.max("n_records"),
        )
        report = PublishReport(
            per_response=checkpoint_dataframe(record_counts), **get_metrics()
        )
        feed.publish(explode_records(responses))
    if isinstance(feed, FolderFeed):
        _sync_published_ids(feed)
    log.info("Feed: %s", report)
    return report


def filter_unpublished(snapshots: DataFrame, feed: FolderFeed) -> DataFrame:
    """Return the responses that have no message in the feed yet."""
    if not feed.publications():
        return snapshots
    published = _sync_published_ids(feed).read(
        folders=build_partition_filter(snapshots, _block())
    )
    return snapshots.join(published, "snapshot_id", "left_anti")


def _sync_published_ids(feed: FolderFeed) -> StoredTable:
    """Update and return the feed's response id index. This also recovers from a crash between publishing and indexing."""
    table = StoredTable.create(feed.spark, f"{feed.path}/_published", _PUBLISHED_LAYOUT)
    last_indexed = table.commits.last_tag()
    if unindexed := feed.publications(after=last_indexed):
        ids = (
            feed.read(*HEADERS, publications=unindexed)
            .select("snapshot_id")
            .dropna()
            .distinct()
        )
        table.append(ids.withColumn("block", _block()), once=unindexed[-1])
    return table


def _block() -> Column:
    return F.pmod(F.shiftright("snapshot_id", _BLOCK_BITS), F.lit(_BLOCKS))


def republish_readings(readings: DataFrame, feed: Feed) -> None:
    """Republish archived readings, timestamped with their arrival minute, so streaming jobs can reprocess history.

    Each partition of a folder feed is sorted by a single task, so a new feed's partition count scales with the input
    size unless it is set explicitly.
    """
    with bounded_tasks(readings) as n_tasks:
        if isinstance(feed, FolderFeed):
            feed = replace(feed, partitions=feed.partitions or n_tasks)
        feed.publish(
            readings.select(
                F.col("date").alias("timestamp"), encode_record().alias("value")
            )
        )
