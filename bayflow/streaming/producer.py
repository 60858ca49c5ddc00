"""Streaming producer that publishes API responses from the poller's landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bayflow.operators.relational import spread
from bayflow.plans.feed.publishing import publish_responses, filter_unpublished
from bayflow.schemas import SNAPSHOT_SCHEMA
from bayflow.sources.feed import Feed, FolderFeed
from bayflow.streaming.runner import IMMEDIATE_TRIGGER, Batch, Trigger, start_sink
from bayflow.workspace import cached


def read_response_stream(spark: SparkSession, path: str) -> DataFrame:
    """Read API responses as a stream from a Parquet directory or a single Parquet file."""
    # The file source accepts a single file only as a glob, so wrap the name in braces to match it exactly.
    parent_dir, separator, name = path.rstrip("/").rpartition("/")
    return spark.readStream.schema(SNAPSHOT_SCHEMA).parquet(
        f"{parent_dir}{separator}{{{name}}}"
    )


def start_producer(
    snapshots: DataFrame,
    feed: Feed,
    progress: str,
    trigger: Trigger = IMMEDIATE_TRIGGER,
) -> StreamingQuery:
    """Publish responses as they land.

    A folder feed tracks its published responses, so delivery is exactly-once. A topic does not, so delivery is
    at-least-once: a response is republished if a batch is replayed or if the response lands again later.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(spread(batch_df)) as responses:
            publish_responses(
                (
                    filter_unpublished(responses, feed)
                    if isinstance(feed, FolderFeed)
                    else responses
                ),
                feed,
            )

    return start_sink(snapshots, write_batch, "producer", progress, trigger)
