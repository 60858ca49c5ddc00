"""Start and monitor the sinks of a streaming job."""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bayflow.session import configured
from bayflow.sources.files import HadoopFileSystem
from bayflow.workspace import cached

log = logging.getLogger(__name__)

# Keyword arguments for DataStreamWriter.trigger.
Trigger = Mapping[str, str | bool]


def processing_time_trigger(seconds: int) -> Trigger:
    return {"processingTime": f"{seconds} seconds"}


IMMEDIATE_TRIGGER = processing_time_trigger(0)
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# RocksDB keeps state off the heap, and changelog checkpointing uploads only deltas. Session config takes precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_POLL_INTERVAL_SECONDS = 0.05


@dataclass(frozen=True)
class Batch:
    """Metadata for one micro-batch of a sink.

    Attributes:
        output: The sink name.
        number: The batch ID, starting at 0.
        tag: An idempotency key that is unique across all streams and stable across replays.
        is_replay: Whether an earlier attempt at this batch may have written data.
    """

    output: str
    number: int
    tag: str
    is_replay: bool


BatchWriter = Callable[[DataFrame, Batch], None]


def start_sink(
    stream_df: DataFrame,
    write: BatchWriter,
    name: str,
    checkpoint_root: str,
    trigger: Trigger,
    mode: str = "append",
) -> StreamingQuery:
    """Run ``write`` on each micro-batch, checkpointing offsets and state under ``checkpoint_root/name``."""
    spark = stream_df.sparkSession
    fs = HadoopFileSystem(spark)
    checkpoint_dir = f"{checkpoint_root}/{name}"
    # Spark disables adaptive query execution (AQE) for stateful streams. The writer runs ordinary batch queries,
    # which rely on AQE to size output files and handle skewed joins.
    aqe_conf = {_AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY)}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch = Batch(
            name,
            batch_id,
            f"{query_id}-{batch_id}",
            _record_attempt(fs, checkpoint_dir, batch_id),
        )
        log.info(
            "%s: %s batch %d",
            name,
            "replaying" if batch.is_replay else "writing",
            batch_id,
        )
        # Without caching, each additional action on an aggregation's output would update its state store again.
        cache_context = cached if mode == "update" else nullcontext
        with configured(batch_df.sparkSession, aqe_conf), cache_context(batch_df):
            write(batch_df, batch)

    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    with configured(
        spark,
        {
            key: spark.conf.get(key, default)
            for key, default in _STATE_STORE_DEFAULTS.items()
        },
    ):
        return writer.trigger(**trigger).start()


def _record_attempt(fs: HadoopFileSystem, checkpoint_dir: str, batch_id: int) -> bool:
    """Record that a batch is about to be written, and return whether it may have been attempted before."""
    marker_path = f"{checkpoint_dir}/last_attempt"
    is_first_attempt = (
        fs.read_text(marker_path) == str(batch_id - 1)
        if fs.exists(marker_path)
        else batch_id == 0
    )
    fs.write_text(marker_path, str(batch_id))
    return not is_first_attempt


def await_all(queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. On the first failure, stop the others and propagate the exception."""
    active_queries = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()
