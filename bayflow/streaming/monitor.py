"""Record batch metrics and consumer lag for each sink of a streaming job."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayflow.operators.relational import observe_metrics, union_by_name
from bayflow.sources.feed import Feed
from bayflow.sources.tables import SHORT_LOG_MAX_COMMITS, Layout, StoredTable
from bayflow.streaming.runner import Batch, BatchWriter
from bayflow.workspace import cached

log = logging.getLogger(__name__)

MAX_BACKLOG = 1000

_NEXT_OFFSETS_LAYOUT = Layout(
    {"partition": "int", "next_offset": "bigint"},
    key=("partition",),
    precedence=("next_offset",),
    max_commits=SHORT_LOG_MAX_COMMITS,
)
# The metrics table is partitioned by batch range, so compaction rewrites only the latest partition.
_BATCHES_PER_PARTITION = 10_000
_BATCH_METRICS_LAYOUT = Layout(
    {
        "output": "string",
        "batch": "bigint",
        "n_rows": "bigint",
        "duration_ms": "bigint",
        "backlog": "bigint",
        "worst_partition": "int",
        "behind": "boolean",
    },
    hidden={"block": "int"},
    folder="block",
    max_commits=SHORT_LOG_MAX_COMMITS,
)


@dataclass(frozen=True)
class LagMonitor:
    """Middleware that stores each batch's row count, duration and backlog under ``path``, and warns of a large backlog.

    The backlog is the number of feed offsets that the sink has not yet processed, summed over all partitions.
    ``feed`` and ``progress`` must match the monitored job; offsets before its start position don't count as backlog.
    """

    spark: SparkSession
    path: str
    feed: Feed
    progress: str
    max_backlog: int = MAX_BACKLOG

    def __call__(self, writer: BatchWriter) -> BatchWriter:
        def timed_write(batch_df: DataFrame, batch: Batch) -> None:
            with cached(batch_df):
                start_time = time.monotonic()
                writer(batch_df, batch)
                self._record(
                    batch_df,
                    batch,
                    duration_ms=int(1000 * (time.monotonic() - start_time)),
                )

        return timed_write

    def batches(self, *outputs: str) -> DataFrame:
        """Return the metrics of the named sinks, one row per batch."""
        return union_by_name(
            [
                self._table(output, "batches", _BATCH_METRICS_LAYOUT).read()
                for output in outputs
            ]
        )

    def _table(self, output: str, name: str, layout: Layout) -> StoredTable:
        return StoredTable.create(self.spark, f"{self.path}/{output}/{name}", layout)

    def _record(self, batch_df: DataFrame, batch: Batch, duration_ms: int) -> None:
        offsets_table = self._table(batch.output, "positions", _NEXT_OFFSETS_LAYOUT)
        observed_df, get_metrics = observe_metrics(batch_df, n_rows=F.count("*"))
        offsets_table.upsert(
            observed_df.groupBy("partition").agg(
                (F.max("offset") + 1).alias("next_offset")
            )
        )

        partition_lag = F.greatest(
            F.col("end_offset") - F.coalesce("next_offset", "first_offset"), F.lit(0)
        )
        backlog = F.coalesce(F.sum(partition_lag), F.lit(0))
        summary = (
            self.feed.offset_ranges(self.progress)
            .join(offsets_table.read(), "partition", "left")
            .agg(
                backlog.alias("backlog"),
                F.max_by("partition", F.nullif(partition_lag, F.lit(0))).alias(
                    "worst_partition"
                ),
                (backlog > self.max_backlog).alias("behind"),
            )
        )
        metrics = {
            "output": batch.output,
            "batch": batch.number,
            "block": batch.number // _BATCHES_PER_PARTITION,
            "duration_ms": duration_ms,
            **get_metrics(),
            **summary.first().asDict(),
        }
        metrics_df = self.spark.range(1, numPartitions=1).withColumns(
            {name: F.lit(value) for name, value in metrics.items()}
        )
        self._table(batch.output, "batches", _BATCH_METRICS_LAYOUT).append(
            metrics_df, once=batch.tag
        )
        log.log(
            logging.WARNING if metrics["behind"] else logging.INFO,
            "%(output)s: batch %(batch)d took %(duration_ms)d ms for %(n_rows)d rows; %(backlog)d offsets behind",
            metrics,
        )
