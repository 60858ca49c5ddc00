"""Replay a stored table of messages into a streaming job, simulating delivery from a topic."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bayflow.operators.relational import broadcast_if_small, count_splits, spread
from bayflow.schemas import MESSAGE_SCHEMA
from bayflow.session import configured
from bayflow.sources.feed import FolderFeed
from bayflow.sources.files import HadoopFileSystem
from bayflow.streaming.runner import await_all
from bayflow.workspace import checkpoint_dataframe

NUM_DELIVERIES = 3

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

JobStarter = Callable[[FolderFeed], StreamingQuery | Sequence[StreamingQuery]]


class Replay:
    """Publishes messages, unchanged, to a ``FolderFeed`` in several deliveries.

    Each delivery contains the next offset range of every partition, which preserves per-partition ordering.
    """

    def __init__(
        self, messages: DataFrame, folder: str, deliveries: int = NUM_DELIVERIES
    ):
        spark = messages.sparkSession
        self.feed = FolderFeed(spark, f"{folder}/delivered").create()
        self._files = HadoopFileSystem(spark)
        self._useful_tasks = max(
            count_splits(messages), spark.sparkContext.defaultParallelism
        )
        _with_delivery(messages, deliveries).write.partitionBy("delivery").parquet(
            f"{folder}/waiting"
        )
        staged_paths = (
            f"{folder}/waiting/delivery={index}" for index in range(deliveries)
        )
        self._waiting = [path for path in staged_paths if self._files.exists(path)]

    def deliver(self) -> bool:
        """Move the next staged delivery into the feed. Return False if none remain."""
        if not self._waiting:
            return False
        path = self._waiting.pop(0)
        self._files.move(path, f"{self.feed.path}/{path.rpartition('=')[2]}")
        return True

    def run(self, start_job: JobStarter) -> None:
        """Run a job that drains the feed after each delivery, resuming from the previous run's checkpoint.

        Spark keeps one state store per shuffle partition and can't coalesce them, so small feeds use fewer partitions.
        """
        spark = self.feed.spark
        num_partitions = min(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), self._useful_tasks
        )
        with configured(spark, {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}):
            while self.deliver():
                await_all(start_job(self.feed))


def _with_delivery(messages: DataFrame, deliveries: int) -> DataFrame:
    quantiles = [(index + 1) / deliveries for index in range(deliveries)]
    boundaries_df = messages.groupBy("partition").agg(
        F.percentile_approx("offset", quantiles, 100).alias("cuts")
    )
    delivery_index = F.array_size(
        F.filter(
            F.slice("cuts", 1, deliveries - 1),
            lambda boundary: boundary < F.col("offset"),
        )
    )
    joined_df = spread(messages, "offset").join(
        broadcast_if_small(checkpoint_dataframe(boundaries_df)), "partition"
    )
    return joined_df.select(*MESSAGE_SCHEMA.names, delivery_index.alias("delivery"))
