"""JSON message feed, backed by a Kafka topic or a directory of Parquet files with the same schema."""

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from bayflow.functions.clock import MILLISECOND
from bayflow.operators.relational import broadcast_if_small, lookup_by_index
from bayflow.schemas import MESSAGE_SCHEMA
from bayflow.sources.files import HadoopFileSystem
from bayflow.sources.locks import sole_writer
from bayflow.sources.tables import Layout, StoredTable

log = logging.getLogger(__name__)

EARLIEST = "earliest"
LATEST = "latest"

# Starting position for a stream with no checkpoint. A timestamp resolves to each partition's first message at or after
# that time, or to its end offset if there is none yet. Ingest jobs then wait for that message; see streaming/rewind.py.
Start = Literal["earliest", "latest"] | datetime

_START_OFFSETS_LAYOUT = Layout(
    {"partition": "int", "found": "bigint", "start_offset": "bigint"}
)
_OFFSET_RANGES_SCHEMA = (
    "array<struct<partition: int, first_offset: bigint, end_offset: bigint>>"
)
_OFFSET_RANGES_FILE = "_offsets.json"
_PUBLICATION_PREFIX = "publication-"

# monotonically_increasing_id stores the row number within a task in its lower 33 bits.
_ROWS_PER_TASK = 2**33

# Each task distributes its first messages individually, to keep small publications balanced, and the rest in batches.
_DEALT_SINGLY, _BATCH_SIZE = 4096, 256


class Feed(Protocol):
    """Feed interface used by the producer and the streaming jobs."""

    def stream(self, start: Start = EARLIEST, progress: str | None = None) -> DataFrame:
        """Return a streaming DataFrame with the columns ``partition``, ``offset``, ``timestamp`` and ``value``."""

    def publish(self, messages: DataFrame) -> None:
        """Publish rows with ``timestamp`` and ``value`` as unkeyed messages. Other columns are sent as headers."""

    def offset_ranges(self, progress: str | None = None) -> DataFrame:
        """Return the ``first_offset`` and exclusive ``end_offset`` of each ``partition``.

        If ``progress``, a job's checkpoint directory, is given, exclude the messages before the job's start offsets.
        """


def validate_start(start: Start) -> Start:
    """Validate and return ``start``. A naive datetime is interpreted as UTC."""
    if isinstance(start, datetime):
        return start if start.tzinfo else start.replace(tzinfo=UTC)
    if start not in (EARLIEST, LATEST):
        raise ValueError(
            f"A stream starts at {EARLIEST!r}, {LATEST!r} or a time, not at {start!r}"
        )
    return start


@dataclass(frozen=True)
class FolderFeed:
    """File-backed feed. ``options``, such as ``maxBytesPerTrigger``, are passed to Spark's file stream source.

    Each publication is a subdirectory committed by a single rename. It records the feed's offset ranges, so neither
    the next publication nor a monitor has to scan earlier messages. A directory written by another program can also
    be read, but computing its ranges requires a scan. ``partitions`` fixes the partition count of a new feed and
    defaults to one per core.
    """

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int | None = None

    def create(self) -> "FolderFeed":
        """Create the feed directory if it does not exist."""
        HadoopFileSystem(self.spark).make_folder(self.path)
        return self

    def publications(self, after: str = "") -> list[str]:
        """List publication names, oldest first, optionally only those ``after`` a given one."""
        return [
            name
            for name in HadoopFileSystem(self.spark).names(
                self.path, f"{_PUBLICATION_PREFIX}*"
            )
            if name > after
        ]

    def read(
        self, *headers: StructField, publications: Sequence[str] = ()
    ) -> DataFrame:
        """Read all messages, or only those in ``publications``, with the given headers as additional columns."""
        reader = self.spark.read.schema(StructType([*MESSAGE_SCHEMA, *headers])).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(
            *([f"{self.path}/{name}" for name in publications] or [self.path])
        )

    def offset_ranges(self, progress: str | None = None) -> DataFrame:
        """Return the feed's offset ranges, as recorded by its latest publication."""
        if publications := self.publications():
            ranges_json = HadoopFileSystem(self.spark).read_text(
                f"{self.path}/{publications[-1]}/{_OFFSET_RANGES_FILE}"
            )
            ranges = self.spark.range(1, numPartitions=1).select(
                F.inline(F.from_json(F.lit(ranges_json), _OFFSET_RANGES_SCHEMA))
            )
        else:
            ranges = _compute_offset_ranges(self.read())
        if progress is None or not StoredTable.exists(
            self.spark, f"{progress}/start_offsets"
        ):
            return ranges
        joined_df = ranges.join(
            StoredTable.open(self.spark, f"{progress}/start_offsets").read(),
            "partition",
            "left",
        )
        return joined_df.withColumn(
            "first_offset", F.coalesce("start_offset", "first_offset")
        ).select(*ranges.columns)

    def stream(self, start: Start = EARLIEST, progress: str | None = None) -> DataFrame:
        """Stream the messages. Any start but ``earliest`` is resolved to offsets once and saved under ``progress``."""
        start = validate_start(start)
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).options(
            recursiveFileLookup="true", **self.options
        )
        messages = reader.parquet(self.path)
        if start == EARLIEST:
            return messages
        if progress is None:
            raise ValueError(
                "A stream that skips messages needs a progress folder to remember where it began"
            )
        # A partition added after the first launch has no start offset and is read from the beginning.
        is_in_range = F.coalesce(F.col("offset") >= F.col("start_offset"), F.lit(True))
        start_offsets = broadcast_if_small(self._start_offsets(start, progress))
        return (
            messages.join(start_offsets, "partition", "left")
            .filter(is_in_range)
            .drop("start_offset")
        )

    def publish(self, messages: DataFrame) -> None:
        """Distribute messages evenly, writing one timestamp-sorted file per partition. A concurrent writer fails."""
        fs = HadoopFileSystem(self.spark)
        with sole_writer(self.spark, self.path):
            ranges = [row.asDict() for row in self.offset_ranges().collect()] or [
                {"partition": partition_id, "first_offset": 0, "end_offset": 0}
                for partition_id in range(
                    self.partitions or self.spark.sparkContext.defaultParallelism
                )
            ]
            partition, end_offset = (
                lookup_by_index(
                    dict(enumerate(entry[name] for entry in ranges)),
                    F.spark_partition_id(),
                )
                for name in ("partition", "end_offset")
            )
            offset = end_offset + F.monotonically_increasing_id() % _ROWS_PER_TASK
            position_columns = {"partition": partition.cast("int"), "offset": offset}
            output_df = (
                _partition_round_robin(messages, len(ranges))
                .sortWithinPartitions("timestamp")
                .withColumns(position_columns)
            )
            staging_dir = f"_drafts/{uuid.uuid4().hex}"
            output_df.write.options(maxRecordsPerFile=0, compression="zstd").parquet(
                f"{self.path}/{staging_dir}"
            )

            end_offsets = dict(
                _compute_offset_ranges(self.read(publications=[staging_dir]))
                .drop("first_offset")
                .collect()
            )
            ranges = [
                entry
                | {
                    "end_offset": end_offsets.get(
                        entry["partition"], entry["end_offset"]
                    )
                }
                for entry in ranges
            ]
            fs.write_text(
                f"{self.path}/{staging_dir}/{_OFFSET_RANGES_FILE}", json.dumps(ranges)
            )
            next_number = 1 + max(
                (
                    int(name.removeprefix(_PUBLICATION_PREFIX))
                    for name in self.publications()
                ),
                default=0,
            )
            fs.move(
                f"{self.path}/{staging_dir}",
                f"{self.path}/{_PUBLICATION_PREFIX}{next_number:010d}",
            )

    def _start_offsets(self, start: Start, progress: str) -> DataFrame:
        """Return the start offset of each partition that existed when the stream was first launched."""
        offsets_table = StoredTable.create(
            self.spark, f"{progress}/start_offsets", _START_OFFSETS_LAYOUT
        )
        if not offsets_table.commits.current():
            offsets = self.offset_ranges().withColumn("found", F.col("end_offset"))
            if start != LATEST:
                by_partition = (
                    self.read().filter(F.col("timestamp") >= start).groupBy("partition")
                )
                offsets = offsets.drop("found").join(
                    by_partition.agg(F.min("offset").alias("found")),
                    "partition",
                    "left",
                )
            offsets_table.replace(
                offsets.withColumn("start_offset", F.coalesce("found", "end_offset"))
            )
            log.info(
                "Start offset of each partition: %s",
                dict(sorted(offsets_table.read().drop("start_offset").collect())),
            )
        return offsets_table.read().drop("found")


def _partition_round_robin(messages: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition messages round-robin in payload order.

    This keeps similar payloads together, so they compress several times better in the shuffle and on disk. Sorting by
    all columns makes the assignment deterministic across task retries.
    """
    headers = [
        F.col(name).cast("string")
        for name in messages.columns
        if name not in ("value", "timestamp")
    ]
    row_index = F.col("_index")
    batch_index = F.when(row_index < _DEALT_SINGLY, row_index).otherwise(
        F.floor(row_index / _BATCH_SIZE)
    )
    return (
        messages.sortWithinPartitions("value", "timestamp", *headers)
        .withColumn("_index", F.monotonically_increasing_id() % _ROWS_PER_TASK)
        .withColumn(
            "_target",
            F.pmod(
                batch_index + F.hash(F.spark_partition_id()), F.lit(num_partitions)
            ).cast("int"),
        )
        .repartitionById(num_partitions, "_target")
        .drop("_index", "_target")
    )


def _compute_offset_ranges(messages: DataFrame) -> DataFrame:
    bounds = [
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("end_offset"),
    ]
    return messages.groupBy("partition").agg(*bounds)


@dataclass(frozen=True)
class KafkaFeed:
    """Kafka-backed feed. Requires Spark's Kafka connector on the classpath; ``options`` are passed through to it."""

    spark: SparkSession
    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self, start: Start) -> dict[str, str]:
        """Build the Kafka source options. ``minPartitions`` splits a hot topic partition across several tasks."""
        start = validate_start(start)
        if isinstance(start, datetime):
            epoch_millis = (start - datetime.fromtimestamp(0, UTC)) // MILLISECOND
            start_options = {
                "startingTimestamp": str(epoch_millis),
                "startingOffsetsByTimestampStrategy": LATEST,
            }
        else:
            start_options = {"startingOffsets": start}
        parallelism_options = {
            "minPartitions": str(self.spark.sparkContext.defaultParallelism)
        }
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            **start_options,
            **parallelism_options,
            **self.options,
        }

    def stream(self, start: Start = EARLIEST, progress: str | None = None) -> DataFrame:
        """Stream the messages. The connector checkpoints its own start offsets, so ``progress`` is unused."""
        reader = self.spark.readStream.format("kafka").options(
            **self.source_options(start)
        )
        return from_kafka_records(reader.option("includeHeaders", "true").load())

    def publish(self, messages: DataFrame) -> None:
        """Publish the messages. Kafka records the send time; the original ``timestamp`` is sent as a header."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }
        to_kafka_records(messages).write.format("kafka").options(**options).save()

    def offset_ranges(self, progress: str | None = None) -> DataFrame:
        """Return the ranges from consumed to latest offsets, as last reported by this session's streaming queries.

        The result is empty until a micro-batch has completed.
        """
        reports = [query.lastProgress for query in self.spark.streams.active]
        sources = [source for report in reports if report for source in report.sources]
        return parse_kafka_offset_ranges(
            self.spark,
            self.topic,
            [(source.endOffset, source.latestOffset) for source in sources],
        )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema: ``value``, plus every other column as a string header.

    Timestamps are encoded as epoch microseconds, so they don't depend on the session time zone.
    """
    timestamp_columns = {
        name: F.unix_micros(name)
        for name, dtype in messages.dtypes
        if dtype == "timestamp"
    }
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in messages.columns
        if name != "value"
    ]
    return messages.withColumns(timestamp_columns).select(
        "value", F.array(*headers).alias("headers")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, preferring the producer's ``timestamp`` header over Kafka's timestamp."""
    timestamp_headers = F.filter("headers", lambda header: header["key"] == "timestamp")
    producer_time = F.timestamp_micros(
        F.try_element_at(timestamp_headers, F.lit(-1))["value"]
        .cast("string")
        .try_cast("bigint")
    )
    return records.withColumn(
        "timestamp", F.coalesce(producer_time, "timestamp")
    ).select(*MESSAGE_SCHEMA.names)


def parse_kafka_offset_ranges(
    spark: SparkSession, topic: str, reports: Sequence[tuple[str, str]]
) -> DataFrame:
    """Parse offset ranges from the connector's consumed and latest offsets, given as JSON keyed by topic."""
    offsets = F.from_json("report", "map<string, map<string, bigint>>")[topic]
    json_strings = F.lit(
        [offsets_json for report in reports for offsets_json in report]
    ).cast("array<string>")
    partition_offsets = (
        spark.range(1)
        .select(F.explode(json_strings).alias("report"))
        .select(F.explode(offsets).alias("partition", "offset"))
    )
    bounds = [
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("end_offset"),
    ]
    return partition_offsets.groupBy(
        F.col("partition").cast("int").alias("partition")
    ).agg(*bounds)
