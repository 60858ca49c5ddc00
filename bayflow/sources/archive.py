"""The archive: the full history of readings, stored under a stable path.

Readings are appended to an inbox of plain Parquet, partitioned by ``heure`` and then ``jour``. Initially the inbox is
the archive's root directory. Maintenance rewrites its rows by calendar day into a new version (an *edition*), which
inherits unchanged day partitions and starts with an empty inbox. Readers and writers use the latest committed version.
"""

from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bayflow.operators.relational import observe_metrics
from bayflow.schemas import (
    ARCHIVE_SCHEMA,
    HOURLY_SUMMARY_SCHEMA,
    ID,
    MESSAGE_SCHEMA,
    SLOT_COLUMNS,
)
from bayflow.sizing import in_clustered_runs
from bayflow.sources.commits import Commit, CommitLog
from bayflow.sources.files import HadoopFileSystem
from bayflow.sources.locks import sole_writer
from bayflow.sources.tables import (
    DAY_PARTITION_COLUMN,
    SHORT_LOG_MAX_COMMITS,
    Layout,
    StoredTable,
    build_day_filter,
    folder_value,
)

# Storage tiers of an archive version: raw readings, deduplicated readings, and hourly summaries of expired readings.
RAW = "raw"
DISTINCT = "distinct"
SUMMARY = "summary"

COMPRESSION = "zstd"

# Rows from the feed also store their source partition and offset, so replayed messages can be detected.
_SOURCE_OFFSET_COLUMNS = ("partition", "offset")
_STORAGE_SCHEMA = StructType(
    [*ARCHIVE_SCHEMA, *(MESSAGE_SCHEMA[name] for name in _SOURCE_OFFSET_COLUMNS)]
)

# Maintenance merges and aggregates rows, so it first records their source offsets in bitmaps, one bit per message.
_OFFSET_BITMAP_LAYOUT = Layout(
    {"partition": "int", "date": "timestamp", "block": "bigint", "bits": "bigint"},
    folder="date",
    max_commits=SHORT_LOG_MAX_COMMITS,
)

Slot = tuple[int, int]


def collect_slots(readings: DataFrame) -> list[Slot]:
    """Collect the distinct (``heure``, ``jour``) pairs. There are at most 24 * 31, regardless of input size."""
    return sorted(
        tuple(row) for row in readings.select(*SLOT_COLUMNS).distinct().collect()
    )


def in_slots(slots: Collection[Slot]) -> Column:
    """Build a filter on (``heure``, ``jour``), with a separate ``jour`` predicate to prune day-partitioned tables."""
    if not slots:
        return F.lit(False)
    days_sql = ", ".join(sorted({f"{day:d}" for _, day in slots}))
    slots_sql = ", ".join(f"'{hour:d}/{day:d}'" for hour, day in slots)
    return F.expr(
        f"jour in ({days_sql}) and concat_ws('/', heure, jour) in ({slots_sql})"
    )


@dataclass(frozen=True)
class ArchiveVersion:
    """One version of an archive: an inbox, plus a partition directory under ``root`` for each tier and day."""

    spark: SparkSession
    inbox: str
    root: str
    folders: Mapping[tuple[str, date], str]

    def days(self, *tiers: str) -> set[date]:
        return {day for tier, day in self.folders if tier in tiers}

    def arrivals(self) -> DataFrame:
        """Read the inbox, including ``partition`` and ``offset`` for readings that came from a feed."""
        return (
            self.spark.read.schema(_STORAGE_SCHEMA)
            .option("pathGlobFilter", "*.parquet")
            .parquet(self.inbox)
        )

    def readings(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the whole inbox plus the day-partitioned readings. ``days`` optionally restricts the latter."""
        return (
            self.arrivals()
            .select(*ARCHIVE_SCHEMA.names)
            .union(self._filed(ARCHIVE_SCHEMA, (RAW, DISTINCT), days))
        )

    def summaries(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the hourly summaries, optionally restricted to ``days``."""
        return self._filed(HOURLY_SUMMARY_SCHEMA, (SUMMARY,), days)

    def _filed(
        self, schema: StructType, tiers: Collection[str], days: Collection[date] | None
    ) -> DataFrame:
        subdirs = [
            name
            for (tier, day), name in self.folders.items()
            if tier in tiers and (days is None or day in days)
        ]
        if not subdirs:
            return self.spark.range(0).limit(0).to(schema)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", "true")
        return reader.parquet(*[f"{self.root}/{name}" for name in subdirs])


@dataclass(frozen=True)
class Archive:
    """An archive directory. Only one writer, streaming or batch, is allowed at a time; a concurrent writer fails."""

    spark: SparkSession
    path: str

    def create(self) -> "Archive":
        """Create the archive directory if it doesn't exist."""
        HadoopFileSystem(self.spark).make_folder(self.path)
        return self

    def read(self) -> DataFrame:
        """Read all raw readings. An empty archive returns no rows; a missing one raises ``FileNotFoundError``."""
        return self.edition().readings()

    def append(self, readings: DataFrame, stored: bool = False) -> int:
        """Append readings to their partitions and return the number of rows written.

        Set ``stored`` if the input is a direct Parquet scan. Its files are then read up to three times, but rows that
        are already clustered by the partition columns skip the shuffle.
        """
        with self.exclusive():
            return self._write(
                readings, in_clustered_runs(readings, SLOT_COLUMNS) if stored else None
            )

    def append_missing(self, decoded_df: DataFrame) -> int:
        """Append only decoded messages that were never archived, so retries are idempotent even after maintenance.

        Only the partitions that the messages belong to are scanned. ``decoded_df`` is evaluated more than once; cache
        it if it is expensive to compute.
        """
        with self.exclusive():
            bitmaps_df = _build_offset_bitmaps(
                self.edition().arrivals().filter(in_slots(collect_slots(decoded_df)))
            )
            if self.is_maintained():
                bitmaps_df = bitmaps_df.unionByName(
                    self._receipts().read(folders=build_day_filter(decoded_df, "date"))
                )
            seen_offsets_df = bitmaps_df.groupBy("partition", "date", "block").agg(
                F.bit_or("bits").alias("seen")
            )
            joined_df = _with_offset_bit(decoded_df).join(
                seen_offsets_df, ["partition", "date", "block"], "left"
            )
            return self._write(joined_df.filter("coalesce(seen & bits, 0) = 0"))

    @contextmanager
    def exclusive(self) -> Iterator[None]:
        """Hold the exclusive write lock, first making any output left by an interrupted write visible."""
        with sole_writer(self.spark, self.path):
            if HadoopFileSystem(self.spark).has_interrupted_write(self._inbox()):
                self._write(self.read().limit(0))
            yield

    def is_maintained(self) -> bool:
        """Return whether maintenance has run. If so, the archive must be read via this class, not as plain Parquet."""
        return bool(self._editions().current())

    def edition(self) -> ArchiveVersion:
        if not HadoopFileSystem(self.spark).exists(self.path):
            raise FileNotFoundError(f"There is no archive at {self.path}")
        version_log = self._editions()
        commits = version_log.current()
        subdirs = version_log.subfolders(commits, f"*/{DAY_PARTITION_COLUMN}=*")
        partition_dirs = {
            (name.split("/")[1], date.fromisoformat(folder_value(name))): name
            for name in subdirs
        }
        return ArchiveVersion(
            self.spark, self._inbox_of(commits), version_log.path, partition_dirs
        )

    @contextmanager
    def next_edition(self, keeping: Iterable[str]) -> Iterator[str]:
        """Yield the output path for a new version's day partitions.

        If the block succeeds, those partitions and the ones in ``keeping`` replace the archive's contents.
        """
        with self.exclusive():
            self._receipts().append(_build_offset_bitmaps(self.edition().arrivals()))
            with self._editions().replacing(keeping=keeping) as path:
                yield path
                HadoopFileSystem(self.spark).make_folder(f"{path}/inbox")

    def superseded(self) -> list[str]:
        """List directories the current version no longer needs, for an operator or a lifecycle rule to delete."""
        initial_inbox_dirs = (
            HadoopFileSystem(self.spark).names(self.path, f"{SLOT_COLUMNS[0]}=*")
            if self.is_maintained()
            else []
        )
        return [
            f"{self.path}/{name}" for name in initial_inbox_dirs
        ] + self._editions().superseded("*/*=*")

    def _editions(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/_editions")

    def _receipts(self) -> StoredTable:
        return StoredTable.create(
            self.spark, f"{self.path}/_receipts", _OFFSET_BITMAP_LAYOUT
        )

    def _inbox(self) -> str:
        return self._inbox_of(self._editions().current())

    def _inbox_of(self, commits: list[Commit]) -> str:
        return f"{commits[-1].path}/inbox" if commits else self.path

    def _write(self, readings: DataFrame, is_clustered: Column | None = None) -> int:
        """Write readings to the inbox and return the row count.

        Rebalancing writes a small partition as one file and splits a large one across tasks. A facility's readings are
        similar, so sorting by facility first improves shuffle compression. Rows matching ``is_clustered`` skip the
        shuffle and are written in the same commit.
        """
        columns = [
            *ARCHIVE_SCHEMA.names,
            *(name for name in _SOURCE_OFFSET_COLUMNS if name in readings.columns),
        ]
        unclustered_df = (
            readings if is_clustered is None else readings.filter(~is_clustered)
        )
        df, get_metrics = observe_metrics(
            unclustered_df.select(*columns).sortWithinPartitions(ID, "date"),
            n_rows=F.count("*"),
        )
        df = df.hint("rebalance", *SLOT_COLUMNS)
        if is_clustered is not None:
            df, get_metrics = observe_metrics(
                df.union(readings.filter(is_clustered).select(*columns)),
                n_rows=F.count("*"),
            )
            df = df.sortWithinPartitions(*SLOT_COLUMNS, ID, "date")
        df.write.partitionBy(*SLOT_COLUMNS).parquet(
            self._inbox(), mode="append", compression=COMPRESSION
        )
        return get_metrics()["n_rows"]


def read_any_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read a maintained archive, or fall back to plain Parquet with its own column order and types."""
    archive = Archive(spark, path)
    return archive.read() if archive.is_maintained() else spark.read.parquet(path)


def _with_offset_bit(messages: DataFrame) -> DataFrame:
    return messages.selectExpr(
        "*",
        "shiftright(`offset`, 6) AS block",
        "shiftleft(1L, int(`offset` & 63)) AS bits",
    )


def _build_offset_bitmaps(inbox_df: DataFrame) -> DataFrame:
    feed_df = _with_offset_bit(inbox_df.filter(F.col("offset").isNotNull()))
    return feed_df.groupBy("partition", "date", "block").agg(
        F.bit_or("bits").alias("bits")
    )
