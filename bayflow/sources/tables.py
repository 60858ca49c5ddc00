"""Parquet-backed tables with a fixed schema and upserts by key."""

import json
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bayflow.functions.clock import utc_day
from bayflow.operators.relational import latest_per_key, observe_metrics
from bayflow.sources.commits import COMMIT_COLUMN, Commit, CommitLog, commit_number
from bayflow.sources.files import HadoopFileSystem

# Upserting a row with this column set to true deletes its key from a stored table.
TOMBSTONE_COLUMN = "removed"
DAY_PARTITION_COLUMN = "day"

MAX_ROWS_PER_FILE = 5_000_000
# Preset for Layout.max_commits: two hours of batches at a five-minute polling interval.
SHORT_LOG_MAX_COMMITS = 24

_LAYOUT_FILE = "_layout.json"

# Predicate on a partition value, such as 2025-03-27, that decides whether to read the partition.
PartitionFilter = Callable[[str], bool]


@dataclass(frozen=True)
class Layout:
    """Schema and storage settings of a table.

    Attributes:
        columns: Column names and SQL types, in order.
        key: Primary key columns. A table without a key is append-only.
        hidden: Metadata columns that are stored but omitted from ``read`` by default.
        precedence: Columns used to deduplicate by key. The greatest row is kept, with ties going to the latest write.
        folder: Partition column, either an integer or a timestamp partitioned by UTC day. In a keyed table it must be
            part of the key.
        sort: Sort order within each file. Defaults to the key.
        max_commits: A write compacts the table first if it would otherwise exceed this number of current commits.
            Intended for partitioned or bounded tables; any other table would be fully rewritten each time.
    """

    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    hidden: Mapping[str, str] = field(default_factory=dict)
    precedence: tuple[str, ...] = ()
    folder: str | None = None
    sort: tuple[str, ...] = ()
    max_commits: int | None = None

    def __post_init__(self) -> None:
        if self.key and self.folder and self.folder not in self.key:
            raise ValueError(
                f"The folder column {self.folder} must be part of the key {self.key}"
            )

    @property
    def stored_columns(self) -> dict[str, str]:
        return {**self.columns, **self.hidden}

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the stored columns. Failed casts produce null, and hidden columns are optional."""
        optional_columns = {**self.hidden, TOMBSTONE_COLUMN: "boolean"}
        padded_df = df.withColumns(
            dict.fromkeys(optional_columns.keys() - df.columns, F.lit(None))
        )
        sql_types = {**self.columns, **optional_columns}
        return padded_df.selectExpr(
            *[
                f"try_cast(`{name}` as {sql_types[name]}) as `{name}`"
                for name in sql_types
            ]
        )

    def has_key(self) -> Column:
        """Return a predicate that is true when all key columns are non-null."""
        return F.expr(
            " and ".join(f"`{name}` is not null" for name in self.key) or "true"
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> "Layout":
        settings = json.loads(text).items()
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in settings
            }
        )


@dataclass(frozen=True)
class WriteCounts:
    """Counts of the rows a write accepted and the rows it rejected for a null key column."""

    written: int
    set_aside: int


class Table(Protocol):
    """Serving table interface used by the ingest jobs, the hourly job and the reports."""

    def read(self) -> DataFrame: ...

    def upsert(self, df: DataFrame, once: str = "") -> WriteCounts: ...


def keyed_rows(
    df: DataFrame, layout: Layout
) -> tuple[DataFrame, Callable[[], WriteCounts]]:
    """Return the conformed rows with a non-null key, and a function that returns the counts after the write.

    Rows are deduplicated by precedence before the shuffle, so a hot key is written only once.
    """
    has_key = layout.has_key()
    observed_df, get_metrics = observe_metrics(
        layout.conform(df), written=F.count_if(has_key), set_aside=F.count_if(~has_key)
    )
    valid_df = observed_df.filter(has_key)
    if layout.precedence:
        valid_df = latest_per_key(valid_df, layout.key, layout.precedence)
    return valid_df, lambda: WriteCounts(**get_metrics())


def build_partition_filter(df: DataFrame, partition_expr: Column) -> PartitionFilter:
    """Build a filter that matches the distinct values of ``partition_expr`` in ``df``."""
    return {
        row[0] for row in df.select(partition_expr.cast("string")).distinct().collect()
    }.__contains__


def build_day_filter(df: DataFrame, time_column: str) -> PartitionFilter:
    """Build a filter for the day partitions that cover the ``time_column`` values in ``df``."""
    return build_partition_filter(df, utc_day(time_column))


def build_min_day_filter(df: DataFrame, time_column: str) -> PartitionFilter:
    """Build a filter for the day partitions from the earliest ``time_column`` value in ``df`` onward.

    Dates after the year 9999 start with a plus sign, so they need a separate check.
    """
    min_day = df.agg(utc_day(F.min(time_column)).cast("string")).first()[0]
    return lambda day: min_day is not None and (day >= min_day or not day[0].isdigit())


class StoredTable:
    """Merge-on-read table stored as a Parquet changelog.

    A write appends only its own rows, regardless of table size. Reads deduplicate by key, after filters on key
    columns have been pushed down to the scan. ``compact`` merges the changed partitions into a single commit that
    needs no deduplication, and leaves the other partitions in place.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark = spark
        self.path = path
        self.layout = layout
        self.commits = CommitLog(spark, path)
        self._by_day = layout.stored_columns.get(layout.folder) == "timestamp"
        self._folders = (
            [DAY_PARTITION_COLUMN if self._by_day else layout.folder]
            if layout.folder
            else []
        )

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return HadoopFileSystem(spark).exists(f"{path}/{_LAYOUT_FILE}")

    @classmethod
    def create(cls, spark: SparkSession, path: str, layout: Layout) -> "StoredTable":
        """Open the table at ``path``, creating an empty one if needed. An existing table must match ``layout``."""
        if path.startswith("cassandra:"):
            raise ValueError(
                f"{path} is a database address, but this table must be a folder"
            )
        if not cls.exists(spark, path):
            fs = HadoopFileSystem(spark)
            staging_path = f"{path}/{_LAYOUT_FILE}.draft"
            fs.write_text(staging_path, layout.to_json())
            fs.move(staging_path, f"{path}/{_LAYOUT_FILE}")
        table = cls.open(spark, path)
        if table.layout != layout:
            raise ValueError(f"The table at {path} has another layout: {table.layout}")
        return table

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StoredTable":
        """Open an existing table using the layout saved when it was created."""
        if not cls.exists(spark, path):
            raise FileNotFoundError(f"There is no table at {path}")
        return cls(
            spark,
            path,
            Layout.from_json(
                HadoopFileSystem(spark).read_text(f"{path}/{_LAYOUT_FILE}")
            ),
        )

    def read(
        self,
        hidden: bool = False,
        folders: PartitionFilter | None = None,
        keys: DataFrame | None = None,
        before: str = "",
    ) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes.

        Args:
            hidden: Whether to include the hidden columns.
            folders: Selects the partitions to read. Files in pruned partitions are not listed.
            keys: Keeps only the rows that match this DataFrame on its columns, which must be part of the table's key.
            before: Reads the table as it was before the write with this tag, so a replayed batch sees the same data.
        """
        commits = self.commits.current(before)
        changelog = self._scan(commits, folders)
        if keys is not None:
            changelog = changelog.join(keys, keys.columns, "left_semi")
        return self._resolve(changelog, commits).select(
            *(self.layout.stored_columns if hidden else self.layout.columns)
        )

    def read_with_versions(self) -> DataFrame:
        """Return the current rows with hidden columns and ``n_versions``, the number of changelog rows per key.

        The count is computed in the same aggregation that deduplicates the rows. Compaction resets it to 1.
        """
        commits = self.commits.current()
        changelog = self._scan(commits, None).withColumn(
            "n_versions", F.lit(1).cast("bigint")
        )
        return self._resolve(changelog, commits, n_versions=F.count("*")).select(
            *self.layout.stored_columns, "n_versions"
        )

    def upsert(self, df: DataFrame, once: str = "") -> WriteCounts:
        """Atomically upsert ``df``. Each row fully replaces the stored row with the same key.

        Duplicate keys are allowed only if the layout defines a precedence. ``once`` is an idempotency tag: a write
        that reuses an earlier tag stores nothing, so a replayed batch is applied only once. Its rows are still
        evaluated, because a stateful streaming query would not commit its state otherwise.
        """
        valid_df, get_counts = keyed_rows(df, self.layout)
        if once and self.commits.has_tag(once):
            valid_df.write.format("noop").mode("append").save()
        else:
            if (
                self.layout.max_commits
                and len(self.commits.current()) >= self.layout.max_commits
            ):
                self.compact()
            with self.commits.adding(once) as path:
                self._write(valid_df, path)
        return get_counts()

    def append(self, df: DataFrame, once: str = "") -> int:
        """Append ``df`` to an unkeyed table via ``upsert`` and return the row count."""
        return self.upsert(df, once).written

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``, which must not contain duplicate keys."""
        with self.commits.replacing() as path:
            self._write(self.layout.conform(df), path)

    def compact(self) -> None:
        """Rewrite the changed partitions as a single commit. Concurrent writes are applied on top of it."""
        commits = self.commits.current()
        if all(commit.is_full for commit in commits):
            return
        is_changed, unchanged_partitions = None, []
        if self._folders:
            is_changed = self._changed_folders(commits).__contains__
            unchanged_partitions = [
                name
                for name in self._subfolders(commits[:1])
                if not is_changed(folder_value(name))
            ]
        changelog = self._scan(commits, is_changed)
        with self.commits.replacing(
            through=commits[-1].number, keeping=unchanged_partitions
        ) as path:
            self._write(
                self._winners(changelog) if self.layout.key else changelog, path
            )

    def _subfolders(self, commits: list[Commit]) -> list[str]:
        return self.commits.subfolders(commits, f"{self._folders[0]}=*")

    def _changed_folders(self, commits: list[Commit]) -> set[str]:
        return set(
            map(
                folder_value,
                self._subfolders([commit for commit in commits if not commit.is_full]),
            )
        )

    def _with_day(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(DAY_PARTITION_COLUMN, utc_day(self.layout.folder))
            if self._by_day
            else df
        )

    def _write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to ``path`` as Parquet.

        Rebalancing gives small partitions one file each and splits large ones. Sorting improves data skipping.
        """
        df = self._with_day(df)
        sort_columns = [*self._folders, *(self.layout.sort or self.layout.key)]
        if sort_columns:
            df = df.hint("rebalance", *self._folders).sortWithinPartitions(
                *sort_columns
            )
        df.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).partitionBy(
            *self._folders
        ).parquet(path)

    def _scan(
        self, commits: list[Commit], folders: PartitionFilter | None
    ) -> DataFrame:
        columns = {
            **self.layout.stored_columns,
            TOMBSTONE_COLUMN: "boolean",
            COMMIT_COLUMN: "string",
        }
        if self._by_day:
            columns[DAY_PARTITION_COLUMN] = "date"
        if folders is None:
            relative_paths = [
                name
                for commit in commits
                for name in [commit.name, *self.commits.inherited(commit)]
            ]
        else:
            relative_paths = [
                name
                for name in self._subfolders(commits)
                if folders(folder_value(name))
            ]
        if not relative_paths:
            empty_df = self.spark.range(0).limit(0)
            return empty_df.selectExpr(
                *[
                    f"cast(null as {sql_type}) as `{name}`"
                    for name, sql_type in columns.items()
                ]
            )
        reader = self.spark.read.schema(
            ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
        )
        return reader.option("basePath", self.path).parquet(
            *[f"{self.path}/{name}" for name in relative_paths]
        )

    def _resolve(
        self, changelog: DataFrame, commits: list[Commit], **aggregates: Column
    ) -> DataFrame:
        """Deduplicate the changelog by key. Partitions unchanged since the last full commit skip the shuffle."""
        delta_commits = [commit for commit in commits if not commit.is_full]
        if not self.layout.key or not delta_commits:
            return changelog
        if not self._folders or delta_commits == commits:
            return self._winners(changelog, **aggregates)
        is_changed = (
            F.col(self._folders[0])
            .cast("string")
            .isin(sorted(self._changed_folders(delta_commits)))
        )
        return changelog.filter(~is_changed).unionByName(
            self._winners(changelog.filter(is_changed), **aggregates)
        )

    def _winners(self, changelog: DataFrame, **aggregates: Column) -> DataFrame:
        versioned_df = changelog.withColumn(COMMIT_COLUMN, commit_number())
        latest_df = latest_per_key(
            versioned_df,
            self.layout.key,
            [*self.layout.precedence, COMMIT_COLUMN],
            **aggregates,
        )
        return latest_df.filter(~F.col(TOMBSTONE_COLUMN).eqNullSafe(True))


def folder_value(path: str) -> str:
    """What follows the last equals sign, as in ``day=2025-03-27``."""
    return path.rpartition("=")[2]


def save_result(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a job's previous result with ``df`` and return it as read back from storage."""
    table = StoredTable.create(df.sparkSession, path, Layout(dict(df.dtypes)))
    table.replace(df)
    return table.read()
