"""Readers for a dataset: a directory of input tables named ``<name>.parquet``, each a file or a directory of files.

A feed directory, archive or serving table written by the jobs can be used as the corresponding input table. Datasets
are read-only; queries that modify a table work on a copy.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bayflow import schemas
from bayflow.operators.relational import spread
from bayflow.sizing import bounded_tasks
from bayflow.sources.archive import Archive, read_any_archive
from bayflow.sources.feed import FolderFeed
from bayflow.sources.serving import open_hourly_table, open_live_table
from bayflow.sources.tables import StoredTable
from bayflow.workspace import new_scratch_path


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    path = table_path(data_dir, table_name)
    if StoredTable.exists(spark, path):
        return StoredTable.open(spark, path).read()
    return spark.read.schema(schema).parquet(path)


def api_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the API responses that have landed but haven't been published yet."""
    return spread(_read(spark, data_dir, "api_snapshots", schemas.SNAPSHOT_SCHEMA))


def open_feed(spark: SparkSession, data_dir: str) -> FolderFeed:
    """Open the feed of unconsumed topic messages."""
    return FolderFeed(spark, table_path(data_dir, "feed_messages"))


def feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages from ``open_feed``, repartitioned for parallel parsing."""
    return spread(open_feed(spark, data_dir).read(), "offset")


def archive_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main archive."""
    archive = Archive(spark, table_path(data_dir, "archive_readings"))
    return (
        archive.read()
        if archive.is_maintained()
        else _read(spark, data_dir, "archive_readings", schemas.ARCHIVE_SCHEMA)
    )


def standby_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the standby archive with the column order and types it was written with."""
    return read_any_archive(spark, table_path(data_dir, "standby_readings"))


def live_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live table."""
    return _read(spark, data_dir, "live_readings", schemas.LIVE_SCHEMA)


def hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly table."""
    return _read(spark, data_dir, "hourly_means", schemas.HOURLY_SCHEMA)


def copy_archive(spark: SparkSession, data_dir: str) -> Archive:
    """Copy the dataset's readings to a new archive in the shared scratch directory, for jobs to read or append to."""
    archive = Archive(spark, new_scratch_path(spark, "archive"))
    readings = archive_readings(spark, data_dir)
    with bounded_tasks(readings):
        archive.append(readings, stored=True)
    return archive


def copy_live_table(spark: SparkSession, data_dir: str) -> StoredTable:
    """Copy the dataset's live table to a new table in the shared scratch directory."""
    table = open_live_table(spark, new_scratch_path(spark, "live"))
    table.replace(live_readings(spark, data_dir))
    return table


def copy_hourly_table(spark: SparkSession, data_dir: str) -> StoredTable:
    """Copy the dataset's hourly table to a new table in the shared scratch directory."""
    table = open_hourly_table(spark, new_scratch_path(spark, "hourly"))
    table.replace(hourly_means(spark, data_dir))
    return table
