"""Batch jobs for the live table, run against a dataset directory."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayflow.operators.codec import decode_messages
from bayflow.operators.readings import enrich_active
from bayflow.plans.live import loading, provisioning, reports
from bayflow.schemas import (
    AVAILABILITY,
    CAPACITY,
    FREE,
    FRESH,
    ID,
    LIVE_SCHEMA,
    PERCENT,
    SENSOR_TIME_TEXT,
)
from bayflow.sources import dataset
from bayflow.sources.connector import TableDefinition
from bayflow.sources.serving import (
    HOURLY_LAYOUT,
    LIVE_LAYOUT,
    open_hourly_table,
    open_live_table,
)
from bayflow.workspace import new_scratch_path


def create_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load both serving tables twice to demonstrate idempotency, then describe them.

    Returns one row per column of the live and hourly tables, with its position, data type, key position and non-null
    count.
    """
    base_dir = new_scratch_path(spark, "serving")
    for _ in range(2):
        live = open_live_table(spark, f"{base_dir}/live")
        hourly = open_hourly_table(spark, f"{base_dir}/hourly")
        with ThreadPoolExecutor(1) as pool:
            live_future = pool.submit(
                live.upsert, dataset.live_readings(spark, data_dir)
            )
            hourly.upsert(dataset.hourly_means(spark, data_dir))
            live_future.result()
    return reports.describe_table(live, "live").unionByName(
        reports.describe_table(hourly, "hourly")
    )


def connector_table_setup(
    spark: SparkSession,
    data_dir: str,
    keyspace: str = "bayflow",
    live: str = "live",
    hourly: str = "hourly",
) -> DataFrame:
    """Write the DDL script for both serving tables in a wide-column database, and compute their partition sizes.

    Returns one row per table, with its columns, keys and DDL statement. ``largest_partition`` is the row count of the
    largest partition, which must fit on a single node. No database connection is made.
    """
    live_def = TableDefinition(LIVE_LAYOUT, keyspace, live)
    hourly_def = TableDefinition(HOURLY_LAYOUT, keyspace, hourly)
    provisioning.write_script(
        spark, [live_def, hourly_def], f"{new_scratch_path(spark, 'setup')}/tables.cql"
    )
    return provisioning.describe_partitions(
        dataset.live_readings(spark, data_dir), live_def, "live"
    ).union(
        provisioning.describe_partitions(
            dataset.hourly_means(spark, data_dir), hourly_def, "hourly"
        )
    )


def live_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active messages enriched with sensor time, percent free and freshness on arrival.

    These are the live table's rows before deduplication by key, so they include resent messages and those without an
    id. ``grp_horodatage`` is normalised to UTC, and ``valide`` is null where that timestamp couldn't be parsed.
    """
    enriched = enrich_active(
        decode_messages(dataset.feed_messages(spark, data_dir)),
        clock=F.col("timestamp"),
    )
    return enriched.select("partition", "offset", *LIVE_SCHEMA.names)


def live_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the backlog into a copy of the live table, and label each row as inserted, replaced or kept.

    Returns one row per facility and minute. The last active message sent overwrites the entire existing row;
    inactive messages never delete rows.
    """
    table = dataset.copy_live_table(spark, data_dir)
    loading.upsert_readings(
        decode_messages(dataset.feed_messages(spark, data_dir)),
        table,
        clock=F.col("timestamp"),
    )
    outcome = (
        F.when(F.col("offset").isNull(), "kept")
        .when(F.col("n_versions") > 1, "replaced")
        .otherwise("inserted")
    )
    return table.read_with_versions().select(
        *LIVE_SCHEMA.names, outcome.alias("outcome")
    )


def live_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the backlog into a copy of the live table, compact its change log, and read it without a shuffle.

    Returns the rows of the merged table. Compaction reduces read cost without changing the data.
    """
    table = dataset.copy_live_table(spark, data_dir)
    loading.upsert_readings(
        decode_messages(dataset.feed_messages(spark, data_dir)),
        table,
        clock=F.col("timestamp"),
    )
    table.compact()
    return table.read()


def live_gap_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the live table from the archive, and read back the inserted rows.

    A facility and minute is backfilled if it is active in the archive, falls within the live table's date range and
    is missing from the live table. Existing rows are left unchanged.
    """
    existing = dataset.live_readings(spark, data_dir)
    table = dataset.copy_live_table(spark, data_dir)
    loading.backfill(dataset.archive_readings(spark, data_dir), table)
    backfilled = table.read().join(existing, [ID, "date"], "left_anti")
    return backfilled.select(
        ID, "date", FREE, CAPACITY, AVAILABILITY, SENSOR_TIME_TEXT, PERCENT, FRESH
    )


def live_archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the live table with the archive, per facility and day.

    Each minute is counted once: as matched, as differing in status or counts, or as present on one side only. Minutes
    found only in the archive usually indicate an outage of the live sink.
    """
    live_df = dataset.live_readings(spark, data_dir)
    return reports.audit_against_archive(
        live_df, dataset.archive_readings(spark, data_dir)
    )


def current_availability_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's latest state with its age and trend.

    Ages are relative to the table's latest row, and ``fresh_now`` is recomputed from the sensor time rather than read
    from the stored flag. ``trend`` is the change in free spaces since a row 30 to 60 minutes older.
    """
    return reports.availability_board(dataset.live_readings(spark, data_dir))
