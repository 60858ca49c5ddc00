"""Archive jobs that run against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayflow.plans.archive import housekeeping, lifecycle, merging
from bayflow.sources import dataset
from bayflow.streaming.replay import Replay
from bayflow.workspace import new_scratch_path


def archive_folder_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings partitioned by hour and day, read them back, and return partition statistics.

    Each row gives a partition's reading and facility counts, time range and total availability. Month is not a
    partition column, so ``n_months`` above 1 flags partitions whose hourly means mix different months.
    """
    return housekeeping.folder_inventory(dataset.copy_archive(spark, data_dir).read())


def archives_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the main and standby archives by column name.

    ``origin`` identifies each row's source. Rows are not deduplicated: a reading in both archives appears twice.
    """
    return merging.union_archives(
        {
            "main": dataset.archive_readings(spark, data_dir),
            "standby": dataset.standby_readings(spark, data_dir),
        }
    )


def archives_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the archive from the standby, and count each hour's rows before and after.

    Each reading ends up with the higher of its counts in the two archives, so shared readings aren't doubled and
    legitimate duplicates are preserved. ``n_added`` shows where the main archive had gaps.
    """
    archive = dataset.copy_archive(spark, data_dir)
    standby = dataset.standby_readings(spark, data_dir)
    merging.consolidate(archive, standby)
    hourly_counts = merging.rows_per_hour(
        {
            "main": dataset.archive_readings(spark, data_dir),
            "standby": standby,
            "result": archive.read(),
        }
    )
    n_added = (F.col("n_result") - F.col("n_main")).alias("n_added")
    return hourly_counts.select(
        "hour_start", "n_main", "n_standby", n_added, "n_result"
    )


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and compact the archive by calendar day, and report the effect on the means.

    Retried batches leave exact duplicates that bias the averages. Return one row per id and day, with the reading
    count and mean availability before and after deduplication.
    """
    archive = dataset.copy_archive(spark, data_dir)
    housekeeping.maintain_archive(archive, raw_days=None)
    return housekeeping.compare_compaction(
        dataset.archive_readings(spark, data_dir), archive.read()
    )


def archive_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain two weeks of raw readings, roll up the older ones, and read both tiers as one hourly series.

    Return one row per id and calendar hour, with the counts, sum, min and max of availability. Raw and rolled-up hours
    differ only in ``tier``, so means over any period can still be computed after readings expire.
    """
    archive = dataset.copy_archive(spark, data_dir)
    housekeeping.maintain_archive(archive, distinct=False)
    return housekeeping.read_tiered_series(archive)


def archive_lifecycle(
    spark: SparkSession, data_dir: str, raw_days: int = housekeeping.RAW_DAYS
) -> DataFrame:
    """Compact and expire a copy of the archive, stream the feed into it, and maintain it again, all on the same path.

    Return one row per id, hour of day and day of month, with the counts of raw and summarised readings and the mean
    availability across both tiers.
    """
    replay = Replay(
        dataset.open_feed(spark, data_dir).read(), new_scratch_path(spark, "replay")
    )
    archive = dataset.copy_archive(spark, data_dir)
    return lifecycle.run_lifecycle(
        archive, replay, new_scratch_path(spark, "progress"), raw_days
    )
