"""Hourly table jobs and reports that run against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayflow.operators.hourly import average_groups
from bayflow.plans.hourly import averaging, profiles
from bayflow.schemas import HOURLY_SCHEMA
from bayflow.sources import dataset
from bayflow.workspace import new_scratch_path


def hourly_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive's hourly averages into a copy of the hourly table, and read it back.

    Return one row per numeric facility id, hour of day and day of month. Means include inactive and duplicate readings.
    If a facility was renamed or moved within the hour, its latest name and position take precedence. Non-numeric ids
    are rejected, and existing rows without new readings are unchanged.
    """
    hourly_table = dataset.copy_hourly_table(spark, data_dir)
    averaging.run_hourly(dataset.copy_archive(spark, data_dir), hourly_table)
    return hourly_table.read()


def hourly_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the new messages and refresh the affected hours; ``refreshed`` flags the rows that were written.

    Each hour is recomputed from all its archived readings, so a late message corrects that hour's mean. The rest
    of the archive isn't read.
    """
    hourly_table = dataset.copy_hourly_table(spark, data_dir)
    averaging.refresh_hourly(
        dataset.feed_messages(spark, data_dir),
        dataset.copy_archive(spark, data_dir),
        hourly_table,
    )
    return hourly_table.read(hidden=True).select(
        *HOURLY_SCHEMA.names, F.col("last_date").isNotNull().alias("refreshed")
    )


def hourly_average_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean availability per hour, day of month, id, name and position, before any group is merged or rejected.

    Each row also has its reading count, the count of non-null availability values, and the ``last_date`` used to
    resolve key conflicts in the hourly table.
    """
    return average_groups(dataset.archive_readings(spark, data_dir))


def hourly_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly job's control totals as a single row.

    The ``n_rows`` groups split exactly into those rejected for a missing or invalid id, those written, and those that
    lost a key conflict.
    """
    return averaging.control_totals(dataset.archive_readings(spark, data_dir))


def hourly_lost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the averages excluded from the hourly table, with the rejection reason.

    ``reason`` is no_id, bad_id or overwritten. Overwritten rows include the winning group's name and mean to show the
    impact of the conflict. The result is also saved as a side table.
    """
    return averaging.save_rejected_groups(
        dataset.archive_readings(spark, data_dir),
        new_scratch_path(spark, "lost-groups"),
    )


def day_profile_report(
    spark: SparkSession, data_dir: str, name: str = "Gare Nord", day: int = 27
) -> DataFrame:
    """Return the chart data for one facility name and day of the month.

    There is one row per hour and facility, in chart order. Facilities that share the name are kept separate, and hours
    without a stored mean are omitted.
    """
    return profiles.day_profile(dataset.hourly_means(spark, data_dir), name, day)


def all_day_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24-hour profile for every facility and day.

    ``profile`` holds the means of hours 0 to 23, with null for missing or non-finite values. ``tightest_hour`` has the
    lowest mean and ``emptiest_hour`` the highest; ties go to the earlier hour.
    """
    return profiles.day_profiles(dataset.hourly_means(spark, data_dir))
