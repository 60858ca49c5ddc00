"""Queries that run the data quality reports on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from bayflow.plans.quality import coverage, curation, faults, profiles
from bayflow.sizing import materialise_with_bounded_tasks
from bayflow.sources.dataset import archive_readings
from bayflow.workspace import new_scratch_path


def archive_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and invalid values per facility.

    Returns one row per id, including null, with a count for each fault type; a reading can have several faults.
    ``n_names`` above 1 suggests a rename or inconsistent spelling.
    """
    return materialise_with_bounded_tasks(
        profiles.fault_counts, archive_readings(spark, data_dir)
    )


def sensor_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion latency per facility and day.

    Age is measured in seconds from the sensor time to the minute of arrival. Readings count as stale beyond 15
    minutes, as ahead if the sensor's clock is over a minute fast, and as unparsed without a valid sensor time.
    """
    return profiles.arrival_ages(archive_readings(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each facility's reporting gaps and distinguish them from feed-wide outages.

    Each row is a gap of over 15 minutes, from ``last_seen`` to ``resumed_at``, which is null if reporting never
    resumed. ``feed_down`` means that no other readings arrived either, so the gap isn't specific to the facility.
    """
    return faults.find_gaps(archive_readings(spark, data_dir))


def stuck_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counters whose value didn't change for two hours or more.

    Each row is a period in which an active facility reported the same positive number of free spaces, with no
    reporting gaps.
    """
    return materialise_with_bounded_tasks(
        faults.stuck_runs, archive_readings(spark, data_dir)
    )


def count_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated spikes in the free count, with a robust replacement value for each.

    Each row is a facility and minute whose count is an outlier within the 15 minutes on either side.
    ``local_median`` is the replacement value, and ``local_mad`` is the window's median absolute deviation.
    """
    return materialise_with_bounded_tasks(
        faults.spikes, archive_readings(spark, data_dir)
    )


def approx_distinct_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate daily and weekly distinct facilities and measurements.

    A measurement is identified by its id and raw sensor time string. Daily distinct counts aren't additive, but their
    sketches can be merged, so the seven-day counts need no second scan of the archive.
    """
    table = coverage.open_sketch_table(spark, new_scratch_path(spark, "sketches"))
    coverage.store_daily_sketches(archive_readings(spark, data_dir), table)
    return coverage.estimate_distinct_counts(table.read())


def curated_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one cleaned series per physical facility, merged across id changes, and read it back.

    Returns one row per facility and minute. ``flag`` identifies the fault in ``raw_free``: a stuck counter leaves
    ``free`` null, a spike is replaced by the local median, and out-of-range values are clamped to [0, capacity].
    """
    return curation.curate(
        archive_readings(spark, data_dir), new_scratch_path(spark, "curated")
    ).series
