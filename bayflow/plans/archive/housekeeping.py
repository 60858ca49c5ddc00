"""Archive compaction and retention.

Maintenance rewrites only the days with new or removed readings, into a new version under the same archive path. Readers
see the previous version until the new one is complete. Nothing is deleted: each run lists the directories it superseded.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayflow.functions.clock import HOUR, floor_time, month_start, utc_day
from bayflow.operators.relational import observe_metrics, with_columns_evaluated_once
from bayflow.schemas import AVAILABILITY, ID, SLOT_COLUMNS
from bayflow.sizing import bounded_tasks, estimate_task_count
from bayflow.sources.archive import COMPRESSION, DISTINCT, RAW, SUMMARY, Archive
from bayflow.sources.tables import DAY_PARTITION_COLUMN, MAX_ROWS_PER_FILE

log = logging.getLogger(__name__)

RAW_DAYS = 14

_TASK = "_task"


def folder_inventory(readings: DataFrame) -> DataFrame:
    """Compute statistics per hour and day partition. ``n_months`` above 1 flags hourly means that mix months."""
    per_facility = readings.groupBy(
        *SLOT_COLUMNS, ID, month_start("date").alias("month")
    ).agg(
        F.count("*").alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum(AVAILABILITY).alias("total"),
    )
    return per_facility.groupBy(*SLOT_COLUMNS).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct(ID).alias("n_facilities"),
        F.count_distinct("month").alias("n_months"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("total").alias("sum_disponibilite"),
    )


def compare_compaction(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare row counts and mean availability per day and id, before and after compaction."""
    combined = before.withColumn("is_after", F.lit(False)).unionByName(
        after.withColumn("is_after", F.lit(True))
    )
    conditions = {"before": ~F.col("is_after"), "after": F.col("is_after")}
    return combined.groupBy(utc_day("date").alias("day"), ID).agg(
        *[
            F.count_if(condition).alias(f"n_{suffix}")
            for suffix, condition in conditions.items()
        ],
        *[
            F.avg(F.when(condition, F.col(AVAILABILITY))).alias(f"mean_{suffix}")
            for suffix, condition in conditions.items()
        ],
    )


def hourly_summaries(readings: DataFrame) -> DataFrame:
    """Aggregate availability to counts, sum, min and max per id and calendar hour, so means can be recomputed."""
    return readings.groupBy(ID, floor_time("date", HOUR).alias("hour_start")).agg(
        F.count("*").alias("n_rows"),
        F.count(AVAILABILITY).alias("n_values"),
        F.sum(AVAILABILITY).alias("total"),
        F.min(AVAILABILITY).alias("lowest"),
        F.max(AVAILABILITY).alias("highest"),
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    sum_aggs = [F.sum(name).alias(name) for name in ("n_rows", "n_values", "total")]
    min_max_aggs = [F.min("lowest").alias("lowest"), F.max("highest").alias("highest")]
    return summaries.groupBy(ID, "hour_start").agg(*sum_aggs, *min_max_aggs)


def read_tiered_series(archive: Archive) -> DataFrame:
    """Read raw readings and the summaries of expired ones as one hourly series, labelled by ``tier``."""
    version = archive.edition()
    recent = hourly_summaries(version.readings()).withColumn("tier", F.lit(RAW))
    combined = recent.unionByName(
        version.summaries().withColumn("tier", F.lit(SUMMARY))
    )
    return combined.select(
        ID, "hour_start", "tier", "n_rows", "n_values", "total", "lowest", "highest"
    )


@dataclass(frozen=True)
class MaintenanceReport:
    """Counts of readings and summaries written by a run, and the superseded directories that can be deleted."""

    n_readings: int = 0
    n_summaries: int = 0
    superseded: list[str] = field(default_factory=list)


def maintain_archive(
    archive: Archive, raw_days: int | None = RAW_DAYS, distinct: bool = True
) -> MaintenanceReport:
    """Partition new readings by calendar day and roll up those before the last ``raw_days``; None disables expiry.

    With ``distinct``, raw rows are deduplicated. Late readings are merged into their hour's summary without being
    deduplicated against the readings already rolled up. Nothing is written if no day needs rewriting.
    """
    if raw_days is not None and raw_days < 1:
        raise ValueError("At least one day must stay raw")
    with archive.exclusive():
        version = archive.edition()
        ingested_days = {
            day
            for (day,) in version.arrivals()
            .select(utc_day("date"))
            .distinct()
            .collect()
        }
        days = sorted(ingested_days | version.days(RAW, DISTINCT))
        expired_days = {
            day for day in days if raw_days and (days[-1] - day).days >= raw_days
        }
        days_to_rewrite = (
            ingested_days | expired_days | (version.days(RAW) if distinct else set())
        )
        report = (
            _rewrite(archive, days_to_rewrite, expired_days, distinct)
            if days_to_rewrite
            else MaintenanceReport()
        )
    log.info("Archive upkeep: %s", report)
    return report


def _rewrite(
    archive: Archive,
    days_to_rewrite: set[date],
    expired_days: set[date],
    distinct: bool,
) -> MaintenanceReport:
    version = archive.edition()
    already_superseded = set(archive.superseded())
    readings = version.readings(days_to_rewrite)
    unchanged = [
        name
        for (tier, day), name in version.folders.items()
        if day not in (expired_days if tier == SUMMARY else days_to_rewrite)
    ]
    n_summaries = n_readings = 0
    with bounded_tasks(readings), archive.next_edition(keeping=unchanged) as path:
        row_counts = dict(readings.groupBy(utc_day("date")).count().collect())
        if expired_days:
            expired = (
                _repartition_by_day(readings, expired_days, row_counts).distinct()
                if distinct
                else _filter_by_days(readings, expired_days)
            )
            summaries = _merge_summaries(
                hourly_summaries(expired).unionByName(version.summaries(expired_days))
            )
            by_day = summaries.withColumn(
                DAY_PARTITION_COLUMN, utc_day("hour_start")
            ).hint("rebalance", DAY_PARTITION_COLUMN)
            n_summaries = _file_by_day(by_day, "hour_start", f"{path}/{SUMMARY}")
        if days_to_rewrite - expired_days:
            recent = _repartition_by_day(
                readings, days_to_rewrite - expired_days, row_counts
            )
            retained, tier = (
                (recent.distinct(), DISTINCT) if distinct else (recent, RAW)
            )
            n_readings = _file_by_day(retained.drop(_TASK), "date", f"{path}/{tier}")
    return MaintenanceReport(
        n_readings, n_summaries, sorted(set(archive.superseded()) - already_superseded)
    )


def _filter_by_days(readings: DataFrame, days: set[date]) -> DataFrame:
    return readings.withColumn(DAY_PARTITION_COLUMN, utc_day("date")).filter(
        F.col(DAY_PARTITION_COLUMN).isin(list(days))
    )


def _repartition_by_day(
    readings: DataFrame, days: set[date], row_counts: Mapping[date, int]
) -> DataFrame:
    """Filter readings to ``days`` and give each day its own range of partitions, sized by its row count.

    Rows with the same facility and hour share a partition, so duplicates do too. A single shuffle therefore supports
    both deduplication and writing few files, while still spreading a skewed facility across partitions.
    """
    partition_counts = {
        day: estimate_task_count(row_counts.get(day, 0)) for day in sorted(days)
    }
    partition_offsets = dict(
        zip(partition_counts, accumulate(partition_counts.values(), initial=0))
    )
    partition_id = _by_day(partition_offsets) + F.pmod(
        F.hash(ID, floor_time("date", HOUR)), _by_day(partition_counts)
    )
    # Sorted rows compress well in the shuffle. Spark would drop the sort if the partition id came from a plain projection.
    sorted_readings = _filter_by_days(readings, days).sortWithinPartitions(ID, "date")
    return with_columns_evaluated_once(
        sorted_readings, {_TASK: partition_id}
    ).repartitionById(sum(partition_counts.values()), _TASK)


def _by_day(values_by_day: Mapping[date, int]) -> Column:
    entries = ", ".join(
        f"date '{day.isoformat()}', {value:d}" for day, value in values_by_day.items()
    )
    return F.expr(f"map({entries})")[F.col(DAY_PARTITION_COLUMN)]


def _file_by_day(rows: DataFrame, time: str, path: str) -> int:
    """Write rows that are already repartitioned by day, and return the row count."""
    observed, get_metrics = observe_metrics(rows, n_rows=F.count("*"))
    sorted_rows = observed.sortWithinPartitions(DAY_PARTITION_COLUMN, ID, time)
    writer = sorted_rows.write.options(
        maxRecordsPerFile=MAX_ROWS_PER_FILE, compression=COMPRESSION
    )
    writer.partitionBy(DAY_PARTITION_COLUMN).parquet(path)
    return get_metrics()["n_rows"]
