"""Merge archives written by different archivers."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayflow.functions.clock import HOUR, floor_time, slot_columns
from bayflow.operators.readings import in_date_range_of
from bayflow.operators.relational import repeat_rows, union_by_name
from bayflow.schemas import ARCHIVE_SCHEMA, READING_SCHEMA, SLOT_COLUMNS
from bayflow.sources.archive import Archive

log = logging.getLogger(__name__)


def _parse_partition_value(col_name: str) -> Column:
    return F.when(
        F.col(col_name).rlike(r"\A[0-9]{1,2}\z"), F.col(col_name).try_cast("int")
    )


def align_to_archive_schema(readings: DataFrame) -> DataFrame:
    """Reorder and cast columns to the archive schema. A string ``heure`` or ``jour`` must be one or two digits."""
    dtypes = dict(readings.dtypes)
    parsed = readings.withColumns(
        {
            name: _parse_partition_value(name)
            for name in SLOT_COLUMNS
            if dtypes[name] == "string"
        }
    )
    return parsed.select(
        *[F.col(field.name).try_cast(field.dataType) for field in ARCHIVE_SCHEMA]
    )


def union_archives(archives: Mapping[str, DataFrame]) -> DataFrame:
    """Union all archives without deduplicating, adding each row's archive name as ``origin``."""
    return union_by_name(
        [
            align_to_archive_schema(df).select(F.lit(name).alias("origin"), "*")
            for name, df in archives.items()
        ]
    )


def consolidate(archive: Archive, source: DataFrame) -> int:
    """Append the multiset difference of ``source`` minus the archive, and return the number of rows added.

    Identical readings can be legitimate, so duplicates are counted rather than dropped. Only the part of the archive
    within the date range of ``source`` is compared.
    """
    incoming = align_to_archive_schema(source)
    with archive.exclusive():
        existing = archive.read().filter(in_date_range_of(incoming))
        count_diffs = (
            incoming.withColumn("copies", F.lit(1))
            .unionByName(existing.withColumn("copies", F.lit(-1)))
            .groupBy(*READING_SCHEMA.names)
            .agg(F.sum("copies").alias("copies"))
        )
        n_added = archive.append(
            repeat_rows(count_diffs, "copies").withColumns(slot_columns("date"))
        )
    log.info("Added %d readings to the archive at %s", n_added, archive.path)
    return n_added


def rows_per_hour(archives: Mapping[str, DataFrame]) -> DataFrame:
    """Count each archive's rows as ``n_<name>`` for every calendar hour that has readings."""
    dates = union_by_name(
        [
            df.select(F.lit(name).alias("origin"), "date")
            for name, df in archives.items()
        ]
    )
    counts = [
        F.count_if(F.col("origin") == name).alias(f"n_{name}") for name in archives
    ]
    return dates.groupBy(floor_time("date", HOUR).alias("hour_start")).agg(*counts)
