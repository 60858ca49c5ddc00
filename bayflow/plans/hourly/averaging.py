"""The batch job that aggregates the archive into the hourly table, and its reconciliation reports."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayflow.operators.codec import decode_messages
from bayflow.operators.hourly import (
    KEY,
    PRECEDENCE,
    to_upsert_candidates,
    average_groups,
    resolve_key_conflicts,
)
from bayflow.operators.relational import observe_metrics
from bayflow.schemas import ID, MEAN, NAME, SLOT_COLUMNS
from bayflow.sources.archive import Archive, in_slots, collect_slots
from bayflow.sources.tables import Table, save_result
from bayflow.workspace import cached, checkpoint_dataframe

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20


@dataclass(frozen=True)
class HourlyReport:
    """Metrics for a run. Groups that are neither written nor rejected (``n_set_aside``) lost a key conflict."""

    n_readings: int
    n_groups: int
    n_hours: int
    n_set_aside: int
    n_written: int


def run_hourly(
    archive: Archive, hourly_table: Table, preview: bool = False
) -> HourlyReport:
    """Average the whole archive in one scan and upsert the means. Existing keys without readings are unchanged."""
    return upsert_averages(archive.read(), hourly_table, preview)


def refresh_hourly(
    messages: DataFrame, archive: Archive, hourly_table: Table
) -> HourlyReport:
    """Archive new messages and recompute only the affected partitions.

    Safe to retry after a failure at any point: archived messages are skipped, but their hours are still recomputed.
    """
    with cached(decode_messages(messages).drop("value")) as decoded:
        affected_slots = collect_slots(decoded)
        n_appended = archive.append_missing(decoded)
    log.info("Archived %d new readings in %d hours", n_appended, len(affected_slots))
    return upsert_averages(
        archive.read().filter(in_slots(affected_slots)), hourly_table
    )


def upsert_averages(
    readings: DataFrame, hourly_table: Table, preview: bool = False, once: str = ""
) -> HourlyReport:
    """Upsert the highest-precedence average for each key. ``readings`` must be complete for every slot it covers."""
    groups = average_groups(readings)
    if preview:
        groups = checkpoint_dataframe(groups)
        groups.show(PREVIEW_ROWS)
    candidates, get_metrics = observe_metrics(
        to_upsert_candidates(groups),
        n_readings=F.coalesce(F.sum("n_rows"), F.lit(0)),
        n_groups=F.count("*"),
        n_hours=F.array_size(F.collect_set("heure")),
        n_set_aside=F.count_if(F.col(ID).isNull()),
    )
    report = HourlyReport(
        n_written=hourly_table.upsert(resolve_key_conflicts(candidates), once).written,
        **get_metrics()
    )
    log.info("Hourly table: %s", report)
    return report


def control_totals(readings: DataFrame) -> DataFrame:
    """Return one row of dry-run counts: readings, groups, hours, and groups rejected, written or overwritten."""
    counts_per_key = (
        to_upsert_candidates(average_groups(readings))
        .groupBy(*KEY)
        .agg(F.sum("n_rows").alias("readings"), F.count("*").alias("groups"))
    )
    has_valid_id = F.col(ID).isNotNull()
    n_groups = F.col("groups")
    return counts_per_key.agg(
        F.sum("readings").alias("n_readings"),
        F.sum(n_groups).alias("n_rows"),
        F.count_distinct("heure").alias("n_hours"),
        F.sum(F.when(~has_valid_id, n_groups)).alias("n_set_aside"),
        F.count_if(has_valid_id).alias("n_written"),
        F.sum(F.when(has_valid_id, n_groups - 1)).alias("n_overwritten"),
    ).fillna(0)


def save_rejected_groups(readings: DataFrame, path: str) -> DataFrame:
    """Save and return the averages excluded from the hourly table, with the reason and any key conflict's winner."""
    with cached(
        to_upsert_candidates(average_groups(readings)).withColumn(
            "rank", F.struct(*PRECEDENCE)
        )
    ) as candidates:
        winners = resolve_key_conflicts(candidates).select(
            *KEY,
            F.col("rank").alias("winner"),
            F.col(NAME).alias("winner_nom"),
            F.col(MEAN).alias("winner_mean")
        )
        rejected = candidates.join(winners, list(KEY), "left").filter(
            ~F.col("rank").eqNullSafe(F.col("winner"))
        )
        reason = (
            F.when(F.col("id_text").isNull(), "no_id")
            .when(F.col(ID).isNull(), "bad_id")
            .otherwise("overwritten")
        )
        output_cols = [
            *SLOT_COLUMNS,
            F.col("id_text").alias(ID),
            NAME,
            "latitude",
            "longitude",
            "n_rows",
            MEAN,
        ]
        return save_result(
            rejected.select(
                *output_cols, reason.alias("reason"), "winner_nom", "winner_mean"
            ),
            path,
        )
