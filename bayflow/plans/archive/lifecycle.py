"""End-to-end archive lifecycle on a single path: maintenance, further ingestion, and maintenance again."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayflow.functions.clock import slot_columns
from bayflow.plans.archive.housekeeping import (
    RAW_DAYS,
    maintain_archive,
    read_tiered_series,
)
from bayflow.schemas import ID, MEAN, SLOT_COLUMNS
from bayflow.sources.archive import RAW, Archive
from bayflow.sources.feed import EARLIEST
from bayflow.streaming.ingest import start_archiver
from bayflow.streaming.replay import Replay
from bayflow.streaming.runner import AVAILABLE_NOW_TRIGGER, await_all


def run_lifecycle(
    archive: Archive, replay: Replay, checkpoint_path: str, raw_days: int = RAW_DAYS
) -> DataFrame:
    """Maintain the archive twice, stream the replay into it, maintain it again, and restart the stream.

    Each stage logs its row counts and superseded directories. Return ``slot_means`` of the resulting archive.
    """

    def start_stream(feed):
        return start_archiver(
            feed,
            archive,
            checkpoint_path,
            start=EARLIEST,
            trigger=AVAILABLE_NOW_TRIGGER,
        )

    for _ in range(2):
        maintain_archive(archive, raw_days)
    replay.run(start_stream)
    maintain_archive(archive, raw_days)
    await_all(start_stream(replay.feed))
    return slot_means(archive)


def slot_means(archive: Archive) -> DataFrame:
    """Compute raw and summarised reading counts and overall mean availability per hour of day, day of month and id."""
    is_raw = F.col("tier") == RAW
    return (
        read_tiered_series(archive)
        .withColumns(slot_columns("hour_start"))
        .groupBy(*SLOT_COLUMNS, ID)
        .agg(
            F.sum(F.when(is_raw, F.col("n_rows")).otherwise(0)).alias("n_raw"),
            F.sum(F.when(~is_raw, F.col("n_rows")).otherwise(0)).alias("n_summarised"),
            F.try_divide(F.sum("total"), F.sum("n_values")).alias(MEAN),
        )
    )
