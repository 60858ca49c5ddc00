"""Recovery drill that verifies the ingest job survives a crash and downtime on a deployment's own storage."""

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bayflow.schemas import AVAILABILITY, FRESH
from bayflow.sources.archive import Archive
from bayflow.sources.feed import EARLIEST
from bayflow.sources.tables import Table
from bayflow.streaming.ingest import start_ingest
from bayflow.streaming.replay import Replay
from bayflow.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Batch,
    BatchWriter,
    await_all,
)

log = logging.getLogger(__name__)


class DrillCrash(RuntimeError):
    """Raised deliberately by the recovery drill to simulate a crash."""


def crash_after_writing(write: BatchWriter) -> BatchWriter:
    """Wrap ``write`` to fail in the worst case: after the batch is written but before Spark commits it."""

    def write_and_fail(batch_df: DataFrame, batch: Batch) -> None:
        write(batch_df, batch)
        raise DrillCrash(f"{batch.output} stopped after writing batch {batch.number}")

    return write_and_fail


def run_recovery_drill(
    replay: Replay, live_table: Table, archive: Archive, checkpoint_root: str
) -> None:
    """Ingest one delivery, crash on the second, deliver the rest while the job is down, then restart."""
    ingest_options = {
        "clock": F.col("timestamp"),
        "start": EARLIEST,
        "trigger": AVAILABLE_NOW_TRIGGER,
    }
    replay.deliver()
    await_all(
        start_ingest(
            replay.feed, live_table, archive, checkpoint_root, **ingest_options
        )
    )

    replay.deliver()
    failing_queries = start_ingest(
        replay.feed,
        live_table,
        archive,
        checkpoint_root,
        middleware=crash_after_writing,
        **ingest_options,
    )
    failures = [failure for failure in map(_failure_of, failing_queries) if failure]
    for failure in failures:
        if DrillCrash.__name__ not in str(failure):
            raise failure
    log.info("%d outputs crashed as planned", len(failures))

    while replay.deliver():
        log.info("A delivery arrived during the downtime")
    await_all(
        start_ingest(
            replay.feed, live_table, archive, checkpoint_root, **ingest_options
        )
    )


def _failure_of(query: StreamingQuery) -> StreamingQueryException | None:
    try:
        query.awaitTermination()
    except StreamingQueryException as exc:
        return exc
    return None


def totals_per_minute(archive_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Count rows and sum availability per arrival minute for both sinks, to compare with a failure-free run."""
    is_live = F.col("is_live")
    combined_df = archive_df.select(
        "date", AVAILABILITY, F.lit(False).alias("is_live")
    ).unionByName(
        live_df.select("date", AVAILABILITY, F.lit(True).alias("is_live"), FRESH),
        allowMissingColumns=True,
    )
    totals_df = combined_df.groupBy("date").agg(
        F.count_if(~is_live).alias("n_archived"),
        F.sum(F.when(~is_live, F.col(AVAILABILITY))).alias("sum_archived"),
        F.count_if(is_live).alias("n_live"),
        F.sum(F.when(is_live, F.col(AVAILABILITY))).alias("sum_live"),
        F.count_if(FRESH).alias("n_fresh"),
    )
    return totals_df.fillna(0)
