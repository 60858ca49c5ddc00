"""Poll health metrics and change detection between consecutive polls of each source API."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayflow.functions.clock import MILLISECOND, elapsed, utc_day
from bayflow.operators.codec import decode_records
from bayflow.operators.ordered import with_range_blocks, with_preceding_max
from bayflow.operators.readings import filter_identified
from bayflow.operators.relational import latest_per_key
from bayflow.operators.snapshots import explode_records, record_count, with_records
from bayflow.schemas import FREE, ID, STATUS
from bayflow.workspace import checkpoint_dataframe

_POLL_COLUMNS = ("snapshot_id", "source_id", "fetched_at")
_POLL_ORDER = ("fetched_at", "snapshot_id")


def _with_previous_poll(polls: DataFrame, *extra_cols: str) -> DataFrame:
    """Add ``previous``, a struct of the source's preceding poll. Skewed sources are split into several range blocks."""
    polls_with_blocks = with_range_blocks(polls, ["source_id", *_POLL_ORDER])
    poll = F.struct(*_POLL_ORDER, *extra_cols)
    return with_preceding_max(
        polls_with_blocks, "source_id", _POLL_ORDER, F.col("block"), previous=poll
    ).drop("block")


def daily_poll_health(snapshots: DataFrame) -> DataFrame:
    """Count polls, failures, records and cached responses per source and day, and find the longest poll interval.

    Bodies are reduced to a record count and a SHA-256 digest on the map side to avoid shuffling them.
    """
    polls = snapshots.select(
        *_POLL_COLUMNS,
        record_count(F.col("body")).alias("size"),
        F.sha2("body", 256).alias("digest")
    )
    is_valid = F.col("size").isNotNull()
    return (
        _with_previous_poll(polls.distinct(), "digest")
        .groupBy("source_id", utc_day("fetched_at").alias("day"))
        .agg(
            F.count("*").alias("n_polls"),
            F.count_if(~is_valid).alias("n_failed"),
            F.count_if(F.col("size") == 0).alias("n_empty"),
            F.coalesce(F.sum("size"), F.lit(0)).alias("n_records"),
            F.count_if(is_valid & (F.col("digest") == F.col("previous.digest"))).alias(
                "n_unchanged"
            ),
            F.max(elapsed("previous.fetched_at", "fetched_at", MILLISECOND)).alias(
                "longest_wait_ms"
            ),
        )
    )


def changes_between_polls(snapshots: DataFrame) -> DataFrame:
    """Return facilities that were added, removed or changed status or free count since the source's previous response.

    Failed and empty responses are skipped, so an outage doesn't mark every facility as removed.
    """
    records = decode_records(explode_records(with_records(snapshots))).select(
        *_POLL_COLUMNS, "position", ID, STATUS, FREE
    )
    states = checkpoint_dataframe(
        latest_per_key(records, [*_POLL_COLUMNS, ID], ["position"])
    )
    polls = _with_previous_poll(states.select(*_POLL_COLUMNS).distinct()).withColumn(
        "earlier_id", F.col("previous.snapshot_id")
    )

    state = F.struct(F.col(STATUS).alias("status"), F.col(FREE).alias("free"))
    current_states = filter_identified(states).select(
        *_POLL_COLUMNS, ID, state.alias("new")
    )
    previous_states = filter_identified(states).select(
        F.col("snapshot_id").alias("earlier_id"), ID, state.alias("old")
    )
    old, new = F.col("old"), F.col("new")
    return (
        current_states.join(
            polls.join(previous_states, "earlier_id"), [*_POLL_COLUMNS, ID], "full"
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "snapshot_id",
            ID,
            "source_id",
            "fetched_at",
            F.when(old.isNull(), "appeared")
            .when(new.isNull(), "vanished")
            .otherwise("changed")
            .alias("change"),
            old["status"].alias("old_status"),
            new["status"].alias("new_status"),
            old["free"].alias("old_free"),
            new["free"].alias("new_free"),
        )
    )
