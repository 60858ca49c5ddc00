"""Keep streaming state in day-partitioned tables instead of Spark's state store.

The state store must either grow without bound or evict state and drop late messages. A table retains the full
history, and a batch reads only the day partitions of its messages, so its cost doesn't grow with the job's age.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayflow.operators.relational import broadcast_if_small
from bayflow.schemas import ID
from bayflow.sources.tables import (
    TOMBSTONE_COLUMN,
    SHORT_LOG_MAX_COMMITS,
    Layout,
    StoredTable,
    build_min_day_filter,
    build_day_filter,
)
from bayflow.streaming.runner import Batch, BatchWriter
from bayflow.workspace import cached

# Combines a batch's value with the stored one, which is null for a new key.
MergeFunction = Callable[[Column, Column], Column]


def added(new: Column, stored: Column) -> Column:
    return F.coalesce(new + stored, new, stored)


def elementwise(merge: MergeFunction) -> MergeFunction:
    return lambda new, stored: F.coalesce(
        F.zip_with(new, stored, lambda left, right: merge(left, right)), new
    )


@dataclass(frozen=True)
class IncrementalAggregation:
    """An aggregation by facility and ``time`` whose partial results can be merged across batches.

    ``summarise`` aggregates one batch. Its value columns are summed across batches unless overridden in ``merges``.
    """

    summarise: Callable[[DataFrame], DataFrame]
    time: str
    merges: Mapping[str, MergeFunction] = field(default_factory=dict)

    def writer(self, path: str, write_updates: BatchWriter) -> BatchWriter:
        """Return a writer that merges batches into the totals at ``path`` and passes updated rows to ``write_updates``."""
        key_columns = [ID, self.time]

        def write_batch(batch_df: DataFrame, batch: Batch) -> None:
            with cached(self.summarise(batch_df)) as partial:
                layout = Layout(
                    dict(partial.dtypes),
                    tuple(key_columns),
                    folder=self.time,
                    max_commits=SHORT_LOG_MAX_COMMITS,
                )
                totals = StoredTable.create(batch_df.sparkSession, path, layout)
                value_columns = partial.drop(*key_columns).columns
                stored = totals.read(
                    folders=build_day_filter(partial, self.time),
                    keys=partial.select(*key_columns),
                    before=batch.tag,
                )
                joined = partial.join(
                    stored.select(
                        *key_columns, F.struct(*value_columns).alias("stored")
                    ),
                    key_columns,
                    "left",
                )
                merge_exprs = {
                    name: self.merges.get(name, added)(
                        F.col(name), F.col("stored")[name]
                    )
                    for name in value_columns
                }
                with cached(joined.withColumns(merge_exprs).drop("stored")) as updated:
                    totals.upsert(updated, once=batch.tag)
                    write_updates(updated, batch)

        return write_batch


def read_stored_since(
    table: StoredTable, start_times: DataFrame, batch: Batch
) -> DataFrame:
    """Read the rows stored before ``batch`` for each facility in the materialised ``start_times``, from ``since`` on."""
    facilities = broadcast_if_small(start_times.select(ID, "since"))
    stored = table.read(
        folders=build_min_day_filter(start_times, "since"),
        keys=facilities.select(ID),
        before=batch.tag,
    )
    return (
        stored.join(facilities, ID)
        .filter(F.col(table.layout.folder) >= F.col("since"))
        .select(*stored.columns)
    )


def compute_changeset(
    before: DataFrame, after: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the rows to upsert to turn ``before`` into ``after``: inserts, updates, and tombstones for deletes."""
    values = F.struct(*before.drop(*key_columns).columns)
    joined = after.select(*key_columns, values.alias("new")).join(
        before.select(*key_columns, values.alias("old")), [*key_columns], "full"
    )
    changed = joined.filter(~F.col("new").eqNullSafe(F.col("old")))
    return changed.select(
        *key_columns, "new.*", F.col("new").isNull().alias(TOMBSTONE_COLUMN)
    )
