"""Running aggregates over sequences that are too long for one task, such as a topic partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayflow.operators.relational import lookup_by_index
from bayflow.workspace import checkpoint_dataframe

# Offsets are unique within a partition, so a block holds at most 65,536 messages.
_OFFSET_BLOCK_BITS = 16


def with_preceding_max(
    df: DataFrame,
    partition_col: str,
    order_cols: Sequence[str],
    block: Column,
    **values: Column
) -> DataFrame:
    """Add the maximum of each of ``values`` over the preceding rows of the sequence; null for the first row.

    ``partition_col`` identifies the sequence and must not be null. ``block`` splits it into blocks and must be
    non-decreasing in ``order_cols`` order. Blocks are scanned independently, and only one summary row per block is
    scanned sequentially.
    """
    blocked_df = df.withColumn("_block", block)
    preceding_blocks = (
        Window.partitionBy(partition_col)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(partition_col, "_block")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_block_max = (
        blocked_df.groupBy(partition_col, "_block")
        .agg(*[F.max(value).alias(name) for name, value in values.items()])
        .withColumns({name: F.max(name).over(preceding_blocks) for name in values})
    )
    return (
        blocked_df.join(preceding_block_max, [partition_col, "_block"])
        .withColumns(
            {
                name: F.greatest(F.max(value).over(preceding_rows), name)
                for name, value in values.items()
            }
        )
        .drop("_block")
    )


def with_max_at_lower_offsets(messages: DataFrame, **values: Column) -> DataFrame:
    """Apply ``with_preceding_max`` to each topic partition in offset order."""
    return with_preceding_max(
        messages,
        "partition",
        ["offset"],
        F.shiftright("offset", _OFFSET_BLOCK_BITS),
        **values
    )


def with_range_blocks(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_cols`` and add the partition id as ``block``, splitting even skewed values evenly.

    There is at most one block per shuffle partition. The range bounds are sampled, so the result is checkpointed.
    """
    return checkpoint_dataframe(
        df.repartitionByRange(*order_cols).withColumn("block", F.spark_partition_id())
    )


def with_global_row_number(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add ``position``, a 1-based global row number by ``order_cols``, without a single-partition window."""
    blocked_df = with_range_blocks(df, order_cols)
    block_sizes = dict(sorted(blocked_df.groupBy("block").count().collect()))
    block_offset = lookup_by_index(
        dict(zip(block_sizes, accumulate(block_sizes.values(), initial=0))),
        F.col("block"),
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("block").orderBy(*order_cols)
    )
    return blocked_df.select(
        *df.columns, (block_offset + local_row_number).alias("position")
    )
