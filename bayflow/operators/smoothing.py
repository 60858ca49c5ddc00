"""Exponential smoothing using window sums, so that no series has to be collected into an array."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Each series is split into blocks long enough for a value's weight to decay to this threshold. It is too small to
# affect a double's 16 significant digits, yet its reciprocal is far from overflowing.
_NEGLIGIBLE = 1e-100


def exponential_smoothing(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    value_col: str,
    alpha: float,
) -> DataFrame:
    """Exponentially smooth each series, adding ``n_earlier``, ``previous_level`` and ``level``.

    The first level is the value itself, and each later one is ``alpha * value + (1 - alpha) * previous_level``.
    """
    if not 0 < alpha <= 1:
        raise ValueError(f"The weight must be above 0 and at most 1, not {alpha}")
    window = Window.partitionBy(*partition_cols).orderBy(order_col)
    indexed_df = df.withColumn(
        "n_earlier", (F.row_number().over(window) - 1).cast("bigint")
    )
    if alpha == 1:
        smoothed_df = indexed_df.withColumn("level", F.col(value_col).cast("double"))
    else:
        smoothed_df = _with_decayed_sum(
            indexed_df, partition_cols, order_col, value_col, alpha
        )
    return smoothed_df.withColumn("previous_level", F.lag("level").over(window))


def _with_decayed_sum(
    indexed_df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    value_col: str,
    alpha: float,
) -> DataFrame:
    """Add ``level`` by unrolling the recurrence into a running sum of values scaled by powers of the decay factor.

    The exponent resets in each block to avoid underflow and overflow, and the previous block's final sum is carried
    over.
    """
    decay = 1 - alpha
    block_size = math.ceil(math.log(_NEGLIGIBLE) / math.log1p(-alpha))
    offset = F.col("n_earlier") % block_size
    weight = F.when(F.col("n_earlier") == 0, 1.0).otherwise(alpha)
    block_window = Window.partitionBy(
        *partition_cols, F.col("n_earlier") - offset
    ).orderBy(order_col)
    block_sum = F.pow(decay, offset) * F.sum(
        weight * F.col(value_col) / F.pow(decay, offset)
    ).over(block_window)

    preceding_rows = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_block_sum = F.last(
        F.when(offset == block_size - 1, F.col("level")), ignorenulls=True
    ).over(preceding_rows)
    carryover = F.coalesce(previous_block_sum * F.pow(decay, offset + 1), F.lit(0.0))
    return indexed_df.withColumn("level", block_sum).withColumn(
        "level", F.col("level") + carryover
    )
