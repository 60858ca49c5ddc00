"""Small relational helpers with no built-in Spark equivalent."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 100_000
_COPIES_PER_CHUNK = 10_000


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_cols: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Keep the row that sorts highest by ``order_cols`` per key: nulls lowest, NaN highest, strings by code point.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the shuffle. A column
    named in ``aggregates`` gets that aggregate over all the key's rows instead of the selected row's value.
    """
    value_cols = [
        name for name in df.columns if name not in key and name not in aggregates
    ]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_winner")
    latest_df = df.groupBy(*key).agg(
        latest_row, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return latest_df.select(
        *[f"_winner.{name}" if name in value_cols else name for name in df.columns]
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times. Large counts are split into chunks and exploded in parallel."""
    chunk_starts = F.sequence(
        F.lit(0).cast("bigint"), F.col(count_col) - 1, F.lit(_COPIES_PER_CHUNK)
    )
    chunks = df.filter(F.col(count_col) > 0).withColumn(
        "_first_copy", F.explode(chunk_starts)
    )
    chunk_size = F.least(
        F.col(count_col) - F.col("_first_copy"), F.lit(_COPIES_PER_CHUNK)
    )
    return (
        chunks.repartition(df.sparkSession.sparkContext.defaultParallelism)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .drop(count_col, "_first_copy", "_copy")
    )


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once per row.

    Spark pushes a filter through a projection by inlining the expressions, once per reference. It doesn't push
    filters through a generator, so the columns are produced by a single-row generator.
    """
    columns_struct = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select(
        *[name for name in df.columns if name not in columns],
        F.inline(F.array(columns_struct)),
    )


def count_splits(scan: DataFrame) -> int:
    """Return the number of partitions in a file scan. It is derived from file sizes, without running a job."""
    return scan.rdd.getNumPartitions()


def spread(scan: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a file scan across all cores if it has too few splits to use them; a large scan isn't shuffled.

    Intended for JSON payloads, which compress so well that even a small file is expensive to parse. Passing a nearly
    unique column in ``partition_cols`` avoids the sort that round-robin partitioning requires.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism, *partition_cols)
        if 2 * count_splits(scan) <= parallelism
        else scan
    )


def broadcast_if_small(
    df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``row_limit`` rows; otherwise leave it to a shuffle join.

    The check runs a row count, so ``df`` should be narrow and already materialised.
    """
    return F.broadcast(df) if df.count() <= row_limit else df


def lookup_by_index(values: Mapping[int, int], index: Column) -> Column:
    """Look up a small index, such as a partition id, in an array literal. Missing indices return 0."""
    entries = ", ".join(
        f"{values.get(i, 0):d}L" for i in range(max(values, default=0) + 1)
    )
    return F.coalesce(F.get(F.expr(f"array({entries})"), index), F.lit(0))


def observe_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    """Return ``df`` with ``metrics`` observed, and a function that retrieves them after an action has run.

    This saves a pass over the data. Spark loses the metrics when it finds a later stage empty and prunes the plan;
    only then are they computed separately.
    """
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]

    def get_metrics() -> dict[str, int]:
        try:
            observed = observation.get
        except Py4JJavaError:
            observed = None
        return observed or df.agg(*metric_exprs).first().asDict()

    return df.observe(observation, *metric_exprs), get_metrics
