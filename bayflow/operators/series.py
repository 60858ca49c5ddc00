"""Order-dependent time series operations that never put a facility's whole history into one task.

The input is points: at most one row per facility and ``date``. Each series is partitioned into time blocks that are
processed independently, with only a small amount of context shared between adjacent blocks.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bayflow.functions.clock import (
    MICROSECOND,
    MINUTE,
    WEEK,
    elapsed,
    period_number,
    shift_time,
    is_within_duration,
)
from bayflow.functions.measures import MAX_AGE
from bayflow.schemas import ID

BLOCK = WEEK
ZERO_DURATION = timedelta(0)


def periods_between(first: Column, last: Column) -> Column:
    """Generate one row per period number from ``first`` to ``last`` inclusive, or no rows if ``first > last``."""
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def with_bounded_window_columns(
    points: DataFrame,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    before: timedelta = ZERO_DURATION,
    after: timedelta = ZERO_DURATION,
) -> DataFrame:
    """Add window columns with a lookback of at most ``before`` and a lookahead of at most ``after`` per facility.

    ``build_columns`` receives a time-ordered window; see ``time_range_frame`` for frames. Points near a block boundary
    are replicated into the adjacent block as context. Points outside the given bounds may or may not be visible.
    """
    blocks = periods_between(
        period_number(shift_time("date", -after), BLOCK),
        period_number(shift_time("date", before), BLOCK),
    )
    window = Window.partitionBy(ID, "_block").orderBy("_micros")
    return (
        points.select(
            "*", blocks.alias("_block"), F.unix_micros("date").alias("_micros")
        )
        .withColumns(build_columns(window))
        .filter(F.col("_block") == period_number("date", BLOCK))
        .drop("_block", "_micros")
    )


def time_range_frame(
    window: WindowSpec, before: timedelta, after: timedelta
) -> WindowSpec:
    """Restrict a ``with_bounded_window_columns`` window to an inclusive time range around each point."""
    return window.rangeBetween(-(before // MICROSECOND), after // MICROSECOND)


def with_next_date(points: DataFrame, lookahead: timedelta = MAX_AGE) -> DataFrame:
    """Add ``next_date``: the timestamp of the facility's next point if it is within ``lookahead``, otherwise null."""
    lead_df = with_bounded_window_columns(
        points,
        lambda window: {"next_date": F.lead("date").over(window)},
        after=lookahead,
    )
    return lead_df.withColumn(
        "next_date",
        F.when(is_within_duration("date", "next_date", lookahead), F.col("next_date")),
    )


def runs(
    points: DataFrame,
    value_cols: Sequence[str] = (),
    max_gap: timedelta | None = None,
    min_length: timedelta = ZERO_DURATION,
) -> DataFrame:
    """Find each facility's maximal runs of consecutive points with equal ``value_cols``, using null-safe equality.

    A gap longer than ``max_gap`` also ends a run, and runs shorter than ``min_length`` are dropped. Runs are found
    per block and then merged across block boundaries, so the last step processes a facility's runs, not its points.
    The output columns are those of ``merge_spans``.
    """
    spans = points.select(
        ID,
        *value_cols,
        period_number("date", BLOCK).alias("_block"),
        F.col("date").alias("started_at"),
        F.col("date").alias("last_seen"),
        F.lit(1).alias("n_points"),
        F.lit(0).alias("covered_minutes"),
    )
    block_runs = merge_spans(spans, [ID, "_block"], value_cols, max_gap)
    meets_min_length = F.col("last_seen") >= shift_time("started_at", min_length)
    if min_length:
        block_window = Window.partitionBy(ID, "_block").orderBy("started_at")
        at_boundary = (
            F.lag("_block").over(block_window).isNull()
            | F.lead("_block").over(block_window).isNull()
        )
        block_runs = block_runs.withColumn("_at_edge", at_boundary).filter(
            meets_min_length | F.col("_at_edge")
        )
    crosses_boundary = F.col("_block") != F.lag("_block").over(run_window())
    return merge_spans(
        block_runs, [ID], value_cols, max_gap, only_if=crosses_boundary
    ).filter(meets_min_length)


def quarter_hour_spans(df: DataFrame, time_col: str) -> DataFrame:
    """Aggregate each facility's rows into one span per quarter hour. Intervals within a span never count as gaps."""
    spans = df.groupBy(ID, period_number(time_col, MAX_AGE).alias("_period")).agg(
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("last_seen"),
        F.count("*").alias("n_points"),
    )
    return spans.drop("_period").withColumn(
        "covered_minutes", elapsed("started_at", "last_seen", MINUTE)
    )


def reporting_spans(readings: DataFrame) -> DataFrame:
    """Sessionise each id's readings into spans with no gap over 15 minutes. Null is treated as an id of its own."""
    spans = quarter_hour_spans(readings, "date").withColumn(
        "_block", period_number("started_at", BLOCK)
    )
    return merge_spans(
        merge_spans(spans, [ID, "_block"], max_gap=MAX_AGE), [ID], max_gap=MAX_AGE
    )


def run_window() -> WindowSpec:
    """Return a window over each facility's runs in time order. It needs no extra shuffle on the output of ``runs``."""
    return Window.partitionBy(ID).orderBy("started_at")


def merge_spans(
    spans: DataFrame,
    partition_cols: Sequence[str],
    value_cols: Sequence[str] = (),
    max_gap: timedelta | None = None,
    only_if: Column | None = None,
) -> DataFrame:
    """Merge consecutive spans that have equal ``value_cols`` and are at most ``max_gap`` apart.

    A span has ``started_at``, ``last_seen``, ``n_points`` and ``covered_minutes``: the total time between its points,
    with each gap capped at the freshness limit, ``MAX_AGE``.
    """
    window = Window.partitionBy(*partition_cols).orderBy("started_at")
    previous_end = F.col("_reached")
    continues_run = (
        previous_end.isNotNull()
        if max_gap is None
        else is_within_duration(previous_end, "started_at", max_gap)
    )
    for name in value_cols:
        continues_run &= F.col(name).eqNullSafe(F.lag(name).over(window))
    if only_if is not None:
        continues_run &= only_if
    capped_gap = F.least(
        elapsed(previous_end, "started_at", MINUTE), F.lit(MAX_AGE // MINUTE)
    )
    covered_minutes = F.col("covered_minutes") + F.when(
        F.col("_continues"), capped_gap
    ).otherwise(0)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spans.withColumn(
            "_reached",
            F.max("last_seen").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn("_continues", F.coalesce(continues_run, F.lit(False)))
        .withColumn("_run", F.count_if(~F.col("_continues")).over(cumulative_window))
        .groupBy(*partition_cols, "_run", *value_cols)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_seen").alias("last_seen"),
            F.sum("n_points").alias("n_points"),
            F.sum(covered_minutes).alias("covered_minutes"),
        )
        .drop("_run")
    )
