"""Time series fault detection per facility: reporting gaps, stuck counters and spikes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayflow.functions.clock import (
    HOUR,
    MINUTE,
    QUARTER_HOUR,
    elapsed,
    is_within_duration,
)
from bayflow.functions.measures import MAX_AGE
from bayflow.operators.quantiles import median_of_array
from bayflow.operators.readings import free_spaces_series, filter_identified
from bayflow.operators.relational import with_columns_evaluated_once
from bayflow.operators.series import (
    reporting_spans,
    run_window,
    runs,
    time_range_frame,
    with_bounded_window_columns,
)
from bayflow.schemas import ID
from bayflow.workspace import checkpoint_dataframe

STUCK_THRESHOLD = 2 * HOUR

SPIKE_WINDOW_RADIUS = QUARTER_HOUR
SPIKE_MIN_POINTS = 5
SPIKE_MIN_SPACES = 20
SPIKE_MIN_MADS = 5


def find_gaps(readings: DataFrame) -> DataFrame:
    """Find each facility's reporting gaps of over 15 minutes, including those still open at the end of the data.

    ``feed_down`` flags gaps during which no readings arrived at all. To detect them, every reading is duplicated
    under a null id that represents the whole feed, and facility gaps are joined to feed gaps on start and end time.
    """
    ids_with_feed = F.explode(F.array(ID, F.lit(None))).alias(ID)
    spans = reporting_spans(readings.select(ids_with_feed, "date"))
    gaps = checkpoint_dataframe(
        spans.select(
            ID, "last_seen", F.lead("started_at").over(run_window()).alias("resumed_at")
        )
    )

    gap_end = F.coalesce("resumed_at", gaps.agg(F.max("last_seen")).scalar())
    facility_gaps = (
        filter_identified(gaps)
        .withColumn("end", gap_end)
        .filter(~is_within_duration("last_seen", "end", MAX_AGE))
    )
    feed_outages = gaps.filter(F.col(ID).isNull()).select(
        "last_seen", F.col("resumed_at").alias("end"), F.lit(True).alias("feed_down")
    )
    return facility_gaps.join(feed_outages, ["last_seen", "end"], "left").select(
        ID,
        "last_seen",
        "resumed_at",
        elapsed("last_seen", "end", MINUTE).alias("minutes"),
        F.col("feed_down").isNotNull().alias("feed_down"),
    )


def stuck_runs(
    readings: DataFrame, stuck_after: timedelta = STUCK_THRESHOLD
) -> DataFrame:
    """Find periods in which an active facility reported a constant free count, excluding periods when it was full."""
    return detect_stuck_runs(free_spaces_series(readings), stuck_after)


def detect_stuck_runs(
    points: DataFrame, stuck_after: timedelta = STUCK_THRESHOLD
) -> DataFrame:
    """Detect stuck runs in series with one ``free`` value per minute. See ``stuck_runs``."""
    constant_runs = runs(points, ["free"], max_gap=MAX_AGE, min_length=stuck_after)
    return constant_runs.filter(F.col("free") > 0).select(
        ID,
        "started_at",
        F.col("last_seen").alias("ended_at"),
        "free",
        "n_points",
        elapsed("started_at", "last_seen", MINUTE).alias("minutes"),
    )


def spikes(readings: DataFrame) -> DataFrame:
    """Find outliers with a Hampel filter over a centred 30-minute window, whose median can replace them.

    An outlier differs from the median by more than 20 spaces and more than five median absolute deviations. With one
    point per minute, a window contains at most 31 values.
    """
    return detect_spikes(free_spaces_series(readings))


def detect_spikes(points: DataFrame) -> DataFrame:
    """Detect spikes in series with one ``free`` value per minute. See ``spikes``."""
    windowed = with_bounded_window_columns(
        points,
        lambda window: {
            "around": F.collect_list("free").over(
                time_range_frame(window, SPIKE_WINDOW_RADIUS, SPIKE_WINDOW_RADIUS)
            )
        },
        before=SPIKE_WINDOW_RADIUS,
        after=SPIKE_WINDOW_RADIUS,
    )
    free = F.col("free")
    median = F.col("local_median")
    # The median lies between the min and max, so filtering on the range rules out most points without sorting.
    candidates = windowed.withColumn(
        "n_points", F.array_size("around").cast("bigint")
    ).filter(
        (F.col("n_points") >= SPIKE_MIN_POINTS)
        & (
            F.array_max("around").cast("bigint") - F.array_min("around")
            > SPIKE_MIN_SPACES
        )
    )
    deviating = _with_median(candidates, F.col("around"), "local_median").filter(
        F.abs(free - median) > SPIKE_MIN_SPACES
    )
    with_mad = _with_median(
        deviating,
        F.transform("around", lambda value: F.abs(value - median)),
        "local_mad",
    )
    is_spike = F.abs(free - median) > SPIKE_MIN_MADS * F.col("local_mad")
    return with_mad.filter(is_spike).select(
        ID, "date", "free", "n_points", "local_median", "local_mad"
    )


def _with_median(df: DataFrame, values: Column, output_col: str) -> DataFrame:
    with_sorted_values = with_columns_evaluated_once(
        df, {"ordered": F.sort_array(values)}
    )
    return with_sorted_values.withColumn(
        output_col, median_of_array(F.col("ordered"))
    ).drop("ordered")
