"""Facility proximity queries for signage, overflow diversions and district planning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bayflow.functions.clock import MICROSECOND, period_number, shift_time
from bayflow.functions.geo import has_valid_position
from bayflow.functions.measures import (
    MAX_AGE,
    MIN_FREE_SPACES,
    clamp_non_negative,
    is_finite,
    zero_if_negligible,
)
from bayflow.operators import proximity
from bayflow.operators.components import with_connected_component
from bayflow.operators.grid import POSITION
from bayflow.operators.range_counts import sum_neighbour_weights, patch
from bayflow.operators.readings import filter_has_free_count
from bayflow.operators.relational import latest_per_key
from bayflow.operators.series import periods_between, with_next_date
from bayflow.schemas import CAPACITY, FREE, ID, MEAN
from bayflow.workspace import checkpoint_dataframe

SIGNPOST_RADIUS_M = 2000
DIVERSION_RADIUS_M = 1000
WALK_RADIUS_M = 400

MIN_SHARED_HOURS = 12


def get_latest_positions(
    df: DataFrame, order_by: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Return each facility's id, position and ``extra_cols`` from its latest row with a valid position, checkpointed."""
    located = df.filter(has_valid_position()).select(
        ID, *order_by, *POSITION, *extra_cols
    )
    return checkpoint_dataframe(latest_per_key(located, [ID], order_by).drop(*order_by))


def find_nearest_facilities(
    live_df: DataFrame, k: int = 3, radius_m: int = SIGNPOST_RADIUS_M
) -> DataFrame:
    """Find each facility's ``k`` nearest neighbours within ``radius_m``, breaking ties by lowest id."""
    facilities = get_latest_positions(live_df, ["date"])
    # Request one extra neighbour, since each facility also matches itself.
    nearest = proximity.find_nearest_neighbours(
        facilities, facilities.withColumnRenamed(ID, "target"), k + 1, radius_m
    )
    rank = F.row_number().over(Window.partitionBy(ID).orderBy("distance_m", "target"))
    return (
        facilities.join(nearest, list(POSITION))
        .filter(F.col("target") != F.col(ID))
        .select(
            ID, rank.alias("place"), F.col("target").alias("neighbour_id"), "distance_m"
        )
        .filter(F.col("place") <= k)
    )


def find_diversions(
    readings: DataFrame, radius_m: int = DIVERSION_RADIUS_M
) -> DataFrame:
    """For each time a facility was full, find the nearest one whose latest fresh reading had enough free spaces."""
    located = filter_has_free_count(readings).filter(has_valid_position())
    full = checkpoint_dataframe(
        _min_free_readings(located.filter(F.col(FREE) <= 0)).drop(FREE)
    )
    # A full facility can't match itself: its availability interval ends before the reading that reports it full.
    available = with_next_date(_min_free_readings(located)).filter(
        F.col(FREE) >= MIN_FREE_SPACES
    )
    intervals = available.select(
        F.struct(ID, FREE).alias("target"),
        *POSITION,
        F.col("date").alias("since"),
        F.least(
            shift_time("next_date", -MICROSECOND), shift_time("date", MAX_AGE)
        ).alias("until"),
    )
    nearest = proximity.find_nearest_neighbours(
        full,
        _get_offers_at_full_times(intervals, full, radius_m),
        1,
        radius_m,
        on=["date"],
    )
    return full.join(nearest, ["date", *POSITION], "left").select(
        ID,
        "date",
        F.col("target")[ID].alias("alternative_id"),
        "distance_m",
        F.col("target")[FREE].alias("alternative_free"),
    )


def _min_free_readings(readings: DataFrame) -> DataFrame:
    """Return the minimum free count and its reported position per facility and date."""
    return (
        readings.groupBy(ID, "date")
        .agg(F.min(F.struct(FREE, *POSITION)).alias("state"))
        .select(ID, "date", "state.*")
    )


def _get_offers_at_full_times(
    intervals: DataFrame, full: DataFrame, radius_m: int
) -> DataFrame:
    """Range join availability intervals to each ``date`` when a facility in their area was full, and checkpoint."""
    full_times = (
        proximity.explode_search_areas(full, radius_m).select("area", "date").distinct()
    )
    periods = periods_between(
        period_number("since", MAX_AGE), period_number("until", MAX_AGE)
    )
    matched = (
        intervals.select(
            "*", proximity.area(radius_m).alias("area"), periods.alias("period")
        )
        .join(
            full_times.withColumn("period", period_number("date", MAX_AGE)),
            ["area", "period"],
        )
        .filter(F.col("date").between(F.col("since"), F.col("until")))
    )
    return checkpoint_dataframe(matched.select("date", *POSITION, "target"))


def compute_neighbour_correlations(
    hourly_df: DataFrame, radius_m: int = DIVERSION_RADIUS_M
) -> DataFrame:
    """Compute the Pearson correlation of hourly means for each pair of facilities within ``radius_m``.

    Means are packed into one small map per facility and day, so each pair joins one row per day instead of per hour.
    """
    facilities = get_latest_positions(hourly_df, ["jour", "heure"])
    nearby = proximity.join_within_radius(
        facilities, facilities.withColumnRenamed(ID, "target"), radius_m
    )
    pairs = nearby.select(
        F.col(ID).alias("id_a"), F.col("target").alias("id_b"), "distance_m"
    )
    means_by_day = (
        hourly_df.filter(is_finite(MEAN))
        .groupBy(ID, "jour")
        .agg(F.map_from_entries(F.collect_list(F.struct("heure", MEAN))).alias("means"))
    )
    shared_hours = (
        pairs.filter(F.col("id_a") < F.col("id_b"))
        .join(means_by_day.toDF("id_a", "jour", "means_a"), "id_a")
        .join(means_by_day.toDF("id_b", "jour", "means_b"), ["id_b", "jour"])
        .select(*pairs.columns, "means_b", F.explode("means_a").alias("heure", "a"))
        .withColumn("b", F.try_element_at("means_b", "heure"))
        .filter(F.col("b").isNotNull())
    )
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return (
        shared_hours.groupBy(*pairs.columns)
        .agg(
            F.count("*").alias("n_hours"),
            F.when(both_vary, zero_if_negligible(pearson)).alias("correlation"),
        )
        .filter(F.col("n_hours") >= MIN_SHARED_HOURS)
    )


def group_into_districts(
    live_df: DataFrame, radius_m: int = WALK_RADIUS_M
) -> DataFrame:
    """Link facilities within ``radius_m`` into districts (connected components), with each district's total capacity.

    Facilities in the same patch (a small grid cell) are all connected, so components are computed on the patch graph,
    whose degree is bounded regardless of facility density.
    """
    facilities = get_latest_positions(live_df, ["date"], CAPACITY)
    sites = checkpoint_dataframe(
        facilities.groupBy(*POSITION).agg(F.count("*").alias("weight"))
    )
    neighbour_weights = checkpoint_dataframe(
        sum_neighbour_weights(sites, radius_m).withColumn("patch", patch(radius_m))
    )
    edges = neighbour_weights.select(
        F.col("patch").alias("a"), F.col("other_patch").alias("b")
    )
    site_degrees = neighbour_weights.groupBy(*POSITION, "patch").agg(
        (F.sum("weight") - 1).alias("n_links")
    )

    members = checkpoint_dataframe(
        facilities.join(
            with_connected_component(site_degrees, "patch", edges), list(POSITION)
        )
    )
    totals = members.groupBy("component").agg(
        F.min(ID).alias("district_id"),
        F.count("*").alias("n_members"),
        F.sum(clamp_non_negative(CAPACITY)).alias("district_capacity"),
    )
    return members.join(totals, "component").select(
        ID, "district_id", "n_links", "n_members", "district_capacity"
    )
