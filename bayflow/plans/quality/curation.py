"""Clean the raw archive into one time series per physical facility, flagging every correction."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayflow.functions.clock import DAY, MINUTE, floor_time, period_number
from bayflow.operators.readings import filter_has_capacity
from bayflow.operators.relational import broadcast_if_small, observe_metrics
from bayflow.operators.series import periods_between
from bayflow.plans.quality.faults import detect_spikes, detect_stuck_runs
from bayflow.plans.register.identity import resolve_identities
from bayflow.schemas import CAPACITY, FREE, ID
from bayflow.sizing import bounded_tasks
from bayflow.sources.tables import save_result
from bayflow.workspace import checkpoint_dataframe

log = logging.getLogger(__name__)

QUALITY_FLAGS = ("stuck", "spike", "clamped", "ok")


@dataclass(frozen=True)
class CurationResult:
    """Both output tables as read back from storage, the number of dropped readings, and point counts per flag."""

    series: DataFrame = field(repr=False)
    facilities: DataFrame = field(repr=False)
    n_left_out: int
    per_flag: dict[str, int]


def curate(readings: DataFrame, path: str) -> CurationResult:
    """Overwrite two tables under ``path``: the cleaned ``series``, and ``facilities``, which maps ids to facilities."""
    with bounded_tasks(readings):
        id_mapping = resolve_identities(readings).select(
            ID, F.col("group_id").alias("facility_id")
        )
        facilities = save_result(id_mapping, f"{path}/facilities")
        points = checkpoint_dataframe(_downsample_to_minutes(readings, facilities))
        repaired, get_flag_counts = observe_metrics(
            _repair_points(points),
            **{flag: F.count_if(F.col("flag") == flag) for flag in QUALITY_FLAGS},
        )
        series = save_result(repaired, f"{path}/series")
    n_used = points.agg(F.sum("n_rows")).first()[0] or 0
    result = CurationResult(
        series, facilities, readings.count() - n_used, get_flag_counts()
    )
    log.info("Curated series: %s", result)
    return result


def _downsample_to_minutes(readings: DataFrame, facilities: DataFrame) -> DataFrame:
    """Keep the reading with the fewest free spaces per facility and minute.

    Readings are pre-aggregated by id and minute before the join to limit skew from high-volume ids.
    """
    state = F.struct(F.col(FREE).alias("free"), F.col(CAPACITY).alias("capacity"))
    per_id = (
        filter_has_capacity(readings)
        .groupBy(ID, floor_time("date", MINUTE).alias("date"))
        .agg(F.min(state).alias("state"), F.count("*").alias("n_rows"))
    )
    return (
        per_id.join(broadcast_if_small(facilities), ID)
        .groupBy(F.col("facility_id").alias(ID), "date")
        .agg(F.min("state").alias("state"), F.sum("n_rows").alias("n_rows"))
        .select(ID, "date", "state.*", "n_rows")
    )


def _repair_points(points: DataFrame) -> DataFrame:
    """Null out stuck values, replace spikes with the local median, clamp to [0, capacity] and flag each point.

    The range join includes the day as a join key, so each point is compared with at most 12 stuck runs.
    """
    counts = points.select(ID, "date", "free")
    days = periods_between(
        period_number("started_at", DAY), period_number("ended_at", DAY)
    )
    stuck_runs = detect_stuck_runs(counts).select(
        F.col(ID).alias("stuck_id"), "started_at", "ended_at", days.alias("day")
    )
    join_conditions = [
        F.col(ID) == F.col("stuck_id"),
        period_number("date", DAY) == F.col("day"),
        F.col("date").between(F.col("started_at"), F.col("ended_at")),
    ]
    spike_medians = detect_spikes(counts).select(ID, "date", "local_median")

    is_stuck = F.col("stuck_id").isNotNull()
    estimate = F.coalesce("local_median", "free")
    clamped = F.least(F.greatest(estimate, F.lit(0.0)), F.col("capacity"))
    is_spike = F.col("local_median").isNotNull()
    flag = (
        F.when(is_stuck, "stuck")
        .when(is_spike, "spike")
        .when(clamped != estimate, "clamped")
    )
    return (
        points.join(spike_medians, [ID, "date"], "left")
        .join(stuck_runs, join_conditions, "left")
        .select(
            F.col(ID).alias("facility_id"),
            "date",
            F.col("free").alias("raw_free"),
            "capacity",
            flag.otherwise("ok").alias("flag"),
            F.when(~is_stuck, clamped).alias("free"),
        )
    )
