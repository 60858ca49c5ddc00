"""Impute missing values in the hourly table so that charts and maps have no gaps."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayflow.functions.measures import finite_or_null, is_finite
from bayflow.plans.models.seasonal import hierarchical_mean, shrunk_mean
from bayflow.schemas import ID, MEAN
from bayflow.sources.tables import save_result

log = logging.getLogger(__name__)

# Hold out one in every N observed cells to measure the model's error.
HOLDOUT_MODULUS = 10

# (grouping key, prior weight) pairs, from coarsest to finest: see hierarchical_mean.
_SHRINKAGE_LEVELS = (((ID,), 0.01), ((ID, "heure"), 0.1))
# Maps a maximum offset in hours to the weight given to same-day residuals within that offset.
_NEIGHBOUR_WEIGHTS = {1: 1.0, 3: 0.15}
_NEIGHBOUR_PRIOR_WEIGHT = 0.7


def impute_hourly_table(hourly_df: DataFrame, path: str) -> DataFrame:
    """Save and return a cell for every facility at every observed day and hour; ``estimated`` flags imputed cells.

    Each estimate is the facility's baseline mean for that hour, adjusted by the residuals of neighbouring hours on
    the same day. Every step operates within one facility's month of data.
    """
    observed_df = hourly_df.filter(is_finite(MEAN)).select(
        ID, "jour", "heure", F.col(MEAN).alias("observed")
    )
    holdout_key = sum(F.col(name) % HOLDOUT_MODULUS for name in (ID, "jour", "heure"))
    observed = F.col("observed")
    cells = (
        _densify_hourly_grid(observed_df)
        .withColumn(
            "held_out", observed.isNotNull() & (holdout_key % HOLDOUT_MODULUS == 0)
        )
        .withColumn("training", F.when(~F.col("held_out"), observed))
        .withColumn(
            "usual", hierarchical_mean("training", _SHRINKAGE_LEVELS, F.lit(0.0))
        )
        .withColumn("departure", F.col("training") - F.col("usual"))
        .withColumn("estimate", F.col("usual") + _neighbour_weighted_mean("departure"))
        .withColumn("estimate", F.coalesce(finite_or_null("estimate"), F.lit(0.0)))
        .withColumns(
            {
                "completed": F.coalesce(observed, "estimate"),
                "estimated": observed.isNull(),
            }
        )
    )
    imputed_df = save_result(cells.drop("training", "usual", "departure"), path)
    log.info("Imputation on held-out cells: %s", scores(imputed_df))
    return imputed_df


def scores(imputed_df: DataFrame) -> dict[str, float | None]:
    """Return the holdout mean absolute error of the estimates and of a per-facility training mean baseline."""
    observed = F.col("observed")
    training_mean = F.avg(F.when(~F.col("held_out"), observed)).over(
        Window.partitionBy(ID)
    )
    holdout_df = imputed_df.withColumn(
        "baseline", F.coalesce(training_mean, F.lit(0.0))
    ).filter("held_out")
    errors = {
        "error": observed - F.col("estimate"),
        "baseline_error": observed - F.col("baseline"),
    }
    return (
        holdout_df.agg(
            *[F.avg(F.abs(error)).alias(name) for name, error in errors.items()]
        )
        .first()
        .asDict()
    )


def _neighbour_weighted_mean(value_col: str) -> Column:
    """Return the weighted mean of ``value_col`` over the hours before and after a cell, shrunk towards 0."""
    day_window = Window.partitionBy(ID, "jour").orderBy(F.col("heure").cast("bigint"))
    weighted_sum = F.lit(0.0)
    total_weight = F.lit(0.0)
    for max_offset, weight in _NEIGHBOUR_WEIGHTS.items():
        for frame in (
            day_window.rangeBetween(-max_offset, -1),
            day_window.rangeBetween(1, max_offset),
        ):
            weighted_sum += weight * F.coalesce(
                F.sum(value_col).over(frame), F.lit(0.0)
            )
            total_weight += weight * F.count(value_col).over(frame)
    return shrunk_mean(weighted_sum, total_weight, F.lit(0.0), _NEIGHBOUR_PRIOR_WEIGHT)


def _densify_hourly_grid(observed_df: DataFrame) -> DataFrame:
    """Return a cell for every facility at every observed day and hour, with nulls for missing observations.

    The cross join is salted: facilities are hashed into buckets, and the days and hours are replicated to each bucket.
    """
    n_buckets = int(observed_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    facilities = (
        observed_df.select(ID)
        .distinct()
        .withColumn("block", F.pmod(F.xxhash64(ID), F.lit(n_buckets)))
    )
    slots = observed_df.select("jour", "heure").distinct()
    replicated_slots = slots.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1).cast("bigint")))
    )
    cells = (
        facilities.repartition(n_buckets, "block")
        .join(replicated_slots, "block")
        .drop("block")
    )
    return cells.join(observed_df, [ID, "jour", "heure"], "left")
