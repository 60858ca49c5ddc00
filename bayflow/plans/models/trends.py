"""Long-term demand trends and adaptive baselines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayflow.functions.clock import HOUR, floor_time, utc_day, utc_hour
from bayflow.functions.measures import clamp_non_negative, zero_if_negligible
from bayflow.operators.readings import clamped_percent_free, filter_has_availability
from bayflow.operators.smoothing import exponential_smoothing
from bayflow.schemas import AVAILABILITY, ID

MIN_TREND_DAYS = 3
ADAPTATION_WEIGHT = 0.3


def adaptive_baseline(
    readings: DataFrame, weight: float = ADAPTATION_WEIGHT
) -> DataFrame:
    """Exponentially smooth mean availability across days per facility and hour of day, with factor ``weight``."""
    hourly_means = (
        filter_has_availability(readings)
        .groupBy(ID, floor_time("date", HOUR).alias("hour_start"))
        .agg(F.avg(clamp_non_negative(AVAILABILITY)).alias("observed"))
        .withColumn("hour_of_day", utc_hour("hour_start"))
    )
    smoothed = exponential_smoothing(
        hourly_means, [ID, "hour_of_day"], "hour_start", "observed", weight
    )
    return smoothed.select(
        ID,
        "hour_start",
        "observed",
        F.col("previous_level").alias("expected"),
        "level",
        "n_earlier",
    )


def fit_linear_trends(readings: DataFrame) -> DataFrame:
    """Fit a least-squares line to each facility's daily percent free; ``slope`` is in percentage points per day."""
    daily_means = (
        clamped_percent_free(readings)
        .groupBy(ID, utc_day("date").alias("day"))
        .agg(F.avg("percent").alias("percent"))
    )
    epoch_day = F.unix_date("day")
    fits = daily_means.groupBy(ID).agg(
        F.count("*").alias("n_days"),
        F.avg("percent").alias("mean_percent"),
        zero_if_negligible(F.regr_slope("percent", epoch_day)).alias("slope"),
        F.try_divide(F.var_pop(epoch_day), F.var_pop("percent")).alias(
            "variance_ratio"
        ),
    )
    slope = F.col("slope")
    r_squared = F.when(slope == 0, 0.0).otherwise(
        F.least(slope * slope * F.col("variance_ratio"), F.lit(1.0))
    )
    return (
        fits.filter(F.col("n_days") >= MIN_TREND_DAYS)
        .withColumn("r_squared", r_squared)
        .drop("variance_ratio")
    )
