"""Week-ahead forecast of hourly percent free, backtested on the archive's last week."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayflow.functions.clock import DAY, HOUR, LOCAL_ZONE, floor_time, shift_time
from bayflow.functions.measures import clamp_percent
from bayflow.operators.readings import clamped_percent_free, start_of_last_days
from bayflow.plans.models.seasonal import (
    TEST_DAYS,
    leave_one_out_count,
    hierarchical_mean,
    with_calendar_features,
)
from bayflow.schemas import ID
from bayflow.workspace import checkpoint_dataframe

log = logging.getLogger(__name__)

INTERVAL_COVERAGE = 0.8
PRIOR_PERCENT = 50.0

# Groups of similar hours, from coarse to fine, each with its prior weight. See hierarchical_mean.
_PEER_GROUP_KEY = (ID, "local_hour", "is_weekend")
_SHRINKAGE_LEVELS = (
    ((ID,), 1.0),
    ((ID, "local_hour"), 0.1),
    (_PEER_GROUP_KEY, 0.25),
    ((*_PEER_GROUP_KEY, "weekday"), 4.0),
)

# Errors are calibrated separately for hours with 0, 1, 2, and 3 or more other training rows in their peer group.
_SUPPORT_CLASSES = range(4)
# Each facility's mean error is shrunk towards this prior, in percentage points, weighted as one day of hourly errors.
_PRIOR_ERROR = 5.0
_PRIOR_ERROR_WEIGHT = 24.0


def backtest(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Forecast each facility hour of the last seven days from earlier data, with an 80% prediction interval.

    The forecast is the facility's seasonal mean for the local hour and day type. The interval is calibrated on
    leave-one-out training errors, scaled by the facility's typical error. These errors don't capture drift, so the
    model is first validated on the last training week and the interval is widened to correct any undercoverage.
    """
    test_start = start_of_last_days(readings, TEST_DAYS)
    by_hour = clamped_percent_free(readings).groupBy(
        ID, floor_time("date", HOUR).alias("hour_start")
    )
    hours = checkpoint_dataframe(
        with_calendar_features(
            by_hour.agg(F.avg("percent").alias("actual_percent")), zone
        )
    )
    predicted = F.col("predicted_percent")

    validation = _compute_forecasts(
        hours.filter(F.col("hour_start") < test_start),
        shift_time(test_start, -TEST_DAYS * DAY),
    )
    error_ratio_quantile = F.percentile_approx(
        F.try_divide(F.abs(F.col("actual_percent") - predicted), "margin"),
        INTERVAL_COVERAGE,
        1000,
    )
    margin_scale = max(1.0, validation.agg(error_ratio_quantile).first()[0] or 1.0)

    # With no training errors to calibrate on, the interval spans 80% of the full scale.
    margin = F.coalesce(
        margin_scale * F.col("margin"), F.lit(100 * INTERVAL_COVERAGE / 2)
    )
    bounds = {
        "low_percent": clamp_percent(predicted - margin),
        "high_percent": clamp_percent(predicted + margin),
    }
    forecasts = _compute_forecasts(hours, test_start).withColumns(bounds).drop("margin")
    log.info("Week-ahead backtest: %s", scores(forecasts))
    return forecasts


def _compute_forecasts(hours: DataFrame, test_start: Column) -> DataFrame:
    """Forecast the hours from ``test_start`` onwards from earlier ones, with a ``margin`` based on training errors."""
    is_test = F.col("hour_start") >= test_start
    actual = F.col("actual_percent")
    predicted = F.col("predicted_percent")
    baseline = F.coalesce(
        F.avg("known").over(Window.partitionBy(ID)), F.lit(PRIOR_PERCENT)
    )
    fitted = checkpoint_dataframe(
        hours.withColumn("known", F.when(~is_test, actual))
        .select(
            ID,
            "hour_start",
            actual,
            baseline.alias("baseline_percent"),
            clamp_percent(
                hierarchical_mean("known", _SHRINKAGE_LEVELS, F.lit(PRIOR_PERCENT))
            ).alias("predicted_percent"),
            F.least(
                leave_one_out_count("known", _PEER_GROUP_KEY),
                F.lit(_SUPPORT_CLASSES[-1]),
            )
            .cast("int")
            .alias("support"),
        )
        .withColumn("error", F.when(~is_test, F.abs(actual - predicted)))
        .withColumn(
            "typical_error",
            hierarchical_mean(
                "error", [((ID,), _PRIOR_ERROR_WEIGHT)], F.lit(_PRIOR_ERROR)
            ),
        )
    )
    return (
        fitted.filter(is_test)
        .withColumn("margin", _interval_half_width(fitted))
        .drop("support", "error", "typical_error")
    )


def _interval_half_width(fitted: DataFrame) -> Column:
    """Return the half-width of the prediction interval, or null if there are no training errors to calibrate on."""
    relative_error_quantile = F.percentile_approx(
        F.col("error") / F.col("typical_error"), INTERVAL_COVERAGE, 1000
    )
    factors = dict(fitted.rollup("support").agg(relative_error_quantile).collect())
    class_factors = [
        F.lit(factors.get(support) or factors.get(None)).cast("double")
        for support in _SUPPORT_CLASSES
    ]
    return F.get(F.array(*class_factors), "support") * F.col("typical_error")


def scores(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute errors of the forecast and baseline, and the prediction interval coverage."""
    actual = F.col("actual_percent")
    return (
        forecasts.agg(
            F.avg(F.abs(actual - F.col("predicted_percent"))).alias("error"),
            F.avg(F.abs(actual - F.col("baseline_percent"))).alias("baseline_error"),
            F.avg(
                actual.between(F.col("low_percent"), F.col("high_percent")).cast("int")
            ).alias("coverage"),
        )
        .first()
        .asDict()
    )
