"""Queries that train and evaluate the models on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from bayflow.plans.models import clusters, full_risk, imputation, trends, week_ahead
from bayflow.sources.dataset import archive_readings, hourly_means
from bayflow.workspace import new_scratch_path


def adaptive_hourly_baseline(
    spark: SparkSession, data_dir: str, weight: float = trends.ADAPTATION_WEIGHT
) -> DataFrame:
    """Compute an exponentially smoothed availability baseline per facility and hour of day over the archive.

    ``expected`` is the baseline from earlier days, and ``level`` is the baseline after updating it with ``observed``
    using smoothing factor ``weight``. No row depends on later data.
    """
    return trends.adaptive_baseline(archive_readings(spark, data_dir), weight)


def facility_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each facility's daily percent free.

    ``slope`` is in percentage points per day, so a negative value means growing demand. ``r_squared`` measures
    goodness of fit. Facilities need at least three days of data.
    """
    return trends.fit_linear_trends(archive_readings(spark, data_dir))


def week_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-ahead forecasts of hourly percent free alongside actuals for the archive's last week.

    The model trains only on the days before that week. ``low_percent`` and ``high_percent`` bound a nominal 80%
    prediction interval, and ``baseline_percent``, the facility's mean, is the benchmark.
    """
    return week_ahead.backtest(archive_readings(spark, data_dir))


def full_risk_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability of filling up in the next hour alongside outcomes for the archive's last week.

    Each row is a facility hour that was never full; ``became_full`` indicates whether the facility filled up in the
    next hour. The model trains only on the days before that week.
    """
    return full_risk.backtest(archive_readings(spark, data_dir))


def usage_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster facilities by their daily usage profile.

    ``profile`` is the mean percent free in each of the 24 hours, and ``distance`` measures how atypical a facility is
    of its ``cluster``. The mean profile and size of each cluster are written to a table.
    """
    return clusters.cluster_profiles(
        clusters.day_shapes(archive_readings(spark, data_dir)),
        new_scratch_path(spark, "clusters"),
    )


def impute_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the hourly table, holding out 10% of the observed cells for evaluation.

    Every facility gets a row for every day and hour in the table. ``completed`` is the ``observed`` mean where
    available, and the ``estimate`` otherwise.
    """
    return imputation.impute_hourly_table(
        hourly_means(spark, data_dir), new_scratch_path(spark, "completed")
    ).drop("estimated")
