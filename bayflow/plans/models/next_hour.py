"""Next-hour model: predicts the change in percent free from the end of one hour to the mean of the next."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayflow.functions.clock import HOUR, LOCAL_ZONE, floor_time, shift_time
from bayflow.functions.measures import clamp_percent
from bayflow.operators.readings import clamped_percent_free
from bayflow.plans.models.seasonal import (
    in_last_quarter,
    shrunk_mean,
    with_calendar_features,
)
from bayflow.schemas import ID
from bayflow.sources.commits import CommitLog
from bayflow.sources.files import HadoopFileSystem

_PRIOR_WEIGHT = 0.5


def build_hour_pairs(readings: DataFrame) -> DataFrame:
    """Return ``current_percent``, ``closing_percent`` and the next hour's ``next_percent`` per facility and hour.

    ``current_percent`` is null when only the following hour has readings.
    """
    return compute_pair_means(pair_sums(readings))


def pair_sums(readings: DataFrame) -> DataFrame:
    """Compute the sums and counts for ``build_hour_pairs``, which are additive across batches.

    Each reading contributes to its own hour and to the previous one.
    """
    hour = floor_time("date", HOUR)
    percents = clamped_percent_free(readings).withColumn(
        "hour_start", F.explode(F.array(hour, shift_time(hour, -HOUR)))
    )
    in_first_hour = F.col("date") < shift_time("hour_start", HOUR)
    conditions = {
        "current": in_first_hour,
        "closing": in_first_hour & in_last_quarter(),
        "next": ~in_first_hour,
    }
    return percents.groupBy(ID, "hour_start").agg(
        *[
            F.sum(F.when(condition, F.col("percent"))).alias(f"total_{part}")
            for part, condition in conditions.items()
        ],
        *[
            F.count_if(condition).alias(f"n_{part}")
            for part, condition in conditions.items()
        ],
    )


def compute_pair_means(sums: DataFrame) -> DataFrame:
    """Convert ``pair_sums`` output to the means returned by ``build_hour_pairs``.

    ``closing_percent`` falls back to the hourly mean when the last 15 minutes have no readings.
    """
    current_percent, closing_percent, next_percent = (
        F.try_divide(f"total_{part}", f"n_{part}")
        for part in ("current", "closing", "next")
    )
    return sums.select(
        ID,
        "hour_start",
        current_percent.alias("current_percent"),
        F.coalesce(closing_percent, current_percent).alias("closing_percent"),
        next_percent.alias("next_percent"),
    )


@dataclass(frozen=True)
class NextHourModel:
    """Expected change in percent free per facility and local hour, for workdays and weekends.

    The model grows with the number of facilities, so it is joined as a DataFrame and never collected to the driver.
    """

    steps: DataFrame
    zone: str

    @classmethod
    def train(cls, readings: DataFrame, zone: str = LOCAL_ZONE) -> "NextHourModel":
        step = F.col("next_percent") - F.col("closing_percent")
        pooled_mean = shrunk_mean(F.sum(step), F.count(step), F.lit(0.0), _PRIOR_WEIGHT)
        step_cols = {
            "workday_step": F.when(~F.col("is_weekend"), step),
            "weekend_step": F.when(F.col("is_weekend"), step),
        }
        mean_steps = [
            shrunk_mean(F.sum(col), F.count(col), pooled_mean, _PRIOR_WEIGHT).alias(
                name
            )
            for name, col in step_cols.items()
        ]
        return cls(
            with_calendar_features(build_hour_pairs(readings), zone)
            .groupBy(ID, "local_hour")
            .agg(*mean_steps),
            zone,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NextHourModel":
        version_path = CommitLog(spark, path).latest()
        return cls(
            spark.read.parquet(f"{version_path}/steps"),
            HadoopFileSystem(spark).read_text(f"{version_path}/zone"),
        )

    def save(self, path: str) -> None:
        """Save the model, replacing any previous version. A running stream keeps the version it loaded."""
        spark = self.steps.sparkSession
        with CommitLog(spark, path).replacing() as version_path:
            self.steps.write.parquet(f"{version_path}/steps")
            HadoopFileSystem(spark).write_text(f"{version_path}/zone", self.zone)

    def forecast(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_percent`` to ``build_hour_pairs`` rows. Predict no change for unseen facilities."""
        hours = with_calendar_features(
            pairs.filter(F.col("current_percent").isNotNull()), self.zone
        )
        step = F.when(F.col("is_weekend"), F.col("weekend_step")).otherwise(
            F.col("workday_step")
        )
        predicted = clamp_percent(
            F.col("closing_percent") + F.coalesce(step, F.lit(0.0))
        )
        return hours.join(self.steps, [ID, "local_hour"], "left").select(
            *pairs.columns, predicted.alias("predicted_percent")
        )
