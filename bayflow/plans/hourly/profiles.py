"""Hourly availability profiles for a facility's daily chart."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bayflow.functions.clock import HOURS_OF_DAY
from bayflow.functions.measures import finite_or_null
from bayflow.schemas import ID, MEAN, NAME


def day_profile(hourly_means: DataFrame, name: str, day: int) -> DataFrame:
    """Return hourly mean availability on one day of the month for the facilities with exactly this name.

    Rows are sorted in chart order and numbered by ``position``. Missing hours are not filled in.
    """
    points = hourly_means.filter((F.col("jour") == day) & (F.col(NAME) == name)).select(
        "heure", ID, MEAN
    )
    n_preceding = F.sum("count").over(Window.orderBy("heure")) - F.col("count")
    hour_offsets = (
        points.groupBy("heure").count().select("heure", n_preceding.alias("n_earlier"))
    )
    position = F.col("n_earlier") + F.row_number().over(
        Window.partitionBy("heure").orderBy(ID)
    )
    return (
        points.join(hour_offsets, "heure")
        .select(*points.columns, position.alias("position"))
        .orderBy("position")
    )


def day_profiles(hourly_means: DataFrame) -> DataFrame:
    """Build an array of 24 hourly means per facility and day, with the hours of lowest and highest availability."""
    hour, mean = F.col("heure"), finite_or_null(MEAN)
    profiles = (
        hourly_means.filter(hour.between(HOURS_OF_DAY[0], HOURS_OF_DAY[-1]))
        .groupBy(ID, "jour")
        .agg(
            F.max_by(NAME, F.when(F.col(NAME).isNotNull(), hour)).alias(NAME),
            F.array(*[F.max(F.when(hour == h, mean)) for h in HOURS_OF_DAY]).alias(
                "profile"
            ),
            F.count(mean).cast("int").alias("n_hours"),
        )
    )
    extremes = {
        "tightest_hour": F.array_min("profile"),
        "emptiest_hour": F.array_max("profile"),
    }
    return profiles.withColumns(
        {
            name: (F.array_position("profile", value) - 1).cast("int")
            for name, value in extremes.items()
        }
    )
