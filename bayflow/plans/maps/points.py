"""Labelled points and heatmap cells for the map."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayflow.functions.geo import has_valid_position
from bayflow.functions.labels import marker_label, round_spaces
from bayflow.functions.measures import clamp_non_negative, is_finite
from bayflow.schemas import AVAILABILITY, ID, MEAN, NAME

# Cells of roughly 50 km, 7 km and 900 m.
ZOOM_LEVELS = (2, 16, 128)

_CELL_AXES = {"cell_x": "longitude", "cell_y": "latitude"}


def build_labelled_points(hourly_df: DataFrame) -> DataFrame:
    """Build a labelled point for each hourly row with non-null coordinates, rounding its mean to whole spaces."""
    located = hourly_df.filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    points = located.select(
        "jour",
        "heure",
        ID,
        F.col(NAME).alias("nom"),
        "latitude",
        "longitude",
        round_spaces(MEAN).alias(AVAILABILITY),
    )
    return points.withColumn(
        "label", marker_label(F.col("nom"), F.col("heure"), F.col(AVAILABILITY))
    )


def map_points(hourly_df: DataFrame, day: int, hour: int) -> DataFrame:
    """Return the labelled points for the given day of the month and hour."""
    return build_labelled_points(
        hourly_df.filter((F.col("jour") == day) & (F.col("heure") == hour))
    ).drop("jour", "heure")


def aggregate_heatmap_cells(
    hourly_df: DataFrame, zoom_levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Return the facility count, total free spaces and most available facility per day, hour, zoom level and cell."""
    zoom = F.col("cells_per_degree")
    cell_cols = [
        F.floor(F.col(name) * zoom).cast("int").alias(axis)
        for axis, name in _CELL_AXES.items()
    ]
    return (
        hourly_df.filter(has_valid_position() & is_finite(MEAN))
        .withColumn("cells_per_degree", F.explode(F.lit(list(zoom_levels))))
        .groupBy("jour", "heure", zoom, *cell_cols)
        .agg(
            F.count("*").alias("n_facilities"),
            F.sum(clamp_non_negative(MEAN)).alias("total_free"),
            F.min_by(ID, F.struct(-F.col(MEAN), ID)).alias("best_id"),
        )
    )
