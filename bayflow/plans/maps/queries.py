"""Map and proximity reports, run against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from bayflow.plans.maps import layers, neighbours, points
from bayflow.plans.maps.chain import run_pipeline
from bayflow.sources import dataset
from bayflow.workspace import new_scratch_path


def map_points_report(
    spark: SparkSession, data_dir: str, day: int = 27, hour: int = 10
) -> DataFrame:
    """Return a labelled point for each facility with coordinates, for the given day of the month and hour.

    The mean is rounded to whole spaces using half-even rounding. A facility with no name or mean is still included,
    with a null ``label``.
    """
    return points.map_points(dataset.hourly_means(spark, data_dir), day, hour)


def snapshots_to_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the API responses through the feed, archive and hourly table to build map points for every hour.

    Each stage writes its output and the next one reads it back, so this is also an end-to-end check of a deployment.
    Returns the same columns as ``map_points_report``, plus day and hour.
    """
    return run_pipeline(
        dataset.api_snapshots(spark, data_dir), new_scratch_path(spark, "chain")
    ).points


def map_layers_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a GeoJSON layer for every day and hour, and summarise the written documents.

    Returns one row per layer, with its feature count, first and last feature, bounding box for zooming and total
    availability. Facilities with invalid coordinates are excluded.
    """
    path = new_scratch_path(spark, "layers")
    layers.export_layers(dataset.hourly_means(spark, data_dir), path)
    return layers.build_layer_index(layers.read_layers(spark, path))


def map_heat_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum mean availability per heatmap cell at three zoom levels.

    Returns one row per day, hour and non-empty cell of a grid with 2, 16 or 128 cells per degree. ``best_id`` is the
    facility with the most free spaces in the cell.
    """
    return points.aggregate_heatmap_cells(dataset.hourly_means(spark, data_dir))


def nearest_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's three nearest neighbours.

    These are the candidates for its signage. Uses the latest valid positions in the live table and a search radius
    of two kilometres.
    """
    return neighbours.find_nearest_facilities(dataset.live_readings(spark, data_dir))


def overflow_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest available alternative for each time a facility was full.

    Returns one row per facility and minute with no free spaces. The alternative is the nearest facility within a
    kilometre that had at least ten free spaces at that time, or null if there was none.
    """
    return neighbours.find_diversions(dataset.archive_readings(spark, data_dir))


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of hourly availability between nearby facilities.

    Returns one row per pair at most a kilometre apart with twelve or more hours in common. A negative ``correlation``
    means one tends to have free spaces when the other doesn't; it is null if either series is constant.
    """
    return neighbours.compute_neighbour_correlations(
        dataset.hourly_means(spark, data_dir)
    )


def parking_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group facilities into districts by walking distance.

    Facilities within 400 metres are linked, and each connected component is a district, identified by its lowest id.
    Returns one row per facility, with its link count and its district's size and capacity.
    """
    return neighbours.group_into_districts(dataset.live_readings(spark, data_dir))
