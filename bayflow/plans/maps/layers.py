"""GeoJSON layers that a web map can render directly, with one document per day and hour.

Each document has one feature per line; the first line also opens the FeatureCollection and the last closes it. This
lets a layer be written and read line by line, without loading it fully into memory.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bayflow.functions.geo import has_valid_position
from bayflow.plans.maps.points import build_labelled_points
from bayflow.schemas import AVAILABILITY, ID
from bayflow.sources.commits import CommitLog

LAYER_KEY = ("jour", "heure")

_GEOJSON_PREFIX = '{"type":"FeatureCollection","features":['
_GEOJSON_SUFFIX = "]}"
_FEATURE_SCHEMA = (
    "geometry struct<coordinates: array<double>>, "
    f"properties struct<{ID}: bigint, nom: string, {AVAILABILITY}: bigint, label: string>"
)


def export_layers(hourly_df: DataFrame, path: str) -> str:
    """Write all layers, replacing the previous export, and return the directory containing the ``jour`` partitions."""
    point = F.struct(
        F.lit("Point").alias("type"),
        F.array("longitude", "latitude").alias("coordinates"),
    )
    properties = F.struct(ID, "nom", AVAILABILITY, "label")
    feature = F.struct(
        F.lit("Feature").alias("type"),
        point.alias("geometry"),
        properties.alias("properties"),
    )
    layer_window = Window.partitionBy(*LAYER_KEY).orderBy(ID)
    line = F.concat(
        F.when(F.lag(ID).over(layer_window).isNull(), _GEOJSON_PREFIX).otherwise(""),
        F.to_json(feature, {"ignoreNullFields": "false"}),
        F.when(F.lead(ID).over(layer_window).isNull(), _GEOJSON_SUFFIX).otherwise(","),
    )
    spark = hourly_df.sparkSession
    # Set the partition count explicitly, because write cost depends on file count as much as on row count.
    points = build_labelled_points(hourly_df.filter(has_valid_position())).repartition(
        spark.sparkContext.defaultParallelism, *LAYER_KEY
    )
    lines = (
        points.withColumn("line", line)
        .sortWithinPartitions(*LAYER_KEY, ID)
        .select(*LAYER_KEY, "line")
    )
    with CommitLog(spark, path).replacing() as version_dir:
        lines.write.option("maxRecordsPerFile", 0).partitionBy(*LAYER_KEY).text(
            version_dir
        )
    return version_dir


def read_layers(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest export as one row per feature; ``is_first`` and ``is_last`` flag its position in the document."""
    lines = spark.read.text(CommitLog(spark, path).latest())
    # An empty export has no partition directories to infer these columns from.
    lines = lines.withColumns(
        {
            name: (F.col(name) if name in lines.columns else F.lit(None)).cast("int")
            for name in LAYER_KEY
        }
    )
    line = F.col("value")
    is_first = line.startswith(_GEOJSON_PREFIX)
    is_last = ~line.endswith(",")
    # The JSON parser ignores text after the feature, so only the prefix needs stripping.
    feature = F.from_json(
        F.substr(line, F.when(is_first, len(_GEOJSON_PREFIX) + 1).otherwise(1)),
        _FEATURE_SCHEMA,
    )
    features = lines.select(
        *LAYER_KEY,
        is_first.alias("is_first"),
        is_last.alias("is_last"),
        feature.alias("feature"),
    )
    coordinates = F.col("feature.geometry.coordinates")
    position_cols = [
        F.get(coordinates, 0).alias("longitude"),
        F.get(coordinates, 1).alias("latitude"),
    ]
    return features.select(
        *LAYER_KEY, "is_first", "is_last", "feature.properties.*", *position_cols
    )


def build_layer_index(features: DataFrame) -> DataFrame:
    """Return one row per layer with its feature count, first and last feature, bounding box and total availability."""
    is_first = F.col("is_first")
    is_last = F.col("is_last")
    return features.groupBy(*LAYER_KEY).agg(
        F.count("*").alias("n_points"),
        F.max(F.when(is_first, F.col(ID))).alias("first_id"),
        F.max(F.when(is_last, F.col(ID))).alias("last_id"),
        F.max(F.when(is_first, F.col("label"))).alias("first_label"),
        F.min("longitude").alias("west"),
        F.min("latitude").alias("south"),
        F.max("longitude").alias("east"),
        F.max("latitude").alias("north"),
        F.try_sum(AVAILABILITY).alias("total_disponibilite"),
    )
