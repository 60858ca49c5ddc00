"""Cluster facilities by daily availability profile, such as office, retail, residential or nightlife."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayflow.functions.clock import HOURS_OF_DAY, utc_hour
from bayflow.operators.readings import clamped_percent_free
from bayflow.operators.relational import broadcast_if_small
from bayflow.schemas import ID
from bayflow.sources.tables import save_result
from bayflow.workspace import checkpoint_dataframe

NUM_CLUSTERS = 4
MIN_HOURS = 12

# k-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def day_shapes(readings: DataFrame) -> DataFrame:
    """Build each facility's 24-hour ``profile`` of mean percent free per UTC hour, mean-imputing missing hours."""
    hourly_means = (
        clamped_percent_free(readings)
        .groupBy(ID, utc_hour("date").alias("hour"))
        .agg(F.avg("percent").alias("percent"))
    )
    means = F.array(
        *[
            F.max(F.when(F.col("hour") == hour, F.col("percent")))
            for hour in HOURS_OF_DAY
        ]
    )
    return (
        hourly_means.groupBy(ID)
        .agg(
            means.alias("means"),
            F.avg("percent").alias("overall"),
            F.count("*").alias("n_hours"),
        )
        .filter(F.col("n_hours") >= MIN_HOURS)
        .select(
            ID,
            F.transform("means", lambda mean: F.coalesce(mean, "overall")).alias(
                "profile"
            ),
        )
    )


def cluster_profiles(
    profiles: DataFrame, centroids_path: str, n_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Add each profile's ``cluster`` and ``distance`` to its centroid, and save the centroids and cluster sizes.

    Produces ``n_clusters`` clusters unless there are fewer distinct profiles, numbered in order of their lowest id.
    """
    labelled = _fill_empty_clusters(
        _run_k_means(checkpoint_dataframe(profiles), n_clusters), n_clusters
    )
    ordered_labels = (
        labelled.groupBy("label")
        .agg(F.min(ID).alias("least_id"))
        .orderBy("least_id")
        .collect()
    )
    cluster_id = (
        F.array_position(
            F.lit([row.label for row in ordered_labels]).cast("array<int>"),
            F.col("label"),
        )
        - 1
    )
    members = labelled.select(ID, "profile", cluster_id.cast("int").alias("cluster"))
    centroids = save_result(
        members.groupBy("cluster").agg(
            F.count("*").alias("n_facilities"), _mean_profile()
        ),
        centroids_path,
    )
    return members.join(broadcast_if_small(centroids), "cluster").select(
        ID, "profile", "cluster", _distance_to_centroid()
    )


def _run_k_means(profiles: DataFrame, n_clusters: int) -> DataFrame:
    """Fit k-means and add each profile's cluster ``label``.

    MLlib fails unless initialisation finds ``k`` distinct profiles, so ``initSteps`` includes a safety margin.
    """
    k = min(n_clusters, profiles.select("profile").distinct().count())
    if k < 2:
        return profiles.withColumn("label", F.lit(0))
    vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
    models = [
        KMeans(k=k, initSteps=k + 1, seed=seed, predictionCol="label").fit(vectors)
        for seed in _SEEDS
    ]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .drop("features")
    )


def _fill_empty_clusters(labelled: DataFrame, n_clusters: int) -> DataFrame:
    """Fill each empty cluster with the profile farthest from its centroid, among clusters whose profiles differ."""
    used_labels = {row.label for row in labelled.select("label").distinct().collect()}
    for unused_label in sorted(set(range(n_clusters)) - used_labels):
        is_mixed = (F.min("profile") < F.max("profile")).alias("is_mixed")
        mixed_clusters = (
            labelled.groupBy("label").agg(_mean_profile(), is_mixed).filter("is_mixed")
        )
        farthest = (
            labelled.join(mixed_clusters, "label")
            .orderBy(_distance_to_centroid().desc(), ID)
            .first()
        )
        if farthest is None:
            break
        new_label = F.when(
            F.col("profile") == F.lit(farthest.profile), unused_label
        ).otherwise(F.col("label"))
        labelled = labelled.withColumn("label", new_label)
    return labelled


def _mean_profile() -> Column:
    return F.array(*[F.avg(F.get("profile", hour)) for hour in HOURS_OF_DAY]).alias(
        "mean_profile"
    )


def _distance_to_centroid() -> Column:
    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda value, mean: (value - mean) * (value - mean)
    )
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
        "distance"
    )
