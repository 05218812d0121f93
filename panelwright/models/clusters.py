"""Cluster areas by their profiles using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.errors import DataError
from panelwright.storage.workspace import materialise

MAX_STARTS = 10
MAX_ITERATIONS = 500
CENTRE_TOLERANCE = 3e-4


def _assign_clusters(profiles: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Add a ``cluster`` column with ``n_clusters`` arbitrary labels, or fewer if there are fewer distinct profiles."""
    distinct_df = profiles.groupBy("profile").agg(F.count("*").alias("n_areas"))
    if distinct_df.limit(n_clusters + 1).count() <= n_clusters:
        return profiles.withColumn("cluster", F.col("profile"))

    features = array_to_vector(F.col("profile"))
    # MLlib may return fewer clusters than requested. Retry with random initialisation on distinct profiles, which rarely does.
    for attempt in range(MAX_STARTS):
        model = KMeans(
            k=n_clusters,
            weightCol="n_areas",
            predictionCol="cluster",
            initMode="random" if attempt else "k-means||",
            maxIter=MAX_ITERATIONS,
            tol=CENTRE_TOLERANCE,
            seed=seed + attempt,
        ).fit(distinct_df.withColumn("features", features))
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return model.transform(profiles.withColumn("features", features))
    raise DataError(f"Found no {n_clusters} non-empty clusters in {MAX_STARTS} starts.")


def cluster_areas(profiles: DataFrame, n_clusters: int = 6, seed: int = 0) -> DataFrame:
    """Return each area's cluster, numbered from 1 by smallest area code, and its distance to the centroid."""
    assignments_df = _assign_clusters(
        materialise(profiles.select("ref_area", "profile")), n_clusters, seed
    )
    mean_profile = vector_to_array(Summarizer.mean(array_to_vector(F.col("profile"))))
    centroids_df = (
        assignments_df.groupBy("cluster")
        .agg(mean_profile.alias("centre"), F.min("ref_area").alias("first_area"))
        .withColumn(
            "cluster_no", F.row_number().over(Window.orderBy("first_area")).cast("long")
        )
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # The centroids are small enough to broadcast: one row per cluster.
    return assignments_df.join(F.broadcast(centroids_df), "cluster").select(
        "ref_area", "cluster_no", distance.alias("distance")
    )
