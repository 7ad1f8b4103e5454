"""Cluster zones by their hourly pickup distribution."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.layouts import PICKUP
from farelake.operators.frames import all_not_null
from farelake.runtime.workspace import checkpoint

MIN_ZONE_TRIPS = 20
CLUSTERS = 4

_HOURS = range(24)
_MAX_ITERATIONS = 1_000
_MAX_STARTS = 20


def hourly_profiles(trips: DataFrame, min_trips: int = MIN_ZONE_TRIPS) -> DataFrame:
    """Return ``trips``, ``peak_hour`` and ``profile`` for zones with at least ``min_trips`` trips.

    ``profile`` holds the fraction of pickups in each of the 24 hours. Ties for ``peak_hour``
    resolve to the earliest hour.
    """
    by_hour = (
        F.sum(F.when(F.col("hour") == hour, F.col("count")).otherwise(0))
        for hour in _HOURS
    )
    peak_hour = F.array_position("counts", F.array_max("counts")) - 1
    return (
        trips.filter(all_not_null([PICKUP, "pulocationid"]))
        .groupBy("pulocationid", F.hour(PICKUP).alias("hour"))
        .count()
        .groupBy("pulocationid")
        .agg(F.sum("count").alias("trips"), F.array(*by_hour).alias("counts"))
        .filter(F.col("trips") >= min_trips)
        .select(
            "pulocationid",
            "trips",
            peak_hour.cast("int").alias("peak_hour"),
            F.transform("counts", lambda count: count / F.col("trips")).alias(
                "profile"
            ),
        )
    )


def _with_cluster(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add a k-means ``cluster``, retrying with a new seed on non-convergence or empty clusters."""
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return profiles.withColumn("cluster", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    for seed in range(_MAX_STARTS):
        kmeans = KMeans(k=num_clusters, seed=seed, tol=1e-12, maxIter=_MAX_ITERATIONS)
        model = kmeans.setPredictionCol("cluster").fit(features_df)
        if all(model.summary.clusterSizes) and model.summary.numIter < _MAX_ITERATIONS:
            return model.transform(features_df)
    raise RuntimeError(f"k-means did not settle on {num_clusters} non-empty clusters")


def cluster_profiles(profiles: DataFrame, num_clusters: int = CLUSTERS) -> DataFrame:
    """Cluster zones by profile, adding ``cluster_id`` and ``centre_distance``.

    ``cluster_id`` is the smallest zone id in the cluster, and ``centre_distance`` is the Euclidean
    distance to its centroid.
    """
    clustered = _with_cluster(
        checkpoint(profiles.sortWithinPartitions("pulocationid")), num_clusters
    )
    centroids = clustered.groupBy("cluster").agg(
        F.min("pulocationid").alias("cluster_id"),
        F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS)).alias("centre"),
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return clustered.join(centroids, "cluster").select(
        "pulocationid",
        "trips",
        "peak_hour",
        "cluster_id",
        distance.alias("centre_distance"),
    )
