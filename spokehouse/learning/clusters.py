"""Cluster stations by their hourly departure profiles."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, when, xxhash64

from spokehouse.operators.tuning import run_concurrently
from spokehouse.sources.workspace import checkpoint

NUM_CLUSTERS = 4
NUM_RESTARTS = 5
MIN_DEPARTURES = 20
HOURS = range(24)
# K-means samples its initial centroids per partition, so fixed partitioning makes it reproducible.
PROFILE_PARTITIONS = 8


class ClusteringResult(NamedTuple):
    stations: DataFrame
    centres: DataFrame


def build_hourly_profiles(
    trips: DataFrame, min_departures: int = MIN_DEPARTURES
) -> DataFrame:
    """Compute the share of departures by hour of day for stations with at least ``min_departures``."""
    hourly_counts_sql = ", ".join(f"sum(IF(hour = {hour}, count, 0))" for hour in HOURS)
    return (
        trips.groupBy(
            expr("start_station_id AS station_id"), F.hour("starttime").alias("hour")
        )
        .count()
        .groupBy("station_id")
        .agg(
            F.sum("count").alias("departures"),
            expr(f"array({hourly_counts_sql}) AS per_hour"),
        )
        .filter(col("departures") >= min_departures)
        .selectExpr(
            "station_id",
            "departures",
            "INT(array_position(per_hour, array_max(per_hour)) - 1) AS peak_hour",
            "transform(per_hour, trips -> trips / departures) AS profile",
        )
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return profiles.withColumn("cluster_id", lit(0))
    features_df = profiles.withColumn("features", array_to_vector("profile"))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, maxIter=100, predictionCol="cluster_id"
        ).fit(features_df)

    # A single initialisation can converge to a poor local optimum, so keep the best of several runs.
    models = run_concurrently(
        profiles.sparkSession,
        *(partial(fit_kmeans, seed) for seed in range(NUM_RESTARTS)),
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 9))
    used_ids = {
        cluster_id
        for cluster_id, size in enumerate(best_model.summary.clusterSizes)
        if size
    }
    return reseed_empty_clusters(
        best_model.transform(features_df).drop("features"),
        sorted(set(range(num_clusters)) - used_ids),
    )


def reseed_empty_clusters(
    stations: DataFrame, empty_clusters: Sequence[int]
) -> DataFrame:
    """Fill each empty cluster with the stations whose profile is farthest from its current centroid."""
    for cluster_id in empty_clusters:
        farthest = (
            _with_centroid_distances(stations)
            .orderBy(desc("distance_to_centre"), "station_id")
            .first()
        )
        should_reassign = col("profile") == lit(farthest.profile)
        stations = stations.withColumn(
            "cluster_id", when(should_reassign, cluster_id).otherwise(col("cluster_id"))
        )
    return stations


def _compute_centroids(stations: DataFrame) -> DataFrame:
    return stations.groupBy("cluster_id").agg(
        count("*").alias("stations"),
        expr(
            f"array({', '.join(f'avg(profile[{hour}])' for hour in HOURS)}) AS centre"
        ),
    )


def _with_centroid_distances(stations: DataFrame) -> DataFrame:
    squared_diffs = (
        "zip_with(profile, centre, (own, mean) -> (own - mean) * (own - mean))"
    )
    distance = expr(
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    )
    return stations.join(_compute_centroids(stations), "cluster_id").withColumn(
        "distance_to_centre", distance
    )


def cluster_stations(
    profiles: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> ClusteringResult:
    """Run k-means on :func:`build_hourly_profiles` output, capping k at the number of distinct profiles."""
    repartitioned = profiles.repartition(PROFILE_PARTITIONS, xxhash64("station_id"))
    stations = _assign_clusters(
        checkpoint(repartitioned.sortWithinPartitions("station_id")), num_clusters
    )
    columns = (
        "station_id",
        "departures",
        "peak_hour",
        "cluster_id",
        "distance_to_centre",
    )
    return ClusteringResult(
        _with_centroid_distances(stations).select(*columns),
        _compute_centroids(stations),
    )
