"""Cluster tables by file layout so that each cluster can share a maintenance policy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lakesounder.functions import paths
from lakesounder.scaling.scratch import materialize

FEATURES = ("log_files", "log_file_bytes", "log_folders")

# Convergence tolerance: training stops once no centroid moves further than this (about 0.5% on a log10 scale).
_SETTLED_DISTANCE = 0.002
_MAX_ITERATIONS = 100


def layout_features(files: DataFrame) -> DataFrame:
    """Compute log10 of each table's file count, mean file size and folder count."""
    folders = files.groupBy(
        "table_path", paths.through_last_slash("relative_path")
    ).agg(F.count("*").alias("files"), F.sum("size_bytes").alias("bytes"))
    return folders.groupBy("table_path").agg(
        F.log10(F.sum("files")).alias("log_files"),
        F.log10(1 + F.sum("bytes") / F.sum("files")).alias("log_file_bytes"),
        F.log10(F.count("*")).alias("log_folders"),
    )


def cluster_layouts(
    features: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Add ``cluster_no`` using k-means, numbered from 1 in ascending order of file size.

    The result has fewer than ``num_clusters`` clusters only if there are fewer distinct layouts than that.
    """
    points = materialize(features)
    if points.isEmpty():
        return points.withColumn("cluster_no", F.lit(None).cast("int"))
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS, tol=_SETTLED_DISTANCE
    )
    model = k_means.fit(
        points.select(array_to_vector(F.array(*FEATURES)).alias("features"))
    )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]

    # k-means can return too few non-empty clusters. If so, add the point farthest from its centroid as a new centroid.
    while (
        len(clusters := _collect_non_empty_clusters(points, centroids)) < num_clusters
    ):
        distance, farthest_point = max(cluster.outlier for cluster in clusters)
        if distance == 0:
            break
        centroids = [
            *(centroids[cluster.centre] for cluster in clusters),
            farthest_point,
        ]

    sorted_indices = [
        cluster.centre
        for cluster in sorted(clusters, key=lambda cluster: cluster.log_file_bytes)
    ]
    cluster_no = F.array_position(
        F.lit(sorted_indices), _nearest_centroid(centroids)["centre"]
    )
    return points.withColumn("cluster_no", cluster_no.cast("int"))


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and that centroid's index (``centre``)."""

    def squared_distance(centroid: Sequence[float]) -> Column:
        return sum(
            (F.col(name) - value) ** 2 for name, value in zip(FEATURES, centroid)
        ).alias("distance")

    candidates = [
        F.struct(squared_distance(centroid), F.lit(i).alias("centre"))
        for i, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*candidates))


def _collect_non_empty_clusters(
    points: DataFrame, centroids: Sequence[Sequence[float]]
) -> list[Row]:
    return (
        points.withColumn("nearest", _nearest_centroid(centroids))
        .groupBy("nearest.centre")
        .agg(
            F.avg("log_file_bytes").alias("log_file_bytes"),
            F.max(F.struct("nearest.distance", F.array(*FEATURES))).alias("outlier"),
        )
        .collect()
    )
