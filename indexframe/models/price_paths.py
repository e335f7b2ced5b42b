"""Cluster areas by their cost-of-living time series."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    broadcast,
    col,
    count,
    desc,
    expr,
    from_json,
    least,
    lit,
    log,
    min_by,
    pmod,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from indexframe.functions.numbers import snap_to_zero
from indexframe.models.profiles import build_complete_vectors, get_overall_values
from indexframe.storage import stage

# Stop when no centroid moves more than this. Reassigning an area could then reduce its distance
# by at most twice this value.
_CONVERGENCE_TOLERANCE = 4e-4

# Number of candidates sampled for each initial centroid; the lowest-cost one is kept.
_INIT_CANDIDATES = 4

# Decimal sums are deterministic regardless of row order.
_EXACT_DECIMAL_TYPE = "decimal(28, 20)"


class PathClusters(NamedTuple):
    """Per-area cluster assignments and centroid distances, and per-cluster sizes and centroids."""

    areas: DataFrame
    clusters: DataFrame


def cluster_price_paths(
    readings: DataFrame, months: Sequence[date], num_clusters: int = 4
) -> PathClusters:
    """Cluster the areas by k-means on the log of their overall index in ``months``.

    Unlike Spark's built-in k-means, this never leaves a cluster empty and does not depend on
    partitioning. Centroids are initialised from all areas with k-means++. Each sampling step and
    each iteration until convergence is a single aggregation.
    Clusters are numbered in order of their minimum ``area_id``.
    """
    log_levels = get_overall_values(readings, months, "cpi_index").withColumn(
        "level", expr("ln(cpi_index / 100)")
    )
    profiles = stage(
        build_complete_vectors(
            log_levels, ["area_id"], "date_month", "level", len(months)
        )
    )
    centroids = _init_centroids(profiles, num_clusters)

    while True:
        assignments = profiles.withColumn("nearest", _nearest_centroid(centroids))
        cluster_stats = _describe(assignments, len(months)).collect()
        new_centroids = centroids.copy()
        for cluster in cluster_stats:
            new_centroids[cluster.place] = cluster.mean_profile
        if empty_clusters := set(range(len(centroids))) - {
            cluster.place for cluster in cluster_stats
        }:
            farthest_area = assignments.orderBy(
                desc("nearest.distance"), "area_id"
            ).first()
            new_centroids[min(empty_clusters)] = farthest_area.vector
        elif np.all(
            np.linalg.norm(new_centroids - centroids, axis=-1) <= _CONVERGENCE_TOLERANCE
        ):
            break
        centroids = new_centroids

    cluster_stats.sort(key=lambda cluster: cluster.least_area)
    clusters = readings.sparkSession.createDataFrame(
        [
            (c.place, cluster_no, c.area_count, c.mean_profile)
            for cluster_no, c in enumerate(cluster_stats, start=1)
        ],
        "place int, cluster_no int, area_count bigint, mean_profile array<double>",
    )
    areas = assignments.join(broadcast(clusters), expr("nearest.place = place")).select(
        "area_id",
        "cluster_no",
        snap_to_zero(_distance(col("mean_profile"))).alias("distance"),
    )
    return PathClusters(areas, clusters.drop("place"))


def _distance(centroid: Column) -> Column:
    squared_diffs = zip_with("vector", centroid, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct with the ``distance`` to the nearest centroid and its index (``place``)."""
    # A single JSON string is much faster to turn into a constant than one literal per number.
    centroids_col = from_json(lit(str(centroids.tolist())), "array<array<double>>")
    return array_min(
        transform(
            centroids_col,
            lambda centroid, idx: struct(
                _distance(centroid).alias("distance"), idx.alias("place")
            ),
        )
    )


def _describe(assignments: DataFrame, vector_size: int) -> DataFrame:
    """Return each cluster's size, minimum ``area_id`` and centroid."""
    sum_exprs = (
        f"sum(CAST(vector[{i}] AS {_EXACT_DECIMAL_TYPE}))" for i in range(vector_size)
    )
    return assignments.groupBy("nearest.place").agg(
        count("*").alias("area_count"),
        F.min("area_id").alias("least_area"),
        array(
            *(expr(f"double({sum_expr}) / count(*)") for sum_expr in sum_exprs)
        ).alias("mean_profile"),
    )


def _init_centroids(profiles: DataFrame, num_clusters: int) -> np.ndarray:
    """Select up to ``num_clusters`` distinct profiles as initial centroids using greedy k-means++.

    Areas are sampled in proportion to their squared distance from the nearest chosen centroid.
    Sampling takes the smallest hash-based exponential key, so it does not depend on partitioning.
    """
    centroids = []
    while len(centroids) < num_clusters:
        weight = (
            _nearest_centroid(np.array(centroids))["distance"] ** 2
            if centroids
            else lit(1.0)
        )
        weighted_profiles = profiles.withColumn("odds", weight).filter("odds > 0")
        sample_keys = (
            _exponential_draw(len(centroids), trial) / col("odds")
            for trial in range(_INIT_CANDIDATES)
        )
        candidates = weighted_profiles.agg(
            *(min_by("vector", key) for key in sample_keys)
        ).first()
        if candidates[0] is None:
            break
        costs = (
            F.sum(least("odds", _distance(lit(c)) ** 2).cast(_EXACT_DECIMAL_TYPE))
            for c in candidates
        )
        centroids.append(
            candidates[int(np.argmin(weighted_profiles.agg(*costs).first()))]
        )
    return np.array(centroids)


def _exponential_draw(*seeds: int) -> Column:
    """Return an exponentially distributed value determined by ``area_id`` and ``seeds``."""
    return -log((pmod(xxhash64("area_id", *map(lit, seeds)), 2**52) + 0.5) / 2**52)
