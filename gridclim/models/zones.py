"""Cluster locations into climate zones using k-means on their standardised mean weather.

Each initial centroid is sampled with one aggregation over all profiles, and Lloyd's algorithm then
runs until convergence. Unlike ``pyspark.ml``, the result does not depend on input partitioning, so
the same rows always produce the same zones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    get,
    lit,
    log,
    shiftrightunsigned,
    stddev_pop,
    struct,
    transform,
    var_pop,
    xxhash64,
    zip_with,
)

from gridclim.runtime import checkpoint
from gridclim.schema import LOCATION_KEY, METRICS

# Stop when another iteration would reduce the sum of squared distances by less than this fraction.
CONVERGENCE_TOLERANCE = 0.0005

# Floating-point means of equal values can differ slightly depending on summation order.
_SUMMATION_TOLERANCE = 1e-12
_PROFILE_DECIMALS = 9


def build_standardised_profiles(weekly: DataFrame) -> DataFrame:
    """Build each location's ``profile``: means of its complete rows, z-scored across locations."""
    location_means = checkpoint(
        weekly.dropna(subset=METRICS)
        .groupBy(*LOCATION_KEY)
        .agg(count("*").alias("n_rows"), *(avg(name).alias(name) for name in METRICS))
    )
    global_means, stddevs = location_means.agg(
        array(*map(avg, METRICS)), array(*map(stddev_pop, METRICS))
    ).first()

    def z_score(metric: str, mean: float | None, stddev: float | None) -> Column:
        if stddev and stddev > _SUMMATION_TOLERANCE * abs(mean):
            return F.round((col(metric) - mean) / stddev, _PROFILE_DECIMALS)
        return lit(0.0)

    profile = array(*map(z_score, METRICS, global_means, stddevs))
    return location_means.select(*LOCATION_KEY, "n_rows", profile.alias("profile"))


def assign_zones(weekly: DataFrame, n_zones: int) -> DataFrame:
    """Assign each location a ``zone``, numbered from 1 by each zone's smallest location key."""
    profiles = checkpoint(build_standardised_profiles(weekly))
    initial_centroids = _first_centres(profiles, n_zones)
    if not initial_centroids:
        return profiles.select(*LOCATION_KEY, "n_rows", lit(1).alias("zone"))

    centroids, clusters = _run_kmeans(profiles, initial_centroids)
    cluster_ids = [
        cluster.centre
        for cluster in sorted(clusters, key=lambda cluster: cluster.first_location)
    ]
    zone = array_position(lit(cluster_ids), col("centre")).cast("int")
    return _with_nearest_centre(profiles, centroids).select(
        *LOCATION_KEY, "n_rows", zone.alias("zone")
    )


def _first_centres(profiles: DataFrame, n_centroids: int) -> list[list[float]]:
    """Choose the initial centroids with k-means++.

    Profiles are weighted by squared distance to the nearest centroid chosen so far. Weighted
    sampling picks the profile with the smallest exponential variate divided by its weight. Variates
    are derived from the location hash, so sampling is deterministic. Returns fewer than
    ``n_centroids`` only if there are too few distinct profiles.
    """
    centroids: list[list[float]] = []
    while len(centroids) < n_centroids:
        candidates = (
            _with_nearest_centre(profiles, centroids) if centroids else profiles
        )
        weight = col("distance") if centroids else lit(1.0)
        uniform = (
            shiftrightunsigned(xxhash64(*LOCATION_KEY, lit(len(centroids))), 11) + 1
        ) / 2**53
        sample_key = struct((-log(uniform) / weight).alias("time"), "profile")
        sampled = candidates.filter(weight > 0).agg(F.min(sample_key)).first()[0]
        if sampled is None:
            break
        centroids.append(sampled.profile)
    return centroids


def _run_kmeans(
    profiles: DataFrame, centroids: list[list[float]]
) -> tuple[list[list[float]], list[Row]]:
    """Run Lloyd's algorithm until convergence and return the centroids and cluster summaries.

    An empty cluster is reseeded with the profile farthest from its assigned centroid.
    """
    clusters = _summarise_clusters(profiles, centroids)
    while True:
        n_empty = len(centroids) - len(clusters)
        farthest = max(cluster.outlier for cluster in clusters).profile
        new_centroids = [cluster.mean for cluster in clusters] + [farthest] * n_empty
        new_clusters = _summarise_clusters(profiles, new_centroids)
        cost = sum(cluster.scatter for cluster in clusters)
        new_cost = sum(cluster.distances for cluster in new_clusters)
        if not n_empty and new_cost >= cost * (1 - CONVERGENCE_TOLERANCE):
            return centroids, clusters
        centroids, clusters = new_centroids, new_clusters


def _with_nearest_centre(
    profiles: DataFrame, centroids: list[list[float]]
) -> DataFrame:
    """Add the nearest centroid's index (``centre``) and squared ``distance`` to each profile."""

    def distance_to(centroid: Column, index: Column) -> Column:
        squared_diffs = zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
        distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(distance.alias("distance"), index.alias("centre"))

    nearest = array_min(transform(lit(centroids), distance_to))
    return profiles.withColumn("nearest", nearest).select(
        *profiles.columns, "nearest.*"
    )


def _summarise_clusters(profiles: DataFrame, centroids: list[list[float]]) -> list[Row]:
    """Collect summary statistics for each non-empty cluster in a single pass over the profiles."""
    z_scores = [get("profile", i) for i in range(len(METRICS))]
    aggregations = (
        array(*map(avg, z_scores)).alias("mean"),
        (count("*") * sum(map(var_pop, z_scores))).alias("scatter"),
        F.sum("distance").alias("distances"),
        F.max(struct("distance", "profile")).alias("outlier"),
        F.min(struct(*LOCATION_KEY)).alias("first_location"),
    )
    return sorted(
        _with_nearest_centre(profiles, centroids)
        .groupBy("centre")
        .agg(*aggregations)
        .collect()
    )
