"""Reports built on the nearest-neighbour join."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit, struct, zeroifnull

from gridclim.frames import union_all
from gridclim.functions.geo import distance_to, has_finite_coordinates
from gridclim.operators.nearest import LocationIndex, index_locations
from gridclim.runtime import checkpoint, run_in_parallel
from gridclim.schema import LOCATION_KEY


def _distinct_valid_request_points(requests: DataFrame) -> DataFrame:
    return (
        requests.filter(has_finite_coordinates())
        .select("request_id", *LOCATION_KEY)
        .distinct()
    )


def snap_to_nearest(points: DataFrame, index: LocationIndex) -> DataFrame:
    """Snap each point to its nearest location and add ``distance``; drop unmatched points."""
    snapped_coordinates = {name: col("nearest")[name] for name in LOCATION_KEY}
    distance = distance_to("nearest.latitude", "nearest.longitude")
    matched = index.match(points).filter(isnotnull("nearest"))
    return matched.withColumns({**snapped_coordinates, "distance": distance}).select(
        *points.columns, "distance"
    )


def match_requests(requests: DataFrame, index: LocationIndex) -> DataFrame:
    """Return the matched location and its distance for each request with valid coordinates."""
    return snap_to_nearest(_distinct_valid_request_points(requests), index)


def build_crosswalk(origin: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """Map each location in ``origin`` to its nearest location in each target table.

    A match is ``mutual`` if the reverse lookup in ``origin`` returns the original location.
    """
    locations = checkpoint(origin.select(*LOCATION_KEY).distinct())
    origin_index, *target_indexes = run_in_parallel(
        origin.sparkSession,
        *(partial(index_locations, table) for table in [locations, *targets.values()]),
    )
    origin_points = locations.withColumn("origin", struct(*LOCATION_KEY))
    matches = union_all(
        snap_to_nearest(origin_points, index).withColumn("table_name", lit(name))
        for name, index in zip(targets, target_indexes)
    )
    return origin_index.match(matches, "way_back").select(
        "table_name",
        "origin.*",
        col("latitude").alias("match_latitude"),
        col("longitude").alias("match_longitude"),
        "distance",
        (col("way_back") == col("origin")).alias("mutual"),
    )


def summarise_demand(requests: DataFrame, table: DataFrame) -> DataFrame:
    """Return request counts and match distances per location, ranked by request count."""
    locations = checkpoint(table.select(*LOCATION_KEY).distinct())
    point_counts = (
        _distinct_valid_request_points(requests)
        .groupBy(*LOCATION_KEY)
        .agg(count("*").alias("n"))
    )
    matched = snap_to_nearest(point_counts, index_locations(locations))
    per_location = checkpoint(
        union_all([matched, locations])
        .groupBy(*LOCATION_KEY)
        .agg(
            zeroifnull(F.sum("n")).alias("n_requests"),
            count("n").alias("n_points"),
            (F.sum(col("n") * col("distance")) / F.sum("n")).alias("mean_distance"),
            F.max("distance").alias("max_distance"),
        )
    )
    # Rank only the distinct request counts. Having k of them requires k * (k - 1) / 2 requests, so
    # even 10^12 requests put under 1.5 million narrow rows into the unpartitioned window.
    cumulative_locations = F.sum("n_tied").over(Window.orderBy(desc("n_requests")))
    ranks = (
        per_location.groupBy("n_requests")
        .agg(count("*").alias("n_tied"))
        .select(
            "n_requests",
            (cumulative_locations - col("n_tied") + 1).alias("demand_rank"),
        )
    )
    ranked = per_location.join(ranks, "n_requests", "left")
    return ranked.select(*per_location.columns, "demand_rank")
