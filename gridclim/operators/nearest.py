"""Nearest-neighbour join: match arbitrary points to the locations stored in a table.

Nearest means the smallest squared distance in degrees; ties go to the lower latitude, then the
lower longitude. There is no distance limit, and points are never cross joined with locations.

Up to the broadcast limit, locations are broadcast as a search tree and the points are not shuffled.
Above it, locations are partitioned into tiles of similar size. Only the tiles' bounding boxes are
then broadcast, and each distinct point is routed to the few tiles that may contain its match.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    lit,
    min_by,
    pmod,
    rint,
    sequence,
    struct,
    xxhash64,
)

from gridclim.frames import with_column_once
from gridclim.functions.geo import has_finite_coordinates, squared_distance_to
from gridclim.operators.box_tree import BoxTree, build_tree, search
from gridclim.operators.salting import HotKeySalts
from gridclim.runtime import checkpoint
from gridclim.schema import LOCATION_KEY

# Approximate search keeps one location per 1/32-degree grid cell (diagonal 0.0442 degrees) and
# accepts a match up to 1.125 times as far as the nearest of those.
_SQUARES_PER_DEGREE = 32
_APPROX_DISTANCE_FACTOR = 1.125

_LOCATION_TYPE = "struct<latitude: double, longitude: double>"


@dataclass(frozen=True)
class TaskLimits:
    """Limits on the amount of data that one task processes.

    Attributes:
        broadcast: the maximum locations, or tile boxes, in a broadcast tree; 250,000 take 25 MB.
        tile: the target number of locations per tile.
        points_per_task: the skew threshold. A tile that receives more points, or a point that
            occurs more often, is split across several tasks.
    """

    broadcast: int = 250_000
    tile: int = 5_000
    points_per_task: int = 200_000


DEFAULT_LIMITS = TaskLimits()


def _to_coordinate_array(
    table: pa.Table | pa.RecordBatch, columns: list[str] = LOCATION_KEY
) -> np.ndarray:
    return np.column_stack(
        [table[name].to_numpy(zero_copy_only=False) for name in columns]
    )


def _build_location_tree(locations: pa.Table) -> BoxTree | None:
    return (
        build_tree(np.unique(_to_coordinate_array(locations), axis=0))
        if len(locations)
        else None
    )


def _find_nearest(
    tree: BoxTree | None, latitude: np.ndarray, longitude: np.ndarray, slack: float
) -> pa.StructArray:
    """Return each point's match, or null for non-finite points. Duplicates are searched once."""
    matches = np.zeros((2, len(latitude)))
    has_match = np.isfinite(latitude) & np.isfinite(longitude) & (tree is not None)
    if has_match.any():
        points, inverse = np.unique(
            latitude[has_match] + 1j * longitude[has_match], return_inverse=True
        )
        nearest_idx = search(tree, points.real, points.imag, slack)[0][inverse]
        matches[:, has_match] = (
            tree["latitude"][nearest_idx],
            tree["longitude"][nearest_idx],
        )
    return pa.StructArray.from_arrays(
        list(matches), LOCATION_KEY, mask=pa.array(~has_match)
    )


@dataclass(frozen=True)
class BroadcastLocationIndex:
    """An index of ``size`` locations that is small enough to broadcast."""

    tree: Broadcast
    size: int
    slack: float

    @classmethod
    def of(
        cls, spark: SparkSession, locations: pa.Table, slack: float = 1.0
    ) -> BroadcastLocationIndex:
        return cls(
            spark.sparkContext.broadcast(_build_location_tree(locations)),
            len(locations),
            slack,
        )

    def match(self, points: DataFrame, output_col: str = "nearest") -> DataFrame:
        """Add the nearest location as a struct; null for an invalid point or an empty index."""
        tree, slack = self.tree, self.slack

        @arrow_udf(_LOCATION_TYPE)
        def nearest_location(latitude: pa.Array, longitude: pa.Array) -> pa.Array:
            y, x = (
                values.to_numpy(zero_copy_only=False)
                for values in (latitude, longitude)
            )
            return _find_nearest(tree.value, y, x, slack)

        return with_column_once(points, output_col, nearest_location(*LOCATION_KEY))


@dataclass(frozen=True)
class TiledLocationIndex:
    """A distributed index of locations by ``tile``, with a tree of the tiles' bounding boxes."""

    locations: DataFrame
    tiles: Broadcast
    size: int
    points_per_task: int
    slack: float

    @classmethod
    def of(
        cls, locations: DataFrame, limits: TaskLimits, slack: float
    ) -> TiledLocationIndex:
        """Cluster distinct locations around sampled centres, so dense areas get smaller tiles."""
        spark = locations.sparkSession
        locations = checkpoint(locations)
        n_locations = locations.count()
        n_tiles = min(n_locations // limits.tile + 1, limits.broadcast)
        centres = BroadcastLocationIndex.of(
            spark, _sample_locations(locations, n_locations, n_tiles)
        )
        tiled = checkpoint(
            centres.match(locations, "centre").select(
                xxhash64("centre").alias("tile"), *LOCATION_KEY
            )
        )
        boxes = (
            tiled.groupBy("tile")
            .agg(
                F.min(struct(*LOCATION_KEY)).alias("anchor"),
                F.min("longitude").alias("west"),
                F.max("latitude").alias("north"),
                F.max("longitude").alias("east"),
            )
            .select("tile", "anchor.*", "west", "north", "east")
            .toArrow()
            .sort_by([(name, "ascending") for name in LOCATION_KEY])
        )
        bounds = _to_coordinate_array(boxes, ["latitude", "west", "north", "east"])
        tiles = (
            build_tree(_to_coordinate_array(boxes), bounds),
            boxes["tile"].to_numpy(),
        )
        return cls(
            tiled,
            spark.sparkContext.broadcast(tiles),
            n_locations,
            limits.points_per_task,
            slack,
        )

    def match(self, points: DataFrame, output_col: str = "nearest") -> DataFrame:
        """Add the nearest location as a struct; null for an invalid point."""
        return add_nearest_locations(points, {output_col: self})

    def nearest_to(self, distinct_points: DataFrame, output_col: str) -> DataFrame:
        """Return the coordinates and nearest location of each valid point."""
        candidates = checkpoint(
            self._visits(
                distinct_points.filter(has_finite_coordinates()).select(*LOCATION_KEY)
            )
        )
        # Salt hot tiles into shards. The broadcast has one row per tile, so TaskLimits bounds it.
        n_shards = ceil(count("*") / self.points_per_task).alias("n_shards")
        shard_counts = F.broadcast(candidates.groupBy("tile").agg(n_shards))
        point_shard = pmod(xxhash64(*LOCATION_KEY), "n_shards").alias("shard")
        all_shards = explode(sequence(lit(0), col("n_shards") - 1)).alias("shard")
        salted_points = candidates.join(shard_counts, "tile").select(
            "tile", point_shard, *LOCATION_KEY
        )
        replicated_locations = self.locations.join(shard_counts, "tile").select(
            "tile", all_shards, *LOCATION_KEY
        )
        slack = self.slack

        def search_tile(points: pa.Table, locations: pa.Table) -> pa.Table:
            matches = _find_nearest(
                _build_location_tree(locations), *_to_coordinate_array(points).T, slack
            )
            return points.select(LOCATION_KEY).append_column("found", matches)

        distance = squared_distance_to("found.latitude", "found.longitude")
        return (
            salted_points.groupBy("tile", "shard")
            .cogroup(replicated_locations.groupBy("tile", "shard"))
            .applyInArrow(
                search_tile,
                f"latitude double, longitude double, found {_LOCATION_TYPE}",
            )
            .groupBy(*LOCATION_KEY)
            .agg(min_by("found", struct(distance, "found")).alias(output_col))
        )

    def _visits(self, points: DataFrame) -> DataFrame:
        """Return one row per point and candidate tile that may contain its nearest location."""
        tiles, slack = self.tiles, self.slack

        def route_to_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tree, tile_ids = tiles.value
            for batch in batches:
                nearest_idx, candidate_pairs = search(
                    tree, *_to_coordinate_array(batch).T, slack
                )
                pairs = np.vstack(
                    [
                        np.column_stack([np.arange(len(batch)), nearest_idx]),
                        candidate_pairs,
                    ]
                )
                point_idx, tile_idx = np.divmod(
                    np.unique(pairs @ [len(tile_ids), 1]), len(tile_ids)
                )
                yield batch.take(point_idx).append_column(
                    "tile", pa.array(tile_ids[tile_idx])
                )

        return points.mapInArrow(
            route_to_tiles, "latitude double, longitude double, tile bigint"
        )


def _sample_locations(
    locations: DataFrame, n_locations: int, sample_size: int
) -> pa.Table:
    """Return a uniform, deterministic sample: the ``sample_size`` locations with the lowest hashes.

    Filtering on the hash first leaves only about ``2 * sample_size + 64`` rows to sort.
    """
    hashed = locations.withColumn(
        "lot", pmod(xxhash64(*LOCATION_KEY), lit(n_locations))
    )
    ranked = hashed.filter(col("lot") < 2 * sample_size + 64).orderBy(
        "lot", *LOCATION_KEY
    )
    return ranked.limit(sample_size).toArrow()


LocationIndex = BroadcastLocationIndex | TiledLocationIndex


def add_nearest_locations(
    df: DataFrame, indexes: Mapping[str, LocationIndex], points: DataFrame | None = None
) -> DataFrame:
    """Add each row's nearest location from several indexes, joining ``df`` at most once.

    Args:
        points: a cheaper-to-scan DataFrame that includes the same points at similar frequencies.
    """
    tiled_indexes = {
        name: index
        for name, index in indexes.items()
        if isinstance(index, TiledLocationIndex)
    }
    if tiled_indexes:
        point_counts = checkpoint(
            (df if points is None else points).groupBy(*LOCATION_KEY).count()
        )
        index_matches = (
            index.nearest_to(point_counts, name)
            for name, index in tiled_indexes.items()
        )
        matches = reduce(
            lambda left, right: left.join(right, LOCATION_KEY), index_matches
        )
        rows_per_salt = min(index.points_per_task for index in tiled_indexes.values())
        df = HotKeySalts.for_counts(
            point_counts, LOCATION_KEY, rows_per_salt
        ).left_join(df, matches)
    for name, index in indexes.items():
        if name not in tiled_indexes:
            df = index.match(df, name)
    return df


def index_locations(
    table: DataFrame, limits: TaskLimits | None = None, slack: float = 1.0
) -> LocationIndex:
    """Build an index of a table's distinct locations, reusable across ``match`` calls.

    A ``slack`` above 1 allows matches up to that many times as far as the nearest location.
    """
    limits = limits or DEFAULT_LIMITS
    locations = table.select(*LOCATION_KEY).distinct()
    # Collecting one extra row is enough to detect that the broadcast limit is exceeded.
    collected = locations.limit(limits.broadcast + 1).toArrow()
    if len(collected) <= limits.broadcast:
        return BroadcastLocationIndex.of(table.sparkSession, collected, slack)
    return TiledLocationIndex.of(locations, limits, slack)


def build_approx_index(
    table: DataFrame, limits: TaskLimits | None = None
) -> LocationIndex:
    """Build an approximate index whose size depends on the area covered, not the grid resolution.

    A match is a stored location at most 1.125 times as far as the nearest, plus 0.05 degrees.
    """
    grid_cell = (rint(col(name) * _SQUARES_PER_DEGREE) for name in LOCATION_KEY)
    locations = table.select(*LOCATION_KEY).distinct()
    downsampled = locations.groupBy(*grid_cell).agg(
        F.min(struct(*LOCATION_KEY)).alias("kept")
    )
    return index_locations(
        downsampled.select("kept.*"), limits, _APPROX_DISTANCE_FACTOR
    )
