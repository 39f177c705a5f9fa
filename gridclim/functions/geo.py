"""Coordinate checks and Euclidean distances in degrees, with no antimeridian wraparound."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, sqrt

from gridclim.functions.columns import ColumnOrName


def is_finite(value: ColumnOrName) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return isnotnull(value) & (F.abs(value) < math.inf)


def has_finite_coordinates(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check whether both coordinates are finite."""
    return is_finite(latitude) & is_finite(longitude)


def squared_distance_to(lat_col: str, lon_col: str) -> Column:
    """Return the squared distance from the row's ``latitude`` and ``longitude`` to another point."""
    delta_lat = col("latitude") - col(lat_col)
    delta_lon = col("longitude") - col(lon_col)
    return delta_lat * delta_lat + delta_lon * delta_lon


def distance_to(lat_col: str, lon_col: str) -> Column:
    return sqrt(squared_distance_to(lat_col, lon_col))
