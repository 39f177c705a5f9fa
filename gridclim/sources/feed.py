"""Validate the feed of decoded observations before it is loaded into daily history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull

from gridclim.functions.geo import has_finite_coordinates
from gridclim.functions.metrics import nan_to_null

ARRIVAL_ORDER = ["arrived_at", "reading_id"]


def has_valid_key() -> Column:
    """Check whether a reading has a non-null date and finite coordinates."""
    return isnotnull("date") & has_finite_coordinates()


def get_keyed_readings(feed: DataFrame) -> DataFrame:
    """Return readings with a valid date and location, replacing NaN metrics with null."""
    return nan_to_null(feed.filter(has_valid_key()))


def get_unkeyed_readings(feed: DataFrame) -> DataFrame:
    """Return readings that cannot be loaded because the date or a coordinate is invalid."""
    return feed.filter(~has_valid_key())
