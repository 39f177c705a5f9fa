"""Queries for parsing, routing and serving lookup requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridclim.jobs.serving import respond, serve
from gridclim.operators import proximity
from gridclim.operators.lookups import Lookups
from gridclim.operators.nearest import index_locations, build_approx_index
from gridclim.operators.requests import (
    DAILY,
    WEEKLY,
    Endpoint,
    describe_requests,
    route_date_ranges,
)
from gridclim.operators.sketches import find_frequent_points
from gridclim.operators.timelines import splice_daily, splice_weekly
from gridclim.queries.data_folder import load, load_tables, copy_to_scratch_store
from gridclim.schema import DAILY_HISTORY, LOOKUP_REQUESTS, WEATHER_TABLES

# Default as-of date for the lookup requests in a data directory.
REQUEST_DAY = date(2021, 1, 5)


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, LOOKUP_REQUESTS)


def _tiers(
    spark: SparkSession, data_dir: str, endpoint: Endpoint
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, endpoint.history), load(
        spark, data_dir, endpoint.forecast
    )


def _serve_requests(
    spark: SparkSession, data_dir: str, endpoint: Endpoint, as_of: date
) -> DataFrame:
    store = copy_to_scratch_store(spark, data_dir, endpoint.history, endpoint.forecast)
    return serve(_load_requests(spark, data_dir), endpoint, store.root, as_of)


def serve_daily_requests(
    spark: SparkSession, data_dir: str, as_of: date = REQUEST_DAY
) -> DataFrame:
    """Serve each daily lookup with one day's values or the means over a list or range of dates."""
    return _serve_requests(spark, data_dir, DAILY, as_of)


def serve_weekly_requests(
    spark: SparkSession, data_dir: str, as_of: date = REQUEST_DAY
) -> DataFrame:
    """Serve each weekly lookup with one week's values or the means over a week list or range."""
    return _serve_requests(spark, data_dir, WEEKLY, as_of)


def lookup_responses(
    spark: SparkSession, data_dir: str, as_of: date = REQUEST_DAY
) -> DataFrame:
    """Return each lookup's status code and JSON response body: a row, means or an error."""
    store = copy_to_scratch_store(spark, data_dir, *WEATHER_TABLES)
    return respond(_load_requests(spark, data_dir), store.root, as_of)


def daily_request_rows(
    spark: SparkSession, data_dir: str, as_of: date = REQUEST_DAY
) -> DataFrame:
    """Return the unaggregated rows of each daily list or range lookup, for bulk download."""
    lookups = Lookups(DAILY, *_tiers(spark, data_dir, DAILY), as_of)
    return lookups.rows_behind(_load_requests(spark, data_dir))


def request_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the time expression and metric list of each request."""
    return describe_requests(_load_requests(spark, data_dir))


def request_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each requested date range into history and forecast segments."""
    return route_date_ranges(_load_requests(spark, data_dir))


def nearest_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each requested point to the nearest daily history location."""
    index = index_locations(load(spark, data_dir, DAILY_HISTORY))
    return proximity.match_requests(_load_requests(spark, data_dir), index)


def approx_nearest_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match requested points by approximate nearest neighbour, which is cheaper on fine grids."""
    index = build_approx_index(load(spark, data_dir, DAILY_HISTORY))
    return proximity.match_requests(_load_requests(spark, data_dir), index)


def location_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each daily history location to its nearest location in each of the other tables."""
    other_tables = load_tables(spark, data_dir, WEATHER_TABLES)
    history = other_tables.pop(DAILY_HISTORY.name)
    return proximity.build_crosswalk(history, other_tables)


def location_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise lookup counts and match distances per daily history location."""
    return proximity.summarise_demand(
        _load_requests(spark, data_dir), load(spark, data_dir, DAILY_HISTORY)
    )


def approx_hot_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently requested points, whose responses are worth precomputing."""
    return find_frequent_points(_load_requests(spark, data_dir))


def daily_timeline(
    spark: SparkSession, data_dir: str, as_of: date = REQUEST_DAY
) -> DataFrame:
    """Build a daily time series per history location, extended with the nearest forecast."""
    return splice_daily(*_tiers(spark, data_dir, DAILY), as_of)


def weekly_timeline(
    spark: SparkSession, data_dir: str, as_of: date = REQUEST_DAY
) -> DataFrame:
    """Build the weekly series used by lookups: history up to the cutoff week, then the forecast."""
    return splice_weekly(*_tiers(spark, data_dir, WEEKLY), as_of)
