"""Queries that run each streaming job over all landed data and return its output table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridclim.queries.data_folder import (
    get_table_path,
    create_scratch_store,
    copy_to_scratch_store,
)
from gridclim.queries.serving import REQUEST_DAY
from gridclim.schema import (
    ARCHIVE_PAYLOADS,
    DAILY_FEED,
    DAILY_FORECAST,
    DAILY_HISTORY,
    FORECAST_PAYLOADS,
    LOOKUP_REQUESTS,
)
from gridclim.streaming import ingest
from gridclim.streaming.errors import FORECAST_ERRORS, start_forecast_errors
from gridclim.streaming.gap_watch import feed_status, start_gap_watch
from gridclim.streaming.lookups import ANSWERS, start_daily_lookups
from gridclim.streaming.rollup import FEED_WEEKS, start_weekly_rollup
from gridclim.streaming.runner import await_streams


def stream_history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream archive payloads into daily history and return each new cell with its payload."""
    store = copy_to_scratch_store(spark, data_dir, DAILY_HISTORY)
    await_streams(
        ingest.start_history_ingest(
            spark, get_table_path(data_dir, ARCHIVE_PAYLOADS), store.root
        )
    )
    return ingest.streamed_cells(store.snapshot())


def stream_forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast stream and return the latest daily forecast run for each location."""
    store = create_scratch_store(spark)
    await_streams(
        ingest.start_forecast_refresh(
            spark, get_table_path(data_dir, FORECAST_PAYLOADS), store.root
        )
    )
    return ingest.streamed_forecast(store.snapshot())


def stream_feed_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed stream and return the distinct readings."""
    store = create_scratch_store(spark)
    await_streams(
        ingest.start_feed_dedupe(
            spark, get_table_path(data_dir, DAILY_FEED), store.root
        )
    )
    return store.read(ingest.DISTINCT_READINGS)


def stream_weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed by week, dropping late readings that arrive after their window closes."""
    store = create_scratch_store(spark)
    await_streams(
        start_weekly_rollup(spark, get_table_path(data_dir, DAILY_FEED), store.root)
    )
    return store.read(FEED_WEEKS)


def stream_gap_watch(
    spark: SparkSession, data_dir: str, first_day: date = date(2020, 11, 18)
) -> DataFrame:
    """Report each feed location's missing days since ``first_day`` and its current lag."""
    store = create_scratch_store(spark)
    await_streams(
        start_gap_watch(
            spark, get_table_path(data_dir, DAILY_FEED), store.root, first_day
        )
    )
    return feed_status(store.snapshot())


def stream_daily_lookups(
    spark: SparkSession, data_dir: str, as_of: date = REQUEST_DAY
) -> DataFrame:
    """Serve single-date lookups from the request stream and return the responses."""
    store = copy_to_scratch_store(spark, data_dir, DAILY_HISTORY, DAILY_FORECAST)
    response_store = create_scratch_store(spark)
    requests_path = get_table_path(data_dir, LOOKUP_REQUESTS)
    await_streams(
        start_daily_lookups(
            spark, requests_path, store.root, response_store.root, as_of
        )
    )
    return response_store.read(ANSWERS)


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the temperature error of every forecast against each subsequent reading."""
    store = create_scratch_store(spark)
    landing_paths = get_table_path(data_dir, FORECAST_PAYLOADS), get_table_path(
        data_dir, DAILY_FEED
    )
    await_streams(start_forecast_errors(spark, *landing_paths, store.root))
    return store.read(FORECAST_ERRORS)
