"""Queries for exact and approximate profiling of table contents."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridclim.functions.dates import FORECAST_DAYS
from gridclim.jobs.tables import check_freshness
from gridclim.operators import catalog, sketches
from gridclim.operators.boxes import summarise_boxes
from gridclim.operators.catalog import union_table_reports
from gridclim.plans.configs import resolve_usable_configs
from gridclim.queries.data_folder import (
    AS_OF,
    load,
    load_tables,
    create_scratch_store,
    copy_to_scratch_store,
)
from gridclim.schema import (
    DAILY_FEED,
    DAILY_HISTORY,
    FETCH_CONFIGS,
    LOCATION_KEY,
    LOOKUP_REQUESTS,
    METRICS,
    WEATHER_TABLES,
)
from gridclim.sources.feed import get_keyed_readings


def table_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per location in each weather table."""
    return union_table_reports(
        load_tables(spark, data_dir, WEATHER_TABLES), catalog.locations
    )


def table_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per date or week in each weather table."""
    return union_table_reports(
        load_tables(spark, data_dir, WEATHER_TABLES), catalog.periods
    )


def table_timespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last date or week of each weather table."""
    return union_table_reports(
        load_tables(spark, data_dir, WEATHER_TABLES), catalog.timespan
    )


def table_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    forecast_days: int = FORECAST_DAYS,
) -> DataFrame:
    """Count the locations in each weather table that are stale relative to the job schedule."""
    store = copy_to_scratch_store(spark, data_dir, *WEATHER_TABLES)
    return check_freshness(spark, store.root, as_of, forecast_days)


def table_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count present and missing values per metric in each weather table."""
    return union_table_reports(
        load_tables(spark, data_dir, WEATHER_TABLES), catalog.metric_inventory
    )


def location_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all weather table rows whose coordinates exactly match a lookup request."""
    tables_with_idx = (
        replace(t, columns={"idx": "bigint", **t.columns}) for t in WEATHER_TABLES
    )
    points = load(spark, data_dir, LOOKUP_REQUESTS)
    matched_df = catalog.get_rows_at_locations(
        load_tables(spark, data_dir, tables_with_idx), points
    )
    return matched_df.select(
        "table_name", "idx", *LOCATION_KEY, "date", "year", "week", "source", *METRICS
    )


def date_range_extract(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2019, 12, 1),
    end: date = date(2020, 2, 29),
    metrics: Iterable[str] = ("precipitation_sum", "snowfall", "temperature_2m_min"),
) -> DataFrame:
    """Write partitioned daily history, then read the metrics for a date range at all locations.

    Partitions outside the range are pruned, and unknown metric names are ignored.
    """
    store = create_scratch_store(spark)
    with store.transaction() as txn:
        txn.replace(DAILY_HISTORY, load(spark, data_dir, DAILY_HISTORY))
    return catalog.project_metrics(
        store.snapshot().read_days(DAILY_HISTORY, start, end), metrics
    )


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily history within each usable fetch config's bounding box and date range."""
    configs = resolve_usable_configs(load(spark, data_dir, FETCH_CONFIGS))
    return summarise_boxes(configs, load(spark, data_dir, DAILY_HISTORY))


def approx_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and estimate distinct locations and keys per year for the tables and the feed."""
    tables = load_tables(spark, data_dir, WEATHER_TABLES)
    tables[DAILY_FEED.name] = get_keyed_readings(load(spark, data_dir, DAILY_FEED))
    return union_table_reports(tables, sketches.yearly_profile)


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily history per metric and calendar month."""
    return sketches.estimate_monthly_quantiles(load(spark, data_dir, DAILY_HISTORY))
