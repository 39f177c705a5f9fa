"""Queries for planning provider requests and tracking their progress."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridclim.jobs.planning import plan_archives, plan_forecasts
from gridclim.jobs.replay import FETCH_OUTCOMES, replay_fetch
from gridclim.plans.configs import (
    GRID_COLUMNS,
    check_configs,
    expand_grids,
    resolve_usable_configs,
)
from gridclim.plans.progress import compute_coordinate_drift, compute_landing_progress
from gridclim.plans.quota import assign_minutes, estimate_costs, summarise_quota_usage
from gridclim.plans.requests import (
    ARCHIVE_PLAN,
    FORECAST_PLAN,
    distinct_archive_requests,
)
from gridclim.queries.data_folder import AS_OF, load, create_scratch_store
from gridclim.schema import (
    ARCHIVE_PAYLOADS,
    FETCH_CONFIGS,
    FORECAST_PAYLOADS,
    PROVIDER_ANSWERS,
)


def _load_usable_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_usable_configs(load(spark, data_dir, FETCH_CONFIGS))


def fetch_config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each fetch config and return its first failed check or its resolved dates."""
    return check_configs(load(spark, data_dir, FETCH_CONFIGS))


def grid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each usable config's bounding box into indexed grid points."""
    return expand_grids(
        _load_usable_configs(spark, data_dir).select("config_id", *GRID_COLUMNS)
    )


def archive_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the archive plan: one request per config, grid point and calendar year."""
    store = create_scratch_store(spark)
    plan_archives(load(spark, data_dir, FETCH_CONFIGS), store.root)
    return store.read(ARCHIVE_PLAN)


def forecast_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the forecast plan, deduplicated across configs by run date and point."""
    store = create_scratch_store(spark)
    plan_forecasts(load(spark, data_dir, FETCH_CONFIGS), store.root)
    return store.read(FORECAST_PLAN)


def fetch_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost of each usable config in provider quota units."""
    return estimate_costs(_load_usable_configs(spark, data_dir))


def fetch_plan_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each planned archive request 'done', 'started' or 'open' and add its resume date."""
    requests = distinct_archive_requests(_load_usable_configs(spark, data_dir)).drop(
        "asked"
    )
    return compute_landing_progress(requests, load(spark, data_dir, ARCHIVE_PAYLOADS))


def fetch_quota_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each planned archive request a day, hour and minute within the provider's quotas."""
    return assign_minutes(
        distinct_archive_requests(_load_usable_configs(spark, data_dir))
    )


def provider_fetch(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Replay recorded provider responses and return the outcome of each planned request."""
    store = create_scratch_store(spark)
    inputs = load(spark, data_dir, FETCH_CONFIGS), load(
        spark, data_dir, PROVIDER_ANSWERS
    )
    replay_fetch(*inputs, store.root, as_of)
    return store.read(FETCH_OUTCOMES)


def quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return used and remaining quota per minute, hour and day, based on the landed payloads."""
    return summarise_quota_usage(
        load(spark, data_dir, ARCHIVE_PAYLOADS),
        load(spark, data_dir, FORECAST_PAYLOADS),
    )


def coordinate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distance between the requested coordinates and those the provider returned."""
    return compute_coordinate_drift(
        load(spark, data_dir, ARCHIVE_PAYLOADS),
        load(spark, data_dir, FORECAST_PAYLOADS),
    )
