"""Queries for table completeness checks and gap detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridclim.functions.dates import (
    FORECAST_DAYS,
    HISTORY_START,
    forecast_window,
    last_observed_day,
)
from gridclim.jobs.planning import plan_repairs
from gridclim.jobs.repair import report_health
from gridclim.operators import gaps
from gridclim.operators.boxes import check_forecast_windows
from gridclim.operators.catalog import union_table_reports
from gridclim.plans.configs import resolve_usable_configs
from gridclim.plans.requests import REPAIR_PLAN
from gridclim.queries.data_folder import AS_OF, load, copy_to_scratch_store
from gridclim.schema import DAILY_FORECAST, DAILY_HISTORY, FETCH_CONFIGS, WEEKLY_HISTORY


def _history_date_range(as_of: date) -> tuple[date, date]:
    return HISTORY_START, last_observed_day(as_of)


def missing_cells(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each stored location's missing dates since the start of history."""
    history = load(spark, data_dir, DAILY_HISTORY)
    return gaps.explode_runs_to_days(
        gaps.StoredDays.of(history, *_history_date_range(as_of)).missing_runs()
    )


def health_report(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Report daily history health per location and log the table-level pass/fail result."""
    _, locations = report_health(
        load(spark, data_dir, DAILY_HISTORY), *_history_date_range(as_of)
    )
    return locations


def date_coverage(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    forecast_days: int = FORECAST_DAYS,
) -> DataFrame:
    """Count the locations present on each expected date in each daily table."""
    forecast_range = forecast_window(as_of, forecast_days)
    expected_ranges = [
        (DAILY_HISTORY, _history_date_range(as_of)),
        (DAILY_FORECAST, forecast_range),
    ]
    return union_table_reports(
        {
            table.name: gaps.coverage_by_date(load(spark, data_dir, table), *date_range)
            for table, date_range in expected_ranges
        }
    )


def forecast_window_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the daily forecast covers each usable fetch config's bounding box and dates."""
    configs = resolve_usable_configs(load(spark, data_dir, FETCH_CONFIGS))
    return check_forecast_windows(configs, load(spark, data_dir, DAILY_FORECAST))


def repair_plan(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Write and return a minimal plan of single-year requests covering only the missing cells."""
    store = copy_to_scratch_store(spark, data_dir, DAILY_HISTORY)
    plan_repairs(spark, store.root, *_history_date_range(as_of))
    return store.read(REPAIR_PLAN)


def weekly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each location's weekly history. Training computes differences across them."""
    return gaps.find_missing_weeks(load(spark, data_dir, WEEKLY_HISTORY))
