"""Write request plans for the fetcher. Each overwrites the previous plan of the same kind."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridclim.operators.gaps import StoredDays
from gridclim.plans.configs import resolve_usable_configs
from gridclim.plans.requests import (
    ARCHIVE_PLAN,
    FORECAST_PLAN,
    REPAIR_PLAN,
    build_archive_plan,
    build_forecast_plan,
    build_repair_requests,
)
from gridclim.schema import DAILY_HISTORY
from gridclim.sources.store import Store


def plan_archives(configs: DataFrame, store_folder: str) -> int:
    """Write the archive requests for all usable configs, and return the request count."""
    with Store(configs.sparkSession, store_folder).transaction() as txn:
        return txn.replace(
            ARCHIVE_PLAN, build_archive_plan(resolve_usable_configs(configs))
        )


def plan_forecasts(configs: DataFrame, store_folder: str) -> int:
    """Write the forecast requests for all usable configs, and return the request count."""
    with Store(configs.sparkSession, store_folder).transaction() as txn:
        return txn.replace(
            FORECAST_PLAN,
            build_forecast_plan(resolve_usable_configs(configs)).drop("asked"),
        )


def plan_repairs(spark: SparkSession, store_folder: str, start: date, end: date) -> int:
    """Write the requests needed to fill all gaps in daily history, and return the request count."""
    with Store(spark, store_folder).transaction() as txn:
        stored_days = StoredDays.of(txn.read(DAILY_HISTORY), start, end)
        return txn.replace(REPAIR_PLAN, build_repair_requests(stored_days))
