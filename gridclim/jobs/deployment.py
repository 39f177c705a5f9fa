"""End-to-end pipeline that builds a weekly forecast from CSV files."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from gridclim.jobs.bootstrap import load_csv_lines, rebuild_weekly_history
from gridclim.jobs.modelling import HORIZON_WEEKS, publish_forecast, train
from gridclim.models.training import MODELS
from gridclim.schema import DAILY_HISTORY, WEEKLY_FORECAST, WEEKLY_HISTORY
from gridclim.sources.quarantine import Quarantine
from gridclim.sources.store import Store

logger = logging.getLogger(__name__)


def deploy(
    spark: SparkSession,
    mode: str,
    history_folder: str,
    store_folder: str,
    model_folder: str,
    horizon: int = HORIZON_WEEKS,
) -> list[str]:
    """Load, roll up, train and forecast for a new deployment; return the tables that were built.

    Each stage commits one table. A restart resumes from the first empty table, skipping earlier
    stages that can take hours to recompute.

    Args:
        mode: format of ``history_folder``: 'csv' files, or CSV 'lines' landed as Parquet.
    """
    store = Store(spark, store_folder)
    model_store = Store(spark, model_folder)

    def load_daily_history() -> None:
        with store.transaction() as txn:
            load_csv_lines(txn, Quarantine(store), mode, history_folder)

    def build_weekly_history() -> None:
        with store.transaction() as txn:
            rebuild_weekly_history(txn)

    def fit_models() -> None:
        train(spark, store_folder, model_folder)

    def build_weekly_forecast() -> None:
        publish_forecast(spark, store_folder, model_folder, horizon)

    stages = [
        (store, DAILY_HISTORY, load_daily_history),
        (store, WEEKLY_HISTORY, build_weekly_history),
        (model_store, MODELS, fit_models),
        (store, WEEKLY_FORECAST, build_weekly_forecast),
    ]
    built_tables = []
    for target_store, table, build in stages:
        if built_tables or not target_store.snapshot().has_rows(table):
            logger.info("building %s", table.name)
            build()
            built_tables.append(table.name)
    return built_tables
