"""Manage a store's four weather tables: status checks, import, export and compaction."""

from __future__ import annotations

import logging
from datetime import date, timedelta
from functools import partial

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gridclim.functions.dates import (
    FORECAST_DAYS,
    forecast_window,
    last_closed_sunday,
    last_observed_day,
)
from gridclim.operators import catalog
from gridclim.runtime import run_in_parallel
from gridclim.schema import (
    CELL_KEY,
    DAILY_FORECAST,
    DAILY_HISTORY,
    MODEL_SOURCE,
    PROVIDER_SOURCE,
    WEATHER_TABLES,
    WEEKLY_FORECAST,
    WEEKLY_HISTORY,
    Table,
)
from gridclim.sources.quarantine import Quarantine
from gridclim.sources.store import ConstraintError, Snapshot, Store
from gridclim.sources.table_files import read_csv, write_csv

logger = logging.getLogger(__name__)


def create_tables(spark: SparkSession, store_folder: str) -> None:
    """Create each of the four weather tables if it does not already exist."""
    with Store(spark, store_folder).transaction() as txn:
        txn.create(*WEATHER_TABLES)


def table_states(spark: SparkSession, store_folder: str) -> DataFrame:
    """Report each table's state and row count, and whether an initial load is needed.

    ``state`` is 'missing', 'empty', 'filled', or 'unreadable' if data files are missing or corrupt.
    """
    snapshot = Store(spark, store_folder).snapshot()
    checks = (partial(_get_table_status, snapshot, table) for table in WEATHER_TABLES)
    states, counts = zip(*run_in_parallel(spark, *checks))
    report = {
        "table_name": [table.name for table in WEATHER_TABLES],
        "state": states,
        "n_rows": pa.array(counts, pa.int64()),
        "bootstrap_needed": ["missing" in states or "empty" in states] * len(states),
    }
    return spark.createDataFrame(pa.table(report))


def _get_table_status(snapshot: Snapshot, table: Table) -> tuple[str, int | None]:
    if not snapshot.exists(table):
        return "missing", None
    try:
        n_rows = snapshot.read(table).count()
    except (PySparkException, Py4JJavaError):
        logger.exception("cannot read %s in %s", table.name, snapshot.root)
        return "unreadable", None
    return "filled" if n_rows else "empty", n_rows


def check_freshness(
    spark: SparkSession,
    store_folder: str,
    as_of: date,
    forecast_days: int = FORECAST_DAYS,
) -> DataFrame:
    """Count the locations per table whose data ends before the date scheduled jobs should reach."""
    snapshot = Store(spark, store_folder).snapshot()
    _, forecast_end = forecast_window(as_of, forecast_days)
    expected_end_dates = [
        (DAILY_HISTORY, last_observed_day(as_of)),
        (DAILY_FORECAST, forecast_end),
        (WEEKLY_HISTORY, last_closed_sunday(as_of)),
        (WEEKLY_FORECAST, forecast_end + timedelta(days=1)),
    ]
    return catalog.union_table_reports(
        {
            table.name: catalog.freshness(snapshot.read(table), end)
            for table, end in expected_end_dates
        }
    )


def attach_table(
    spark: SparkSession, store_folder: str, table: Table, path: str
) -> None:
    """Register existing Parquet files as a table without copying or validating them."""
    with Store(spark, store_folder).transaction() as txn:
        txn.attach(table, path)


def import_table(
    spark: SparkSession, store_folder: str, table: Table, path: str
) -> int:
    """Overwrite a table with a CSV dump, such as a database export, and return the row count.

    In the weekly forecast, any non-null source other than the model is mapped to the provider.

    Raises:
        ConstraintError: a key is missing or a daily cell is duplicated; the table is unchanged.
    """
    df = read_csv(spark, table, path)
    if "source" in table.columns:
        source = col("source")
        source = when(source != MODEL_SOURCE, PROVIDER_SOURCE).otherwise(source)
        df = df.withColumn("source", source)
    with Store(spark, store_folder).transaction() as txn:
        n_rows = txn.replace(table, df)
        if (
            catalog.is_daily(df)
            and txn.read(table).select(*CELL_KEY).distinct().count() < n_rows
        ):
            raise ConstraintError(
                f"{path} holds some cells of {table.name} more than once"
            )
    return n_rows


def export_table(
    spark: SparkSession, store_folder: str, table: Table, path: str
) -> None:
    """Export a table to a new folder of CSV files, suitable for an import or an initial load."""
    write_csv(Store(spark, store_folder).read(table), path)


def repack_tables(spark: SparkSession, store_folder: str) -> list[str]:
    """Compact the small files left by repeated appends, and return the unreferenced folders."""
    store = Store(spark, store_folder)
    with store.transaction() as txn:
        for table in filter(txn.exists, WEATHER_TABLES):
            txn.repack(table)
    return store.unused_folders()


def quarantine_payloads(
    spark: SparkSession, archive_folder: str, forecast_folder: str, store_folder: str
) -> dict[str, int]:
    """Validate all landed payloads, and return the counts of newly quarantined ones."""
    quarantine = Quarantine(Store(spark, store_folder))
    return quarantine.add_landed(archive=archive_folder, forecast=forecast_folder)
