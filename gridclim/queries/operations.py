"""Store lifecycle queries: initial load, daily and weekly maintenance, catch-up and gap repair."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridclim.frames import union_all
from gridclim.functions.dates import (
    HISTORY_START,
    last_observed_day,
    week_start_from_iso_week,
)
from gridclim.functions.metrics import nan_to_null
from gridclim.jobs import maintenance
from gridclim.jobs.bootstrap import bootstrap
from gridclim.jobs.repair import repair_gaps
from gridclim.jobs.tables import create_tables, table_states
from gridclim.operators.catalog import union_table_reports, is_daily
from gridclim.queries.data_folder import (
    AS_OF,
    load,
    get_table_path,
    create_scratch_store,
    copy_to_scratch_store,
)
from gridclim.runtime import run_in_parallel
from gridclim.schema import (
    ARCHIVE_PAYLOADS,
    CELL_COLUMNS,
    DAILY_FORECAST,
    DAILY_HISTORY,
    FORECAST_PAYLOADS,
    HISTORY_LINES,
    METRICS,
    WEATHER_TABLES,
    WEEK_COLUMNS,
    WEEKLY_HISTORY,
    Table,
)


def _union_daily_and_weekly(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union daily and weekly tables into one schema, using each week's Monday as its date."""

    def ensure_date_column(df: DataFrame) -> DataFrame:
        return df if is_daily(df) else df.withColumn("date", week_start_from_iso_week())

    combined_df = union_table_reports(tables, ensure_date_column)
    return combined_df.select("table_name", *CELL_COLUMNS, "year", "week", *METRICS)


def _landing_paths(data_dir: str, history: Table = ARCHIVE_PAYLOADS) -> tuple[str, str]:
    return get_table_path(data_dir, history), get_table_path(
        data_dir, FORECAST_PAYLOADS
    )


def _run_initial_load(
    spark: SparkSession, data_dir: str, mode: str, history: Table, as_of: date
) -> DataFrame:
    store = create_scratch_store(spark)
    bootstrap(spark, mode, *_landing_paths(data_dir, history), store.root, as_of)
    snapshot = store.snapshot()
    return _union_daily_and_weekly(
        {table.name: snapshot.read(table) for table in WEATHER_TABLES}
    )


def bootstrap_from_file(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Bootstrap a store from CSV lines and the ``as_of`` forecast payloads; return all rows."""
    return _run_initial_load(spark, data_dir, "lines", HISTORY_LINES, as_of)


def bootstrap_from_archive(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Bootstrap a store from archives and the ``as_of`` forecast payloads; return all rows."""
    return _run_initial_load(spark, data_dir, "archive", ARCHIVE_PAYLOADS, as_of)


def daily_maintenance(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run daily maintenance and return both daily tables."""
    tables = DAILY_HISTORY, DAILY_FORECAST
    store = copy_to_scratch_store(spark, data_dir, *tables)
    maintenance.run_daily(spark, *_landing_paths(data_dir), store.root, as_of)
    snapshot = store.snapshot()
    return nan_to_null(
        union_table_reports({table.name: snapshot.read(table) for table in tables})
    )


def weekly_maintenance(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the Wednesday job and return weekly history with new rows flagged as ``added``."""
    store = copy_to_scratch_store(spark, data_dir, DAILY_HISTORY, WEEKLY_HISTORY)
    maintenance.run_weekly(spark, store.root, as_of)
    weekly_history = nan_to_null(
        store.snapshot().read(WEEKLY_HISTORY, mark_written=True)
    )
    return weekly_history.select(*WEEK_COLUMNS, col("written").alias("added"), *METRICS)


def maintenance_catch_up(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, n_days: int = 8
) -> DataFrame:
    """Backfill ``n_days`` days of missed runs starting at ``as_of`` and return the rows written."""
    tables = DAILY_HISTORY, DAILY_FORECAST, WEEKLY_HISTORY
    store = copy_to_scratch_store(spark, data_dir, *tables)
    last_day = as_of + timedelta(days=n_days - 1)
    maintenance.catch_up(spark, *_landing_paths(data_dir), store.root, as_of, last_day)
    snapshot = store.snapshot()
    return _union_daily_and_weekly(
        {
            table.name: snapshot.read(table, mark_written=True).filter("written")
            for table in tables
        }
    )


def gap_repair(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Fill history gaps from landed payloads and return each filled cell with its payload."""
    store = copy_to_scratch_store(spark, data_dir, DAILY_HISTORY)
    archive_path = get_table_path(data_dir, ARCHIVE_PAYLOADS)
    date_range = HISTORY_START, last_observed_day(as_of)
    return repair_gaps(spark, archive_path, store.root, *date_range).cells


def store_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a store's table states at the 'new', 'created' and 'loaded' stages."""
    store = create_scratch_store(spark)
    states_by_stage = {"new": table_states(spark, store.root)}
    create_tables(spark, store.root)
    states_by_stage["created"] = table_states(spark, store.root)
    with store.transaction() as txn:
        append_actions = (
            partial(txn.append, t, load(spark, data_dir, t)) for t in WEATHER_TABLES
        )
        run_in_parallel(spark, *append_actions)
    states_by_stage["loaded"] = table_states(spark, store.root)
    return union_all(
        states.select(lit(stage).alias("stage"), "*")
        for stage, states in states_by_stage.items()
    )
