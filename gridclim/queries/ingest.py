"""Queries for decoding landed data and ingesting it into daily history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridclim.frames import union_all
from gridclim.functions.dates import utc_day
from gridclim.functions.metrics import nan_to_null
from gridclim.jobs.history import (
    append_batches,
    append_readings,
    merge_readings,
    reload_from_csv_lines,
)
from gridclim.jobs.tables import export_table, quarantine_payloads
from gridclim.operators.changes import find_key_violations
from gridclim.queries.data_folder import (
    load,
    get_table_path,
    create_scratch_store,
    copy_to_scratch_store,
)
from gridclim.runtime import new_scratch_path
from gridclim.schema import (
    ARCHIVE_PAYLOADS,
    CELL_KEY,
    CELL_COLUMNS,
    DAILY_FEED,
    DAILY_HISTORY,
    FORECAST_PAYLOADS,
    HISTORY_LINES,
    LOCATION_KEY,
    METRICS,
)
from gridclim.sources.archive import distinct_archive_rows
from gridclim.sources.forecasts import decode_forecasts
from gridclim.sources.quarantine import INVALID_ARCHIVES, INVALID_FORECASTS, Quarantine
from gridclim.sources.table_files import read_csv


def csv_line_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV lines into a new daily history table and return each line's load status."""
    return reload_from_csv_lines(
        load(spark, data_dir, HISTORY_LINES), create_scratch_store(spark).root
    )


def history_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily history to CSV and read it back."""
    store = copy_to_scratch_store(spark, data_dir, DAILY_HISTORY)
    export_dir = new_scratch_path(spark, "export")
    export_table(spark, store.root, DAILY_HISTORY, export_dir)
    return read_csv(spark, DAILY_HISTORY, export_dir)


def archive_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the archive payloads into distinct daily rows."""
    return distinct_archive_rows(load(spark, data_dir, ARCHIVE_PAYLOADS))


def forecast_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each forecast run into daily rows with their lead time."""
    forecasts = decode_forecasts(load(spark, data_dir, FORECAST_PAYLOADS).distinct())
    return forecasts.select(
        "payload_id", "date", "run_date", "lead_days", *LOCATION_KEY, *METRICS
    )


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid payloads and return each one's failed check and coordinates to refetch."""
    store = create_scratch_store(spark)
    landing_paths = get_table_path(data_dir, ARCHIVE_PAYLOADS), get_table_path(
        data_dir, FORECAST_PAYLOADS
    )
    quarantine_payloads(spark, *landing_paths, store.root)
    quarantine_snapshot = Quarantine(store).snapshot()
    return union_all(
        quarantine_snapshot.read(table).select(
            lit(kind).alias("kind"),
            "payload_id",
            "failed_check",
            "asked_latitude",
            "asked_longitude",
            utc_day("fetched_at").alias("fetched_on"),
        )
        for kind, table in [
            ("archive", INVALID_ARCHIVES),
            ("forecast", INVALID_FORECASTS),
        ]
    )


def feed_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed readings that would violate daily history's non-null or unique key constraints."""
    return find_key_violations(
        load(spark, data_dir, DAILY_FEED), load(spark, data_dir, DAILY_HISTORY)
    )


def history_append_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's new cells and return daily history with new rows flagged as ``added``."""
    store = copy_to_scratch_store(spark, data_dir, DAILY_HISTORY)
    append_readings(spark, get_table_path(data_dir, DAILY_FEED), store.root)
    history = nan_to_null(store.snapshot().read(DAILY_HISTORY, mark_written=True))
    return history.select(*CELL_COLUMNS, col("written").alias("added"), *METRICS)


def history_append_atomic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each feed batch atomically and return its status."""
    store = copy_to_scratch_store(spark, data_dir, DAILY_HISTORY)
    return append_batches(spark, get_table_path(data_dir, DAILY_FEED), store.root)


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into daily history and label each cell 'inserted', 'updated' or 'kept'."""
    store = copy_to_scratch_store(spark, data_dir, DAILY_HISTORY)
    changes = merge_readings(spark, get_table_path(data_dir, DAILY_FEED), store.root)
    history = nan_to_null(store.snapshot().read(DAILY_HISTORY, mark_written=True))
    rewritten = history.filter("written").join(
        changes.select(*CELL_KEY, "action"), CELL_KEY, "left"
    )
    labelled = union_all([rewritten, history.filter(~col("written"))]).fillna(
        {"action": "kept"}
    )
    return labelled.select(*CELL_COLUMNS, "action", *METRICS)
