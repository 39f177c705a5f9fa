"""Streaming ingestion of payloads and readings into the daily tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from gridclim.frames import anti_join, last_per_key
from gridclim.runtime import checkpoint, run_in_parallel
from gridclim.schema import (
    ARCHIVE_PAYLOADS,
    BY_LATITUDE,
    BY_MONTH_AND_BAND,
    CELL_KEY,
    CELL_COLUMNS,
    DAILY_COLUMNS,
    DAILY_FEED,
    DAILY_FORECAST,
    DAILY_HISTORY,
    FORECAST_PAYLOADS,
    LOCATION_KEY,
    LOCATION_COLUMNS,
    METRICS,
    Table,
)
from gridclim.sources.archive import FETCH_ORDER, decode_archives, keep_first_fetched
from gridclim.sources.feed import get_keyed_readings
from gridclim.sources.forecasts import get_valid_forecasts
from gridclim.sources.quarantine import Quarantine
from gridclim.sources.store import Snapshot, Store
from gridclim.streaming.runner import AVAILABLE_NOW, BatchWriter, TriggerConfig

_FETCH_COLUMNS = {"fetched_at": "timestamp_ltz", "payload_id": "bigint"}
# The source payload of each streamed history cell and of each location's forecast.
CELL_PROVENANCE = Table(
    "cell_origins", {**CELL_COLUMNS, **_FETCH_COLUMNS}, BY_MONTH_AND_BAND
)
FORECAST_PROVENANCE = Table(
    "forecast_origins", {**LOCATION_COLUMNS, **_FETCH_COLUMNS}, BY_LATITUDE
)
DISTINCT_READINGS = Table("distinct_readings", DAILY_COLUMNS, BY_MONTH_AND_BAND)


def start_history_ingest(
    spark: SparkSession,
    archive_folder: str,
    store_folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Stream archive payloads into daily history, keeping the earliest fetch of each cell.

    Cells written by other jobs are never updated. A cell written by this stream is corrected if
    an earlier fetch arrives out of order.
    """
    payloads = pace.read(spark, ARCHIVE_PAYLOADS, archive_folder)
    writer = _with_quarantine(_upsert_history_cells, Quarantine.add_archives)
    return pace.start("history_ingest", payloads, store_folder, writer)


def start_forecast_refresh(
    spark: SparkSession,
    forecast_folder: str,
    store_folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that replaces each location's entire daily forecast with its latest run.

    Each batch rewrites only the latitude partitions for which it contains a newer run.
    """
    payloads = pace.read(spark, FORECAST_PAYLOADS, forecast_folder)
    writer = _with_quarantine(_upsert_forecast_runs, Quarantine.add_forecasts)
    return pace.start("forecast_refresh", payloads, store_folder, writer)


def start_feed_dedupe(
    spark: SparkSession,
    feed_folder: str,
    store_folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that appends distinct readings, dropping duplicates however late they arrive."""
    feed = pace.read(spark, DAILY_FEED, feed_folder)
    writer = _with_quarantine(_append_distinct_readings, Quarantine.add_readings)
    return pace.start("feed_dedupe", feed, store_folder, writer)


def streamed_cells(snapshot: Snapshot) -> DataFrame:
    """Return the cells written by the history stream, with their source payload IDs."""
    written_rows = snapshot.read(DAILY_HISTORY, mark_written=True).filter("written")
    cells = written_rows.join(snapshot.read(CELL_PROVENANCE), CELL_KEY)
    return cells.select(*CELL_COLUMNS, "payload_id", *METRICS)


def streamed_forecast(snapshot: Snapshot) -> DataFrame:
    """Return the rows written by the forecast stream, with their source payload IDs."""
    forecasts = snapshot.read(DAILY_FORECAST).join(
        snapshot.read(FORECAST_PROVENANCE), LOCATION_KEY
    )
    return forecasts.select(*CELL_COLUMNS, "payload_id", *METRICS)


def _with_quarantine(
    writer: BatchWriter, quarantine_invalid: Callable[[Quarantine, DataFrame], int]
) -> BatchWriter:
    def write_and_quarantine(batch: DataFrame, store: Store) -> None:
        run_in_parallel(
            store.spark,
            lambda: writer(batch, store),
            lambda: quarantine_invalid(Quarantine(store), batch),
        )

    return write_and_quarantine


def _upsert_history_cells(payloads: DataFrame, store: Store) -> None:
    cells = checkpoint(keep_first_fetched(decode_archives(payloads)))
    fetch_order = struct(*FETCH_ORDER)
    with store.transaction() as txn:
        txn.create(DAILY_HISTORY, CELL_PROVENANCE)

        def find_inserts() -> DataFrame:
            return checkpoint(
                anti_join(cells, txn.read_around(DAILY_HISTORY, cells), CELL_KEY)
            )

        def find_updates() -> DataFrame:
            provenance = txn.read_around(CELL_PROVENANCE, cells).select(
                *CELL_KEY, fetch_order.alias("origin")
            )
            return checkpoint(
                cells.join(provenance, CELL_KEY).filter(fetch_order < col("origin"))
            )

        inserts, updates = run_in_parallel(store.spark, find_inserts, find_updates)

        def apply_changes(table: Table) -> None:
            txn.upsert(table, updates.select(*table.columns), CELL_KEY)
            txn.append(table, inserts.select(*table.columns))

        run_in_parallel(
            store.spark,
            lambda: apply_changes(DAILY_HISTORY),
            lambda: apply_changes(CELL_PROVENANCE),
        )


def _upsert_forecast_runs(payloads: DataFrame, store: Store) -> None:
    runs = get_valid_forecasts(payloads).select(*LOCATION_KEY, *FETCH_ORDER, "days")
    fetch_order = struct(*FETCH_ORDER)
    with store.transaction() as txn:
        txn.create(DAILY_FORECAST, FORECAST_PROVENANCE)
        provenance = txn.read(FORECAST_PROVENANCE).select(
            *LOCATION_KEY, fetch_order.alias("origin")
        )
        newer_runs = checkpoint(
            last_per_key(runs, LOCATION_KEY, FETCH_ORDER)
            .join(provenance, LOCATION_KEY, "left")
            .filter(isnull("origin") | (fetch_order > col("origin")))
        )
        forecasts = newer_runs.select(*LOCATION_KEY, inline("days"))
        run_in_parallel(
            store.spark,
            lambda: txn.upsert(DAILY_FORECAST, forecasts, LOCATION_KEY),
            lambda: txn.upsert(
                FORECAST_PROVENANCE, newer_runs.drop("days", "origin"), LOCATION_KEY
            ),
        )


def _append_distinct_readings(feed: DataFrame, store: Store) -> None:
    readings = get_keyed_readings(feed).select(*CELL_KEY, *METRICS)
    # Wrap the metrics in a struct so that the join comparison is null-safe.
    join_cols = [*CELL_KEY, struct(*METRICS).alias("reading")]
    with store.transaction() as txn:
        txn.create(DISTINCT_READINGS)
        existing = txn.read_around(DISTINCT_READINGS, readings).select(*join_cols)
        new_readings = anti_join(
            readings.distinct().select(*join_cols), existing, [*CELL_KEY, "reading"]
        )
        txn.append(DISTINCT_READINGS, new_readings.select(*CELL_KEY, "reading.*"))
