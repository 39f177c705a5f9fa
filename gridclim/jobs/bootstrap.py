"""Initial load of a store."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridclim.functions.dates import (
    FORECAST_DAYS,
    FORECAST_PAST_DAYS,
    HISTORY_START,
    forecast_lead_range,
    last_observed_day,
)
from gridclim.jobs.maintenance import current_forecast
from gridclim.operators.rollup import roll_up
from gridclim.runtime import checkpoint, run_in_parallel
from gridclim.schema import (
    ARCHIVE_PAYLOADS,
    DAILY_FORECAST,
    DAILY_HISTORY,
    FORECAST_PAYLOADS,
    HISTORY_LINES,
    WEATHER_TABLES,
    WEEKLY_HISTORY,
    Table,
)
from gridclim.sources.archive import (
    FETCH_ORDER,
    decode_archives_between,
    keep_first_fetched,
)
from gridclim.sources.history_files import (
    deduplicate_valid_lines,
    parse_lines,
    read_lines,
)
from gridclim.sources.landing import EmptySourceError, read_landed
from gridclim.sources.quarantine import Quarantine
from gridclim.sources.store import Snapshot, Store, Transaction

logger = logging.getLogger(__name__)

MODES = ["csv", "lines", "archive"]


def needs_bootstrap(snapshot: Snapshot) -> bool:
    """Check whether any of the four weather tables is missing or empty."""
    return not all(snapshot.has_rows(table) for table in WEATHER_TABLES)


def bootstrap(
    spark: SparkSession,
    mode: str,
    history_folder: str,
    forecast_folder: str,
    store_folder: str,
    as_of: date,
    history_start: date = HISTORY_START,
    past_days: int = FORECAST_PAST_DAYS,
    forecast_days: int = FORECAST_DAYS,
) -> dict[str, int]:
    """Run the initial load of an incomplete store and return the number of rows written per table.

    This is a no-op if all four tables have rows. Otherwise they are cleared, and daily history, the
    current daily forecast and weekly history are loaded. The weekly forecast stays empty until
    models have been trained, so until then every rerun performs a full reload.

    Args:
        mode: format of ``history_folder``: 'csv' files, CSV 'lines' landed as Parquet, or
            'archive' payloads. Archives are loaded from ``history_start`` onward.
        past_days: number of days before the run date to include in the stored forecast.
        forecast_days: number of days to include from the run date onward.

    Raises:
        EmptySourceError: the history or forecast source produced no rows; the store is unchanged.
    """
    if mode not in MODES:
        raise ValueError(f"the mode must be one of {', '.join(MODES)}, not {mode!r}")
    lead_range = forecast_lead_range(past_days, forecast_days)
    store = Store(spark, store_folder)
    if not needs_bootstrap(store.snapshot()):
        logger.info("%s is already loaded", store.root)
        return {}
    quarantine = Quarantine(store)

    def load_history(txn: Transaction) -> tuple[int, int]:
        if mode == "archive":
            date_range = history_start, last_observed_day(as_of)
            n_daily_rows = _load_archives(txn, quarantine, history_folder, *date_range)
        else:
            n_daily_rows = load_csv_lines(txn, quarantine, mode, history_folder)
        return n_daily_rows, rebuild_weekly_history(txn)

    with store.transaction() as txn:
        txn.clear(*WEATHER_TABLES)
        (n_daily_rows, n_weekly_rows), n_forecast_rows = run_in_parallel(
            spark,
            lambda: load_history(txn),
            lambda: _load_forecast(txn, quarantine, forecast_folder, as_of, lead_range),
        )
    row_counts = {
        DAILY_HISTORY.name: n_daily_rows,
        DAILY_FORECAST.name: n_forecast_rows,
        WEEKLY_HISTORY.name: n_weekly_rows,
    }
    logger.info("loaded %s: %s", store.root, row_counts)
    return row_counts


def load_csv_lines(
    txn: Transaction, quarantine: Quarantine, mode: str, folder: str
) -> int:
    """Overwrite daily history with a folder's valid CSV lines and quarantine the invalid ones."""
    if mode == "csv":
        lines = read_lines(txn.spark, folder)
    elif mode == "lines":
        lines = read_landed(txn.spark, HISTORY_LINES, folder)
    else:
        raise ValueError(f"the mode must be csv or lines, not {mode!r}")
    parsed = checkpoint(parse_lines(lines))
    n_rows, _ = run_in_parallel(
        txn.spark,
        lambda: _populate_table(txn, DAILY_HISTORY, deduplicate_valid_lines(parsed)),
        lambda: quarantine.add_lines(parsed),
    )
    return n_rows


def rebuild_weekly_history(txn: Transaction) -> int:
    """Overwrite weekly history with a rollup of all daily history."""
    return txn.replace(WEEKLY_HISTORY, roll_up(txn.read(DAILY_HISTORY)).drop("n_days"))


def _load_archives(
    txn: Transaction, quarantine: Quarantine, folder: str, start: date, end: date
) -> int:
    payloads = read_landed(txn.spark, ARCHIVE_PAYLOADS, folder)
    history_df = keep_first_fetched(decode_archives_between(payloads, start, end)).drop(
        *FETCH_ORDER
    )
    n_rows, _ = run_in_parallel(
        txn.spark,
        lambda: _populate_table(txn, DAILY_HISTORY, history_df),
        lambda: quarantine.add_landed(archive=folder),
    )
    return n_rows


def _load_forecast(
    txn: Transaction,
    quarantine: Quarantine,
    folder: str,
    as_of: date,
    lead_range: tuple[int, int],
) -> int:
    payloads = read_landed(txn.spark, FORECAST_PAYLOADS, folder)
    quarantine.add_landed(forecast=folder)
    return _populate_table(
        txn, DAILY_FORECAST, current_forecast(payloads, as_of, as_of, lead_range)
    )


def _populate_table(txn: Transaction, table: Table, df: DataFrame) -> int:
    n_rows = txn.replace(table, df)
    if not n_rows:
        raise EmptySourceError(f"the source of {table.name} gave no rows")
    return n_rows
