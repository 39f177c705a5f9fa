"""Scheduled daily and weekly (Wednesday) jobs, and catch-up after an outage."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridclim.frames import anti_join, last_per_key
from gridclim.functions.dates import (
    FORECAST_DAYS,
    FORECAST_PAST_DAYS,
    forecast_lead_range,
    last_closed_sunday,
    last_observed_day,
)
from gridclim.operators.rollup import aggregate_iso_weeks
from gridclim.operators.week_keys import find_new_weeks
from gridclim.runtime import checkpoint, run_in_parallel
from gridclim.schema import (
    ARCHIVE_PAYLOADS,
    CELL_KEY,
    DAILY_FORECAST,
    DAILY_HISTORY,
    FORECAST_PAYLOADS,
    WEEKLY_HISTORY,
    partitions_for_periods,
)
from gridclim.sources.archive import (
    FETCH_ORDER,
    decode_archives_between,
    keep_first_fetched,
)
from gridclim.sources.forecasts import filter_by_fetch_date, decode_forecasts
from gridclim.sources.landing import read_landed
from gridclim.sources.quarantine import Quarantine
from gridclim.sources.store import Store, Transaction

logger = logging.getLogger(__name__)


def run_daily(
    spark: SparkSession,
    archive_folder: str,
    forecast_folder: str,
    store_folder: str,
    as_of: date,
    past_days: int = FORECAST_PAST_DAYS,
    forecast_days: int = FORECAST_DAYS,
) -> dict[str, int]:
    """Append the latest observed day to history and overwrite the daily forecast.

    Existing history cells are not updated. The previous forecast is kept only if no new one has
    landed. Returns the counts of added, skipped, written and quarantined rows.

    Args:
        past_days: number of days before the run date to include in the stored forecast.
        forecast_days: forecast horizon in days, starting on the run date.
    """
    folders = archive_folder, forecast_folder, store_folder
    return catch_up(
        spark, *folders, as_of, as_of, past_days, forecast_days, with_weeks=False
    )


def run_weekly(spark: SparkSession, store_folder: str, as_of: date) -> int:
    """Append last week's rollup to weekly history, and return the number of rows added.

    Only takes effect on Wednesdays, when Sunday's observations become available.
    """
    with Store(spark, store_folder).transaction() as txn:
        n_added = _append_due_weeks(txn, as_of, as_of)
    logger.info("weekly run of %s added %d rows", as_of, n_added)
    return n_added


def catch_up(
    spark: SparkSession,
    archive_folder: str,
    forecast_folder: str,
    store_folder: str,
    first_day: date,
    last_day: date,
    past_days: int = FORECAST_PAST_DAYS,
    forecast_days: int = FORECAST_DAYS,
    *,
    with_weeks: bool = True,
) -> dict[str, int]:
    """Backfill the daily and weekly runs from ``first_day`` to ``last_day``.

    The result matches running each day in order, but each input is read for the whole range and
    each table is written once. Only payloads relevant to these runs are decoded. All payloads that
    landed since the last run are validated, and invalid ones are quarantined.
    """
    if first_day > last_day:
        raise ValueError(
            f"the first run day, {first_day}, is after the last, {last_day}"
        )
    lead_range = forecast_lead_range(past_days, forecast_days)
    store = Store(spark, store_folder)
    archives = read_landed(spark, ARCHIVE_PAYLOADS, archive_folder)
    forecasts = read_landed(spark, FORECAST_PAYLOADS, forecast_folder)
    date_range = last_observed_day(first_day), last_observed_day(last_day)
    observed = decode_archives_between(archives, *date_range)

    def append_history(txn: Transaction) -> tuple[int, int]:
        incoming = keep_first_fetched(observed).drop(*FETCH_ORDER)
        existing = txn.read_days(DAILY_HISTORY, *date_range)
        n_daily_rows = txn.append(
            DAILY_HISTORY, anti_join(incoming, existing, CELL_KEY)
        )
        return n_daily_rows, (
            _append_due_weeks(txn, first_day, last_day) if with_weeks else 0
        )

    def refresh_forecast(txn: Transaction) -> int:
        forecast = current_forecast(forecasts, first_day, last_day, lead_range)
        return txn.replace(DAILY_FORECAST, forecast, keep_if_empty=True)

    with store.transaction() as txn:
        (n_added, n_weeks), n_forecast, n_observed, quarantined_counts = (
            run_in_parallel(
                spark,
                lambda: append_history(txn),
                lambda: refresh_forecast(txn),
                observed.count,
                lambda: Quarantine(store).add_landed(
                    archive=archive_folder, forecast=forecast_folder
                ),
            )
        )
    report = {
        "history_added": n_added,
        "history_skipped": n_observed - n_added,
        "forecast_written": n_forecast,
        "weeks_added": n_weeks,
        "payloads_quarantined": sum(quarantined_counts.values()),
    }
    logger.info("runs of %s to %s: %s", first_day, last_day, report)
    return report


def current_forecast(
    payloads: DataFrame, first_day: date, last_day: date, lead_range: tuple[int, int]
) -> DataFrame:
    """Return the latest available forecast run in a date range, keeping the last fetch per cell."""
    df = decode_forecasts(filter_by_fetch_date(payloads, first_day, last_day))
    df = df.filter(col("lead_days").between(*lead_range))
    if first_day < last_day:
        df = checkpoint(df)
        latest_run_date = df.agg(F.max("run_date")).first()[0]
        df = df.filter(col("run_date") == latest_run_date)
    return last_per_key(df.drop("run_date", "lead_days"), CELL_KEY, FETCH_ORDER).drop(
        *FETCH_ORDER
    )


def _append_due_weeks(txn: Transaction, first_day: date, last_day: date) -> int:
    """Roll up the week before each Wednesday in a range, and append new rows to weekly history."""
    one_day = timedelta(days=1)
    monday = last_closed_sunday(first_day - one_day) + one_day
    sunday = last_closed_sunday(last_day)
    if monday > sunday:
        return 0
    weeks = aggregate_iso_weeks(txn.read_days(DAILY_HISTORY, monday, sunday)).drop(
        "n_days"
    )
    years = monday.isocalendar().year, sunday.isocalendar().year
    existing = txn.read(WEEKLY_HISTORY, partitions_for_periods(*years)).filter(
        col("year").between(*years)
    )
    return txn.append(WEEKLY_HISTORY, find_new_weeks(weeks, existing))
