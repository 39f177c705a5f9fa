"""Queries for daily-to-weekly rollups and weekly table maintenance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from gridclim.functions.metrics import nan_to_null
from gridclim.jobs import weeks
from gridclim.operators.anomalies import compute_anomalies
from gridclim.operators.catalog import union_table_reports
from gridclim.operators.rollup import (
    aggregate_next_sunday_weeks,
    partial_days,
    roll_up,
    trim_to_whole_weeks,
)
from gridclim.operators.week_keys import audit_keys
from gridclim.queries.data_folder import (
    AS_OF,
    load,
    load_tables,
    get_table_path,
    copy_to_scratch_store,
)
from gridclim.schema import (
    DAILY_FEED,
    DAILY_FORECAST,
    DAILY_HISTORY,
    METRICS,
    WEEK_COLUMNS,
    WEEK_KEY,
    WEEKLY_FORECAST,
    WEEKLY_HISTORY,
)


def weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily history into Monday-to-Sunday ISO weeks."""
    return roll_up(load(spark, data_dir, DAILY_HISTORY))


def weekly_rollup_next_sunday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily history into Sunday-to-Saturday weeks, labelled by the following Sunday."""
    return aggregate_next_sunday_weeks(
        trim_to_whole_weeks(load(spark, data_dir, DAILY_HISTORY))
    )


def weekly_partial_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partial-week days that a rollup excludes at either end of each daily table."""
    return union_table_reports(
        load_tables(spark, data_dir, [DAILY_HISTORY, DAILY_FORECAST]), partial_days
    )


def weekly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill weekly history from daily history and return the appended weeks."""
    return weeks.backfill(
        spark,
        copy_to_scratch_store(spark, data_dir, DAILY_HISTORY, WEEKLY_HISTORY).root,
    )


def weekly_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite and return the weeks whose stored aggregates do not match their seven daily rows."""
    return weeks.reconcile(
        spark,
        copy_to_scratch_store(spark, data_dir, DAILY_HISTORY, WEEKLY_HISTORY).root,
    )


def weekly_refresh_revised(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Recompute and return the weeks affected by late-arriving or revised feed readings."""
    store = copy_to_scratch_store(spark, data_dir, DAILY_HISTORY, WEEKLY_HISTORY)
    return weeks.refresh_revised(
        spark, get_table_path(data_dir, DAILY_FEED), store.root, as_of
    )


def weekly_outlook_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly forecast with the provider's weeks merged in and flagged as ``added``."""
    store = copy_to_scratch_store(spark, data_dir, DAILY_FORECAST, WEEKLY_FORECAST)
    outlook = weeks.merge_outlook(spark, store.root).select(
        *WEEK_KEY, lit(True).alias("added")
    )
    return (
        nan_to_null(store.read(WEEKLY_FORECAST))
        .join(outlook, WEEK_KEY, "left")
        .select(*WEEK_COLUMNS, "source", isnotnull("added").alias("added"), *METRICS)
    )


def weekly_rollover(
    spark: SparkSession, data_dir: str, year: int = 2020, week: int = 53
) -> DataFrame:
    """Move one week from forecast to history and return both tables with a ``moved`` flag."""
    store = copy_to_scratch_store(spark, data_dir, WEEKLY_HISTORY, WEEKLY_FORECAST)
    weeks.roll_over(spark, store.root, year, week)
    snapshot = store.snapshot()
    history = snapshot.read(WEEKLY_HISTORY, mark_written=True)
    combined_df = union_table_reports(
        {
            WEEKLY_HISTORY.name: history,
            WEEKLY_FORECAST.name: snapshot.read(WEEKLY_FORECAST),
        }
    )
    moved = col("written").eqNullSafe(True).alias("moved")
    return nan_to_null(combined_df).select(
        "table_name", *WEEK_COLUMNS, "source", moved, *METRICS
    )


def weekly_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and invalid keys in both weekly tables."""
    return union_table_reports(
        load_tables(spark, data_dir, [WEEKLY_HISTORY, WEEKLY_FORECAST]), audit_keys
    )


def weekly_history_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate weekly history by key and return it with the number of rows removed per key."""
    return weeks.compact_history(
        spark, copy_to_scratch_store(spark, data_dir, WEEKLY_HISTORY).root
    )


def weekly_anomalies(
    spark: SparkSession, data_dir: str, metric: str = "temperature_2m_mean"
) -> DataFrame:
    """Compare each fully observed week with the same week in prior years at that location."""
    return compute_anomalies(
        load(spark, data_dir, DAILY_HISTORY),
        load(spark, data_dir, WEEKLY_HISTORY),
        metric,
    )
