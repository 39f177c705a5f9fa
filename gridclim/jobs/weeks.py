"""Maintenance jobs for the weekly history and weekly forecast tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    date_add,
    explode,
    lit,
    zeroifnull,
)

from gridclim.frames import anti_join, union_all
from gridclim.functions.dates import (
    iso_year_week_columns,
    last_closed_sunday,
    to_week_start,
)
from gridclim.jobs.history import write_changes
from gridclim.operators.changes import find_changed_cells
from gridclim.operators.rollup import aggregate_iso_weeks, roll_up
from gridclim.operators.week_keys import (
    deduplicate_weeks,
    find_stale_weeks,
    find_new_weeks,
)
from gridclim.runtime import checkpoint, run_in_parallel
from gridclim.schema import (
    CELL_KEY,
    DAILY_FEED,
    DAILY_FORECAST,
    DAILY_HISTORY,
    LOCATION_KEY,
    METRICS,
    PROVIDER_SOURCE,
    WEEK_COLUMNS,
    WEEK_KEY,
    WEEKLY_FORECAST,
    WEEKLY_HISTORY,
    partitions_for_periods,
)
from gridclim.sources.landing import read_landed
from gridclim.sources.store import Snapshot, Store, partition_expr

# Covers the rounding error of values that were previously stored in single precision.
AGREEMENT_TOLERANCE = 0.01


def backfill(spark: SparkSession, store_folder: str) -> DataFrame:
    """Roll up daily history, then append and return the weeks missing from weekly history."""
    with Store(spark, store_folder).transaction() as txn:
        weeks = roll_up(txn.read(DAILY_HISTORY))
        missing_weeks = checkpoint(find_new_weeks(weeks, txn.read(WEEKLY_HISTORY)))
        txn.append(WEEKLY_HISTORY, missing_weeks.drop("n_days"))
    return missing_weeks


def reconcile(spark: SparkSession, store_folder: str) -> DataFrame:
    """Update stored weeks that differ from their full seven-day rollup, and return the new rows.

    A week aggregated from incomplete data remains stale after a repair fills the missing days.
    """
    with Store(spark, store_folder).transaction() as txn:
        complete = aggregate_iso_weeks(txn.read(DAILY_HISTORY)).filter(
            col("n_days") == 7
        )
        stale = checkpoint(
            find_stale_weeks(complete, txn.read(WEEKLY_HISTORY), AGREEMENT_TOLERANCE)
        )
        txn.upsert(WEEKLY_HISTORY, stale.drop("n_disagreeing"), WEEK_KEY)
    return stale


def refresh_revised(
    spark: SparkSession, feed_folder: str, store_folder: str, as_of: date
) -> DataFrame:
    """Merge late and revised readings for closed weeks, and recompute only the affected weeks.

    Daily and weekly changes are committed atomically to keep the tables consistent. Returns the new
    weekly rows with counts of changed cells, total cells and replaced rows.
    """
    feed = read_landed(spark, DAILY_FEED, feed_folder)
    feed = feed.filter(col("date") <= last_closed_sunday(as_of))
    with Store(spark, store_folder).transaction() as txn:
        changes = checkpoint(
            find_changed_cells(feed, txn.read_around(DAILY_HISTORY, feed))
        )

        def upsert_weeks() -> DataFrame:
            weeks = checkpoint(_recompute_changed_weeks(txn.before, changes))
            txn.upsert(WEEKLY_HISTORY, weeks.select(*WEEK_KEY, *METRICS), WEEK_KEY)
            return weeks

        weeks, _ = run_in_parallel(
            spark, upsert_weeks, lambda: write_changes(txn, changes)
        )
    return weeks


def _recompute_changed_weeks(snapshot: Snapshot, changes: DataFrame) -> DataFrame:
    """Re-aggregate each affected week from its changed cells and its unchanged stored cells."""
    week_starts = changes.select(
        *LOCATION_KEY, to_week_start("date").alias("monday")
    ).distinct()
    week_days = array(*(date_add("monday", offset) for offset in range(7)))
    all_keys = week_starts.select(*LOCATION_KEY, explode(week_days).alias("date"))
    unchanged_keys = checkpoint(anti_join(all_keys, changes, CELL_KEY))
    unchanged = snapshot.read_around(DAILY_HISTORY, unchanged_keys).join(
        unchanged_keys, CELL_KEY, "left_semi"
    )
    n_changed = count("action").cast("int").alias("n_changed")
    weeks = aggregate_iso_weeks(union_all([changes, unchanged]), n_changed)

    week_keys = changes.select(*LOCATION_KEY, *iso_year_week_columns("date"))
    partitions = week_keys.agg(collect_set(partition_expr(WEEKLY_HISTORY))).first()[0]
    existing_counts = (
        snapshot.read(WEEKLY_HISTORY, partitions).groupBy(*WEEK_KEY).count()
    )
    n_replaced = zeroifnull("count").cast("int").alias("n_replaced")
    return weeks.join(existing_counts, WEEK_KEY, "left").select(
        *WEEK_COLUMNS, "n_changed", "n_days", n_replaced, *METRICS
    )


def merge_outlook(spark: SparkSession, store_folder: str) -> DataFrame:
    """Upsert rollups of the provider's daily forecast into the weekly forecast, and return them."""
    with Store(spark, store_folder).transaction() as txn:
        weeks = roll_up(txn.read(DAILY_FORECAST)).drop("n_days")
        outlook = checkpoint(weeks.withColumn("source", lit(PROVIDER_SOURCE)))
        txn.upsert(WEEKLY_FORECAST, outlook, WEEK_KEY)
    return outlook


def roll_over(spark: SparkSession, store_folder: str, year: int, week: int) -> int:
    """Atomically move one week's rows from the forecast to history, and return the row count."""
    with Store(spark, store_folder).transaction() as txn:
        partitions = partitions_for_periods(year, year)
        forecast = txn.read(WEEKLY_FORECAST, partitions)
        is_target_week = col("week") == week
        first_idx = forecast.filter(is_target_week).agg(F.min("idx")).first()[0]
        if first_idx is None:
            return 0
        # Offset the existing indexes to preserve the insertion order of duplicate rows.
        idx = col("idx") - first_idx + (txn.last_idx(WEEKLY_HISTORY) + 1)
        moved = forecast.filter(is_target_week).drop("source").withColumn("idx", idx)
        n_moved, _ = run_in_parallel(
            spark,
            lambda: txn.append(WEEKLY_HISTORY, moved),
            lambda: txn.replace_partitions(
                WEEKLY_FORECAST, partitions, forecast.filter(~is_target_week)
            ),
        )
    return n_moved


def compact_history(spark: SparkSession, store_folder: str) -> DataFrame:
    """Deduplicate weekly history to one row per week and location.

    Returns the retained rows, each with its number of removed duplicates in ``n_dropped``.
    """
    with Store(spark, store_folder).transaction() as txn:
        deduplicated = checkpoint(deduplicate_weeks(txn.read(WEEKLY_HISTORY)))
        txn.replace(WEEKLY_HISTORY, deduplicated.drop("n_dropped"))
    return deduplicated.select(*WEEK_COLUMNS, "n_dropped", *METRICS)
