"""Incremental weekly aggregation of the daily feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, count, date_add
from pyspark.sql.streaming import StreamingQuery

from gridclim.frames import broadcast_if_small, first_per_key
from gridclim.functions.dates import (
    OBSERVATION_DELAY_DAYS,
    iso_year_week_columns,
    to_week_start,
    utc_day,
)
from gridclim.operators.rollup import aggregate_iso_weeks
from gridclim.runtime import checkpoint, checkpoint_with_aggregates, run_in_parallel
from gridclim.schema import (
    CELL_KEY,
    DAILY_FEED,
    METRIC_COLUMNS,
    WEEK_COLUMNS,
    WEEK_KEY,
    Table,
    partition_by_period_and_band,
)
from gridclim.sources.feed import ARRIVAL_ORDER, get_keyed_readings
from gridclim.sources.quarantine import Quarantine
from gridclim.sources.store import Store, partition_expr
from gridclim.streaming.runner import AVAILABLE_NOW, TriggerConfig

_BY_WEEK = partition_by_period_and_band("week", "year * 100 + week")

FEED_WEEKS = Table(
    "feed_weeks", {**WEEK_COLUMNS, "n_days": "int", **METRIC_COLUMNS}, _BY_WEEK
)
# The earliest reading so far for each cell. An out-of-order reading may replace it at any time.
FIRST_READINGS = Table(
    "first_readings", {**DAILY_FEED.columns, **WEEK_COLUMNS}, _BY_WEEK
)
LATE_READINGS = Table("late_readings", DAILY_FEED.columns)


def get_late_readings_folder(store_folder: str) -> str:
    """Return the path of the separate store for readings that arrived after their week closed."""
    return f"{store_folder}/late"


def start_weekly_rollup(
    spark: SparkSession,
    feed_folder: str,
    store_folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that updates weekly aggregates and routes late readings to a separate store.

    A week closes at 00:00 UTC on the following Wednesday. Lateness is based on a reading's
    ``arrived_at`` rather than processing time, so the result is independent of input order.
    The query is stateless: each batch reads and rewrites only the affected week/band partitions.
    """
    return pace.start(
        "feed_weeks", pace.read(spark, DAILY_FEED, feed_folder), store_folder, _write
    )


def _is_on_time() -> Column:
    return utc_day("arrived_at") < date_add(
        to_week_start("date"), 7 + OBSERVATION_DELAY_DAYS
    )


def _write(batch: DataFrame, store: Store) -> None:
    readings = get_keyed_readings(batch)

    def write_late_readings() -> None:
        with Store(
            store.spark, get_late_readings_folder(store.root)
        ).transaction() as txn:
            txn.append_new(
                LATE_READINGS, readings.filter(~_is_on_time()), ["reading_id"]
            )

    run_in_parallel(
        store.spark,
        lambda: _update_weekly_rollup(readings.filter(_is_on_time()), store),
        write_late_readings,
        lambda: Quarantine(store).add_readings(batch),
    )


def _update_weekly_rollup(readings: DataFrame, store: Store) -> None:
    first_readings, stats = checkpoint_with_aggregates(
        first_per_key(readings, CELL_KEY, ARRIVAL_ORDER).select(
            "*", *iso_year_week_columns("date")
        ),
        n_cells=count("date"),
        partitions=collect_set(partition_expr(FIRST_READINGS)),
    )
    partitions = stats["partitions"]
    week_keys = broadcast_if_small(first_readings[WEEK_KEY], stats["n_cells"])
    with store.transaction() as txn:
        if txn.exists(FIRST_READINGS):
            existing = txn.read(FIRST_READINGS, partitions).join(
                week_keys, WEEK_KEY, "left_semi"
            )
            first_readings = checkpoint(
                first_per_key(
                    existing.unionByName(first_readings), CELL_KEY, ARRIVAL_ORDER
                )
            )
        else:
            txn.clear(FIRST_READINGS, FEED_WEEKS)
        run_in_parallel(
            store.spark,
            lambda: txn.replace_keys(
                FIRST_READINGS, partitions, week_keys, first_readings
            ),
            lambda: txn.replace_keys(
                FEED_WEEKS, partitions, week_keys, aggregate_iso_weeks(first_readings)
            ),
        )
