"""Jobs that load daily history from the readings feed or from CSV lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridclim.operators.batches import check_batches
from gridclim.operators.changes import find_changed_cells, find_new_cells
from gridclim.runtime import checkpoint, run_in_parallel
from gridclim.schema import CELL_KEY, DAILY_FEED, DAILY_HISTORY
from gridclim.sources.feed import ARRIVAL_ORDER, get_keyed_readings
from gridclim.sources.history_files import (
    assign_line_status,
    deduplicate_valid_lines,
    parse_lines,
)
from gridclim.sources.landing import read_landed
from gridclim.sources.quarantine import Quarantine
from gridclim.sources.store import Store, Transaction

logger = logging.getLogger(__name__)


def append_readings(
    spark: SparkSession, feed_folder: str, store_folder: str
) -> dict[str, int]:
    """Append the earliest reading for each new cell. Existing cells are never updated."""
    store = Store(spark, store_folder)
    feed = read_landed(spark, DAILY_FEED, feed_folder)

    def append_new_cells() -> int:
        with store.transaction() as txn:
            existing = txn.read_around(DAILY_HISTORY, feed)
            return txn.append(DAILY_HISTORY, find_new_cells(feed, existing))

    n_added, n_keyed, n_quarantined = run_in_parallel(
        spark,
        append_new_cells,
        get_keyed_readings(feed).count,
        lambda: Quarantine(store).add_readings(feed),
    )
    report = {
        "added": n_added,
        "skipped": n_keyed - n_added,
        "quarantined": n_quarantined,
    }
    logger.info("appended readings: %s", report)
    return report


def merge_readings(
    spark: SparkSession, feed_folder: str, store_folder: str
) -> DataFrame:
    """Upsert the latest reading for each cell, and return the changed cells."""
    store = Store(spark, store_folder)
    feed = read_landed(spark, DAILY_FEED, feed_folder)

    def merge() -> DataFrame:
        with store.transaction() as txn:
            changes = checkpoint(
                find_changed_cells(feed, txn.read_around(DAILY_HISTORY, feed))
            )
            write_changes(txn, changes)
        return changes

    changes, _ = run_in_parallel(
        spark, merge, lambda: Quarantine(store).add_readings(feed)
    )
    return changes


def write_changes(txn: Transaction, changes: DataFrame) -> None:
    """Write the checkpointed output of ``find_changed_cells`` to daily history.

    Only partitions that contain an updated cell are rewritten.
    """
    is_update = col("action") == "updated"
    txn.upsert(DAILY_HISTORY, changes.filter(is_update).drop("action"), CELL_KEY)
    txn.append(DAILY_HISTORY, changes.filter(~is_update).drop("action"))


def append_batches(
    spark: SparkSession, feed_folder: str, store_folder: str
) -> DataFrame:
    """Append each batch of readings atomically, and return the status of every batch."""
    feed = read_landed(spark, DAILY_FEED, feed_folder)
    with Store(spark, store_folder).transaction() as txn:
        batches = checkpoint(check_batches(feed, txn.read_around(DAILY_HISTORY, feed)))
        accepted = batches.filter(col("status") == "accepted")
        readings = get_keyed_readings(feed).join(accepted, "batch_id", "left_semi")
        txn.append(DAILY_HISTORY, readings.drop("batch_id", *ARRIVAL_ORDER).distinct())
    return batches


def reload_from_csv_lines(lines: DataFrame, store_folder: str) -> DataFrame:
    """Overwrite daily history with the valid CSV lines, and return the status of every line.

    Invalid lines are quarantined. If there are no valid lines, existing history is kept.
    """
    store = Store(lines.sparkSession, store_folder)
    parsed = checkpoint(parse_lines(lines))
    with store.transaction() as txn:
        run_in_parallel(
            store.spark,
            lambda: txn.replace(
                DAILY_HISTORY, deduplicate_valid_lines(parsed), keep_if_empty=True
            ),
            lambda: Quarantine(store).add_lines(parsed),
        )
    return assign_line_status(parsed)
