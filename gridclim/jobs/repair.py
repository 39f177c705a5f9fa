"""Detect missing cells in daily history and backfill them from landed payloads."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_subtract, zeroifnull

from gridclim.frames import broadcast_if_small
from gridclim.functions.dates import epoch_seconds_to_date
from gridclim.operators.gaps import HealthCheckResult, StoredDays
from gridclim.plans.requests import REPAIR_PLAN, build_repair_requests
from gridclim.runtime import checkpoint, checkpoint_with_count, run_in_parallel
from gridclim.schema import (
    ARCHIVE_PAYLOADS,
    CELL_COLUMNS,
    DAILY_HISTORY,
    LOCATION_KEY,
    METRICS,
)
from gridclim.sources.archive import decode_archives_between, keep_first_fetched
from gridclim.sources.landing import read_landed
from gridclim.sources.store import Store

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RepairResult:
    """Health checks before and after a repair, and the backfilled cells with their payload IDs."""

    before: HealthCheckResult
    after: HealthCheckResult
    cells: DataFrame

    def __str__(self) -> str:
        return f"health check before repair {self.before}; after repair {self.after}"


def report_health(
    history: DataFrame, start: date, end: date
) -> tuple[HealthCheckResult, DataFrame]:
    """Log a daily table's overall health check, and return it with the per-location results."""
    location_health = checkpoint(
        StoredDays.of(history, start, end).health_by_location()
    )
    health = HealthCheckResult(
        *location_health.agg(count("*"), zeroifnull(F.sum("n_missing"))).first()
    )
    logger.log(
        logging.INFO if health.passed else logging.WARNING, "health check %s", health
    )
    return health, location_health


def repair_gaps(
    spark: SparkSession, archive_folder: str, store_folder: str, start: date, end: date
) -> RepairResult:
    """Backfill missing cells for existing locations in a date range from landed payloads.

    Remaining gaps are written to the store's repair plan as date ranges for the next fetch.
    History is scanned once without a shuffle, and only payloads that overlap a gap are decoded.
    """
    archives = read_landed(spark, ARCHIVE_PAYLOADS, archive_folder)
    with Store(spark, store_folder).transaction() as txn:
        stored_days = StoredDays.of(txn.read(DAILY_HISTORY), start, end).checkpointed()
        decoded = decode_archives_between(
            payloads_for_gaps(archives, stored_days), start, end
        )
        cells = keep_first_fetched(stored_days.lacking(decoded))
        cells = checkpoint(cells.select(*CELL_COLUMNS, "payload_id", *METRICS))
        before, n_filled, _ = run_in_parallel(
            spark,
            stored_days.health,
            lambda: txn.append(DAILY_HISTORY, cells.drop("payload_id")),
            lambda: txn.replace(
                REPAIR_PLAN, build_repair_requests(stored_days.including(cells))
            ),
        )
    result = RepairResult(
        before,
        HealthCheckResult(before.n_locations, before.n_missing - n_filled),
        cells,
    )
    logger.info("%s", result)
    return result


def payloads_for_gaps(archives: DataFrame, stored_days: StoredDays) -> DataFrame:
    """Return the payloads whose date range overlaps a gap at their location.

    Only IDs, locations and date ranges are joined to the gaps, to avoid shuffling metric values.
    """
    payload_ranges = archives.select(
        "payload_id",
        *LOCATION_KEY,
        epoch_seconds_to_date(col("daily.time_start")).alias("first_date"),
        epoch_seconds_to_date(try_subtract("daily.time_end", lit(1))).alias(
            "last_date"
        ),
    )
    ids, n_ids = checkpoint_with_count(
        stored_days.reaching_gaps(payload_ranges).select("payload_id").distinct()
    )
    if not n_ids:
        return archives.limit(0)
    return archives.join(broadcast_if_small(ids, n_ids), "payload_id", "left_semi")
