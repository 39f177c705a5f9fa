"""Fetch outstanding requests from the provider within its rate limits.

Pending requests are derived from the landing folders, so rerunning an interrupted job resumes it.
"""

from __future__ import annotations

import logging
import time
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    unix_seconds,
    when,
)

from gridclim.frames import union_all
from gridclim.functions.dates import utc_midnight
from gridclim.functions.metrics import ALL_METRICS_MASK
from gridclim.operators.ordering import number_rows
from gridclim.plans.configs import resolve_usable_configs
from gridclim.plans.progress import compute_landing_progress, find_unanswered_forecasts
from gridclim.plans.quota import (
    QuotaBudget,
    count_forecast_slots,
    summarise_quota_usage,
    request_slot,
)
from gridclim.plans.requests import (
    REPAIR_PLAN,
    distinct_archive_requests,
    build_forecast_plan,
)
from gridclim.runtime import checkpoint, checkpoint_with_aggregates, new_scratch_path
from gridclim.schema import ARCHIVE_PAYLOADS, FORECAST_PAYLOADS, LOCATION_COLUMNS, Table
from gridclim.sources.archive import filter_archives_by_date
from gridclim.sources.landing import read_landed_or_empty
from gridclim.sources.provider import (
    ARCHIVE_COST,
    FORECAST_COST,
    QUOTA_WAITS,
    REQUEST_KEY,
    Provider,
    archive_payloads,
    forecast_payloads,
    send_requests,
)
from gridclim.sources.store import Store

logger = logging.getLogger(__name__)

MAX_ATTEMPTS = 3

UNSENT_REQUESTS = Table(
    "unsent_requests",
    {"kind": "string", **LOCATION_COLUMNS, "start_date": "date", "end_date": "date"}
    | {"reason": "string"},
)
# Quota units consumed by attempts that did not produce a payload.
WASTED_UNITS = Table("wasted_units", {"second": "bigint", "units": "double"})

_REQUEST_COLUMNS = ["kind", *REQUEST_KEY, "asked"]


class QuotaExceededError(RuntimeError):
    """The provider's quota is exhausted. Landed payloads are kept so the next run can resume."""


@dataclass(frozen=True)
class Fetcher:
    """Sends requests in batches sized to the per-minute quota and lands responses as they arrive.

    Each run accounts for the quota used by earlier runs, and no executor is occupied while waiting
    between batches. Retries for a batch are capped by the remaining daily quota.
    Both fetch methods return the number of landed payloads per kind.

    Attributes:
        one_day: stop when the daily quota is exhausted instead of sleeping until the next day.
    """

    provider: Provider
    archive_folder: str
    forecast_folder: str
    one_day: bool = False
    sleep: Callable[[float], None] = time.sleep

    def ledger(self, spark: SparkSession) -> Store:
        """Return the store for ``UNSENT_REQUESTS`` and ``WASTED_UNITS``. Payload reads skip it."""
        return Store(spark, f"{self.archive_folder}/_ledger")

    def fetch_configs(
        self, configs: DataFrame, since: date | None = None
    ) -> dict[str, int]:
        """Fetch forecasts, then history, for all usable configs.

        Requests for which no config specifies a known metric would return no useful data, so they
        are recorded in the ``ledger`` instead of being sent.

        Args:
            since: earliest history date to request, e.g. when older history was loaded from files.
        """
        spark = configs.sparkSession
        usable_configs = resolve_usable_configs(configs)
        first_run = utc_midnight(lit(usable_configs.agg(F.min("as_of")).first()[0]))
        landed = self._landed(spark)[1].filter(col("fetched_at") >= first_run)
        forecasts = find_unanswered_forecasts(
            build_forecast_plan(usable_configs), landed
        )
        history = usable_configs.withColumn(
            "history_start", greatest("history_start", lit(since))
        )
        history = history.filter(col("history_start") <= col("history_end"))
        archives = self._unfinished(distinct_archive_requests(history))
        has_no_metrics = col("asked") == 0
        requests, stats = checkpoint_with_aggregates(
            union_all([archives, forecasts.withColumn("kind", lit("forecast"))]),
            n_idle=count_if(has_no_metrics),
        )
        if stats["n_idle"]:
            logger.warning(
                "%d requests name no known metric and are not sent", stats["n_idle"]
            )
            keys = ["kind", *REQUEST_KEY]
            reason = lit("no_known_metric").alias("reason")
            with self.ledger(spark).transaction() as txn:
                txn.append_new(
                    UNSENT_REQUESTS,
                    requests.filter(has_no_metrics)[*keys, reason],
                    keys,
                )
        return self._fetch(requests.filter(~has_no_metrics))

    def fetch_repairs(self, spark: SparkSession, store_folder: str) -> dict[str, int]:
        """Fetch all metrics for the missing date ranges in a store's repair plan."""
        plan = Store(spark, store_folder).read(REPAIR_PLAN)
        return self._fetch(
            self._unfinished(plan.withColumn("asked", lit(ALL_METRICS_MASK)))
        )

    def _landed(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        archives = read_landed_or_empty(spark, ARCHIVE_PAYLOADS, self.archive_folder)
        return archives, read_landed_or_empty(
            spark, FORECAST_PAYLOADS, self.forecast_folder
        )

    def _unfinished(self, archive_requests: DataFrame) -> DataFrame:
        """Return incomplete requests, each starting at its first date that has not landed."""
        requests = checkpoint(archive_requests)
        start, end = requests.agg(F.min("start_date"), F.max("end_date")).first()
        landed = self._landed(requests.sparkSession)[0]
        landed = (
            filter_archives_by_date(landed, start, end) if start else landed.limit(0)
        )
        return (
            compute_landing_progress(requests, landed)
            .filter(col("state") != "done")
            .withColumns({"kind": lit("archive"), "start_date": col("resume_from")})
            .groupBy("kind", *REQUEST_KEY)
            .agg(bit_or("asked").alias("asked"))
        )

    def _fetch(self, requests: DataFrame) -> dict[str, int]:
        queue, n_slots = _build_request_queue(requests.select(*_REQUEST_COLUMNS))
        budget = self._budget(requests.sparkSession)
        now = time.time()
        landed_counts = Counter(archive=0, forecast=0)
        n_done = 0
        while n_done < n_slots:
            batch_slots, limiting_quota = budget.room(now)
            if batch_slots := min(batch_slots, n_slots - n_done):
                batch = queue.filter(
                    col("turn").between(n_done, n_done + batch_slots - 1)
                )
                n_spare_slots = budget.room_today(now) - batch_slots
                batch_counts, wasted_units = self._send_until_answered(
                    batch, batch_slots, n_spare_slots
                )
                landed_counts.update(batch_counts)
                n_done = n_done + batch_slots
                now = max(now, time.time())
                budget.spend(now, batch_slots * ARCHIVE_COST + wasted_units)
            elif self.one_day and limiting_quota == "daily":
                break
            else:
                self.sleep(QUOTA_WAITS[limiting_quota])
                now += QUOTA_WAITS[limiting_quota]
        logger.info("landed %s", dict(landed_counts))
        return dict(landed_counts)

    def _budget(self, spark: SparkSession) -> QuotaBudget:
        """Return the quota minus the last 24 hours of usage, charged at the end of each minute."""
        since = datetime.now(UTC) - timedelta(days=1)
        recent = (
            payloads.filter(col("fetched_at") > since)
            for payloads in self._landed(spark)
        )
        usage = summarise_quota_usage(*recent)
        usage_by_minute = usage.filter(col("period") == "minute")
        spent_units = usage_by_minute.select(
            unix_seconds("period_start") + 60, "units_spent"
        )
        if (ledger := self.ledger(spark).snapshot()).exists(WASTED_UNITS):
            wasted_units = ledger.read(WASTED_UNITS)
            spent_units = spent_units.union(
                wasted_units.filter(col("second") > since.timestamp())
            )
        return QuotaBudget(self.provider.quota, list(map(tuple, spent_units.collect())))

    def _note_waste(self, responses: DataFrame) -> float:
        """Record and return the quota units used by failed attempts before each request's last."""
        cost = when(col("kind") == "archive", ARCHIVE_COST).otherwise(FORECAST_COST)
        wasted_usage = responses.filter(col("n_tries") > 1).agg(
            (unix_seconds(F.max("fetched_at")) + 1).alias("second"),
            F.sum((col("n_tries") - 1) * cost).alias("units"),
        )
        if units := wasted_usage.first().units:
            with self.ledger(responses.sparkSession).transaction() as txn:
                txn.append(WASTED_UNITS, wasted_usage)
        return units or 0.0

    def _send_until_answered(
        self, pending: DataFrame, n_slots: int, n_spare_slots: int
    ) -> tuple[Counter, float]:
        """Send a batch with retries, and return payload counts per kind and wasted quota units.

        Wasted units are capped at the cost of ``n_spare_slots`` quota slots.
        """
        landed_counts, wasted_units = Counter(), 0.0
        for attempt in range(1, MAX_ATTEMPTS + 1):
            n_retries = max(
                int((n_spare_slots - wasted_units / ARCHIVE_COST) // n_slots), 0
            )
            provider = replace(
                self.provider, retry_waits=self.provider.retry_waits[:n_retries]
            )
            responses = send_requests(pending.select(*_REQUEST_COLUMNS), provider)
            wasted_units += self._note_waste(responses)
            landed_counts.update(self._land(responses.filter(isnull("wait_seconds"))))
            wait_seconds = responses.agg(F.max("wait_seconds")).first()[0]
            if wait_seconds is None:
                return landed_counts, wasted_units
            if self.one_day and wait_seconds == QUOTA_WAITS["daily"]:
                raise QuotaExceededError("other runs have used up the day's quota")
            pending = responses.filter(isnotnull("wait_seconds"))
            if attempt < MAX_ATTEMPTS:
                logger.warning(
                    "the provider reports a used-up quota; waiting %d seconds",
                    wait_seconds,
                )
                self.sleep(wait_seconds)
        raise QuotaExceededError(
            f"the provider refused requests {MAX_ATTEMPTS} times in a row"
        )

    def _land(self, responses: DataFrame) -> Counter:
        counts = _count_by_kind(responses)
        if counts["archive"]:
            archive_payloads(responses).write.parquet(
                self.archive_folder, mode="append"
            )
        if counts["forecast"]:
            forecast_payloads(responses).write.parquet(
                self.forecast_folder, mode="append"
            )
        return counts


def _count_by_kind(df: DataFrame) -> Counter:
    return Counter(dict(df.groupBy("kind").count().collect()))


def _build_request_queue(requests: DataFrame) -> tuple[DataFrame, int]:
    """Assign quota slots (``turn``), forecasts first, and return the queue and the slot count.

    The queue is written as Parquet in slot order, so each batch reads only its own range.
    """
    spark = requests.sparkSession
    numbered = number_rows(requests, ["kind"], REQUEST_KEY, "position", "n_of_kind")
    counts = _count_by_kind(numbered)
    n_forecast_slots = count_forecast_slots(counts["forecast"])
    folder = new_scratch_path(spark, "requests")
    numbered.select(
        *requests.columns, request_slot(n_forecast_slots).alias("turn")
    ).write.parquet(folder)
    return spark.read.parquet(folder), n_forecast_slots + counts["archive"]
