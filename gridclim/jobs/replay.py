"""Replay a fetch plan against recorded provider responses, and land the resulting payloads.

This rebuilds landing tables from a recording and reports a plan's attempts and duration without
using any quota. Requests are sent in waves: all first attempts, then all second attempts, and so
on. Each attempt is assigned a quota slot, and each wave waits for the longest backoff of the
previous wave. Timestamps can therefore be computed from slot numbers, so no task blocks on another.
"""

from __future__ import annotations

import logging
from bisect import bisect_left
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    lit,
    lower,
    row_number,
    sequence,
    sort_array,
    struct,
    timestamp_seconds,
    when,
)

from gridclim.frames import union_all
from gridclim.functions.columns import div
from gridclim.functions.dates import date_to_epoch_seconds
from gridclim.operators.ordering import number_rows
from gridclim.plans.configs import resolve_usable_configs
from gridclim.plans.quota import count_forecast_slots, request_slot
from gridclim.plans.requests import distinct_archive_requests, build_forecast_plan
from gridclim.runtime import checkpoint, run_in_parallel
from gridclim.schema import ARCHIVE_PAYLOADS, FORECAST_PAYLOADS, LOCATION_COLUMNS, Table
from gridclim.sources.provider import (
    ARCHIVE_COST,
    FREE_QUOTA,
    QUOTA_WAITS,
    REQUEST_KEY,
    DEFAULT_QUOTA_WAIT,
    Provider,
    Quota,
)
from gridclim.sources.store import Store

logger = logging.getLogger(__name__)

FETCH_OUTCOMES = Table(
    "fetch_outcomes",
    {
        "kind": "string",
        **LOCATION_COLUMNS,
        "start_date": "date",
        "end_date": "date",
        "outcome": "string",
        "n_tries": "int",
        "last_tried_at": "timestamp_ltz",
        "payload_id": "bigint",
    },
)

_KEY = ["kind", *REQUEST_KEY]
_RESPONSE_COLUMNS = ["answer_id", "status", "reason"]


def replay_fetch(
    configs: DataFrame,
    recording: DataFrame,
    store_folder: str,
    first_day: date,
    quota: Quota = FREE_QUOTA,
    retry_waits: Sequence[float] = Provider.retry_waits,
) -> dict[str, int]:
    """Overwrite a store's two payload tables and ``FETCH_OUTCOMES``, and return their row counts.

    Each request from the usable configs consumes its recorded responses in order. The outcome is
    'delivered' on status 200 and 'rejected' on a client error. Server errors, dropped connections
    and quota errors are retried until ``retry_waits`` is exhausted, which gives 'failed'. If an
    attempt has no recorded response, the outcome is 'unanswered'.
    """
    usable_configs = resolve_usable_configs(configs)
    plans = {
        "archive": distinct_archive_requests(usable_configs),
        "forecast": build_forecast_plan(usable_configs),
    }
    requests = union_all(
        plan.withColumn("kind", lit(kind))[_KEY] for kind, plan in plans.items()
    )
    attempts = checkpoint(_build_attempts(requests.distinct(), recording, retry_waits))
    final_attempts = checkpoint(
        _schedule_attempts(attempts, first_day, quota).filter(isnotnull("outcome"))
    )
    payload_id = when(col("outcome") == "delivered", col("answer_id")).alias(
        "payload_id"
    )
    outcomes = final_attempts.select(
        *_KEY, "outcome", col("wave") + 1, "tried_at", payload_id
    )
    fetch_times = final_attempts.select(payload_id, col("tried_at").alias("fetched_at"))

    def write_payloads(kind: str, table: Table) -> int:
        responses = recording.withColumnRenamed("answer_id", "payload_id").filter(
            f"kind = '{kind}'"
        )
        payloads = responses.dropDuplicates(["payload_id"]).join(
            fetch_times, "payload_id"
        )
        return txn.replace(table, payloads.select(*table.columns))

    with Store(configs.sparkSession, store_folder).transaction() as txn:
        counts = run_in_parallel(
            txn.spark,
            lambda: write_payloads("archive", ARCHIVE_PAYLOADS),
            lambda: write_payloads("forecast", FORECAST_PAYLOADS),
            lambda: txn.replace(FETCH_OUTCOMES, outcomes.toDF(*FETCH_OUTCOMES.columns)),
        )
    report = dict(zip(["archive", "forecast", "requests"], counts))
    logger.info("replayed a fetch: %s", report)
    return report


def _build_attempts(
    requests: DataFrame, recording: DataFrame, retry_waits: Sequence[float]
) -> DataFrame:
    """Return one row per request and ``wave``, with a backoff (``pause``) or final ``outcome``."""
    status = col("status")
    reason = lower("reason")
    attempt_number = row_number().over(Window.partitionBy(*_KEY).orderBy("answer_id"))
    quota_waits = (
        when(reason.contains(name), wait) for name, wait in QUOTA_WAITS.items()
    )
    backoff = (
        when(status == 200, None)
        .when(
            status.isNull() | status.between(500, 599),
            get(lit([*retry_waits, 0]), "wave"),
        )
        .when(reason.contains("limit"), coalesce(*quota_waits, lit(DEFAULT_QUOTA_WAIT)))
    )
    outcome = (
        when(status == 200, "delivered")
        .when(backoff.isNull(), "rejected")
        .when(col("wave") == len(retry_waits), "failed")
    )
    response_struct = struct(
        "wave", "answer_id", backoff.alias("pause"), outcome.alias("outcome")
    )
    # The row number filter is also applied before the shuffle, which limits the rows for hot keys.
    recorded = (
        recording.select(
            "kind",
            "asked_latitude",
            "asked_longitude",
            *REQUEST_KEY[2:],
            *_RESPONSE_COLUMNS,
        )
        .toDF(*_KEY, *_RESPONSE_COLUMNS)
        .distinct()
        .withColumn("wave", attempt_number)
        .filter(col("wave") <= len(retry_waits) + 1)
        .withColumn("wave", col("wave") - 1)
        .groupBy(*_KEY)
        .agg(
            sort_array(collect_list(response_struct)).alias("answers"),
            F.min(when(outcome.isNotNull(), col("wave"))).alias("settled_in"),
        )
    )
    last_wave = coalesce("settled_in", array_size("answers"), lit(0))
    response = get("answers", "wave")
    return (
        requests.join(recorded, _KEY, "left")
        .withColumn("wave", explode(sequence(lit(0), last_wave)))
        .select(
            *_KEY,
            "wave",
            response["answer_id"].alias("answer_id"),
            response["pause"].alias("pause"),
            when(response.isNull(), "unanswered")
            .otherwise(response["outcome"])
            .alias("outcome"),
        )
    )


def _schedule_attempts(attempts: DataFrame, first_day: date, quota: Quota) -> DataFrame:
    """Add ``tried_at``: the earliest minute from ``first_day`` that quotas and backoffs allow."""
    per_minute, per_hour, per_day = quota.requests_allowed(ARCHIVE_COST)

    def slot_to_seconds(slot, divide=int.__floordiv__):
        hours = divide(slot, per_day) * 24 + divide(slot % per_day, per_hour)
        return (hours * 60 + divide(slot % per_day % per_hour, per_minute)) * 60

    is_forecast = col("kind") == "forecast"
    wave_stats = attempts.groupBy("wave").agg(
        count_if(is_forecast), count("*"), F.max("pause")
    )
    start_slots, forecast_slot_counts = [0], []
    for _, n_forecasts, n_attempts, backoff in sorted(wave_stats.collect()):
        forecast_slot_counts.append(count_forecast_slots(n_forecasts))
        end_slot = start_slots[-1] + forecast_slot_counts[-1] + n_attempts - n_forecasts
        resume_at = slot_to_seconds(end_slot - 1) + (backoff or 0)
        start_slots.append(
            bisect_left(range(1 << 60), resume_at, lo=end_slot, key=slot_to_seconds)
        )

    def get_wave_value(values: list[int]) -> Column:
        return get(lit(values).cast("array<long>"), "wave")

    seconds = slot_to_seconds(
        get_wave_value(start_slots)
        + request_slot(get_wave_value(forecast_slot_counts)),
        div,
    )
    numbered = number_rows(
        attempts, ["wave", "kind"], REQUEST_KEY, "position", "n_of_kind"
    )
    start = date_to_epoch_seconds(lit(first_day))
    return numbered.withColumn("tried_at", timestamp_seconds(start + seconds))
