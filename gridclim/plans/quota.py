"""Estimate request costs in quota units and schedule requests within the provider's rate limits."""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal
from itertools import starmap
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    try_multiply,
    unix_seconds,
    when,
    year,
)

from gridclim.frames import union_all
from gridclim.functions.columns import div
from gridclim.operators.ordering import number_rows
from gridclim.sources.provider import (
    ARCHIVE_COST,
    COSTS,
    FORECAST_COST,
    FREE_QUOTA,
    REQUEST_KEY,
    Quota,
)

# Quota is allocated in slots. One slot covers one archive request or this many forecast requests.
_FORECASTS_PER_SLOT = int(ARCHIVE_COST // FORECAST_COST)
_UNITS_TYPE = "decimal(28, 3)"


def estimate_costs(valid_configs: DataFrame) -> DataFrame:
    """Compute request counts and quota costs per config without expanding its grid."""
    n_points = try_multiply("n_latitudes", "n_longitudes")
    n_years = year("history_end") - year("history_start") + 1
    n_requests = try_multiply(n_points, n_years)
    archive_cost = n_requests * ARCHIVE_COST
    forecast_cost = n_points * FORECAST_COST
    return valid_configs.select(
        "config_id",
        n_points.alias("n_points"),
        n_years.alias("n_years"),
        n_requests.alias("archive_requests"),
        archive_cost.alias("archive_cost"),
        forecast_cost.alias("forecast_cost"),
        (archive_cost + forecast_cost).alias("total_cost"),
    )


def assign_minutes(requests: DataFrame, quota: Quota = FREE_QUOTA) -> DataFrame:
    """Number archive requests in order and schedule each in the earliest minute the quotas allow.

    All requests cost the same, so the day, hour and minute depend only on the sequence number.
    """
    per_minute, per_hour, per_day = quota.requests_allowed(ARCHIVE_COST)
    numbered = number_rows(
        requests.select(*REQUEST_KEY), [], REQUEST_KEY, "position", "n_requests"
    )
    seq_no = col("position") - 1
    return numbered.select(
        *REQUEST_KEY,
        seq_no.alias("seq_no"),
        div(seq_no, per_day).alias("day_no"),
        div(seq_no % per_day, per_hour).cast("int").alias("hour_no"),
        div(seq_no % per_day % per_hour, per_minute).cast("int").alias("minute_no"),
    )


def summarise_quota_usage(
    archives: DataFrame, forecasts: DataFrame, quota: Quota = FREE_QUOTA
) -> DataFrame:
    """Compute used and remaining quota per UTC minute, hour and day from landed payloads.

    Invalid payloads also consume quota. Duplicate payloads are counted once.
    """

    def build_period(name: str, seconds: int, max_units: float) -> Column:
        start = timestamp_seconds(col("minute") - pmod("minute", lit(seconds)))
        limit = lit(Decimal(str(max_units))).cast(_UNITS_TYPE).alias("allowed")
        return struct(lit(name).alias("period"), start.alias("period_start"), limit)

    landed = union_all(
        df.select("payload_id", "fetched_at", lit(kind).alias("kind"))
        for kind, df in [("archive", archives), ("forecast", forecasts)]
    )
    minute = (floor(unix_seconds("fetched_at") / 60) * 60).alias("minute")
    periods = [
        ("minute", 60, quota.minute),
        ("hour", 3600, quota.hour),
        ("day", 86400, quota.day),
    ]
    # Use decimals so rounding error cannot flag usage exactly at the limit as exceeded.
    spent = sum(
        col(f"n_{kind}") * lit(Decimal(str(cost))) for kind, cost in COSTS.items()
    )
    return (
        landed.distinct()
        .groupBy(minute)
        .agg(*(count_if(col("kind") == kind).alias(kind) for kind in COSTS))
        .select(*COSTS, inline(array(*starmap(build_period, periods))))
        .groupBy("period", "period_start", "allowed")
        .agg(*(F.sum(kind).alias(f"n_{kind}") for kind in COSTS))
        .withColumn("units_spent", spent.cast("double"))
        .withColumn(
            "units_left", greatest(col("allowed") - spent, lit(0)).cast("double")
        )
        .withColumn("exceeded", spent > col("allowed"))
        .drop("allowed")
    )


def count_forecast_slots(n_forecasts: int) -> int:
    return -(-n_forecasts // _FORECASTS_PER_SLOT)


def request_slot(n_forecast_slots: Column | int) -> Column:
    """Return a request's zero-based slot from its ``position`` within its ``kind``, forecasts first."""
    index = col("position") - 1
    slot = when(col("kind") == "forecast", div(index, _FORECASTS_PER_SLOT))
    return slot.otherwise(index + n_forecast_slots)


@dataclass
class QuotaBudget:
    """Track remaining quota from the last day's (timestamp, units) entries in ``spent``.

    Limits are applied over sliding windows, which also satisfies fixed-window limits.
    """

    quota: Quota
    spent: list[tuple[float, float]] = field(default_factory=list)

    def spend(self, now: float, units: float) -> None:
        self.spent = [
            *(entry for entry in self.spent if now - entry[0] < 86400),
            (now, units),
        ]

    def room(self, now: float) -> tuple[int, str]:
        """Return the available slot count and the limiting quota; ties go to the longest window."""
        self.quota.requests_allowed(ARCHIVE_COST)
        limits = [
            (self.room_today(now), "daily"),
            (self._n_turns(now, 3600, self.quota.hour), "hourly"),
            (self._n_turns(now, 60, self.quota.minute), "minutely"),
        ]
        return min(limits, key=itemgetter(0))

    def room_today(self, now: float) -> int:
        """Return the available slot count, considering only the daily quota."""
        return self._n_turns(now, 86400, self.quota.day)

    def _n_turns(self, now: float, window_seconds: int, max_units: float) -> int:
        used_units = sum(
            units for timestamp, units in self.spent if now - timestamp < window_seconds
        )
        return max(int((max_units - used_units) // ARCHIVE_COST), 0)
