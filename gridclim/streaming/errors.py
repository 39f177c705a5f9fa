"""Compute forecast errors by joining streamed forecasts to subsequent observations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    floor,
    isnotnull,
    lit,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from gridclim.frames import anti_join
from gridclim.functions.dates import utc_day
from gridclim.runtime import checkpoint, run_in_parallel
from gridclim.schema import (
    BY_MONTH_AND_BAND,
    CELL_KEY,
    CELL_COLUMNS,
    DAILY_FEED,
    FORECAST_PAYLOADS,
    Table,
)
from gridclim.sources.feed import get_keyed_readings
from gridclim.sources.forecasts import decode_forecasts
from gridclim.sources.store import Store
from gridclim.streaming.runner import AVAILABLE_NOW, TriggerConfig

MATCH_WINDOW = timedelta(days=30)

FORECAST_ERRORS = Table(
    "forecast_errors",
    {
        "payload_id": "bigint",
        "reading_id": "bigint",
        **CELL_COLUMNS,
        "lead_days": "int",
        "temperature_error": "double",
    },
    BY_MONTH_AND_BAND,
)
# Join state: every forecast and observed temperature processed, with its payload or reading ID.
SEEN_TEMPERATURES = Table(
    "seen_temperatures",
    {
        **CELL_COLUMNS,
        "is_forecast": "boolean",
        "id": "bigint",
        "came_at": "timestamp_ltz",
        "temperature": "double",
    },
    BY_MONTH_AND_BAND,
)


def start_forecast_errors(
    spark: SparkSession,
    forecast_folder: str,
    feed_folder: str,
    store_folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that appends the temperature error for each matching forecast and reading.

    They match if they share a cell key and the reading arrived within 30 days after the forecast
    was fetched, regardless of processing order.
    """
    forecasts = decode_forecasts(pace.read(spark, FORECAST_PAYLOADS, forecast_folder))
    readings = get_keyed_readings(pace.read(spark, DAILY_FEED, feed_folder))
    temperatures = _select_temperatures(
        forecasts, "payload_id", "fetched_at", is_forecast=True
    ).unionByName(
        _select_temperatures(readings, "reading_id", "arrived_at", is_forecast=False)
    )
    return pace.start("forecast_errors", temperatures, store_folder, _write_errors)


def _select_temperatures(
    df: DataFrame, id_col: str, timestamp_col: str, *, is_forecast: bool
) -> DataFrame:
    return df.filter(isnotnull("temperature_2m_mean")).select(
        *CELL_KEY,
        lit(is_forecast).alias("is_forecast"),
        col(id_col).alias("id"),
        col(timestamp_col).alias("came_at"),
        col("temperature_2m_mean").alias("temperature"),
    )


def _write_errors(batch: DataFrame, store: Store) -> None:
    incoming = checkpoint(batch.distinct())
    with store.transaction() as txn:
        txn.create(SEEN_TEMPERATURES, FORECAST_ERRORS)
        existing = txn.read_around(SEEN_TEMPERATURES, incoming)
        new = anti_join(incoming, existing, [*CELL_KEY, "is_forecast", "id"])
        # Each pair is emitted once, by the batch that completes the match.
        errors = _join_forecasts_to_readings(new, existing.unionByName(new)).union(
            _join_forecasts_to_readings(existing, new)
        )
        run_in_parallel(
            store.spark,
            lambda: txn.append(FORECAST_ERRORS, errors),
            lambda: txn.append(SEEN_TEMPERATURES, new),
        )


def _join_forecasts_to_readings(
    forecast_side: DataFrame, reading_side: DataFrame
) -> DataFrame:
    """Join on the cell key and a 30-day time bucket to avoid comparing rows far apart in time."""
    time_bucket = floor(unix_seconds("came_at") / MATCH_WINDOW.total_seconds())
    forecasts = forecast_side.filter("is_forecast").select(
        *CELL_KEY,
        explode(array(time_bucket, time_bucket + 1)).alias("slot"),
        col("id").alias("payload_id"),
        col("came_at").alias("fetched_at"),
        col("temperature").alias("predicted"),
    )
    readings = reading_side.filter(~col("is_forecast")).select(
        *CELL_KEY,
        time_bucket.alias("slot"),
        col("id").alias("reading_id"),
        col("came_at").alias("arrived_at"),
        col("temperature").alias("observed"),
    )
    elapsed_micros = unix_micros("arrived_at") - unix_micros("fetched_at")
    return (
        forecasts.join(readings, [*CELL_KEY, "slot"])
        .filter(elapsed_micros.between(0, MATCH_WINDOW // timedelta(microseconds=1)))
        .select(
            "payload_id",
            "reading_id",
            *CELL_KEY,
            datediff("date", utc_day("fetched_at")).alias("lead_days"),
            (col("predicted") - col("observed")).alias("temperature_error"),
        )
    )
