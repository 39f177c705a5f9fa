"""Validate and decode archive payloads, which hold a time axis and one value array per metric."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    arrays_zip,
    ceil,
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    forall,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    sequence,
    try_subtract,
    unix_date,
)

from gridclim.frames import first_per_key
from gridclim.functions.columns import first_failed_check
from gridclim.functions.dates import (
    SECONDS_PER_DAY,
    epoch_seconds_to_date,
    date_to_epoch_seconds,
)
from gridclim.functions.geo import has_finite_coordinates
from gridclim.functions.metrics import nan_to_null
from gridclim.schema import CELL_KEY, LOCATION_KEY, METRICS
from gridclim.sources.landing import EmptySourceError

FETCH_ORDER = ["fetched_at", "payload_id"]


def filter_archives_by_date(payloads: DataFrame, start: date, end: date) -> DataFrame:
    """Return payloads whose time axis overlaps the inclusive date range or is missing.

    The filter is pushed down to the Parquet scan, so the values of other payloads can be skipped.
    """
    start_epoch = date_to_epoch_seconds(lit(start))
    end_epoch = date_to_epoch_seconds(lit(end)) + SECONDS_PER_DAY
    time_start = col("daily.time_start")
    time_end = col("daily.time_end")
    return payloads.filter(
        (time_start.isNull() | (time_start < end_epoch))
        & (time_end.isNull() | (time_end > start_epoch))
    )


def _first_date() -> Column:
    return epoch_seconds_to_date(col("daily.time_start"))


def _n_days() -> Column:
    return ceil(try_subtract("daily.time_end", "daily.time_start") / SECONDS_PER_DAY)


def _failed_check() -> Column:
    n_metrics = array_size("metrics")
    n_known_metrics = array_size(array_intersect("metrics", lit(METRICS)))
    return first_failed_check(
        data=isnotnull("daily"),
        location=has_finite_coordinates(),
        axis=(col("daily.step_seconds") == SECONDS_PER_DAY)
        & (col("daily.time_start") < col("daily.time_end"))
        & _first_date().isNotNull(),
        metrics=(n_metrics > 0) & (n_known_metrics == n_metrics),
        values=(array_size("daily.variables") == n_metrics)
        & forall("daily.variables", lambda series: array_size(series) == _n_days()),
    )


def unsound_archives(payloads: DataFrame) -> DataFrame:
    """Return invalid payloads unchanged, with their first validation failure in ``failed_check``.

    The checks are 'data' (``daily`` is present), 'location' (finite coordinates), 'axis' (at least
    one daily step), 'metrics' (known, unique names) and 'values' (a complete array per metric).
    """
    return payloads.withColumn("failed_check", _failed_check()).filter(
        isnotnull("failed_check")
    )


def get_valid_archives(payloads: DataFrame) -> DataFrame:
    """Return valid payloads with the ``first_date`` and ``last_date`` they cover."""
    first_date = _first_date()
    last_date = date_add(first_date, (_n_days() - 1).try_cast("int"))
    valid_payloads = payloads.filter(_failed_check().isNull())
    return valid_payloads.withColumns(
        {"first_date": first_date, "last_date": last_date}
    )


def decode_archives(payloads: DataFrame) -> DataFrame:
    """Explode each valid payload into one row per day, keeping the payload ID and fetch time.

    Rows use the coordinates returned by the provider, not the requested ones. Metrics missing
    from the payload are null.
    """
    series_df = get_valid_archives(payloads).select(
        *FETCH_ORDER,
        *LOCATION_KEY,
        sequence(unix_date("first_date"), unix_date("last_date")).alias("day_no"),
        map_from_arrays("metrics", "daily.variables").alias("series"),
    )
    series, empty_array = col("series"), array()
    metric_arrays = (
        coalesce(series[metric], empty_array).alias(metric) for metric in METRICS
    )
    daily_df = series_df.select(
        *FETCH_ORDER, *LOCATION_KEY, inline(arrays_zip("day_no", *metric_arrays))
    )
    return nan_to_null(
        daily_df.select(
            *FETCH_ORDER,
            date_from_unix_date("day_no").alias("date"),
            *LOCATION_KEY,
            *METRICS,
        )
    )


def decode_archives_between(payloads: DataFrame, start: date, end: date) -> DataFrame:
    """Return daily rows in the inclusive date range, decoding only payloads that overlap it."""
    daily_df = decode_archives(filter_archives_by_date(payloads, start, end))
    return daily_df.filter(col("date").between(start, end))


def keep_first_fetched(daily_df: DataFrame) -> DataFrame:
    """Deduplicate ``decode_archives`` output by location and date, keeping the earliest fetch."""
    return first_per_key(daily_df, CELL_KEY, FETCH_ORDER)


def distinct_archive_rows(payloads: DataFrame) -> DataFrame:
    """Return the distinct daily rows across all valid payloads.

    Raises:
        EmptySourceError: there are no valid payloads.
    """
    if get_valid_archives(payloads).isEmpty():
        raise EmptySourceError("no archive payload holds a daily row")
    return decode_archives(payloads).drop(*FETCH_ORDER).distinct()
