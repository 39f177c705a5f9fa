"""Validate and decode the provider's daily forecasts, which land as raw JSON bodies."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    datediff,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    transform,
    when,
    xxhash64,
)

from gridclim.frames import with_column_once
from gridclim.functions.columns import all_of, first_failed_check
from gridclim.functions.dates import parse_date, utc_day, utc_midnight
from gridclim.functions.geo import has_finite_coordinates
from gridclim.schema import LOCATION_KEY, METRICS, PAYLOAD_COLUMNS

# On a type mismatch, the parser nulls the field and sets the corrupt record column ``_mistyped``.
BODY_SCHEMA = f"""
    latitude double,
    longitude double,
    daily struct<time: array<string>, {", ".join(f"{name}: array<double>" for name in METRICS)}>,
    _mistyped string"""
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_mistyped",
}


def filter_by_fetch_date(payloads: DataFrame, start: date, end: date) -> DataFrame:
    """Return payloads fetched in an inclusive UTC date range, using Parquet predicate pushdown."""
    start_ts, end_ts = (
        utc_midnight(lit(day)) for day in (start, end + timedelta(days=1))
    )
    return payloads.filter(
        (col("fetched_at") >= start_ts) & (col("fetched_at") < end_ts)
    )


def _is_one_json_object(text: Column) -> Column:
    # The parser ignores anything after the first value. To detect trailing content, wrap the text
    # in an array with a marker: it is a single object only if the marker is the second element.
    marker = xxhash64(text).cast("string")
    json_array = concat(lit("["), text, lit(',{"marker":"'), marker, lit('"}]'))
    items = from_json(json_array, "array<struct<marker: string>>", _STRICT_JSON_OPTIONS)
    is_marker = transform(
        items, lambda item: when(item.isNotNull(), item["marker"].eqNullSafe(marker))
    )
    return is_marker == lit([False, True])


def _failed_check() -> Column:
    n_dates = array_size("dates")
    n_distinct_dates = array_size(array_distinct(array_compact("dates")))
    lengths = (array_size(f"answer.daily.{metric}") for metric in METRICS)
    return first_failed_check(
        json=_is_one_json_object(col("body")),
        data=isnotnull("answer.daily"),
        location=has_finite_coordinates("answer.latitude", "answer.longitude"),
        axis=(n_dates > 0) & (n_distinct_dates == n_dates),
        values=isnull("answer._mistyped")
        & all_of(coalesce(length, n_dates) == n_dates for length in lengths),
    )


def parse_bodies(payloads: DataFrame) -> DataFrame:
    """Parse and validate JSON bodies, adding ``answer``, ``dates`` and the first ``failed_check``.

    The checks are 'json' (one complete object), 'data' (``daily`` is present), 'location'
    (numeric coordinates), 'axis' (at least one date, no duplicates) and 'values' (every metric is
    absent or has a number or null for each date).
    """
    parsed = with_column_once(
        payloads, "answer", from_json("body", BODY_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    parsed = with_column_once(
        parsed, "dates", transform("answer.daily.time", parse_date)
    )
    return with_column_once(parsed, "failed_check", _failed_check())


def unsound_forecasts(payloads: DataFrame) -> DataFrame:
    """Return invalid payloads unchanged, with their first ``failed_check``."""
    return (
        parse_bodies(payloads).filter(isnotnull("failed_check")).drop("answer", "dates")
    )


def get_valid_forecasts(payloads: DataFrame) -> DataFrame:
    """Return valid payloads with the response coordinates and a ``days`` array."""
    empty_array = array()
    metric_arrays = (
        coalesce(f"answer.daily.{name}", empty_array).alias(name) for name in METRICS
    )
    return (
        parse_bodies(payloads)
        .filter(isnull("failed_check"))
        .select(
            *PAYLOAD_COLUMNS,
            "answer.latitude",
            "answer.longitude",
            arrays_zip(col("dates").alias("date"), *metric_arrays).alias("days"),
        )
    )


def decode_forecasts(payloads: DataFrame) -> DataFrame:
    """Explode each valid payload into one row per date.

    ``run_date`` is the UTC fetch date, and ``lead_days`` is the forecast lead time from that date.
    """
    daily_df = get_valid_forecasts(payloads).select(
        "payload_id",
        "fetched_at",
        utc_day("fetched_at").alias("run_date"),
        *LOCATION_KEY,
        inline("days"),
    )
    return daily_df.withColumn("lead_days", datediff("date", "run_date"))
