"""Reconcile landed payloads against planned requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bit_count,
    bit_or,
    coalesce,
    col,
    count_distinct,
    date_add,
    dayofyear,
    isnull,
    lit,
    trunc,
    when,
    zeroifnull,
)

from gridclim.frames import union_all
from gridclim.functions.dates import utc_day
from gridclim.functions.day_bits import (
    WORDS_PER_YEAR,
    day_range_mask,
    first_day_in_mask,
    clear_bits,
)
from gridclim.functions.geo import distance_to
from gridclim.operators.gaps import split_runs_by_year
from gridclim.schema import LOCATION_KEY
from gridclim.sources.archive import get_valid_archives
from gridclim.sources.forecasts import get_valid_forecasts
from gridclim.sources.provider import REQUEST_KEY

_REQUESTED_POINT = ["asked_latitude", "asked_longitude"]
_WORD_INDEXES = range(WORDS_PER_YEAR)


def _with_day_of_year(ranges: DataFrame) -> DataFrame:
    return ranges.withColumns(
        {
            "new_year": trunc("start_date", "year"),
            "first_no": dayofyear("start_date") - 1,
            "last_no": dayofyear("end_date") - 1,
        }
    )


def _build_landed_day_masks(
    archive_payloads: DataFrame, masks: list[Column]
) -> DataFrame:
    landed_ranges = get_valid_archives(archive_payloads).select(
        *_REQUESTED_POINT, "first_date", "last_date"
    )
    return (
        _with_day_of_year(split_runs_by_year(landed_ranges.toDF(*REQUEST_KEY)))
        .groupBy(*LOCATION_KEY, "new_year")
        .agg(*(bit_or(masks[word]).alias(f"landed_{word}") for word in _WORD_INDEXES))
    )


def compute_landing_progress(
    requests: DataFrame, archive_payloads: DataFrame
) -> DataFrame:
    """Add the ``n_landed`` day count, ``state`` and ``resume_from`` date to each archive request.

    Each request lies within one year. Landed days are aggregated into one set of bitmasks per
    point and year, so a request joins to at most one row regardless of the number of payloads.
    """
    first_no = col("first_no")
    last_no = col("last_no")
    masks = [day_range_mask(first_no, last_no, word) for word in _WORD_INDEXES]
    missing_masks = {
        f"lacking_{w}": clear_bits(masks[w], zeroifnull(f"landed_{w}"))
        for w in _WORD_INDEXES
    }
    joined = (
        _with_day_of_year(requests)
        .join(
            _build_landed_day_masks(archive_payloads, masks),
            [*LOCATION_KEY, "new_year"],
            "left",
        )
        .withColumns(missing_masks)
    )
    first_missing = coalesce(
        *(first_day_in_mask(col(name), w) for w, name in enumerate(missing_masks))
    )
    progress = {
        "n_landed": last_no - first_no + 1 - sum(map(bit_count, missing_masks)),
        "resume_from": date_add("new_year", first_missing),
    }
    state = (
        when(isnull("resume_from"), "done")
        .when(col("n_landed") == 0, "open")
        .otherwise("started")
    )
    return joined.withColumns(progress).select(
        *requests.columns, "n_landed", state.alias("state"), "resume_from"
    )


def find_unanswered_forecasts(
    requests: DataFrame, forecast_payloads: DataFrame
) -> DataFrame:
    """Return forecast requests with no valid payload fetched on or after their run date."""
    latest_fetches = (
        get_valid_forecasts(forecast_payloads)
        .groupBy(*_REQUESTED_POINT, array_min("days.date"), array_max("days.date"))
        .agg(F.max(utc_day("fetched_at")))
        .toDF(*REQUEST_KEY, "answered_on")
    )
    is_pending = isnull("answered_on") | (col("answered_on") < col("as_of"))
    return (
        requests.join(latest_fetches, REQUEST_KEY, "left")
        .filter(is_pending)
        .drop("answered_on")
    )


def compute_coordinate_drift(
    archive_payloads: DataFrame, forecast_payloads: DataFrame
) -> DataFrame:
    """Compute the distance from each requested point to the locations the provider returned."""
    payloads_by_kind = {
        "archive": get_valid_archives(archive_payloads),
        "forecast": get_valid_forecasts(forecast_payloads),
    }
    group_cols = ["kind", *_REQUESTED_POINT, *LOCATION_KEY]
    return (
        union_all(
            payloads.withColumn("kind", lit(kind))
            for kind, payloads in payloads_by_kind.items()
        )
        .groupBy(*group_cols)
        .agg(count_distinct("payload_id").alias("n_payloads"))
        .withColumn("distance", distance_to(*_REQUESTED_POINT))
    )
