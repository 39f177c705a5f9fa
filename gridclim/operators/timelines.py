"""Combine history and forecasts into continuous time series, using the same cutoff as lookups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from gridclim.frames import union_all
from gridclim.functions.dates import last_observed_day, week_start_from_iso_week
from gridclim.functions.metrics import nan_to_null
from gridclim.operators.nearest import index_locations
from gridclim.operators.requests import DAILY, WEEKLY
from gridclim.schema import CELL_COLUMNS, LOCATION_KEY, METRICS, WEEK_COLUMNS


def _union_tiers(history: DataFrame, forecast: DataFrame) -> DataFrame:
    tiers = {"history": history, "forecast": forecast}
    tagged = (df.withColumn("tier", lit(tier)) for tier, df in tiers.items())
    return nan_to_null(union_all(tagged))


def splice_daily(history: DataFrame, forecast: DataFrame, as_of: date) -> DataFrame:
    """Union each location's history up to the cutoff with the nearest forecast after it."""
    is_past = DAILY.is_up_to(last_observed_day(as_of))
    location_matches = index_locations(forecast).match(
        history.select(*LOCATION_KEY).distinct()
    )
    future_rows = forecast.filter(~is_past).select(
        struct(*LOCATION_KEY).alias("nearest"), "date", *METRICS
    )
    timeline = _union_tiers(
        history.filter(is_past), location_matches.join(future_rows, "nearest")
    )
    return timeline.select(*CELL_COLUMNS, "tier", *METRICS)


def splice_weekly(history: DataFrame, forecast: DataFrame, as_of: date) -> DataFrame:
    """Union history up to the cutoff week with later forecasts, keeping each row's own location."""
    is_past = WEEKLY.is_up_to(last_observed_day(as_of))
    timeline = _union_tiers(history.filter(is_past), forecast.filter(~is_past))
    week_start = week_start_from_iso_week().alias("week_start")
    return timeline.select(*WEEK_COLUMNS, week_start, "tier", "source", *METRICS)
