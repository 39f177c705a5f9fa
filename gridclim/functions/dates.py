"""Date and ISO week helpers, including history cutoffs and forecast windows."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    extract,
    floor,
    lit,
    make_date,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    weekofyear,
    when,
)

from gridclim.functions.columns import ColumnOrName

# The provider publishes a day's observations this many days later.
OBSERVATION_DELAY_DAYS = 2
# Daily forecast window: days before the run date, and days from the run date onward.
FORECAST_PAST_DAYS = 1
FORECAST_DAYS = 16
# Default start date for history.
HISTORY_START = date(2005, 1, 1)

SECONDS_PER_DAY = 86400
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def last_observed_day(as_of: date) -> date:
    """Return the latest date that counts as history on ``as_of``; later dates are forecast."""
    return as_of - timedelta(days=OBSERVATION_DELAY_DAYS)


def last_closed_sunday(as_of: date) -> date:
    """Return the end date of the latest closed week. A week closes on the following Wednesday."""
    cutoff = last_observed_day(as_of) - timedelta(days=1)
    return cutoff - timedelta(days=cutoff.isoweekday() % 7)


def forecast_lead_range(past_days: int, forecast_days: int) -> tuple[int, int]:
    """Return the first and last day of a daily forecast as offsets from its run date."""
    if past_days < 0 or not 1 <= forecast_days <= FORECAST_DAYS:
        raise ValueError(
            f"a forecast has 0 or more past days and 1 to {FORECAST_DAYS} days ahead"
        )
    return -past_days, forecast_days - 1


def forecast_window(
    as_of: date, forecast_days: int = FORECAST_DAYS
) -> tuple[date, date]:
    """Return the first and last date covered by the daily forecast for a run date."""
    min_lead, max_lead = forecast_lead_range(FORECAST_PAST_DAYS, forecast_days)
    return as_of + timedelta(days=min_lead), as_of + timedelta(days=max_lead)


def parse_date(text: Column) -> Column:
    """Parse a year-month-day string with optional zero padding; return null if invalid."""
    return when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def epoch_seconds_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null if out of range."""
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).try_cast("int"))


def date_to_epoch_seconds(day: ColumnOrName) -> Column:
    """Convert a date to epoch seconds at midnight UTC."""
    return unix_date(day).cast("long") * SECONDS_PER_DAY


def utc_day(timestamp: ColumnOrName) -> Column:
    return epoch_seconds_to_date(unix_seconds(timestamp))


def utc_midnight(day: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(date_to_epoch_seconds(day))


def to_week_start(day: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def week_start_from_iso_week() -> Column:
    """Return the Monday of the ISO week given by the ``year`` and ``week`` columns.

    Week 53 of a 52-week year has the same Monday as week 1 of the next.
    """
    first_monday = to_week_start(make_date("year", lit(1), lit(4)))
    return date_add(first_monday, (col("week") - 1) * 7)


def iso_year_week_columns(day: ColumnOrName) -> list[Column]:
    """Return the ISO ``year`` and ``week`` columns for a date."""
    return [
        extract(lit("YEAROFWEEK"), day).alias("year"),
        weekofyear(day).alias("week"),
    ]


def has_week_53(year: ColumnOrName) -> Column:
    return weekofyear(make_date(year, lit(12), lit(28))) == 53
