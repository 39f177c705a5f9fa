"""Parse raw lookup requests into the requested periods and metrics."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat_ws,
    date_add,
    date_from_unix_date,
    date_sub,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    overlay,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    transform,
    unix_date,
    when,
)

from gridclim.frames import with_column_once
from gridclim.functions.columns import div
from gridclim.functions.dates import DATE_PATTERN, OBSERVATION_DELAY_DAYS, utc_day
from gridclim.functions.geo import has_finite_coordinates
from gridclim.functions.metrics import ALL_METRICS_MASK, metric_mask
from gridclim.schema import (
    DAILY_FORECAST,
    DAILY_HISTORY,
    LOCATION_KEY,
    METRICS,
    WEEKLY_FORECAST,
    WEEKLY_HISTORY,
    Table,
)

# A time spec is a single period, a range "a:b" or a list "a,b,c". Weeks run from 1900-01 to
# 2099-53. Possessive quantifiers avoid backtracking, so lists can be any length.
_DAY_PATTERN = rf"\s*+{DATE_PATTERN}\s*+"
_WEEK_PATTERN = "(?:19|20)[0-9]{2}-(?:0[1-9]|[1-4][0-9]|5[0-3])"
_DAILY_SPEC_PATTERN = rf"\A{_DAY_PATTERN}(?::{_DAY_PATTERN}|(?:,{_DAY_PATTERN})*+)\z"
_WEEKLY_SPEC_PATTERN = (
    rf"\A{_WEEK_PATTERN}(?:\s*+:\s*+{_WEEK_PATTERN}|(?:,\s*+{_WEEK_PATTERN})*+)\z"
)
# Matches a comma followed by a single-word list item, and captures the word.
_METRIC_NAME_PATTERN = r",\s*+(\w++)\s*+(?![^,])"


class Endpoint(ABC):
    """Interface for daily and weekly lookup logic. Both encode periods as integers."""

    name: str
    history: Table
    forecast: Table
    repeated_periods: bool

    @abstractmethod
    def parse(self, time_spec: Column) -> Column:
        """Parse a time spec into sorted periods. If malformed, the array or its first item is null."""

    @abstractmethod
    def spell(self, period: Column) -> Column:
        """Format a period as a time spec string."""

    @abstractmethod
    def labels(self, period: Column) -> dict[str, Column]:
        """Convert a period to the time columns of the endpoint's tables."""

    @abstractmethod
    def year_of(self, period: Column) -> Column:
        """Return the year under which a period is stored."""

    @abstractmethod
    def is_between(self, start: int, end: int) -> Column:
        """Return a pushdown predicate matching at least all rows in the inclusive period range."""

    @abstractmethod
    def stored_period(self) -> Column:
        """Derive the period from a stored row's time columns."""

    @abstractmethod
    def period_of(self, day: date) -> int:
        """Return the period containing ``day``."""

    @abstractmethod
    def is_up_to(self, day: date) -> Column:
        """Return a pushdown predicate for rows in or before the period containing ``day``."""


class DailyEndpoint(Endpoint):
    """Daily lookups, with periods encoded as days since the Unix epoch."""

    name = "daily"
    history = DAILY_HISTORY
    forecast = DAILY_FORECAST
    repeated_periods = False

    def parse(self, time_spec: Column) -> Column:
        days = transform(
            _split_time_spec(time_spec), lambda item: unix_date(item.try_cast("date"))
        )
        return when(time_spec.rlike(_DAILY_SPEC_PATTERN), sort_array(days))

    def spell(self, period: Column) -> Column:
        return date_from_unix_date(period).cast("string")

    def labels(self, period: Column) -> dict[str, Column]:
        return {"date": date_from_unix_date(period)}

    def year_of(self, period: Column) -> Column:
        return F.year(date_from_unix_date(period))

    def is_between(self, start: int, end: int) -> Column:
        return col("date").between(
            *(date_from_unix_date(lit(bound)) for bound in (start, end))
        )

    def stored_period(self) -> Column:
        return unix_date("date")

    def period_of(self, day: date) -> int:
        return (day - date(1970, 1, 1)).days

    def is_up_to(self, day: date) -> Column:
        return col("date") <= day


class WeeklyEndpoint(Endpoint):
    """Weekly lookups, with periods encoded as YYYYWW so they sort by stored year, then week."""

    name = "weekly"
    history = WEEKLY_HISTORY
    forecast = WEEKLY_FORECAST
    repeated_periods = True

    def parse(self, time_spec: Column) -> Column:
        weeks = _split_time_spec(replace(time_spec, lit("-"))).try_cast("array<int>")
        return when(time_spec.rlike(_WEEKLY_SPEC_PATTERN), sort_array(weeks))

    def spell(self, period: Column) -> Column:
        return overlay(period.cast("string"), lit("-"), pos=5, len=0)

    def labels(self, period: Column) -> dict[str, Column]:
        return {"year": div(period, 100).cast("int"), "week": period % 100}

    def year_of(self, period: Column) -> Column:
        return div(period, 100)

    def is_between(self, start: int, end: int) -> Column:
        return col("year").between(start // 100, end // 100)

    def stored_period(self) -> Column:
        return col("year") * 100 + col("week")

    def period_of(self, day: date) -> int:
        year, week, _ = day.isocalendar()
        return year * 100 + week

    def is_up_to(self, day: date) -> Column:
        year, week, _ = day.isocalendar()
        return (col("year") < year) | ((col("year") == year) & (col("week") <= week))


DAILY = DailyEndpoint()
WEEKLY = WeeklyEndpoint()
ENDPOINTS = {endpoint.name: endpoint for endpoint in (DAILY, WEEKLY)}


def _split_time_spec(time_spec: Column) -> Column:
    return split(replace(time_spec, lit(":"), lit(",")), ",")


def classify_time_spec() -> Column:
    """Classify ``time_spec`` as 'range', 'list' or 'single', based only on its separators."""
    spec = col("time_spec")
    return (
        when(spec.contains(":"), "range")
        .when(spec.contains(","), "list")
        .otherwise("single")
    )


def _with_periods(requests: DataFrame, parsed: Column) -> DataFrame:
    """Add ``periods``: the bounds of a range, otherwise the distinct periods; null if malformed."""
    items = col("periods")
    periods = when(classify_time_spec() == "list", array_distinct(items)).otherwise(
        items
    )
    return with_column_once(requests, "periods", parsed).withColumn(
        "periods", when(get(items, 0).isNotNull(), periods)
    )


def _extract_metric_names() -> Column:
    return regexp_extract_all(
        concat_ws(",", lit(""), "metrics"), lit(_METRIC_NAME_PATTERN)
    )


def parse_requests(requests: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Deduplicate an endpoint's requests and add ``form``, ``periods`` and the ``asked`` bitmask.

    ``periods`` is null for requests with invalid coordinates or a malformed time spec.
    """
    requested_mask = when(col("metrics") == "all", ALL_METRICS_MASK).otherwise(
        metric_mask(_extract_metric_names())
    )
    # Hash the metric list to avoid shuffling it. The hash still separates non-identical rows.
    deduplicated = (
        requests.filter(col("endpoint") == endpoint.name)
        .withColumns({"asked": requested_mask, "spelling": F.hash("metrics")})
        .select("request_id", "time_spec", *LOCATION_KEY, "asked", "spelling")
        .distinct()
    )
    return (
        _with_periods(
            deduplicated,
            when(has_finite_coordinates(), endpoint.parse(col("time_spec"))),
        )
        .withColumn("form", classify_time_spec())
        .drop("time_spec", "spelling")
    )


def describe_requests(requests: DataFrame) -> DataFrame:
    """Return each request's parsed ``form``, ``periods`` (as strings) and ``metric_names``.

    The form is 'invalid' for an unknown endpoint or a malformed time spec.
    """

    def dispatch_by_endpoint(build_expr: Callable[[Endpoint], Column]) -> Column:
        endpoint_col = col("endpoint")
        return coalesce(
            *(
                when(endpoint_col == name, build_expr(e))
                for name, e in ENDPOINTS.items()
            )
        )

    deduplicated = requests.select(
        "request_id", "endpoint", "time_spec", "metrics"
    ).distinct()
    parsed = _with_periods(
        deduplicated, dispatch_by_endpoint(lambda e: e.parse(col("time_spec")))
    )
    period_strings = transform(
        "periods", lambda period: dispatch_by_endpoint(lambda e: e.spell(period))
    )
    all_metrics = lit(METRICS)
    metric_names = when(col("metrics") == "all", all_metrics).otherwise(
        array_intersect(_extract_metric_names(), all_metrics)
    )
    return parsed.select(
        "request_id",
        when(isnull("periods"), "invalid")
        .otherwise(classify_time_spec())
        .alias("form"),
        period_strings.alias("periods"),
        metric_names.alias("metric_names"),
    )


def route_date_ranges(requests: DataFrame) -> DataFrame:
    """Split each daily range into history and forecast ranges at the cutoff for its request date.

    Both bounds of an empty range are null.
    """
    cutoff_day = date_sub(utc_day("requested_at"), OBSERVATION_DELAY_DAYS)
    ranges = (
        requests.filter(
            (col("endpoint") == DAILY.name) & (classify_time_spec() == "range")
        )
        .select("request_id", "time_spec", cutoff_day.alias("cutoff"))
        .distinct()
    )
    parsed = _with_periods(ranges, DAILY.parse(col("time_spec"))).filter(
        isnotnull("periods")
    )
    start, end = (date_from_unix_date(get("periods", i)) for i in (0, 1))
    cutoff = col("cutoff")
    return parsed.select(
        "request_id",
        "cutoff",
        when(start <= cutoff, start).alias("history_start"),
        when(start <= cutoff, least(end, cutoff)).alias("history_end"),
        when(end > cutoff, greatest(start, date_add(cutoff, 1))).alias(
            "forecast_start"
        ),
        when(end > cutoff, end).alias("forecast_end"),
    )
