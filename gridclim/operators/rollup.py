"""Roll up daily data to weekly data, with one aggregate function per metric."""

from __future__ import annotations

from calendar import MONDAY, SUNDAY
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_from_unix_date,
    lit,
    next_day,
    unix_date,
    weekofyear,
    when,
    zeroifnull,
)

from gridclim.functions.dates import iso_year_week_columns, to_week_start
from gridclim.functions.metrics import nan_to_null
from gridclim.schema import LOCATION_KEY, METRICS, WEEKLY_AGGREGATES

# Nulls are ignored. For an all-null group, the sum is 0 and the other aggregates are null.
_AGGREGATE_FUNCTIONS = {
    "mean": avg,
    "max": F.max,
    "min": F.min,
    "sum": lambda metric: zeroifnull(F.sum(metric)),
}


def _aggregate(
    daily: DataFrame, label: Column, aggregates: Mapping[str, str], *extra_aggs: Column
) -> DataFrame:
    metric_aggs = (
        _AGGREGATE_FUNCTIONS[agg](name).alias(name) for name, agg in aggregates.items()
    )
    return (
        nan_to_null(daily, aggregates)
        .groupBy(label.alias("label"), *LOCATION_KEY)
        .agg(*extra_aggs, count("*").cast("int").alias("n_days"), *metric_aggs)
    )


def aggregate_iso_weeks(
    daily: DataFrame,
    *extra_aggs: Column,
    aggregates: Mapping[str, str] = WEEKLY_AGGREGATES,
) -> DataFrame:
    """Aggregate daily rows by location, ISO year and ISO week (Monday to Sunday).

    Args:
        extra_aggs: aggregate expressions to compute in addition to the ``n_days`` row count.
        aggregates: mapping of column name to 'mean', 'max', 'min' or 'sum'.
    """
    weeks = _aggregate(daily, to_week_start("date"), aggregates, *extra_aggs)
    return weeks.select(*iso_year_week_columns("label"), "*").drop("label")


def aggregate_next_sunday_weeks(daily: DataFrame) -> DataFrame:
    """Aggregate by location and Sunday-to-Saturday week, for stores that use this convention.

    ``label`` is the Sunday after the week. ``year`` is its calendar year but ``week`` is its ISO
    week, so two labels can map to the same year and week at year boundaries.
    """
    weeks = _aggregate(daily, next_day("date", "SUN"), WEEKLY_AGGREGATES)
    year = F.year("label").alias("year")
    week = weekofyear("label").alias("week")
    return weeks.select("label", *LOCATION_KEY, year, week, "n_days", *METRICS)


def aggregate_fully_observed_weeks(daily: DataFrame, metrics: list[str]) -> DataFrame:
    """Aggregate by location and ISO week. A metric is null unless all seven days have a value."""
    metric_aggs = (
        when(
            count(name) == 7, _AGGREGATE_FUNCTIONS[WEEKLY_AGGREGATES[name]](name)
        ).alias(name)
        for name in metrics
    )
    weeks = (
        nan_to_null(daily)
        .groupBy(to_week_start("date").alias("monday"), *LOCATION_KEY)
        .agg(*metric_aggs)
    )
    return weeks.select(*iso_year_week_columns("monday"), *LOCATION_KEY, *metrics)


def _week_bounds(daily: DataFrame) -> tuple[Column, Column]:
    """Return the earliest Monday and latest Sunday in the data; each is null if absent.

    Only the date column is read. The bounds are literals, so they push down to the Parquet scan.
    """
    weekday = F.weekday("date")
    epoch_day = unix_date("date")
    monday, sunday = daily.agg(
        F.min(when(weekday == MONDAY.value, epoch_day)),
        F.max(when(weekday == SUNDAY.value, epoch_day)),
    ).first()
    return date_from_unix_date(lit(monday)), date_from_unix_date(lit(sunday))


def trim_to_whole_weeks(daily: DataFrame) -> DataFrame:
    """Return rows from the earliest Monday to the latest Sunday; empty if either is missing."""
    return daily.filter(col("date").between(*_week_bounds(daily)))


def partial_days(daily: DataFrame) -> DataFrame:
    """Return the rows dropped by ``trim_to_whole_weeks``, with ``piece`` set to 'head' or 'tail'."""
    monday, sunday = _week_bounds(daily)
    is_head = monday.isNull() | (col("date") < monday)
    is_tail = sunday.isNull() | (col("date") > sunday)
    piece = when(is_head, "head").otherwise("tail").alias("piece")
    return nan_to_null(
        daily.filter(is_head | is_tail).select("date", *LOCATION_KEY, piece, *METRICS)
    )


def roll_up(daily: DataFrame) -> DataFrame:
    """Aggregate a daily table to ISO weeks, excluding leading and trailing partial weeks."""
    return aggregate_iso_weeks(trim_to_whole_weeks(daily))
