"""Profile table contents: locations, periods, metrics and value ranges."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    format_string,
    inline,
    lit,
    max_by,
    min_by,
    nanvl,
    struct,
)

from gridclim.frames import broadcast_if_small, union_all
from gridclim.functions.dates import week_start_from_iso_week
from gridclim.functions.geo import has_finite_coordinates
from gridclim.functions.metrics import nan_to_null
from gridclim.runtime import checkpoint_with_count
from gridclim.schema import LOCATION_KEY

# All other columns in a stored table are metrics.
_NON_METRIC_COLUMNS = ["idx", "date", "year", "week", "latitude", "longitude", "source"]


def union_table_reports(
    tables: Mapping[str, DataFrame],
    report_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``report_fn`` to each table, prepend a ``table_name`` column and union the results."""
    return union_all(
        report_fn(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def is_daily(table: DataFrame) -> bool:
    return "date" in table.columns


def get_metric_names(table: DataFrame) -> list[str]:
    return [name for name in table.columns if name not in _NON_METRIC_COLUMNS]


def project_metrics(table: DataFrame, requested_metrics: Iterable[str]) -> DataFrame:
    """Select the key columns and requested metrics in the given order, ignoring unknown names."""
    available_metrics = get_metric_names(table)
    keys = [
        name
        for name in table.columns
        if name not in available_metrics and name != "idx"
    ]
    metrics = [
        name for name in dict.fromkeys(requested_metrics) if name in available_metrics
    ]
    return nan_to_null(table.select(*keys, *metrics), metrics)


def filter_by_location(
    table: DataFrame, latitude: float, longitude: float
) -> DataFrame:
    """Return the rows that exactly match the given coordinates."""
    return table.filter((col("latitude") == latitude) & (col("longitude") == longitude))


def get_rows_at_locations(
    tables: Mapping[str, DataFrame], points_df: DataFrame
) -> DataFrame:
    """Return rows from all tables at exactly the given points; unmatched points yield no rows."""
    requested_df = broadcast_if_small(
        *checkpoint_with_count(
            points_df.filter(has_finite_coordinates())[LOCATION_KEY].distinct()
        )
    )
    return nan_to_null(
        union_table_reports(
            tables, lambda df: df.join(requested_df, LOCATION_KEY, "left_semi")
        )
    )


def locations(table: DataFrame) -> DataFrame:
    """Return the row count for each stored location."""
    return table.groupBy(*LOCATION_KEY).agg(count("*").alias("n_rows"))


def _count_rows_by_period(table: DataFrame) -> DataFrame:
    if is_daily(table):
        keys = ["date"]
        period_label = col("date").cast("string")
    else:
        keys = ["year", "week"]
        period_label = format_string("%04d-%02d", "year", "week")
    counts_df = table.groupBy(*keys).agg(count("*").alias("n_rows"))
    return counts_df.select(
        period_label.alias("period"), "n_rows", struct(*keys).alias("order")
    )


def periods(table: DataFrame) -> DataFrame:
    """Return the row count for each stored date (YYYY-MM-DD) or week (YYYY-WW)."""
    return _count_rows_by_period(table).drop("order")


def timespan(table: DataFrame) -> DataFrame:
    """Return the first and last period and the number of distinct periods."""
    return _count_rows_by_period(table).agg(
        min_by("period", "order").alias("span_start"),
        max_by("period", "order").alias("span_end"),
        count("*").alias("n_periods"),
    )


def freshness(table: DataFrame, due_date: date) -> DataFrame:
    """Report how many locations are stale, meaning their data ends before ``due_date``.

    A weekly row covers the days up to and including its Sunday. An empty table is not ``fresh``.
    """
    period_end = (
        col("date") if is_daily(table) else date_add(week_start_from_iso_week(), 6)
    )
    end_dates_df = table.groupBy(*LOCATION_KEY).agg(F.max(period_end).alias("end"))
    return end_dates_df.agg(
        lit(due_date).alias("due"),
        F.min("end").alias("earliest_end"),
        F.max("end").alias("latest_end"),
        count("*").alias("n_locations"),
        count_if(col("end") < due_date).alias("n_behind"),
        (F.min("end") >= due_date).eqNullSafe(True).alias("fresh"),
    )


def metric_inventory(table: DataFrame) -> DataFrame:
    """Compute each metric's null, NaN and valid counts and its value range in a single pass."""
    n_rows, null = count("*"), lit(None)

    def summarise_metric(position: int, metric: str) -> Column:
        value = nanvl(metric, null)
        n_non_null = count(metric)
        n_values = count(value)
        return struct(
            lit(metric).alias("metric"),
            lit(position).alias("metric_no"),
            (n_rows - n_non_null).alias("n_null"),
            (n_non_null - n_values).alias("n_nan"),
            n_values.alias("n_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    summaries = [
        summarise_metric(*indexed_metric)
        for indexed_metric in enumerate(get_metric_names(table), start=1)
    ]
    return table.agg(array(*summaries).alias("metrics")).select(inline("metrics"))
