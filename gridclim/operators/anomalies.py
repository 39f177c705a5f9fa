"""Compute weekly anomalies relative to the same week in prior years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    first,
    isnotnull,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from gridclim.frames import union_all
from gridclim.functions.metrics import nan_to_null
from gridclim.operators.rollup import aggregate_fully_observed_weeks
from gridclim.schema import LOCATION_KEY, WEEK_COLUMNS, WEEK_KEY


def compute_anomalies(
    daily_df: DataFrame, weekly_df: DataFrame, metric: str
) -> DataFrame:
    """Compare each fully observed week in ``daily_df`` with its baseline in ``weekly_df``.

    The baseline is the ``n_baseline`` values for the same week in prior years. ``normal`` is their
    mean, ``anomaly`` is the observed value minus the normal, and ``z_score`` is the anomaly divided
    by the baseline's sample standard deviation.
    """
    baselines_df = _with_baselines(_summarise_by_year(daily_df, weekly_df, metric))
    n, total = col("n_baseline"), col("total")
    normal = col("origin") + try_divide(total, n)
    anomaly = col("observed") - normal
    stddev = sqrt((col("squares") - total * total / n) / (n - 1))
    return baselines_df.filter(isnotnull("observed")).select(
        *WEEK_COLUMNS,
        "observed",
        "n_baseline",
        normal.alias("normal"),
        anomaly.alias("anomaly"),
        when(col("varies"), try_divide(anomaly, stddev)).alias("z_score"),
    )


def _summarise_by_year(
    daily_df: DataFrame, weekly_df: DataFrame, metric: str
) -> DataFrame:
    """Aggregate by location, week and year so duplicate weeks cannot inflate a window partition."""
    observed_df = aggregate_fully_observed_weeks(daily_df, [metric]).withColumnRenamed(
        metric, "observed"
    )
    stored_df = nan_to_null(weekly_df).select(*WEEK_KEY, col(metric).alias("stored"))
    return (
        union_all(
            [observed_df.dropna(subset="observed"), stored_df.dropna(subset="stored")]
        )
        .groupBy(*WEEK_KEY)
        .agg(
            F.max("observed").alias("observed"),
            count("stored").alias("n"),
            avg("stored").alias("mean"),
            var_pop("stored").alias("variance"),
            F.min("stored").alias("lowest"),
            F.max("stored").alias("highest"),
        )
    )


def _with_baselines(yearly_df: DataFrame) -> DataFrame:
    """Add the count, sum and sum of squares of the values from all prior years.

    Values are centred on ``origin``, the first year's mean, to avoid catastrophic cancellation.
    """
    week_window = Window.partitionBy(*LOCATION_KEY, "week").orderBy("year")
    cumulative_window = week_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prior_window = week_window.rowsBetween(Window.unboundedPreceding, -1)
    n = col("n")
    offset = col("mean") - col("origin")
    return yearly_df.withColumn(
        "origin", first("mean", ignorenulls=True).over(cumulative_window)
    ).withColumns(
        {
            "n_baseline": zeroifnull(F.sum(n).over(prior_window)),
            "total": F.sum(n * offset).over(prior_window),
            "squares": F.sum(n * (col("variance") + offset * offset)).over(
                prior_window
            ),
            "varies": F.min("lowest").over(prior_window)
            < F.max("highest").over(prior_window),
        }
    )
