"""Evaluate forecasts against later observations. Error is defined as forecast minus observed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    date_from_unix_date,
    greatest,
    isnotnull,
    least,
    lit,
    make_date,
    regr_intercept,
    regr_slope,
    sqrt,
    unix_date,
    var_pop,
)

from gridclim.functions.metrics import error_statistics, nan_to_null
from gridclim.operators.nearest import index_locations
from gridclim.operators.rollup import aggregate_fully_observed_weeks
from gridclim.runtime import checkpoint, run_in_parallel
from gridclim.schema import CELL_KEY, LOCATION_KEY, METRICS, WEEK_KEY

_OBSERVED_RENAMES = {name: f"observed_{name}" for name in METRICS}


def _aggregate_errors(pairs: DataFrame, group_cols: list[str]) -> DataFrame:
    errors = {
        name: col(name) - col(observed) for name, observed in _OBSERVED_RENAMES.items()
    }
    return (
        pairs.withColumns(errors)
        .unpivot(group_cols, METRICS, "metric", "error")
        .filter(isnotnull("error"))
        .groupBy(*group_cols, "metric")
        .agg(*error_statistics(col("error")))
    )


def _join_observations(forecasts: DataFrame, history: DataFrame) -> DataFrame:
    """Join forecasts to history on date and nearest history location.

    The history scan is filtered to the forecasts' date range.
    """
    forecasts, index = run_in_parallel(
        history.sparkSession,
        lambda: checkpoint(forecasts),
        lambda: index_locations(history),
    )
    epoch_day = unix_date("date")
    bounds = forecasts.agg(F.min(epoch_day), F.max(epoch_day)).first()
    in_range = col("date").between(
        *(date_from_unix_date(lit(bound)) for bound in bounds)
    )
    key_renames = {name: f"observed_{name}" for name in LOCATION_KEY}
    observed = nan_to_null(history.filter(in_range)).withColumnsRenamed(
        key_renames | _OBSERVED_RENAMES
    )
    return (
        index.match(forecasts)
        .withColumns(
            {alias: col("nearest")[name] for name, alias in key_renames.items()}
        )
        .join(observed, [*key_renames.values(), "date"])
    )


def skill_by_lead(forecasts: DataFrame, history: DataFrame) -> DataFrame:
    """Compute error statistics for decoded daily forecasts by lead time and metric."""
    forecasts = forecasts.select(*CELL_KEY, "lead_days", *METRICS)
    return _aggregate_errors(_join_observations(forecasts, history), ["lead_days"])


def skill_by_source(weekly_forecast: DataFrame, history: DataFrame) -> DataFrame:
    """Compute forecast error statistics by source, week and metric, for fully observed weeks."""
    # An ISO year never starts before 29 December of the previous calendar year.
    min_year = weekly_forecast.agg(F.min("year")).first()[0]
    min_date = make_date(lit(min_year).cast("int") - 1, lit(12), lit(29))
    observed = aggregate_fully_observed_weeks(
        history.filter(col("date") >= min_date), METRICS
    )
    pairs = nan_to_null(weekly_forecast).join(
        observed.withColumnsRenamed(_OBSERVED_RENAMES), WEEK_KEY
    )
    return _aggregate_errors(pairs, ["source", "year", "week"])


def fit_bias_corrections(
    forecasts: DataFrame, history: DataFrame, metric: str
) -> DataFrame:
    """Fit a least-squares regression of observed on forecast values for each forecast location.

    Excludes rows with a negative lead time and locations whose forecasts are constant.
    """
    future_forecasts = forecasts.filter(col("lead_days") >= 0).select(*CELL_KEY, metric)
    # Regress the residual, not the observation, to limit floating-point cancellation when
    # forecasts are accurate.
    residual = col(_OBSERVED_RENAMES[metric]) - col(metric)
    fits = (
        _join_observations(future_forecasts, history)
        .filter(residual.isNotNull())
        .groupBy(*LOCATION_KEY)
        .agg(
            count("*").alias("n_pairs"),
            (F.min(metric) < F.max(metric)).alias("varies"),
            regr_slope(residual, metric).alias("tilt"),
            regr_intercept(residual, metric).alias("intercept"),
            sqrt(avg(residual * residual)).alias("rmse_before"),
            var_pop(residual).alias("variance"),
            covar_pop(residual, metric).alias("covariance"),
        )
    )
    mse_after = greatest(col("variance") - col("tilt") * col("covariance"), lit(0.0))
    return fits.filter("varies").select(
        *LOCATION_KEY,
        "n_pairs",
        (col("tilt") + 1).alias("slope"),
        "intercept",
        "rmse_before",
        least(sqrt(mse_after), "rmse_before").alias("rmse_after"),
    )
