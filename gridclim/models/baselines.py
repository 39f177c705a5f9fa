"""Baseline models used as benchmarks or fallbacks for the per-location VAR models."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    get,
    lit,
    regr_intercept,
    regr_slope,
    when,
)

from gridclim.functions.dates import iso_year_week_columns
from gridclim.functions.metrics import explode_metrics
from gridclim.models.autoregression import K, SingularSeriesError, require_independent
from gridclim.models.forecasting import forecast_monday
from gridclim.models.series import Series, apply_to_all_series, lagged_training_set
from gridclim.schema import LOCATION_KEY, METRICS

_FACTORS_SCHEMA = "values array<double>, n_rows bigint"

# Maximum partitions for merging the pooled model's R factors. This also bounds the number of
# factors collected to the driver.
_MERGE_PARTITIONS = 64


def seasonal_baseline(weekly: DataFrame, season: int = 52) -> DataFrame:
    """Build a seasonal naive forecast by adding last season's cumulative differences to the base.

    Locations with fewer than ``season`` differences are omitted.
    """

    def accumulate_last_season(series: Series) -> DataFrame:
        weeks_ahead = col("obs_no") - col("n_obs") + season
        window = Window.partitionBy(*series.keys).orderBy("obs_no")
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            series.differences()
            .filter((col("n_obs") >= season) & (weeks_ahead > 0))
            .select(
                *series.keys,
                weeks_ahead.cast("int").alias("weeks_ahead"),
                *(F.sum(name).over(running_window).alias(name) for name in METRICS),
            )
            .join(series.bases(), series.keys)
        )

    levels = (
        (get("base", i) + col(name)).alias(name) for i, name in enumerate(METRICS)
    )
    cum_diffs = apply_to_all_series(weekly, accumulate_last_season)
    return cum_diffs.select(
        *LOCATION_KEY, "weeks_ahead", *iso_year_week_columns(forecast_monday()), *levels
    )


def fit_each_metric(weekly: DataFrame) -> DataFrame:
    """Fit a univariate AR(1) model on the differences for each location and metric.

    The slope and intercept are null unless the lagged differences vary.
    """

    def fit_ar1(series: Series) -> DataFrame:
        has_variance = F.min("earlier") < F.max("earlier")
        return (
            series.lagged(1)
            .select(
                *series.keys, explode_metrics(later=col("target"), earlier=col("lags"))
            )
            .groupBy(*series.keys, "metric")
            .agg(
                count("*").alias("n_pairs"),
                when(has_variance, regr_slope("later", "earlier")).alias("slope"),
                when(has_variance, regr_intercept("later", "earlier")).alias(
                    "intercept"
                ),
            )
        )

    return (
        weekly.select(*LOCATION_KEY)
        .distinct()
        .withColumn("metric", explode(lit(METRICS)))
        .join(apply_to_all_series(weekly, fit_ar1), [*LOCATION_KEY, "metric"], "left")
        .fillna({"n_pairs": 0})
    )


def fit_pooled(weekly: DataFrame, lag_order: int = 2) -> DataFrame:
    """Fit one VAR model across all locations, returning a row per target metric, lag and regressor.

    Coefficients are null if the regressors are linearly dependent.
    """
    if lag_order < 1:
        raise ValueError(f"the lag order must be at least 1, not {lag_order}")
    regressors = [(0, "intercept")]
    regressors += [
        (lag, metric) for lag in range(1, lag_order + 1) for metric in METRICS
    ]
    observations = lagged_training_set(weekly, lag_order).select(
        concat(lit([1.0]), "lags", "target").alias("values")
    )
    factor, n_obs = _qr_r_factor(observations, width=len(regressors) + K)
    inputs = factor[:-K, :-K]
    targets = factor[:-K, -K:]
    with np.errstate(invalid="ignore", over="ignore"):
        gram = inputs.T @ inputs
    try:
        require_independent(gram, gram.diagonal())
        weights = np.linalg.solve(inputs, targets).T.ravel()
    except SingularSeriesError:
        weights = pa.nulls(K * len(regressors), pa.float64())
    coefficients = {
        "metric": [metric for metric in METRICS for _ in regressors],
        "lag_no": pa.array([lag for lag, _ in regressors] * K, pa.int32()),
        "regressor": [name for _, name in regressors] * K,
        "coefficient": weights,
        "n_obs": [n_obs] * len(weights),
    }
    return weekly.sparkSession.createDataFrame(pa.table(coefficients))


def _qr_r_factor(observations: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return the R factor and row count of a ``width``-column matrix using tall-skinny QR (TSQR).

    Stacked R factors have the same R as the original rows, so each partition emits one factor
    regardless of its size, and the factors are merged in two stages. This avoids forming the normal
    equations, which preserves precision for nearly collinear regressors.
    """

    def reduce_batches(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, int]:
        factor, n_rows = np.zeros((width, width)), 0
        for batch in batches:
            rows = batch["values"].flatten().to_numpy().reshape(-1, width)
            factor = np.linalg.qr(np.vstack([factor, rows]), mode="r")
            n_rows += int(batch["n_rows"].to_numpy().sum())
        return factor, n_rows

    def factorise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        factor, n_rows = reduce_batches(batches)
        yield pa.record_batch({"values": [factor.ravel()], "n_rows": [n_rows]})

    n_partitions = min(
        _MERGE_PARTITIONS, observations.sparkSession.sparkContext.defaultParallelism
    )
    factors = (
        observations.withColumn("n_rows", lit(1))
        .mapInArrow(factorise_partition, _FACTORS_SCHEMA)
        .repartition(n_partitions)
        .mapInArrow(factorise_partition, _FACTORS_SCHEMA)
    )
    return reduce_batches(factors.toArrow().to_batches())
