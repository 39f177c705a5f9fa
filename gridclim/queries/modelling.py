"""Queries for training sets, models and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, zeroifnull

from gridclim.functions.metrics import nan_to_null
from gridclim.jobs.deployment import deploy
from gridclim.jobs.modelling import (
    HORIZON_WEEKS,
    badly_forecast_locations,
    forecast_locations,
    publish_forecast,
    retrain,
    train,
)
from gridclim.models.baselines import fit_each_metric, fit_pooled, seasonal_baseline
from gridclim.models.forecasting import intervals, usable
from gridclim.models.series import lagged_training_set, training_readiness, training_set
from gridclim.models.training import MODELS, fit_models
from gridclim.models.zones import assign_zones
from gridclim.queries.data_folder import (
    load,
    get_table_path,
    create_scratch_store,
    copy_to_scratch_store,
)
from gridclim.schema import (
    DAILY_HISTORY,
    HISTORY_LINES,
    LOCATION_KEY,
    METRICS,
    WEEK_COLUMNS,
    WEEKLY_FORECAST,
    WEEKLY_HISTORY,
)


def weekly_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set of complete week-over-week differences, numbered per location."""
    return training_set(load(spark, data_dir, WEEKLY_HISTORY))


def lag_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's training eligibility, maximum lag order and forecast origin."""
    return training_readiness(load(spark, data_dir, WEEKLY_HISTORY))


def lag_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weekly difference with its lag features, for use as regression input."""
    return lagged_training_set(load(spark, data_dir, WEEKLY_HISTORY))


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and return each location's model, or a status explaining why it has none."""
    store = copy_to_scratch_store(spark, data_dir, WEEKLY_HISTORY)
    model_store = create_scratch_store(spark)
    train(spark, store.root, model_store.root)
    return model_store.read(MODELS).select(
        *LOCATION_KEY, "status", "n_obs", "lag_order", "bic", "intercept", "coefs"
    )


def retrain_changed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the locations with enough new weeks and return all saved models."""
    store = copy_to_scratch_store(spark, data_dir, DAILY_HISTORY, WEEKLY_HISTORY)
    model_store = create_scratch_store(spark)
    train(spark, store.root, model_store.root)
    retrain_report = retrain(spark, store.root, model_store.root)
    return (
        model_store.read(MODELS)
        .join(retrain_report, LOCATION_KEY, "left")
        .fillna({"n_new": 0, "retrained": False})
        .select(
            *retrain_report.columns,
            "status",
            "n_obs",
            "lag_order",
            "intercept",
            "coefs",
        )
    )


def single_metric_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(1) model per location and metric as a baseline for the multivariate models."""
    return fit_each_metric(load(spark, data_dir, WEEKLY_HISTORY))


def pooled_model(spark: SparkSession, data_dir: str, lag_order: int = 2) -> DataFrame:
    """Fit one model across all locations as a fallback for those with insufficient history."""
    return fit_pooled(load(spark, data_dir, WEEKLY_HISTORY), lag_order)


def climate_zones(spark: SparkSession, data_dir: str, n_zones: int = 4) -> DataFrame:
    """Cluster locations into climate zones, for example to share models within a zone."""
    return assign_zones(load(spark, data_dir, WEEKLY_HISTORY), n_zones)


def forecast_weeks(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Train, save and apply the models, then return the weekly forecast table."""
    store = copy_to_scratch_store(spark, data_dir, WEEKLY_HISTORY, WEEKLY_FORECAST)
    model_store = create_scratch_store(spark)
    train(spark, store.root, model_store.root)
    publish_forecast(spark, store.root, model_store.root, horizon)
    return store.read(WEEKLY_FORECAST).drop("idx")


def forecast_chosen_locations(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Refresh the weekly forecast at locations with missing values; flag new rows as ``added``."""
    store = copy_to_scratch_store(spark, data_dir, WEEKLY_HISTORY, WEEKLY_FORECAST)
    model_store = create_scratch_store(spark)
    initial_snapshot = store.snapshot()
    train(spark, store.root, model_store.root)
    forecast_locations(
        badly_forecast_locations(initial_snapshot),
        store.root,
        model_store.root,
        horizon,
    )
    last_idx = (
        initial_snapshot.read(WEEKLY_FORECAST).agg(zeroifnull(F.max("idx"))).first()[0]
    )
    added = (col("idx") > last_idx).alias("added")
    return nan_to_null(store.read(WEEKLY_FORECAST)).select(
        *WEEK_COLUMNS, "source", added, *METRICS
    )


def forecast_from_saved_models(
    spark: SparkSession, data_dir: str, trained_up_to: int = 2015, horizon: int = 4
) -> DataFrame:
    """Forecast from current history using saved models trained up to an earlier year."""
    store = copy_to_scratch_store(spark, data_dir, WEEKLY_HISTORY)
    model_store = create_scratch_store(spark)
    train(spark, store.root, model_store.root, trained_up_to)
    publish_forecast(spark, store.root, model_store.root, horizon)
    weeks_ahead = row_number().over(
        Window.partitionBy(*LOCATION_KEY).orderBy("year", "week")
    )
    forecast = store.read(WEEKLY_FORECAST)
    return forecast.select(
        *LOCATION_KEY, weeks_ahead.alias("weeks_ahead"), "year", "week", *METRICS
    )


def file_to_forecast(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Bootstrap a new deployment from CSV lines alone and return its weekly forecast."""
    store = create_scratch_store(spark)
    model_store = create_scratch_store(spark)
    deploy(
        spark,
        "lines",
        get_table_path(data_dir, HISTORY_LINES),
        store.root,
        model_store.root,
        horizon,
    )
    return store.read(WEEKLY_FORECAST).drop("idx")


def forecast_intervals(
    spark: SparkSession, data_dir: str, horizon: int = 52
) -> DataFrame:
    """Return each forecast value with its standard error and 95% prediction interval."""
    return intervals(usable(fit_models(load(spark, data_dir, WEEKLY_HISTORY))), horizon)


def undifference_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one year by cumulatively adding last year's differences to the latest level."""
    return seasonal_baseline(load(spark, data_dir, WEEKLY_HISTORY))
