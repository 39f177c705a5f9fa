"""Compare training, forecasts and backtests with reference models fitted per location."""

from functools import cache

import numpy as np
import pytest

from gridclim.models import series as series_module
from gridclim.models.baselines import fit_pooled
from gridclim.queries import by_name, modelling
from gridclim.schema import METRICS, MODEL_SOURCE, WEEKLY_HISTORY
from tests import brute_force
from tests.brute_force import group_by_location, differences, read_rows, values
from tests.building import (
    HERE,
    INF,
    THERE,
    make_location_fields,
    create_df,
    add_row_index,
    metrics,
    generate_random_walk,
    collect_sorted,
)
from tests.comparing import assert_same_rows, run_sql

TOLERANCE = 1e-7


@cache
def fitted(data_dir):
    """Return a (location, ordered rows, reference model) tuple for each location."""
    series = group_by_location(read_rows(data_dir, "weekly_history"))
    return [
        (location, rows, brute_force.fit(rows)) for location, rows in series.items()
    ]


def get_successful_fits(data_dir):
    return [entry for entry in fitted(data_dir) if entry[2].status == "ok"]


def generate_forecast_rows(location, model, rows, horizon):
    for weeks_ahead, (week, level) in enumerate(
        model.forecast(rows, horizon).items(), start=1
    ):
        year, week_number, _ = week.isocalendar()
        fields = {
            "year": year,
            "week": week_number,
            "weeks_ahead": weeks_ahead,
            "source": MODEL_SOURCE,
        }
        yield make_location_fields(location) | fields | metrics(level)


def scores(errors, naive_errors):
    errors = np.array(errors)
    if not len(errors):
        return {
            "n_cases": 0,
            "bias": None,
            "mae": None,
            "rmse": None,
            "naive_mae": None,
        }
    return {
        "n_cases": len(errors),
        "bias": errors.mean(),
        "mae": abs(errors).mean(),
        "rmse": np.sqrt((errors**2).mean()),
        "naive_mae": np.abs(naive_errors).mean(),
    }


def create_weekly_df(spark, rows):
    return create_df(spark, WEEKLY_HISTORY, add_row_index(rows))


def test_saved_models(spark, data_dir):
    expected = [
        make_location_fields(location) | model.columns()
        for location, _, model in fitted(data_dir)
    ]
    assert_same_rows(modelling.train_models(spark, data_dir), expected, TOLERANCE)


def test_published_forecast(spark, data_dir):
    expected = [
        row
        for location, rows, model in fitted(data_dir)
        for row in generate_forecast_rows(location, model, rows, 260)
    ]
    assert_same_rows(modelling.forecast_weeks(spark, data_dir), expected, TOLERANCE)


def test_saved_models_forecast_from_current_history(spark, data_dir):
    expected = []
    for location, rows, _ in fitted(data_dir):
        model = brute_force.fit([row for row in rows if row["year"] <= 2015])
        expected += generate_forecast_rows(location, model, rows, 4)
    assert_same_rows(
        modelling.forecast_from_saved_models(spark, data_dir), expected, TOLERANCE
    )


@pytest.mark.parametrize("folder", ["medium_data", "odd_data"])
def test_deployment_forecast(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    weeks = run_sql(
        data_dir,
        "WITH loaded AS (FROM ${accounted_lines} WHERE status = 'loaded')"
        " SELECT 0 AS idx, * FROM ${rolled_up:loaded}",
    )
    expected = []
    for location, rows in group_by_location(weeks.to_pylist()).items():
        expected += generate_forecast_rows(location, brute_force.fit(rows), rows, 260)
    assert_same_rows(modelling.file_to_forecast(spark, data_dir), expected, TOLERANCE)


def test_retraining(spark, data_dir):
    new_weeks = run_sql(
        data_dir,
        "SELECT 1e30 AS idx, * FROM ${rolled_up:daily_history}"
        " ANTI JOIN weekly_history USING (year, week, latitude, longitude)",
    ).to_pylist()
    new_by_location = group_by_location(new_weeks)
    saved_models = {location: model for location, _, model in fitted(data_dir)}
    expected = []
    for location, rows in group_by_location(
        read_rows(data_dir, "weekly_history") + new_weeks
    ).items():
        retrain_info = {
            "n_new": len(new_by_location[location]),
            "retrained": len(new_by_location[location]) >= 4,
        }
        if model := (
            brute_force.fit(rows)
            if retrain_info["retrained"]
            else saved_models.get(location)
        ):
            expected.append(
                make_location_fields(location) | retrain_info | model.columns()
            )
    assert_same_rows(
        modelling.retrain_changed_models(spark, data_dir), expected, TOLERANCE
    )


def test_prediction_intervals(spark, data_dir):
    expected = []
    for location, rows, model in get_successful_fits(data_dir):
        forecasts = zip(model.forecast(rows, 52).values(), model.standard_errors(52))
        for weeks_ahead, (levels, std_errors) in enumerate(forecasts, start=1):
            expected += [
                make_location_fields(location)
                | {
                    "metric": metric,
                    "weeks_ahead": weeks_ahead,
                    "forecast": level,
                    "std_error": std_error,
                }
                | {"low": level - 1.96 * std_error, "high": level + 1.96 * std_error}
                for metric, level, std_error in zip(METRICS, levels, std_errors)
            ]
    assert_same_rows(modelling.forecast_intervals(spark, data_dir), expected, TOLERANCE)


def test_pooled_model(spark, data_dir):
    series_diffs = [
        np.empty((0, 12)),
        *(differences(rows) for _, rows, _ in fitted(data_dir)),
    ]
    x, y = map(
        np.vstack,
        zip(
            *(brute_force.build_regression_input(diffs, 2, 2) for diffs in series_diffs)
        ),
    )
    coefficients = np.linalg.lstsq(x, y)[0] if len(x) else np.full((25, 12), None)
    regressors = [
        (0, "intercept"),
        *((lag, name) for lag in (1, 2) for name in METRICS),
    ]
    expected = [
        {
            "metric": metric,
            "lag_no": lag,
            "regressor": name,
            "coefficient": coef,
            "n_obs": len(x),
        }
        for (lag, name), row in zip(regressors, coefficients)
        for metric, coef in zip(METRICS, row)
    ]
    assert_same_rows(modelling.pooled_model(spark, data_dir), expected, TOLERANCE)


def test_pooled_coefficients_are_null_for_collinear_regressors(spark):
    rows = [
        row | {METRICS[0]: row[METRICS[1]]}
        for row in generate_random_walk(HERE, 100, seed=9)
    ]
    pooled_df = fit_pooled(create_weekly_df(spark, rows))
    assert set(collect_sorted(pooled_df, "coefficient", "n_obs")) == {(None, 97)}


def test_pooled_coefficients_are_accurate_for_nearly_collinear_regressors(spark):
    first, second, third = METRICS[:3]
    walks = [
        generate_random_walk(HERE, 150, seed=3),
        generate_random_walk(THERE, 150, seed=4),
    ]
    for row in (row for walk in walks for row in walk):
        row[first] = 0.3 * row[second] + 0.7 * row[third] + 1e-5 * row[first]
    inputs = (
        brute_force.build_regression_input(differences(walk), 2, 2) for walk in walks
    )
    expected = np.linalg.lstsq(*map(np.vstack, zip(*inputs)))[0].T.ravel()
    actual = fit_pooled(create_weekly_df(spark, walks[0] + walks[1])).toArrow()[
        "coefficient"
    ]
    np.testing.assert_allclose(
        actual, expected, rtol=0, atol=1e-8 * abs(expected).max()
    )


def test_pooled_coefficients_are_null_when_input_contains_infinity(spark):
    rows = generate_random_walk(HERE, 100, seed=9)
    rows[50] |= {METRICS[3]: INF}
    pooled_df = fit_pooled(create_weekly_df(spark, rows))
    assert set(collect_sorted(pooled_df, "coefficient", "n_obs")) == {(None, 97)}


def test_max_lag_depends_on_series_length(spark):
    walks = {
        1: generate_random_walk(HERE, 40, seed=1),
        7: generate_random_walk(THERE, 1120, seed=2),
    }
    lagged_df = series_module.lagged_training_set(
        create_weekly_df(spark, walks[1] + walks[7])
    )
    expected = [
        (max_lag, t + 1, diffs[t - max_lag : t][::-1].ravel().tolist())
        for max_lag, diffs in zip(walks, map(differences, walks.values()))
        for t in range(max_lag, len(diffs))
    ]
    assert (
        sorted(map(tuple, lagged_df.select("max_lag", "obs_no", "lags").collect()))
        == expected
    )
