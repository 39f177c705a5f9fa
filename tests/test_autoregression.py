"""Test that moments accumulated per block match the products of the explicit lag matrix."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridclim.models.autoregression import (
    K,
    block_moments,
    fit,
    gram_matrix,
    max_lag_order,
)
from tests.brute_force import build_regression_input


@pytest.mark.parametrize(
    ("n_obs", "cap"), [(0, 1), (331, 1), (332, 2), (1000, 6), (10**9, 156)]
)
def test_max_lag_order_grows_with_series_length(n_obs, cap):
    assert max_lag_order(n_obs) == cap


@settings(max_examples=40, deadline=None, database=None)
@given(st.integers(26, 900), st.integers(1, 1000))
def test_gram_matrix_is_exact_for_any_block_size(n_obs, block_size):
    diffs = np.random.default_rng(n_obs).integers(-9, 10, (n_obs, K)).astype(float)
    max_lag = max_lag_order(n_obs)
    moments = 0
    for start in range(0, n_obs, block_size):
        lookback_start = max(0, start - max_lag)
        moments += block_moments(
            diffs[lookback_start : start + block_size],
            lookback_start + 1,
            start - lookback_start,
            n_obs,
        )
    for order in range(max_lag + 1):
        lag_matrix = np.hstack(build_regression_input(diffs, order, order))
        np.testing.assert_array_equal(
            gram_matrix(moments, max_lag, order), lag_matrix.T @ lag_matrix
        )


def test_fit_matches_least_squares_precision_on_nearly_collinear_series():
    rng = np.random.default_rng(5)
    diffs = rng.normal(size=(300, K))
    for t in range(1, 300):
        diffs[t] -= 0.8 * diffs[t - 1]
    diffs[:, 0] = 0.3 * diffs[:, 1] + 0.7 * diffs[:, 2] + 1e-5 * diffs[:, 0]
    model = fit(block_moments(diffs, 1, 0, 300), 300, diffs)
    expected = np.linalg.lstsq(*build_regression_input(diffs, 1, 1))[0][1:].T.ravel()
    np.testing.assert_allclose(
        model["coefs"], expected, rtol=0, atol=1e-8 * abs(expected).max()
    )
