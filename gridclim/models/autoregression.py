"""Executor-side linear algebra for vector autoregression (VAR) with an intercept.

Fitting needs only the sufficient statistics (moments) of a series: its lagged cross-products and
its first and last rows. Moments are additive across blocks, and their size depends on the series
length only through the maximum lag order. Formulas follow Luetkepohl, New Introduction to Multiple
Time Series Analysis (2005), chapters 2 to 4.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gridclim.schema import METRICS

K = len(METRICS)

# Maximum lag order: one lag per K * K + K observations beyond 20, capped at three years of weeks.
MAX_LAG = 156
SPARE_OBSERVATIONS = 20
OBSERVATIONS_PER_LAG = K * K + K
# With fewer observations, a VAR(1) has too few degrees of freedom for K independent residuals.
MIN_OBSERVATIONS = 2 * K + 2

# Each row holds a leading 1 for the intercept, followed by the K differences.
_WIDTH = K + 1
# Correlation eigenvalues and relative column scales below these thresholds are numerical noise.
_MIN_EIGENVALUE = 1e-13
_MIN_SCALE = 1e-11


class SingularSeriesError(ValueError):
    """Raised when a series does not determine a unique model."""


def max_lag_order(n_obs: int) -> int:
    """Return the maximum lag order to try for a series with ``n_obs`` differences."""
    return min(MAX_LAG, max(1, (n_obs - SPARE_OBSERVATIONS) // OBSERVATIONS_PER_LAG))


def block_moments(
    values: np.ndarray, first_obs_no: int, n_overlap: int, n_obs: int
) -> np.ndarray:
    """Compute one block's partial moments, as a flat vector, for a series of ``n_obs`` differences.

    ``values`` holds consecutive differences starting at ``first_obs_no``. The first ``n_overlap``
    rows belong to earlier blocks and are used only as lags.
    """
    max_lag = max_lag_order(n_obs)
    # Zero-pad the lags that fall before the start of the series.
    rows = np.zeros((max_lag - n_overlap + len(values), _WIDTH))
    rows[max_lag - n_overlap :] = np.column_stack([np.ones(len(values)), values])
    block_rows = rows[max_lag:]

    moments = np.zeros(2 * max_lag * _WIDTH + (max_lag + 1) * _WIDTH * _WIDTH)
    head, tail, products = _unpack_moments(moments, max_lag)
    with np.errstate(invalid="ignore", over="ignore"):
        for lag in range(max_lag + 1):
            products[lag] = block_rows.T @ rows[max_lag - lag : len(rows) - lag]
    positions = first_obs_no - 1 + n_overlap + np.arange(len(block_rows))
    for boundary, indices in [(head, positions), (tail, positions - (n_obs - max_lag))]:
        in_bounds = (indices >= 0) & (indices < max_lag)
        boundary[indices[in_bounds]] = block_rows[in_bounds]
    return moments


def _unpack_moments(
    moments: np.ndarray, max_lag: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return views of the first and last ``max_lag`` rows and the products for lags 0..max_lag."""
    boundary_rows, products = np.split(moments, [2 * max_lag * _WIDTH])
    head, tail = boundary_rows.reshape(2, max_lag, _WIDTH)
    return head, tail, products.reshape(max_lag + 1, _WIDTH, _WIDTH)


def gram_matrix(moments: np.ndarray, max_lag: int, order: int) -> np.ndarray:
    """Build the Gram matrix of [1, lag 1, ..., lag ``order``, target] over rows with all lags.

    For a zero-padded series, cross-products depend only on the distance between two lags, so the
    matrix is block Toeplitz. The contribution of rows that overlap the padding is then subtracted.
    """
    head, tail, products = _unpack_moments(moments, max_lag)
    by_distance = np.concatenate([products[:0:-1].transpose(0, 2, 1), products])
    lags = np.arange(order + 1)
    size = (order + 1) * _WIDTH
    gram = (
        by_distance[max_lag + lags - lags[:, None]]
        .transpose(0, 2, 1, 3)
        .reshape(size, size)
    )
    if order:
        boundary = np.vstack(
            [tail[max_lag - order :], np.zeros((order, _WIDTH)), head[:order]]
        )
        padded_rows = sliding_window_view(boundary, (order + 1, _WIDTH))[
            :, 0, ::-1
        ].reshape(-1, size)
        gram = gram - padded_rows.T @ padded_rows

    # Drop the redundant per-lag intercept columns and move the target (lag 0) from first to last.
    value_columns = np.arange(size).reshape(order + 1, _WIDTH)[:, 1:]
    indices = np.concatenate([[0], value_columns[1:].ravel(), value_columns[0]])
    return gram[indices][:, indices]


def require_independent(gram: np.ndarray, sums_of_squares: np.ndarray) -> None:
    """Raise ``SingularSeriesError`` unless the columns behind ``gram`` are linearly independent.

    ``sums_of_squares`` holds each column's sum of squares over all rows and is used for scaling.
    """
    if not np.isfinite(gram).all():
        raise SingularSeriesError("a value is infinite or too large to square")
    scale = np.sqrt(sums_of_squares)
    if scale.min() <= _MIN_SCALE * np.median(scale):
        raise SingularSeriesError("a metric is constant")
    if np.linalg.eigvalsh(gram / np.outer(scale, scale))[0] < _MIN_EIGENVALUE:
        raise SingularSeriesError("some metrics or their lags are linearly dependent")


def _score_orders(common_gram: np.ndarray, max_lag: int, n_rows: int) -> list[float]:
    """Compute the BIC for lag orders 0 to ``max_lag`` from the Gram matrix of their common sample.

    One Cholesky factorisation covers all orders: each residual covariance comes from the factor's
    target rows, using only the columns after that order's regressors.
    """
    target_rows = np.linalg.cholesky(common_gram)[-K:]
    scores = []
    for order in range(max_lag + 1):
        residual_factor = target_rows[:, 1 + K * order :]
        log_det = np.linalg.slogdet(
            residual_factor @ residual_factor.T / n_rows
        ).logabsdet
        scores.append(log_det + (K * K * order + K) * np.log(n_rows) / n_rows)
    return scores


def _refine_weights(
    weights: np.ndarray, xtx: np.ndarray, diffs: np.ndarray
) -> np.ndarray:
    """Apply iterative refinement to recover the precision lost in forming the normal equations."""
    order = len(weights) // K
    lags = (diffs[order - lag : len(diffs) - lag] for lag in range(1, order + 1))
    design = np.column_stack([np.ones(len(diffs) - order), *lags])
    for _ in range(2):
        weights = weights + np.linalg.solve(
            xtx, design.T @ (diffs[order:] - design @ weights)
        )
    return weights


def fit(moments: np.ndarray, n_obs: int, diffs: np.ndarray | None = None) -> dict:
    """Select the lag order by BIC on a common sample, then refit on all rows usable at that order.

    Args:
        diffs: the differenced series, if available. Enables iterative refinement, which matches the
            precision of a QR factorisation for nearly collinear metrics.

    Returns:
        The fitted model's fields, keyed by their column names in the models table.
    """
    max_lag = max_lag_order(n_obs)
    _, tail, products = _unpack_moments(moments, max_lag)
    with np.errstate(invalid="ignore", over="ignore"):
        common_gram = gram_matrix(moments, max_lag, max_lag)
    require_independent(
        common_gram, np.append(n_obs, np.tile(products[0].diagonal()[1:], max_lag + 1))
    )
    scores = _score_orders(common_gram, max_lag, n_obs - max_lag)
    order = int(np.argmin(scores))

    gram = gram_matrix(moments, max_lag, order)
    xtx = gram[:-K, :-K]
    xty = gram[:-K, -K:]
    yty = gram[-K:, -K:]
    weights = np.linalg.solve(xtx, xty)
    if diffs is not None:
        weights = _refine_weights(weights, xtx, diffs)
    return {
        "lag_order": order,
        "bic": scores[order],
        "bic_by_order": scores,
        "intercept": weights[0],
        "coefs": weights[1:].reshape(order, K, K).transpose(0, 2, 1).ravel(),
        "residual_products": (yty - xty.T @ weights).ravel(),
        "variation": yty.diagonal() - xty[0] ** 2 / (n_obs - order),
        "recent": tail[::-1][:order, 1:].ravel(),
    }


def _propagate(
    coefs: np.ndarray, state: np.ndarray, drift: np.ndarray | float, n_steps: int
) -> Iterator[np.ndarray]:
    """Yield the next steps for a batch of same-order models; ``state`` holds lags, latest first."""
    n_models, order = coefs.shape[:2]
    stacked_coefs = coefs.transpose(0, 2, 1, 3).reshape(n_models, K, order * K)
    for _ in range(n_steps):
        step = drift + stacked_coefs @ state
        state = np.concatenate([step, state], axis=1)[:, : order * K]
        yield step


def predict_levels(
    coefs: np.ndarray,
    intercept: np.ndarray,
    recent: np.ndarray,
    base: np.ndarray,
    horizon: int,
) -> np.ndarray:
    """Return ``base`` plus cumulative predicted differences, with shape (models, horizon, K)."""
    diffs = list(_propagate(coefs, recent[:, :, None], intercept[:, :, None], horizon))
    return base[:, None] + np.stack(diffs, axis=1)[..., 0].cumsum(axis=1)


def standard_errors(
    coefs: np.ndarray, residual_cov: np.ndarray, horizon: int
) -> np.ndarray:
    """Compute the standard errors of the level forecasts from each model's residual covariance."""
    n_models, order = coefs.shape[:2]
    impulse = np.broadcast_to(np.eye(order * K, K), (n_models, order * K, K))
    cum_response, variances = np.eye(K), []
    for response in _propagate(coefs, impulse, 0.0, horizon):
        variances.append(
            ((cum_response @ residual_cov) * cum_response).sum(axis=2).clip(min=0)
        )
        cum_response = cum_response + response
    return np.sqrt(np.stack(variances, axis=1).cumsum(axis=1))


def spectral_radius(coefs: np.ndarray) -> float:
    """Return the spectral radius of a model's companion matrix; 1 or more means it is unstable."""
    if not len(coefs):
        return 0.0
    companion = np.eye(len(coefs) // K, k=-K)
    companion[:K] = np.hstack(coefs.reshape(-1, K, K))
    return float(np.abs(np.linalg.eigvals(companion)).max())
