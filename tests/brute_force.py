"""Brute-force reference implementations of the models, computed per location with explicit matrices."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq

from gridclim.schema import METRICS

N_METRICS = len(METRICS)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def get_week_start(row: dict) -> date:
    return date.fromisocalendar(row["year"], 1, 1) + timedelta(weeks=row["week"] - 1)


def values(row: dict) -> np.ndarray:
    return np.array([row[metric] for metric in METRICS], dtype=float)


def group_by_location(weekly_rows: list[dict]) -> dict[tuple, list[dict]]:
    series = defaultdict(list)
    for row in sorted(weekly_rows, key=lambda row: (get_week_start(row), row["idx"])):
        series[row["latitude"], row["longitude"]].append(row)
    return series


def differences(rows: list[dict]) -> np.ndarray:
    diffs = np.diff(
        np.array([values(row) for row in rows]).reshape(-1, N_METRICS), axis=0
    )
    return diffs[~np.isnan(diffs).any(axis=1)]


def get_last_complete_row(rows: list[dict]) -> dict:
    return [row for row in rows if not np.isnan(values(row)).any()][-1]


def build_regression_input(
    diffs: np.ndarray, order: int, start: int
) -> tuple[np.ndarray, np.ndarray]:
    regressors = [
        np.concatenate([[1.0], *(diffs[t - lag] for lag in range(1, order + 1))])
        for t in range(start, len(diffs))
    ]
    return np.reshape(regressors, (-1, 1 + N_METRICS * order)), diffs[start:]


@dataclass
class Model:
    status: str
    n_obs: int
    scores: list[float] | None = None
    order: int | None = None
    intercept: np.ndarray | None = None
    matrices: list[np.ndarray] | None = None
    targets: np.ndarray | None = None
    residuals: np.ndarray | None = None

    def columns(self) -> dict:
        is_fitted = self.status == "ok"
        return {
            "status": self.status,
            "n_obs": self.n_obs,
            "lag_order": self.order,
            "bic": min(self.scores) if is_fitted else None,
            "intercept": self.intercept,
            "coefs": np.ravel(self.matrices) if is_fitted else None,
        }

    def forecast(self, rows: list[dict], horizon: int) -> dict[date, np.ndarray]:
        """Return the predicted levels keyed by week start (Monday), in chronological order."""
        if self.status != "ok":
            return {}
        diffs = list(differences(rows))
        base_row = get_last_complete_row(rows)
        level, levels = values(base_row), {}
        for step in range(1, horizon + 1):
            lag_terms = (
                matrix @ diffs[-lag]
                for lag, matrix in enumerate(self.matrices, start=1)
            )
            diffs.append(self.intercept + sum(lag_terms))
            level = level + diffs[-1]
            levels[get_week_start(base_row) + timedelta(weeks=step)] = level
        return levels

    def standard_errors(self, horizon: int) -> list[np.ndarray]:
        residual_cov = (
            self.residuals.T @ self.residuals / (self.n_obs - 13 * self.order - 1)
        )
        impulse_responses = [np.eye(N_METRICS)]
        forecast_cov = 0
        std_errors = []
        for step in range(1, horizon + 1):
            forecast_cov = (
                forecast_cov
                + sum(impulse_responses) @ residual_cov @ sum(impulse_responses).T
            )
            std_errors.append(np.sqrt(forecast_cov.diagonal()))
            lags = range(1, min(step, self.order) + 1)
            lag_terms = (
                impulse_responses[step - lag] @ self.matrices[lag - 1] for lag in lags
            )
            impulse_responses.append(sum(lag_terms, np.zeros((N_METRICS, N_METRICS))))
        return std_errors

    def spectral_radius(self) -> float:
        if not self.order:
            return 0.0
        shift = np.eye(N_METRICS * (self.order - 1), N_METRICS * self.order)
        return abs(
            np.linalg.eigvals(np.vstack([np.hstack(self.matrices), shift]))
        ).max()


def fit(rows: list[dict]) -> Model:
    diffs = differences(rows)
    if len(diffs) < 26:
        return Model("too_short", len(diffs))
    max_order = min(156, max(1, (len(diffs) - 20) // 156))
    bic_scores = []
    for order in range(max_order + 1):
        x, y = build_regression_input(diffs, order, max_order)
        if np.linalg.matrix_rank(np.hstack([x, y])) < x.shape[1] + N_METRICS:
            return Model("singular", len(diffs))
        residuals = y - x @ np.linalg.lstsq(x, y)[0]
        log_det = np.linalg.slogdet(residuals.T @ residuals / len(y))[1]
        bic_scores.append(log_det + (144 * order + 12) * np.log(len(y)) / len(y))
    order = bic_scores.index(min(bic_scores))
    x, y = build_regression_input(diffs, order, order)
    coefs = np.linalg.lstsq(x, y)[0]
    matrices = [
        coefs[1 + N_METRICS * lag : 1 + N_METRICS * (lag + 1)].T for lag in range(order)
    ]
    return Model(
        "ok", len(diffs), bic_scores, order, coefs[0], matrices, y, y - x @ coefs
    )


def find_nearest_location(point: tuple, locations: list[tuple]) -> tuple:
    def distance_key(location: tuple) -> tuple:
        d_lat = point[0] - location[0]
        d_lon = point[1] - location[1]
        return d_lat * d_lat + d_lon * d_lon, location

    return min(locations, key=distance_key)


def compute_batch_outcomes(feed: list[dict], history: list[dict]) -> list[dict]:
    """Validate batches in arrival order against stored and previously accepted cell keys."""
    columns = ["date", "latitude", "longitude", *METRICS]
    stored_keys = {tuple(row[col] for col in columns[:3]) for row in history}
    batches = defaultdict(set)
    for row in sorted(feed, key=lambda row: (row["arrived_at"], row["batch_id"])):
        batches[row["batch_id"]].add(
            tuple(row[col] if row[col] == row[col] else None for col in columns)
        )
    accepted_keys, outcomes = set(), []
    for batch_id, rows in batches.items():
        batch_keys = {row[:3] for row in rows}
        if any(None in key or not np.isfinite(key[1:]).all() for key in batch_keys):
            status = "no_key"
        elif len(batch_keys) < len(rows):
            status = "repeat"
        elif batch_keys & stored_keys:
            status = "stored"
        elif batch_keys & accepted_keys:
            status = "conflict"
        else:
            status = "accepted"
            accepted_keys |= batch_keys
        outcomes.append({"batch_id": batch_id, "n_rows": len(rows), "status": status})
    return outcomes


def find_component_roots(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(members) for node, members in components.items()}
