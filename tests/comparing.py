"""Helpers for running reference SQL and comparing results regardless of row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridclim.queries.sql import expand_macros


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        # Parquet statistics exclude NaN, so relying on them would optimise away NaN checks.
        conn.execute("SET disabled_optimizers = 'statistics_propagation'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(conn.sql(expand_macros(statement)))


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort rows by exact columns first, so that floating-point error cannot change the order."""
    exact_cols, rounded_cols = [], []
    for name, column in zip(table.column_names, table.columns):
        if name.endswith(("latitude", "longitude")):
            exact_cols.append(column)
        elif pa.types.is_floating(column.type):
            rounded_cols.append(column.cast(pa.float32(), safe=False))
        elif not pa.types.is_nested(column.type):
            exact_cols.append(column)
    sort_keys = pa.table(
        exact_cols + rounded_cols,
        names=[str(i) for i in range(len(exact_cols + rounded_cols))],
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _assert_same_column(
    name: str, actual: pa.Array, expected: pa.Array, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name} differs in length"
        _assert_same_column(name, actual.flatten(), expected.flatten(), tolerance)
        return
    if pa.types.is_timestamp(expected.type):
        expected = expected.cast(pa.timestamp("us", "UTC"))
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    left, right = (
        column.to_numpy(zero_copy_only=False) for column in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            left, right, rtol=tolerance, atol=tolerance, err_msg=name
        )
    else:
        np.testing.assert_array_equal(left, right, err_msg=name)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | list[dict],
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match in any row order, with floats within ``tolerance``."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    if isinstance(expected, list):
        assert all(row.keys() >= set(actual.column_names) for row in expected)
        expected = pa.Table.from_pylist(expected, actual.schema)
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        _assert_same_column(
            name,
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            tolerance,
        )
