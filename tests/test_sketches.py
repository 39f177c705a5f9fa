"""Test that sketch estimates stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest

from gridclim.operators.sketches import find_frequent_points, yearly_profile
from gridclim.queries.inventory import approx_metric_quantiles, approx_table_profile
from gridclim.queries.serving import approx_hot_points
from tests.brute_force import read_rows
from tests.comparing import assert_same_rows, run_sql


def test_table_profile(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT table_name, coalesce(year, year(date))::INTEGER AS year, count(*) AS n_rows,
            count(DISTINCT (latitude, longitude)) AS approx_locations,
            count(DISTINCT (latitude, longitude, date, week)) AS approx_keys
        FROM (FROM ${four_tables}
            UNION ALL BY NAME
            SELECT 'daily_feed' AS table_name, *
            FROM daily_feed SEMI JOIN ${keyed_feed} USING (reading_id))
        GROUP BY 1, 2 ORDER BY 1, 2""",
    )
    estimated = (
        approx_table_profile(spark, data_dir).orderBy("table_name", "year").toArrow()
    )
    assert_same_rows(estimated.select(range(3)), exact.select(range(3)))
    for name in ("approx_locations", "approx_keys"):
        expected = pytest.approx(exact[name].to_pylist(), rel=0.04, abs=1)
        assert estimated[name].to_pylist() == expected


def test_profile_with_high_cardinality_keys(spark):
    df = spark.range(600_000).selectExpr(
        "2020 AS year",
        "int(id % 3) AS week",
        "double(id DIV 6) AS latitude",
        "0D AS longitude",
    )
    profile = yearly_profile(df).first()
    assert profile.approx_locations == pytest.approx(100_000, rel=0.04)
    assert profile.approx_keys == pytest.approx(300_000, rel=0.04)


def test_quantiles(spark, data_dir):
    groups = run_sql(
        data_dir,
        "SELECT month(date), metric, list(value) FROM ${values:daily_history} GROUP BY ALL",
    )
    rows = zip(*groups.to_pydict().values())
    exact = {(month, name): np.array(values) for month, name, values in rows}
    estimates = approx_metric_quantiles(spark, data_dir).collect()
    assert sorted((row.month, row.metric) for row in estimates) == sorted(exact)
    for row in estimates:
        values = exact[row.month, row.metric]
        assert row.n_values == len(values)
        assert row.p05 <= row.p50 <= row.p95
        for quantile, estimate in [(0.05, row.p05), (0.5, row.p50), (0.95, row.p95)]:
            assert estimate in values
            assert (values < estimate).mean() <= quantile + 0.01
            assert (values <= estimate).mean() >= quantile - 0.01


def assert_frequency_estimates(estimates_df, exact_counts):
    estimates = {
        (row.latitude, row.longitude): row.approx_rows for row in estimates_df.collect()
    }
    total = exact_counts.total()
    assert {
        point for point, n in exact_counts.items() if n >= 0.002 * total
    } <= estimates.keys()
    for point, estimate in estimates.items():
        assert exact_counts[point] >= 0.001 * total
        assert abs(estimate - exact_counts[point]) <= 0.0004 * total


def test_hot_points(spark, data_dir):
    points = [
        (row["latitude"], row["longitude"])
        for row in read_rows(data_dir, "lookup_requests")
    ]
    valid_counts = Counter(
        point for point in points if np.isfinite(np.array(point, float)).all()
    )
    assert_frequency_estimates(approx_hot_points(spark, data_dir), valid_counts)


def test_hot_points_when_cardinality_exceeds_sketch_capacity(spark):
    points_df = spark.range(1, 400_000, numPartitions=16).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 300 = 1 THEN -1 WHEN id % 1200 = 2 THEN -2"
        " ELSE id END / 7D AS latitude",
        "1e-7D AS longitude",
    )
    assert_frequency_estimates(
        find_frequent_points(points_df),
        Counter(zip(*points_df.toArrow().to_pydict().values())),
    )
