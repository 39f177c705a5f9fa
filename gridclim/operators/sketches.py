"""Approximate statistics from mergeable sketches, computed in one pass without shuffling raw rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    month,
    percentile_approx,
    spark_partition_id,
    split,
    struct,
    xxhash64,
)

from gridclim.functions.geo import has_finite_coordinates
from gridclim.functions.metrics import nan_to_null
from gridclim.operators.catalog import is_daily
from gridclim.schema import LOCATION_KEY, METRICS

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# 2 ** 14 registers give a standard error of 0.8%.
_HLL_PRECISION_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 400
# The count error is at most 3.5 / _MAX_TRACKED_POINTS of the total row count.
_MAX_TRACKED_POINTS = 10_000
# Number of intermediate tasks that merge per-partition sketches before the final merge.
_MERGING_TASKS = 256


def _normalised_coordinates() -> list[Column]:
    # Adding zero turns -0.0 into 0.0, so equal points have the same hash and string form.
    return [col(name) + 0.0 for name in LOCATION_KEY]


def yearly_profile(table: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct location and key counts per year."""
    year, period = (
        (F.year("date"), "date") if is_daily(table) else (col("year"), "week")
    )

    def estimate_distinct(*columns: Column | str) -> Column:
        return hll_sketch_estimate(
            hll_sketch_agg(xxhash64(*columns), _HLL_PRECISION_BITS)
        )

    return table.groupBy(year.alias("year")).agg(
        count("*").alias("n_rows"),
        estimate_distinct(*_normalised_coordinates()).alias("approx_locations"),
        estimate_distinct(period, *_normalised_coordinates()).alias("approx_keys"),
    )


def estimate_monthly_quantiles(daily: DataFrame) -> DataFrame:
    """Return the value count and approximate ``QUANTILES`` per calendar month and metric with data."""
    probabilities = lit(list(QUANTILES.values()))
    summaries = (
        struct(
            count(metric).alias("n_values"),
            percentile_approx(metric, probabilities, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        ).alias(metric)
        for metric in METRICS
    )
    quantiles = (
        get("summary.quantiles", i).alias(name) for i, name in enumerate(QUANTILES)
    )
    return (
        nan_to_null(daily)
        .groupBy(month("date").alias("month"))
        .agg(*summaries)
        .unpivot("month", METRICS, "metric", "summary")
        .select("month", "metric", "summary.n_values", *quantiles)
        .filter(col("n_values") > 0)
    )


def find_frequent_points(points: DataFrame, min_support: float = 0.0015) -> DataFrame:
    """Return points in at least a ``min_support`` fraction of valid rows, with estimated counts.

    The error is within 0.04% of the row count, so only points that close to the threshold can be
    misclassified.
    """
    max_tracked = lit(_MAX_TRACKED_POINTS)
    n_rows = F.sum("n_rows").alias("n_rows")
    sketch = call_function(
        "approx_top_k_accumulate",
        concat_ws(" ", *_normalised_coordinates()),
        max_tracked,
    )
    merged = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    # At most 1 / min_support points can reach the threshold; double k to allow for estimation error.
    top_k = call_function("approx_top_k_estimate", merged, lit(int(2 / min_support)))
    coordinates = split("point", " ").cast("array<double>")
    return (
        points.filter(has_finite_coordinates())
        .select(*LOCATION_KEY, (spark_partition_id() % _MERGING_TASKS).alias("merger"))
        .groupBy("merger")
        .agg(count("*").alias("n_rows"), sketch.alias("sketch"))
        # An always-true key gives one group, or none on empty input: Spark cannot combine zero sketches.
        .groupBy(col("merger") >= 0)
        .agg(n_rows, top_k.alias("top"))
        .select("n_rows", inline("top").alias("point", "approx_rows"))
        .filter(col("approx_rows") >= col("n_rows") * min_support)
        .select(
            coordinates[0].alias("latitude"),
            coordinates[1].alias("longitude"),
            "approx_rows",
        )
    )
