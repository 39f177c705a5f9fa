"""Range checks for physically impossible weekly values, which unclipped forecasts can produce."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, struct

from gridclim.functions.dates import SECONDS_PER_DAY
from gridclim.functions.metrics import nan_to_null
from gridclim.schema import METRICS

# Minimum and maximum valid weekly values by metric name prefix, in degrees Celsius, percent, km/h,
# seconds per day, millimetres and hours. Bounds with no hard limit lie just beyond world records.
VALID_RANGES = {
    "temperature": (-90, 60),
    "cloud_cover": (0, 100),
    "wind_speed": (0, 410),
    "sunshine_duration": (0, SECONDS_PER_DAY),
    "precipitation_sum": (0, 5500),
    "precipitation_hours": (0, 7 * 24),
}


def count_out_of_range_values(weekly: DataFrame, group_cols: list[str]) -> DataFrame:
    """Count the values per group and metric, and how many are below or above the valid range."""

    def build_counts(metric: str) -> Column:
        low, high = next(
            bounds
            for prefix, bounds in VALID_RANGES.items()
            if metric.startswith(prefix)
        )
        return struct(
            count(metric).alias("n_values"),
            count_if(col(metric) < low).alias("n_too_low"),
            count_if(col(metric) > high).alias("n_too_high"),
        ).alias(metric)

    return (
        nan_to_null(weekly)
        .groupBy(*group_cols)
        .agg(*map(build_counts, METRICS))
        .unpivot(group_cols, METRICS, "metric", "counts")
        .select(*group_cols, "metric", "counts.*")
    )
