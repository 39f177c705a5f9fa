"""Validate fetch configurations, resolve their date ranges and expand their grids."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from gridclim.frames import repartition_across_cores
from gridclim.functions.columns import div, first_failed_check
from gridclim.functions.dates import OBSERVATION_DELAY_DAYS, parse_date
from gridclim.functions.geo import is_finite
from gridclim.schema import FETCH_CONFIGS
from gridclim.sources.landing import read_landed

# The default grid spacing in degrees, and the provider's forecast limits.
DEFAULT_STEP = 2.0
MAX_FORECAST_DAYS = 16
MAX_PAST_DAYS = 5

GRID_COLUMNS = ["south", "west", "step", "n_latitudes", "n_longitudes"]

_POINTS_PER_CHUNK = 4096


def read_configs(spark: SparkSession, path: str, as_of: date) -> DataFrame:
    """Read configs from a Parquet table or from ``*.json`` files with one config each.

    For JSON files, the id defaults to a hash of the file path and the run date to ``as_of``.
    """
    if not path.endswith(".json"):
        return read_landed(spark, FETCH_CONFIGS, path)
    return spark.read.json(path, schema=FETCH_CONFIGS.ddl, multiLine=True).withColumns(
        {
            "config_id": coalesce("config_id", xxhash64("_metadata.file_path")),
            "as_of": coalesce("as_of", lit(as_of)),
        }
    )


def _date_ranges() -> dict[str, Column]:
    raw_end = col("history_end_date")
    latest = date_sub("as_of", OBSERVATION_DELAY_DAYS)
    return {
        "history_start": parse_date(col("history_start_date")),
        "history_end": when(raw_end == "latest", latest).otherwise(parse_date(raw_end)),
        "forecast_start": date_sub("as_of", "forecast_past_days"),
        "forecast_end": date_add("as_of", col("forecast_days") - 1),
    }


def _failed_check(dates: dict[str, Column]) -> Column:
    def has_valid_bounds(low: str, high: str, limit: int) -> Column:
        bbox = col("bounding_box")
        return bbox[low].between(-limit, bbox[high]) & (bbox[high] <= limit)

    return first_failed_check(
        dates=dates["history_start"] <= dates["history_end"],
        forecast_days=col("forecast_days").between(1, MAX_FORECAST_DAYS),
        past_days=col("forecast_past_days").between(1, MAX_PAST_DAYS),
        box=has_valid_bounds("south", "north", 90)
        & has_valid_bounds("west", "east", 180),
        step=isnull("step") | (is_finite("step") & (col("step") > 0)),
        metrics=array_size("metrics") > 0,
    )


def check_configs(configs: DataFrame) -> DataFrame:
    """Return each config's first ``failed_check``, or its history and forecast dates if valid."""
    dates = _date_ranges()
    return configs.withColumn("failed_check", _failed_check(dates)).select(
        "config_id",
        "failed_check",
        *(when(isnull("failed_check"), day).alias(name) for name, day in dates.items()),
    )


def _n_steps(low_col: str, high_col: str) -> Column:
    """Count the values low, low + step, ... below high in double precision; 1 if low equals high.

    Floating-point rounding can put the estimate off by one, so adjacent counts are checked too.
    """
    low = col(low_col)
    high = col(high_col)
    step = col("step")
    estimate = ceil((high - low) / step)
    n_steps = (
        when(low + (estimate - 1) * step >= high, estimate - 1)
        .when(low + estimate * step < high, estimate + 1)
        .otherwise(estimate)
    )
    return greatest(n_steps, lit(1))


def resolve_usable_configs(configs: DataFrame) -> DataFrame:
    """Return valid configs with their dates, bounding box edges and ``GRID_COLUMNS`` resolved."""
    dates = _date_ranges()
    resolved = configs.filter(_failed_check(dates).isNull()).select(
        "config_id",
        "as_of",
        *(day.alias(name) for name, day in dates.items()),
        "bounding_box.*",
        coalesce("step", lit(DEFAULT_STEP)).alias("step"),
        "metrics",
    )
    return resolved.withColumns(
        {
            "n_latitudes": _n_steps("south", "north"),
            "n_longitudes": _n_steps("west", "east"),
        }
    )


def expand_grids(grids: DataFrame) -> DataFrame:
    """Explode ``GRID_COLUMNS`` into one row per point, numbered by latitude, then longitude.

    Grids are chunked and repartitioned, so a single high-resolution grid is spread across tasks.
    """
    width = col("n_longitudes")
    step = col("step")
    point_no = col("point_no")
    last_point = col("n_latitudes") * width - 1
    chunk_starts = sequence(lit(0), last_point, lit(_POINTS_PER_CHUNK))
    chunk_end = least(col("chunk_start") + (_POINTS_PER_CHUNK - 1), last_point)
    coordinates = {
        "latitude": col("south") + div(point_no, width) * step,
        "longitude": col("west") + (point_no % width) * step,
    }
    return (
        repartition_across_cores(grids.withColumn("chunk_start", explode(chunk_starts)))
        .withColumn("point_no", explode(sequence("chunk_start", chunk_end)))
        .withColumns(coordinates)
        .drop("chunk_start", *GRID_COLUMNS)
    )
