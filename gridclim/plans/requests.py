"""Build request plans from valid configs or from gaps in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, lit

from gridclim.functions.metrics import metric_mask
from gridclim.operators.gaps import StoredDays, split_runs_by_year
from gridclim.plans.configs import GRID_COLUMNS, expand_grids
from gridclim.schema import LOCATION_KEY, LOCATION_COLUMNS, Table
from gridclim.sources.provider import REQUEST_KEY

_DATES = {"start_date": "date", "end_date": "date"}
ARCHIVE_PLAN = Table(
    "archive_plan",
    {
        "config_id": "bigint",
        **LOCATION_COLUMNS,
        "year": "int",
        **_DATES,
        "n_days": "int",
    },
)
FORECAST_PLAN = Table(
    "forecast_plan",
    {"as_of": "date", **LOCATION_COLUMNS, **_DATES, "n_configs": "bigint"},
)
REPAIR_PLAN = Table("repair_plan", {**LOCATION_COLUMNS, **_DATES, "n_days": "int"})

_HISTORY_RANGE_RENAMES = {"history_start": "start_date", "history_end": "end_date"}


def build_archive_plan(valid_configs: DataFrame) -> DataFrame:
    """Build one request per config, grid point and calendar year, clipped to the history range."""
    grids = valid_configs.withColumnsRenamed(_HISTORY_RANGE_RENAMES).select(
        "config_id", *GRID_COLUMNS, *_DATES
    )
    return split_runs_by_year(expand_grids(grids)).select(*ARCHIVE_PLAN.columns)


def distinct_archive_requests(valid_configs: DataFrame) -> DataFrame:
    """Deduplicate archive requests across configs, merging their metrics into the ``asked`` bitmask.

    Identical grids are merged before expansion.
    """
    configs = valid_configs.withColumnsRenamed(_HISTORY_RANGE_RENAMES).withColumn(
        "asked", metric_mask("metrics")
    )
    combined_mask = bit_or("asked").alias("asked")
    grids = (
        split_runs_by_year(configs).groupBy(*GRID_COLUMNS, *_DATES).agg(combined_mask)
    )
    return expand_grids(grids).groupBy(*REQUEST_KEY).agg(combined_mask)


def build_forecast_plan(valid_configs: DataFrame) -> DataFrame:
    """Build one request per run date and point, merging date ranges and metrics across configs.

    Identical grids are merged before expansion.
    """
    configs = valid_configs.withColumnsRenamed(
        {"forecast_start": "start_date", "forecast_end": "end_date"}
    ).withColumns({"n_configs": lit(1), "asked": metric_mask("metrics")})
    agg_exprs = [
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.sum("n_configs").alias("n_configs"),
        bit_or("asked").alias("asked"),
    ]
    grids = configs.groupBy("as_of", *GRID_COLUMNS).agg(*agg_exprs)
    return expand_grids(grids).groupBy("as_of", *LOCATION_KEY).agg(*agg_exprs)


def build_repair_requests(stored_days: StoredDays) -> DataFrame:
    """Build one backfill request per gap and calendar year, covering each missing cell exactly once."""
    return split_runs_by_year(stored_days.missing_runs()).select(*REPAIR_PLAN.columns)
