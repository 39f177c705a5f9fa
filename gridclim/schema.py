"""Metric definitions, key columns and schemas for the tables shared across jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Daily metrics in storage order, mapped to their weekly aggregate function.
WEEKLY_AGGREGATES = {
    "temperature_2m_mean": "mean",
    "temperature_2m_max": "max",
    "temperature_2m_min": "min",
    "cloud_cover_mean": "mean",
    "cloud_cover_max": "max",
    "cloud_cover_min": "min",
    "wind_speed_10m_mean": "mean",
    "wind_speed_10m_min": "min",
    "wind_speed_10m_max": "max",
    "sunshine_duration": "mean",
    "precipitation_sum": "sum",
    "precipitation_hours": "sum",
}
METRICS = list(WEEKLY_AGGREGATES)

# Keys start with the location to match the sort order of stored files, which makes sorting for
# joins and aggregations cheap.
LOCATION_KEY = ["latitude", "longitude"]
CELL_KEY = [*LOCATION_KEY, "date"]
WEEK_KEY = [*LOCATION_KEY, "year", "week"]

# Allowed values for the weekly forecast ``source`` column.
PROVIDER_SOURCE = "Provider"
MODEL_SOURCE = "WeeklyForecastModel"


@dataclass(frozen=True)
class Partitioning:
    """A table's partition layout, with directories named ``<column>=<SQL expression value>``.

    Attributes:
        year: optional SQL expression for a parent ``year`` partition level.
    """

    column: str
    expression: str
    year: str | None = None

    @property
    def levels(self) -> dict[str, str]:
        """The SQL expression for each partition column, outermost first."""
        return ({"year": self.year} if self.year else {}) | {
            self.column: self.expression
        }


# Requests are sent in latitude order, so responses that land together span only a few bands.
_CLAMPED_LATITUDE = "least(greatest(latitude, -90), 90)"
_BAND_DEGREES = 15


def partition_by_period_and_band(
    period_name: str, period_expr: str, year_expr: str | None = None
) -> Partitioning:
    """Build a partitioning by period, with a coarse latitude band as the last two digits."""
    band_expr = f"floor(({_CLAMPED_LATITUDE} + 90) / {_BAND_DEGREES})"
    return Partitioning(
        f"{period_name}_band", f"({period_expr}) * 100L + {band_expr}", year_expr
    )


def partitions_for_periods(first_period: int, last_period: int) -> range:
    """Return the ``partition_by_period_and_band`` values for an inclusive range of periods."""
    return range(first_period * 100, (last_period + 1) * 100)


def to_year_month(day: date) -> int:
    return day.year * 100 + day.month


BY_YEAR_AND_BAND = partition_by_period_and_band("year", "year", "year")
BY_MONTH_AND_BAND = partition_by_period_and_band(
    "month", "year(date) * 100 + month(date)", "year(date)"
)
# For tables that are overwritten per location.
BY_LATITUDE = Partitioning("latitude_band", f"int(floor({_CLAMPED_LATITUDE}))")


@dataclass(frozen=True)
class Table:
    """A table's name, columns and constraints.

    Attributes:
        columns: ordered mapping of column name to SQL type. A column named ``idx`` is generated
            by the store and increases in write order.
        not_null: columns that must be non-null on write.
        check: an additional SQL check constraint enforced on write.
    """

    name: str
    columns: Mapping[str, str]
    partitioning: Partitioning | None = None
    not_null: Sequence[str] = ()
    check: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def constraint(self) -> str:
        """All row constraints combined into one SQL predicate."""
        predicates = [f"{name} IS NOT NULL" for name in self.not_null]
        return (
            " AND ".join([*predicates, self.check] if self.check else predicates)
            or "true"
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return spark.range(1).limit(0).drop("id").to(self.schema)

    def conform(self, df: DataFrame) -> DataFrame:
        """Reorder and cast columns to match the table schema, filling missing ones with null.

        Raises:
            ValueError: the DataFrame has a column that is not in the schema.
        """
        if unknown_columns := [name for name in df.columns if name not in self.columns]:
            raise ValueError(f"{self.name} has no column {', '.join(unknown_columns)}")
        return df.to(self.schema)


METRIC_COLUMNS = dict.fromkeys(METRICS, "double")
LOCATION_COLUMNS = dict.fromkeys(LOCATION_KEY, "double")
CELL_COLUMNS = {"date": "date", **LOCATION_COLUMNS}
DAILY_COLUMNS = {**CELL_COLUMNS, **METRIC_COLUMNS}
WEEK_COLUMNS = {"year": "int", "week": "int", **LOCATION_COLUMNS}

DAILY_HISTORY = Table(
    "daily_history", DAILY_COLUMNS, BY_MONTH_AND_BAND, not_null=CELL_KEY
)
DAILY_FORECAST = Table("daily_forecast", DAILY_COLUMNS, BY_LATITUDE, not_null=CELL_KEY)
WEEKLY_HISTORY = Table(
    "weekly_history",
    {"idx": "bigint", **WEEK_COLUMNS, **METRIC_COLUMNS},
    BY_YEAR_AND_BAND,
    not_null=WEEK_KEY,
)
WEEKLY_FORECAST = Table(
    "weekly_forecast",
    {"idx": "bigint", **WEEK_COLUMNS, "source": "string", **METRIC_COLUMNS},
    BY_YEAR_AND_BAND,
    not_null=WEEK_KEY,
    check=f"source IN ('{PROVIDER_SOURCE}', '{MODEL_SOURCE}')",
)
WEATHER_TABLES = [DAILY_HISTORY, DAILY_FORECAST, WEEKLY_HISTORY, WEEKLY_FORECAST]

PAYLOAD_COLUMNS = {
    "payload_id": "bigint",
    "fetched_at": "timestamp_ltz",
    "asked_latitude": "double",
    "asked_longitude": "double",
}
ARCHIVE_PAYLOADS = Table(
    "archive_payloads",
    {
        **PAYLOAD_COLUMNS,
        **LOCATION_COLUMNS,
        "metrics": "array<string>",
        "daily": "struct<time_start: bigint, time_end: bigint, step_seconds: int,"
        " variables: array<array<double>>>",
    },
)
FORECAST_PAYLOADS = Table("forecast_payloads", {**PAYLOAD_COLUMNS, "body": "string"})
PROVIDER_ANSWERS = Table(
    "provider_answers",
    {
        "answer_id": "bigint",
        "kind": "string",
        "asked_latitude": "double",
        "asked_longitude": "double",
        "start_date": "date",
        "end_date": "date",
        "status": "int",
        "reason": "string",
        **{
            name: ARCHIVE_PAYLOADS.columns[name]
            for name in [*LOCATION_KEY, "metrics", "daily"]
        },
        "body": "string",
    },
)
DAILY_FEED = Table(
    "daily_feed",
    {
        "reading_id": "bigint",
        "batch_id": "bigint",
        "arrived_at": "timestamp_ltz",
        **DAILY_COLUMNS,
    },
)
HISTORY_LINES = Table(
    "history_csv", {"line_id": "bigint", "file_name": "string", "line_text": "string"}
)
LOOKUP_REQUESTS = Table(
    "lookup_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp_ltz",
        "endpoint": "string",
        "time_spec": "string",
        **LOCATION_COLUMNS,
        "metrics": "string",
    },
)
FETCH_CONFIGS = Table(
    "fetch_configs",
    {
        "config_id": "bigint",
        "as_of": "date",
        "history_start_date": "string",
        "history_end_date": "string",
        "forecast_days": "int",
        "forecast_past_days": "int",
        "bounding_box": "struct<north: double, south: double, west: double, east: double>",
        "step": "double",
        "metrics": "array<string>",
    },
)
