"""Builders for small input tables. All values are synthetic test data."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridclim import schema
from gridclim.schema import METRICS, Table
from gridclim.sources.store import Store

NAN, INF = float("nan"), float("inf")
HERE, THERE = (47.0, 5.0), (49.0, 5.0)


def day(text: str) -> date:
    return date.fromisoformat(text)


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def days(first: str, last: str) -> list[date]:
    return [day(first) + timedelta(n) for n in range((day(last) - day(first)).days + 1)]


def make_location_fields(location: tuple) -> dict:
    return {"latitude": location[0], "longitude": location[1]}


def metrics(value: float | Iterable[float] | None) -> dict:
    """Build the metric columns from one shared value or an iterable with one value per metric."""
    values = value if isinstance(value, Iterable) else [value] * len(METRICS)
    return dict(zip(METRICS, values, strict=True))


def make_daily_row(
    when: str | date | None, location: tuple = HERE, value=1.0, **overrides
) -> dict:
    when = day(when) if isinstance(when, str) else when
    return {
        "date": when,
        **make_location_fields(location),
        **metrics(value),
        **overrides,
    }


def make_weekly_row(
    year: int, week: int, location: tuple = HERE, value=1.0, **overrides
) -> dict:
    return {
        "year": year,
        "week": week,
        **make_location_fields(location),
        **metrics(value),
        **overrides,
    }


def make_reading(
    reading_id: int, arrival_time: str, *row_args, batch_id: int = 0, **overrides
) -> dict:
    envelope = {
        "reading_id": reading_id,
        "batch_id": batch_id,
        "arrived_at": parse_utc_timestamp(arrival_time),
    }
    return envelope | make_daily_row(*row_args, **overrides)


def _make_payload_metadata(payload_id: int, fetch_time: str) -> dict:
    return {
        "payload_id": payload_id,
        "fetched_at": parse_utc_timestamp(fetch_time),
        "asked_latitude": HERE[0],
        "asked_longitude": HERE[1],
    }


def make_archive_payload(
    payload_id: int,
    fetch_time: str,
    start: str,
    values: list,
    location: tuple = HERE,
    names: list | None = METRICS,
    **overrides,
) -> dict:
    """Build an archive payload in which every metric in ``names`` has the same values."""
    time_start = int(parse_utc_timestamp(start).timestamp())
    series = {
        "time_start": time_start,
        "time_end": time_start + 86400 * len(values),
        "step_seconds": 86400,
        "variables": [values] * len(names or []),
    }
    response = {
        **make_location_fields(location),
        "metrics": names,
        "daily": series | overrides,
    }
    return _make_payload_metadata(payload_id, fetch_time) | response


def make_forecast_body(
    dates: list, values: list, location: tuple = HERE, **overrides
) -> str:
    series = {"time": [d and str(d) for d in dates], **dict.fromkeys(METRICS, values)}
    return json.dumps({**make_location_fields(location), "daily": series | overrides})


def forecast(payload_id: int, fetch_time: str, body: str | None) -> dict:
    return _make_payload_metadata(payload_id, fetch_time) | {"body": body}


def make_lookup_request(
    request_id: int, endpoint, time_spec, point: tuple = HERE, asked="all"
) -> dict:
    return {
        "request_id": request_id,
        "requested_at": parse_utc_timestamp("2021-01-05T03:00"),
        "endpoint": endpoint,
        "time_spec": time_spec,
        **make_location_fields(point),
        "metrics": asked,
    }


def config(
    config_id: int, box: tuple | None = (47.0, 55.5, 5.0, 16.5), **overrides
) -> dict:
    return {
        "config_id": config_id,
        "as_of": day("2021-01-06"),
        "history_start_date": "2020-12-20",
        "history_end_date": "latest",
        "forecast_days": 16,
        "forecast_past_days": 1,
        "bounding_box": box and dict(zip(["south", "north", "west", "east"], box)),
        "step": None,
        "metrics": METRICS,
        **overrides,
    }


def csv_line(when, location: tuple = HERE, value=1.0) -> str:
    return ",".join(map(str, [when, *location, *metrics(value).values()]))


def make_line_rows(texts: Iterable[str | None]) -> list[dict]:
    return [
        {"line_id": i, "file_name": "a.csv", "line_text": t}
        for i, t in enumerate(texts)
    ]


def add_row_index(rows: Iterable[dict]) -> list[dict]:
    return [{"idx": i, **row} for i, row in enumerate(rows, start=1)]


def generate_random_walk(
    location: tuple,
    n_weeks: int,
    seed: int,
    pull: Iterable[float] = (-0.7,),
    start="2005-01-03",
) -> list[dict]:
    """Generate weekly rows with autoregressive differences; ``pull`` holds the lag coefficients."""
    diffs = np.random.default_rng(seed).normal(0.1, 1.0, (n_weeks, len(METRICS)))
    for t in range(n_weeks):
        for lag, coefficient in enumerate(pull, start=1):
            diffs[t] += coefficient * diffs[t - lag] if t >= lag else 0
    levels = diffs.cumsum(axis=0) * np.logspace(0, 3, len(METRICS))
    mondays = (day(start) + timedelta(weeks=n) for n in range(n_weeks))
    return [
        make_weekly_row(*d.isocalendar()[:2], location, row.tolist())
        for d, row in zip(mondays, levels)
    ]


def to_arrow(table: Table, rows: list[dict], with_idx: bool = False) -> pa.Table:
    ddl = f"idx bigint, {table.ddl}" if with_idx else table.ddl
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(ddl)))


def create_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow(table, rows))


def write_landing_file(
    data_dir: Path, table: Table, rows: list[dict] | pa.Table
) -> str:
    """Write rows to a new Parquet file in the table's landing directory and return that directory."""
    landing_dir = data_dir / f"{table.name}.parquet"
    landing_dir.mkdir(parents=True, exist_ok=True)
    rows = rows if isinstance(rows, pa.Table) else to_arrow(table, rows)
    pq.write_table(
        rows, landing_dir / f"{len(list(landing_dir.iterdir())):04d}.parquet"
    )
    return str(landing_dir)


def write_data_folder(data_dir: Path, get_rows: Callable[[Table], list[dict]]) -> str:
    """Write all ten input tables. As in the sample data, the daily tables have an ``idx`` column."""
    landing_tables = (
        schema.DAILY_FEED,
        schema.ARCHIVE_PAYLOADS,
        schema.FORECAST_PAYLOADS,
    )
    other_tables = schema.HISTORY_LINES, schema.LOOKUP_REQUESTS, schema.FETCH_CONFIGS
    for table in [*schema.WEATHER_TABLES, *landing_tables, *other_tables]:
        with_idx = table in (schema.DAILY_HISTORY, schema.DAILY_FORECAST)
        write_landing_file(
            data_dir, table, to_arrow(table, add_row_index(get_rows(table)), with_idx)
        )
    return str(data_dir)


def create_populated_store(
    spark: SparkSession, base_dir: Path, *table_rows: tuple[Table, list[dict]]
) -> Store:
    store = Store(spark, str(base_dir / "store"))
    with store.transaction() as txn:
        for table, rows in table_rows:
            txn.replace(table, create_df(spark, table, rows))
    return store


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect columns of a small DataFrame as sorted tuples, or sorted values for a single column."""
    selected_df = df.selectExpr(*columns).toDF(*(f"c{i}" for i in range(len(columns))))
    sorted_rows = selected_df.orderBy(*selected_df.columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in sorted_rows]
