"""The weather provider's HTTP interface: its prices and quotas, and calling it from tasks."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    concat,
    concat_ws,
    date_add,
    isnull,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from gridclim.functions.dates import SECONDS_PER_DAY, date_to_epoch_seconds
from gridclim.functions.metrics import mask_has_metric
from gridclim.runtime import checkpoint
from gridclim.schema import LOCATION_KEY, METRICS, PAYLOAD_COLUMNS
from gridclim.sources.forecasts import parse_bodies

# The provider's price in units for one location-year of archive and for one location's forecast.
ARCHIVE_COST = 31.3
FORECAST_COST = 1.2
COSTS = {"archive": ARCHIVE_COST, "forecast": FORECAST_COST}
# The seconds to wait for a quota to start afresh, and when the provider does not say which it is.
QUOTA_WAITS = {"minutely": 61, "hourly": 3601, "daily": 86401}
DEFAULT_QUOTA_WAIT = 300

REQUEST_KEY = [*LOCATION_KEY, "start_date", "end_date"]

_TIMEOUT_SECONDS = 60
_RESPONSES_PER_BATCH = 100
_RESPONSE_SCHEMA = pa.schema(
    {
        "body": pa.string(),
        "n_tries": pa.int32(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "wait_seconds": pa.int32(),
    }
)


@dataclass(frozen=True)
class Quota:
    """The units that the provider allows in a minute, an hour and a day."""

    minute: float = 600
    hour: float = 5_000
    day: float = 10_000

    def requests_allowed(self, cost: float) -> tuple[int, int, int]:
        """How many requests of one cost fit into a minute, an hour and a day."""
        if cost > min(self.minute, self.hour, self.day):
            raise ValueError(f"a request of {cost} units never fits {self}")
        per_minute = int(self.minute // cost)
        per_hour = min(int(self.hour // cost), 60 * per_minute)
        return per_minute, per_hour, min(int(self.day // cost), 24 * per_hour)


FREE_QUOTA = Quota()


def http_get(url: str) -> str:
    """The body of an answer, also that of a refusal. Raises where trying again could help."""
    try:
        with urlopen(url, timeout=_TIMEOUT_SECONDS) as answer:
            return answer.read().decode(errors="replace")
    except HTTPError as refusal:
        if refusal.code >= 500:
            raise
        return refusal.read().decode(errors="replace")


@dataclass(frozen=True)
class Provider:
    """Where and how to ask.

    Both addresses take ``latitude``, ``longitude``, ``start_date``, ``end_date`` and a list of
    ``daily`` metrics, and answer in JSON.

    Attributes:
        connections: how many tasks send requests at the same time.
        retry_waits: the seconds to pause before each further try after a network or server error.
        get: fetches one address; replace it to add authentication or a proxy.
    """

    archive_url: str
    forecast_url: str
    quota: Quota = FREE_QUOTA
    connections: int = 8
    retry_waits: tuple[float, ...] = (2, 4, 8, 16, 32)
    get: Callable[[str], str] = http_get

    def ask(self, url: str) -> tuple[str | None, int]:
        """The answer to one request, None if the provider cannot be reached, and the tries made."""
        for n_tries, wait in enumerate((*self.retry_waits, 0), start=1):
            try:
                return self.get(url), n_tries
            except (OSError, HTTPException):
                time.sleep(wait)
        return None, n_tries

    def request_url(self) -> Column:
        """The address of a row with a ``kind``, the ``REQUEST`` columns and an ``asked`` mask."""
        archive, forecast = (
            base + ("&" if "?" in base else "?")
            for base in (self.archive_url, self.forecast_url)
        )
        metrics = concat_ws(
            ",", *(when(mask_has_metric(col("asked"), m), m) for m in METRICS)
        )
        values = {name: col(name).cast("string") for name in REQUEST_KEY} | {
            "daily": metrics
        }
        parameters = (concat(lit(f"{name}="), value) for name, value in values.items())
        base = when(col("kind") == "archive", archive).otherwise(forecast)
        return concat(base, concat_ws("&", *parameters))


def send_requests(requests: DataFrame, provider: Provider) -> DataFrame:
    """Send each request, and return it with a ``body``, its ``n_tries`` and ``fetched_at``.

    A task that runs into a quota stops asking, and its unanswered requests get ``wait_seconds``.
    The answers are checkpointed, so nothing that reads them can cause a request to be sent again.
    """

    def ask_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wait = None
        for batch in batches:
            for offset in range(0, len(batch), _RESPONSES_PER_BATCH):
                chunk = batch.slice(offset, _RESPONSES_PER_BATCH)
                answers = []
                for url in chunk["url"].to_pylist():
                    body, n_tries = (None, 0) if wait else provider.ask(url)
                    wait = wait or _parse_quota_wait(body)
                    answer = body, n_tries, datetime.now(UTC), wait
                    answers.append(dict(zip(_RESPONSE_SCHEMA.names, answer)))
                asked = chunk.drop_columns("url")
                columns = (
                    asked.columns
                    + pa.RecordBatch.from_pylist(answers, _RESPONSE_SCHEMA).columns
                )
                yield pa.record_batch(
                    columns, names=asked.schema.names + _RESPONSE_SCHEMA.names
                )

    addressed = requests.repartition(provider.connections).withColumn(
        "url", provider.request_url()
    )
    schema = StructType([*requests.schema, *from_arrow_schema(_RESPONSE_SCHEMA)])
    return checkpoint(addressed.mapInArrow(ask_all, schema))


def _parse_quota_wait(body: str | None) -> int | None:
    """How long to wait if the body is a refusal for a used-up quota, and not a series of days."""
    if body is None or '"time"' in body or "limit" not in body.lower():
        return None
    named = (seconds for quota, seconds in QUOTA_WAITS.items() if quota in body.lower())
    return next(named, DEFAULT_QUOTA_WAIT)


def _to_payloads(answers: DataFrame, kind: str) -> DataFrame:
    return answers.where(col("kind") == kind).select(
        xxhash64("fetched_at", *REQUEST_KEY).alias("payload_id"),
        "fetched_at",
        col("latitude").alias("asked_latitude"),
        col("longitude").alias("asked_longitude"),
        "body",
    )


def forecast_payloads(answers: DataFrame) -> DataFrame:
    """The forecast answers as they are landed: with their body untouched."""
    return _to_payloads(answers, "forecast")


def archive_payloads(answers: DataFrame) -> DataFrame:
    """The archive answers as they are landed: as columns, which are far cheaper to read again.

    An answer that is not a sound, unbroken run of days lands without ``daily``.
    """
    series = {metric: col(f"answer.daily.{metric}") for metric in METRICS}
    names = array(*(when(values.isNotNull(), name) for name, values in series.items()))
    first_date = F.get("dates", 0)
    unbroken_run = transform("dates", lambda _, place: date_add(first_date, place))
    daily = struct(
        date_to_epoch_seconds(first_date).alias("time_start"),
        date_to_epoch_seconds(date_add(first_date, array_size("dates"))).alias(
            "time_end"
        ),
        lit(SECONDS_PER_DAY).alias("step_seconds"),
        array_compact(array(*series.values())).alias("variables"),
    )
    return parse_bodies(_to_payloads(answers, "archive")).select(
        *PAYLOAD_COLUMNS,
        "answer.latitude",
        "answer.longitude",
        array_compact(names).alias("metrics"),
        when(isnull("failed_check") & (col("dates") == unbroken_run), daily).alias(
            "daily"
        ),
    )
