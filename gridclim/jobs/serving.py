"""Serve lookup requests from a store."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from gridclim.frames import union_all
from gridclim.operators.lookups import Lookups
from gridclim.operators.requests import ENDPOINTS, Endpoint
from gridclim.operators.responses import build_responses, reject_unknown_endpoints
from gridclim.runtime import run_in_parallel
from gridclim.schema import LOOKUP_REQUESTS
from gridclim.sources.store import Store


def open_lookups(
    spark: SparkSession, endpoint: Endpoint, store_folder: str, as_of: date
) -> Lookups:
    """Build ``Lookups`` from a consistent snapshot of an endpoint's history and forecast."""
    snapshot = Store(spark, store_folder).snapshot()
    history = snapshot.read(endpoint.history, with_year=True)
    return Lookups(endpoint, history, snapshot.read(endpoint.forecast), as_of)


def serve(
    requests: DataFrame, endpoint: Endpoint, store_folder: str, as_of: date
) -> DataFrame:
    """Return one result per request to the endpoint. Invalid ones get a status and do not raise."""
    return open_lookups(requests.sparkSession, endpoint, store_folder, as_of).answers(
        requests
    )


def respond(requests: DataFrame, store_folder: str, as_of: date) -> DataFrame:
    """Return a status code and a JSON body for every request, regardless of endpoint."""

    def serve_endpoint(endpoint: Endpoint) -> DataFrame:
        return build_responses(serve(requests, endpoint, store_folder, as_of))

    tasks = (partial(serve_endpoint, endpoint) for endpoint in ENDPOINTS.values())
    return union_all(
        [
            *run_in_parallel(requests.sparkSession, *tasks),
            reject_unknown_endpoints(requests),
        ]
    )


def look_up(
    spark: SparkSession,
    endpoint: Endpoint,
    store_folder: str,
    as_of: date,
    time_spec: str,
    latitude: float,
    longitude: float,
    metrics: str = "all",
) -> Row:
    """Return the ``status_code`` and JSON ``body`` for a single request."""
    request = (
        0,
        None,
        endpoint.name,
        time_spec,
        float(latitude),
        float(longitude),
        metrics,
    )
    requests = spark.createDataFrame([request], LOOKUP_REQUESTS.schema)
    return (
        build_responses(serve(requests, endpoint, store_folder, as_of))
        .drop("request_id")
        .first()
    )
