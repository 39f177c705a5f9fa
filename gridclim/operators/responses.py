"""Serialise lookup results as JSON responses for a web front end."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_json, when

from gridclim.functions.geo import is_finite
from gridclim.operators.requests import ENDPOINTS
from gridclim.schema import METRICS

# The status code and error message that clients expect for each lookup failure.
_ERRORS = {
    "bad_request": (HTTPStatus.BAD_REQUEST, "The point or the time text is not valid."),
    "none": (HTTPStatus.INTERNAL_SERVER_ERROR, "Request did not produce any results."),
    "ambiguous": (
        HTTPStatus.INTERNAL_SERVER_ERROR,
        "That week is stored more than once.",
    ),
}


def build_responses(results: DataFrame) -> DataFrame:
    """Convert ``Lookups.answers`` rows to an HTTP ``status_code``, ``shape`` and JSON ``body``.

    A 'row' body has the time, location and all metrics, with null for unrequested ones. 'means'
    is ``{"means": {...}}`` with null means omitted, and 'error' is ``{"detail": "..."}``.
    Non-finite values are treated as null because JSON cannot represent them.
    """
    status = col("status")
    row = struct(*results.drop("request_id", "status", "n_rows").columns)
    means = struct(struct(*METRICS).alias("means"))
    response = when(status == "row", _response_struct(HTTPStatus.OK, "row", row))
    response = response.when(
        status == "means", _response_struct(HTTPStatus.OK, "means", means)
    )
    for name, error in _ERRORS.items():
        response = response.when(status == name, _error_response(*error))
    cleaned = results.withColumns(
        {name: when(is_finite(name), col(name)) for name in METRICS}
    )
    return _flatten_response(cleaned, response)


def reject_unknown_endpoints(requests: DataFrame) -> DataFrame:
    """Return a 404 response for each request with an unknown or null endpoint."""
    unmatched = requests.filter(~col("endpoint").isin(*ENDPOINTS).eqNullSafe(True))
    error = _error_response(HTTPStatus.NOT_FOUND, "There is no such endpoint.")
    return _flatten_response(unmatched.select("request_id").distinct(), error)


def _response_struct(code: HTTPStatus, shape: str, payload: Column) -> Column:
    body = to_json(payload, {"ignoreNullFields": shape != "row"}).alias("body")
    return struct(lit(code.value).alias("status_code"), lit(shape).alias("shape"), body)


def _error_response(code: HTTPStatus, detail: str) -> Column:
    return _response_struct(code, "error", struct(lit(detail).alias("detail")))


def _flatten_response(df: DataFrame, response: Column) -> DataFrame:
    return df.select("request_id", response.alias("response")).select(
        "request_id", "response.*"
    )
