"""Reports and jobs exposed as functions from a SparkSession and a data directory to a DataFrame.

The data directory stores each input as ``<table>.parquet`` and is never modified. Queries that wrap
a job run it on a copy of the tables in the shared scratch directory and return its output.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridclim.queries import (
    fetching,
    health,
    ingest,
    inventory,
    modelling,
    operations,
    serving,
    streams,
    weekly,
)

_QUERY_MODULES = [
    operations,
    fetching,
    ingest,
    weekly,
    health,
    inventory,
    serving,
    modelling,
    streams,
]


def by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
