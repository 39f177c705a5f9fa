"""Serve a stream of single-date lookup requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gridclim.frames import anti_join
from gridclim.jobs.serving import open_lookups
from gridclim.operators.requests import DAILY
from gridclim.schema import CELL_COLUMNS, LOOKUP_REQUESTS, METRIC_COLUMNS, Table
from gridclim.sources.store import Store
from gridclim.streaming.runner import AVAILABLE_NOW, TriggerConfig

ANSWERS = Table(
    "daily_answers",
    {
        "request_id": "bigint",
        "tier": "string",
        **CELL_COLUMNS,
        "found": "boolean",
        **METRIC_COLUMNS,
    },
)


def start_daily_lookups(
    spark: SparkSession,
    request_folder: str,
    store_folder: str,
    answer_folder: str,
    as_of: date,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that answers each request once, using a store snapshot taken at startup."""
    lookups = open_lookups(spark, DAILY, store_folder, as_of)

    def write_answers(batch: DataFrame, answer_store: Store) -> None:
        # IDs mostly increase over time, so Parquet min/max statistics skip most earlier answers.
        id_range = batch.agg(F.min("request_id"), F.max("request_id")).first()
        with answer_store.transaction() as txn:
            txn.create(ANSWERS)
            existing = txn.read(ANSWERS).filter(col("request_id").between(*id_range))
            new_answers = anti_join(
                lookups.single_answers(batch), existing, ["request_id"]
            )
            txn.append(ANSWERS, new_answers)

    requests = pace.read(spark, LOOKUP_REQUESTS, request_folder)
    return pace.start("daily_lookups", requests, answer_folder, write_answers)
