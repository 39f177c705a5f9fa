"""Helpers for Spark sessions, shared scratch storage, checkpointing and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on a hot key rely on adaptive query execution (AQE) to split the skewed partition.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid a sort when one side's runtime partitions fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Opening files dominates small writes to many monthly partitions, so spread them across cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Listing monthly partition directories on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Micro-batches rerun the same plans, which need more than the default 100 generated classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_shared_folder_lock = threading.Lock()


def session_builder(app_name: str = "gridclim") -> SparkSession.Builder:
    """Return a SparkSession builder with the recommended settings, which do not affect results.

    Master, memory and shuffle partitions are left to the caller or to ``spark-submit``.
    """
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Local mode falls back to a temporary directory if none is configured. On a cluster the setting
    is required, because data in a local directory would be lost if its executor failed.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="gridclim-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
        return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_aggregates(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and return it with aggregates computed during the write."""
    observation = Observation()
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return checkpoint(df.observe(observation, *agg_exprs)), observation.get


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    checkpointed_df, aggregates = checkpoint_with_aggregates(df, n_rows=count(lit(1)))
    return checkpointed_df, aggregates["n_rows"]


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
