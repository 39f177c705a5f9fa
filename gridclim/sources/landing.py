"""Batch and streaming readers for landed Parquet files, using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridclim.schema import Table
from gridclim.sources.files import HadoopFolder


class EmptySourceError(RuntimeError):
    """Raised when a required source has no valid rows."""


def read_landed(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read a Parquet file or folder using the table's schema."""
    return spark.read.schema(table.ddl).parquet(path)


def read_landed_or_empty(spark: SparkSession, table: Table, folder: str) -> DataFrame:
    """Read a landing folder, or return an empty DataFrame if it does not exist yet."""
    if not HadoopFolder(spark, folder).exists():
        return table.empty(spark)
    return read_landed(spark, table, folder)


def stream_landed(
    spark: SparkSession,
    table: Table,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet file or folder as a stream that picks up new files as they land."""
    reader = spark.readStream.schema(table.ddl)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file source requires a folder or a glob; a single-name glob also matches a single file.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")
