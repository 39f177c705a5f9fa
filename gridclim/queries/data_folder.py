"""Helpers for reading a data directory that stores each input table as ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridclim.runtime import new_scratch_path
from gridclim.schema import Table
from gridclim.sources.landing import read_landed
from gridclim.sources.store import Store

# Default as-of date for queries against a data directory.
AS_OF = date(2021, 1, 6)


def get_table_path(data_dir: str, table: Table) -> str:
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def load(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_landed(spark, table, get_table_path(data_dir, table))


def load_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[Table]
) -> dict[str, DataFrame]:
    return {table.name: load(spark, data_dir, table) for table in tables}


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared scratch directory."""
    return Store(spark, new_scratch_path(spark, "store"))


def copy_to_scratch_store(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Create a scratch store with copy-on-write clones of the given tables."""
    store = create_scratch_store(spark)
    with store.transaction() as txn:
        for table in tables:
            txn.attach(table, get_table_path(data_dir, table))
    return store
