"""Read and write tables as CSV files with headers, for exports and external database dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridclim.functions.metrics import nan_to_null
from gridclim.schema import Table


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV to a new directory at full precision. Null and NaN become empty fields."""
    nan_to_null(df).write.csv(folder, header=True, dateFormat="yyyy-MM-dd")


def read_csv(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read well-formed CSV files using the table's schema.

    All files must have the same header. Columns may appear in any order, and missing columns are
    filled with null. An ``idx`` column is dropped if it is not in the table's schema.

    Raises:
        ValueError: the header contains any other column that is not in the schema. A malformed
            record or a mismatched header fails the Spark action that reads it.
    """
    header_cols = spark.read.csv(path, header=True).columns
    schema = ", ".join(
        f"`{name}` {table.columns.get(name, 'string')}" for name in header_cols
    )
    df = spark.read.csv(path, schema, header=True, enforceSchema=False, mode="FAILFAST")
    return table.conform(df if "idx" in table.columns else df.drop("idx"))
