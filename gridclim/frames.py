"""Generic DataFrame helpers with no weather-specific logic."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, explode, max_by, min_by, struct

# Maximum number of keys to broadcast: about 40 MB as a hash table with three numbers per key.
BROADCAST_KEYS = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def anti_join(rows: DataFrame, existing: DataFrame, keys: list[str]) -> DataFrame:
    """Return rows with no matching key in ``existing``, whose keys should not be heavily skewed."""
    return rows.join(existing.select(*keys), keys, "left_anti")


def fits_broadcast(n_keys: int) -> bool:
    return n_keys <= BROADCAST_KEYS


def broadcast_if_small(keys_df: DataFrame, n_keys: int) -> DataFrame:
    """Add a broadcast hint if ``n_keys`` is within the limit; otherwise fall back to a shuffle join."""
    return broadcast(keys_df) if fits_broadcast(n_keys) else keys_df


def repartition_across_cores(rows: DataFrame) -> DataFrame:
    """Repartition across all cores before a step with high fan-out.

    Spark sizes tasks by their input, so a few rows that explode into many would share one task.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions)
    )


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate an expensive expression only once per row.

    Predicate pushdown moves a filter on a derived column below its projection, duplicating the
    expression for every reference. Spark cannot push down a filter on a generator's output.
    """
    return rows.withColumn(name, explode(array(value)))


def first_per_key(
    rows: DataFrame, keys: list[str], order_by: list[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key in ``order_by`` order, plus any aggregates in ``extra_aggs``.

    Uses an aggregate instead of a window to handle skew: with partial aggregation, even a hot key
    shuffles only one row per task.
    """
    return _select_row_per_key(min_by, rows, keys, order_by, extra_aggs)


def last_per_key(
    rows: DataFrame, keys: list[str], order_by: list[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key in ``order_by`` order; see ``first_per_key``."""
    return _select_row_per_key(max_by, rows, keys, order_by, extra_aggs)


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: list[str],
    order_by: list[str],
    extra_aggs: tuple[Column, ...],
) -> DataFrame:
    values = struct(*(name for name in rows.columns if name not in keys))
    selected_row = agg_func(values, struct(*order_by)).alias("winner")
    return (
        rows.groupBy(*keys)
        .agg(selected_row, *extra_aggs)
        .select("*", "winner.*")
        .drop("winner")
    )
