"""Detect inserts, updates and key violations by comparing incoming readings with daily history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    pmod,
    struct,
    when,
)

from gridclim.frames import anti_join, first_per_key, last_per_key, union_all
from gridclim.functions.metrics import nan_to_null
from gridclim.schema import CELL_KEY, METRICS
from gridclim.sources.feed import (
    ARRIVAL_ORDER,
    get_keyed_readings,
    get_unkeyed_readings,
)

_SALT_BUCKETS = 1024


def _pack_stored_metrics(history_df: DataFrame) -> DataFrame:
    """Pack each cell's metrics into a struct for null-safe comparison."""
    return nan_to_null(history_df).select(*CELL_KEY, struct(*METRICS).alias("stored"))


def find_new_cells(feed_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the earliest reading for each cell that is not in history."""
    earliest_df = first_per_key(
        get_keyed_readings(feed_df).drop("batch_id"), CELL_KEY, ARRIVAL_ORDER
    )
    return anti_join(earliest_df.drop(*ARRIVAL_ORDER), history_df, CELL_KEY)


def find_changed_cells(feed_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return each cell's latest reading if new or changed: ``action`` 'inserted' or 'updated'."""
    latest_df = last_per_key(
        get_keyed_readings(feed_df).drop("batch_id"), CELL_KEY, ARRIVAL_ORDER
    )
    action = when(isnull("stored"), "inserted").otherwise("updated")
    return (
        latest_df.join(_pack_stored_metrics(history_df), CELL_KEY, "left")
        .filter(~col("stored").eqNullSafe(struct(*METRICS)))
        .select(*CELL_KEY, action.alias("action"), *METRICS)
    )


def find_key_violations(feed_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return readings that violate the key constraint; all others can be appended together.

    ``problem`` is 'no_key', 'stored' (the cell exists in history) or 'repeat' (an earlier reading
    has the same cell). ``differs`` indicates whether the values differ from that conflicting row.
    """
    # A cell may have any number of readings, so salt by reading ID to avoid join skew. The cell's
    # retained row is replicated for each salt that occurs among its readings.
    derived_columns = {
        "sent": struct(*METRICS),
        "salt": pmod(F.hash("reading_id"), lit(_SALT_BUCKETS)),
    }
    readings_df = (
        get_keyed_readings(feed_df).withColumns(derived_columns).drop(*METRICS)
    )
    earliest_df = first_per_key(
        readings_df.drop("batch_id"),
        CELL_KEY,
        ARRIVAL_ORDER,
        collect_set("salt").alias("salts"),
    )
    retained_df = earliest_df.join(
        _pack_stored_metrics(history_df), CELL_KEY, "left"
    ).select(
        *CELL_KEY,
        explode("salts").alias("salt"),
        when(isnull("stored"), col("reading_id")).alias("holder_id"),
        coalesce("stored", "sent").alias("held"),
    )
    conflicts_df = (
        readings_df.drop("arrived_at")
        .distinct()
        .join(retained_df, [*CELL_KEY, "salt"])
        .filter(~col("reading_id").eqNullSafe(col("holder_id")))
        .select(
            "reading_id",
            "batch_id",
            when(isnull("holder_id"), "stored").otherwise("repeat").alias("problem"),
            (col("sent") != col("held")).alias("differs"),
        )
    )
    unkeyed_df = (
        get_unkeyed_readings(feed_df).select("reading_id", "batch_id").distinct()
    )
    return union_all([conflicts_df, unkeyed_df.withColumn("problem", lit("no_key"))])
