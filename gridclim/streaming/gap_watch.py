"""Monitor the feed for missing days and lagging locations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    col,
    collect_set,
    count,
    date_add,
    datediff,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from gridclim.frames import broadcast_if_small
from gridclim.functions.day_bits import (
    DAYS_PER_WORD,
    day_mask,
    first_day_in_mask,
    day_word_index,
)
from gridclim.runtime import checkpoint, checkpoint_with_aggregates, run_in_parallel
from gridclim.schema import (
    BY_LATITUDE,
    DAILY_FEED,
    LOCATION_KEY,
    LOCATION_COLUMNS,
    Table,
)
from gridclim.sources.feed import get_keyed_readings
from gridclim.sources.store import Snapshot, Store, partition_expr
from gridclim.streaming.runner import AVAILABLE_NOW, TriggerConfig

# Per-location bitmap of days that have a reading, split into words indexed from the first day.
SEEN_DAYS = Table(
    "seen_days",
    {**LOCATION_COLUMNS, "word": "int", "days": "bigint", "last_date": "date"},
    BY_LATITUDE,
)
FEED_STATUS = Table(
    "feed_status",
    {
        **LOCATION_COLUMNS,
        "last_date": "date",
        "n_days": "int",
        "n_missing": "int",
        "first_missing": "date",
    },
    BY_LATITUDE,
)
# One row with the latest date across all locations. Stored separately so that advancing it does
# not rewrite every status row.
FEED_HIGH_WATER_MARK = Table("feed_head", {"last_date": "date"})


def start_gap_watch(
    spark: SparkSession,
    feed_folder: str,
    store_folder: str,
    first_day: date,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that tracks each location's lag and missing days since ``first_day``.

    A reading fills its gap no matter how late it arrives. The query is stateless: each batch
    recomputes the affected locations and rewrites their latitude partitions. See ``feed_status``.
    """

    def merge_batch(batch: DataFrame, store: Store) -> None:
        day_offset = datediff("date", lit(first_day))
        readings = get_keyed_readings(batch).filter(day_offset >= 0)
        day_masks = readings.select(
            *LOCATION_KEY, day_word_index(day_offset), day_mask(day_offset), "date"
        )
        incoming, stats = checkpoint_with_aggregates(
            _merge_day_bitmaps(day_masks.toDF(*SEEN_DAYS.columns)),
            n_words=count("word"),
            bands=collect_set(partition_expr(SEEN_DAYS)),
        )
        partitions = stats["bands"]
        location_keys = broadcast_if_small(incoming[LOCATION_KEY], stats["n_words"])
        with store.transaction() as txn:
            if not txn.exists(SEEN_DAYS):
                txn.clear(SEEN_DAYS, FEED_STATUS, FEED_HIGH_WATER_MARK)
            existing = txn.read(SEEN_DAYS, partitions).join(
                location_keys, LOCATION_KEY, "left_semi"
            )
            merged = checkpoint(_merge_day_bitmaps(existing.unionByName(incoming)))
            dates = txn.read(FEED_HIGH_WATER_MARK).union(incoming.select("last_date"))
            run_in_parallel(
                store.spark,
                lambda: txn.replace_keys(SEEN_DAYS, partitions, location_keys, merged),
                lambda: txn.replace_keys(
                    FEED_STATUS,
                    partitions,
                    location_keys,
                    _compute_feed_status(merged, first_day),
                ),
                lambda: txn.replace(
                    FEED_HIGH_WATER_MARK,
                    dates.agg(F.max("last_date").alias("last_date")),
                ),
            )

    return pace.start(
        "feed_gaps",
        pace.read(spark, DAILY_FEED, feed_folder),
        store_folder,
        merge_batch,
    )


def feed_status(snapshot: Snapshot) -> DataFrame:
    """Return the status table with ``days_behind``, each location's lag behind the high-water mark."""
    latest_date = snapshot.read(FEED_HIGH_WATER_MARK).agg(F.max("last_date")).scalar()
    days_behind = datediff(latest_date, "last_date")
    return snapshot.read(FEED_STATUS).withColumn("days_behind", days_behind)


def _merge_day_bitmaps(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy(*LOCATION_KEY, "word").agg(
        bit_or("days").alias("days"), F.max("last_date").alias("last_date")
    )


def _compute_feed_status(bitmaps: DataFrame, first_day: date) -> DataFrame:
    start_date = lit(first_day)
    word_index = col("word")
    preceding_window = (
        Window.partitionBy(*LOCATION_KEY)
        .orderBy(word_index)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # The first missing day is in the last bitmap word that has no gaps before it.
    no_prior_gaps = (
        zeroifnull(F.sum(bit_count("days")).over(preceding_window))
        == word_index * DAYS_PER_WORD
    )
    gap_offset = when(
        no_prior_gaps, first_day_in_mask(bitwise_not("days"), word_index)
    ).otherwise(0)
    location_stats = (
        bitmaps.withColumn("unseen_no", gap_offset)
        .groupBy(*LOCATION_KEY)
        .agg(
            F.max("last_date").alias("last_date"),
            F.sum(bit_count("days")).cast("int").alias("n_days"),
            date_add(start_date, F.max("unseen_no")).alias("first_unseen"),
        )
    )
    first_unseen = col("first_unseen")
    return location_stats.select(
        *LOCATION_KEY,
        "last_date",
        "n_days",
        (datediff("last_date", start_date) + 1 - col("n_days")).alias("n_missing"),
        when(first_unseen < col("last_date"), first_unseen).alias("first_missing"),
    )
