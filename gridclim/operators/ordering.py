"""Row numbering and lookback windows over ordered groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from gridclim.frames import broadcast_if_small
from gridclim.functions.columns import div
from gridclim.runtime import checkpoint


def number_rows(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    position_col: str,
    size_col: str,
) -> DataFrame:
    """Add the 1-based row number per group as ``position_col`` and the group size as ``size_col``.

    Like ``row_number``, but no task has to process a whole group, so ``keys`` may be empty or
    skewed. Range partitioning splits each group into segments, at most one per partition, and the
    window function runs only over the segment lengths. Keys must not be null.
    """
    # Checkpoint to pin the partition and row IDs, which could change on recomputation.
    sorted_df = checkpoint(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"stretch": spark_partition_id(), "tick": monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*keys)
    last_position = F.sum("length").over(group_window.orderBy("stretch"))
    segment_offsets = checkpoint(
        sorted_df.groupBy(*keys, "stretch")
        .agg(count("*").alias("length"), F.max("tick").alias("last_tick"))
        .select(
            *keys,
            "stretch",
            (last_position - col("last_tick")).alias("shift"),
            F.sum("length").over(group_window).alias(size_col),
        )
    )
    return (
        sorted_df.join(
            broadcast_if_small(segment_offsets, segment_offsets.count()),
            [*keys, "stretch"],
            "left",
        )
        .withColumn(position_col, col("tick") + col("shift"))
        .drop("stretch", "tick", "shift")
    )


def split_into_overlapping_blocks(
    df: DataFrame, position_col: str, block_size: int, overlap: Column | int
) -> DataFrame:
    """Split numbered groups into blocks that each include ``overlap`` preceding rows for lookback.

    Each row is assigned to one ``block`` and replicated, flagged as ``borrowed``, into any later
    block that starts at most ``overlap`` rows after it.
    """
    offset = col(position_col) - 1
    first_block = div(offset, block_size)
    last_block = div(offset + overlap, block_size)
    blocks = df.withColumn("block", explode(sequence(first_block, last_block)))
    return blocks.withColumn("borrowed", col("block") > first_block)
