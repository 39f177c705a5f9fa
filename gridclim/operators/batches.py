"""Determine which batches of readings are accepted when each batch is written atomically.

The result is equivalent to processing batches sequentially in arrival order. Most checks are
order-independent aggregations. Order only matters among valid batches that share a cell, where a
batch is accepted unless an earlier accepted batch contains one of its cells. A *claim* is a
(batch, cell) pair from one of these batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    isnull,
    lit,
    min_by,
    some,
    struct,
    unix_date,
    when,
)

from gridclim.frames import broadcast_if_small, union_all
from gridclim.functions.metrics import nan_to_null
from gridclim.operators.components import connected_components
from gridclim.operators.ordering import number_rows
from gridclim.runtime import checkpoint, checkpoint_with_count
from gridclim.schema import CELL_KEY, LOCATION_KEY, METRICS
from gridclim.sources.feed import has_valid_key

CLAIMS_PER_TASK = 500_000

_BATCH_ORDER = ["opened_at", "batch_id"]


def check_batches(
    feed_df: DataFrame, history_df: DataFrame, claims_per_task: int = CLAIMS_PER_TASK
) -> DataFrame:
    """Return one row per batch with its distinct row count and ``status``.

    The status is the first that applies: 'no_key' (a row is missing its date or location), 'repeat'
    (two distinct rows share a cell), 'stored' (a cell already exists in history), 'conflict' (a
    cell belongs to an earlier accepted batch), otherwise 'accepted'.
    """
    cells_df = checkpoint(_summarise_batch_cells(feed_df, history_df))
    rejection_reason = (
        when(~every(has_valid_key()), "no_key")
        .when(F.max("n_versions") > 1, "repeat")
        .when(some("is_stored"), "stored")
    )
    # Checkpoint first: AQE cannot split a skewed batch when joining directly on the aggregate.
    batches_df = checkpoint(
        cells_df.groupBy("batch_id").agg(
            F.sum("n_versions").alias("n_rows"),
            F.min("arrived_at").alias("opened_at"),
            rejection_reason.alias("fault"),
        )
    )
    valid_df = batches_df.filter(isnull("fault")).select(*_BATCH_ORDER)
    valid_df = broadcast_if_small(valid_df, valid_df.count())
    claims_df = cells_df.join(valid_df, "batch_id").select(*_BATCH_ORDER, *CELL_KEY)
    rejected_df = _find_rejected_batches(claims_df, claims_per_task).withColumn(
        "outcome", lit("conflict")
    )
    status = coalesce("fault", "outcome", lit("accepted")).alias("status")
    return batches_df.join(rejected_df, "batch_id", "left").select(
        "batch_id", "n_rows", status
    )


def _summarise_batch_cells(feed_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Count distinct rows per batch and cell, and flag cells that already exist in history."""
    first_arrival = F.min("arrived_at").alias("arrived_at")
    return (
        nan_to_null(feed_df, LOCATION_KEY + METRICS)
        .groupBy("batch_id", *CELL_KEY, *METRICS)
        .agg(first_arrival)
        .groupBy("batch_id", *CELL_KEY)
        .agg(first_arrival, count("*").alias("n_versions"))
        .join(
            history_df.select(*CELL_KEY, lit(True).alias("is_stored")), CELL_KEY, "left"
        )
    )


def _find_rejected_batches(claims_df: DataFrame, claims_per_task: int) -> DataFrame:
    """Return the batches that share a cell with an earlier accepted batch.

    The first pass uses aggregation to accept batches that are earliest on all their cells, which
    usually resolves every conflict. Any remaining conflicts are split into connected components,
    which have no cells in common.
    """
    conflicts_df, n_claims = checkpoint_with_count(_find_conflicting_claims(claims_df))
    rejected_dfs = [conflicts_df.limit(0)]
    find_accepted = _find_winning_batches
    while n_claims:
        accepted_df = conflicts_df.join(
            find_accepted(conflicts_df), "batch_id", "left_semi"
        )
        owners_df = accepted_df.select(*CELL_KEY, col("batch_id").alias("owner"))
        resolved_df = checkpoint(
            conflicts_df.join(owners_df, CELL_KEY)
            .select("batch_id", (col("batch_id") != col("owner")).alias("lost"))
            .distinct()
        )
        rejected_dfs.append(resolved_df.filter("lost"))
        unresolved_df = conflicts_df.join(resolved_df, "batch_id", "left_anti")
        conflicts_df, n_claims = checkpoint_with_count(
            _find_conflicting_claims(unresolved_df.drop("first_claimant"))
        )
        find_accepted = partial(winners_by_group, claims_per_task=claims_per_task)
    return union_all(df.select("batch_id") for df in rejected_dfs)


def _find_conflicting_claims(claims_df: DataFrame) -> DataFrame:
    """Return claims on cells shared by multiple batches, with each cell's ``first_claimant``."""
    cells_df = claims_df.groupBy(*CELL_KEY).agg(
        count("*").alias("n_claims"),
        min_by("batch_id", struct(*_BATCH_ORDER)).alias("first_claimant"),
    )
    return claims_df.join(
        cells_df.filter(col("n_claims") > 1).drop("n_claims"), CELL_KEY
    )


def _find_winning_batches(contested: DataFrame) -> DataFrame:
    """Return batches that are earliest on all their conflicting cells; at least one always is."""
    is_earliest = every(col("batch_id") == col("first_claimant")).alias("leads")
    return (
        contested.groupBy("batch_id")
        .agg(is_earliest)
        .filter("leads")
        .select("batch_id")
    )


def winners_by_group(contested: DataFrame, claims_per_task: int) -> DataFrame:
    """Return batches confirmed as accepted by scanning each group of overlapping batches in order.

    Groups are processed in parallel. If a group exceeds ``claims_per_task``, only its oldest
    batches are scanned, so a long chain of overlaps is resolved one task-sized chunk per call.
    """
    edges_df = contested.select(
        col("batch_id").alias("a"), col("first_claimant").alias("b")
    )
    groups_and_count = checkpoint_with_count(
        connected_components(edges_df).toDF("batch_id", "group")
    )
    grouped_df = contested.join(broadcast_if_small(*groups_and_count), "batch_id")
    numbered_df = number_rows(
        grouped_df, ["group"], [*_BATCH_ORDER, *CELL_KEY], "position", "n_claims"
    )
    oldest_df = numbered_df.filter(col("position") <= claims_per_task)
    accepted_df = _accept_batches_in_order(
        oldest_df.withColumn("is_cut", col("n_claims") > claims_per_task)
    )
    return accepted_df.union(
        _find_winning_batches(numbered_df.filter(col("n_claims") > claims_per_task))
    )


def _accept_batches_in_order(claims_df: DataFrame) -> DataFrame:
    """Greedily accept non-conflicting batches in arrival order within each group.

    The last batch of a truncated group (``is_cut``) is excluded, as its claims may be incomplete.
    """

    def process_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for chunk in chunks for row in zip(*chunk.to_pydict().values()))
        accepted_ids = []
        for (_, is_truncated), group_rows in groupby(rows, key=itemgetter(0, 1)):
            accepted_cells = set()
            for batch_id, batch_rows in groupby(group_rows, key=itemgetter(2)):
                cells = {row[3:] for row in batch_rows}
                if is_accepted := accepted_cells.isdisjoint(cells):
                    accepted_cells |= cells
                    accepted_ids.append(batch_id)
            if is_accepted and is_truncated:
                accepted_ids.pop()
        yield pa.record_batch({"batch_id": pa.array(accepted_ids, pa.int64())})

    return (
        claims_df.repartition("group")
        .sortWithinPartitions("group", *_BATCH_ORDER)
        .select(
            "group",
            "is_cut",
            "batch_id",
            unix_date("date").alias("day_no"),
            *LOCATION_KEY,
        )
        .mapInArrow(process_partition, "batch_id bigint")
    )
