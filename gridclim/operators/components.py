"""Distributed connected components for graphs too large for a single machine.

Each iteration links a node's neighbours to the smallest of them and then applies pointer jumping,
as in Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each task also
merges components locally, so few iterations are needed and the edge count never grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from gridclim.operators.salting import join_lookup
from gridclim.runtime import checkpoint, checkpoint_with_count

_EDGE_SCHEMA = "node long, parent long"

# Number of edges a task buffers before contracting them.
EDGES_AT_ONCE = 1_000_000


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` connected to another by an edge (``a``, ``b``) to its component's ``root``.

    The root is the smallest node ID in the component. IDs are longs; duplicate edges are allowed.
    """
    node, parent = col("node"), col("parent")
    edges_df = input_edges_df.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    while True:
        # Checkpoint before any shuffle: a retried task may produce different but equivalent edges.
        forest_df = checkpoint(edges_df.mapInArrow(_contract_edges, _EDGE_SCHEMA))
        unconverged_df, n_unconverged = checkpoint_with_count(
            _find_unconverged_nodes(forest_df)
        )
        if not n_unconverged:
            members = explode(array(node, parent)).alias("node")
            return forest_df.select(members, parent.alias("root")).distinct()
        new_parent = coalesce("grandparent", parent).alias("parent")
        edges_df = join_lookup(
            forest_df, unconverged_df, n_unconverged, "parent"
        ).select(node, new_parent)
        edges_df = edges_df.repartition("node").sortWithinPartitions("node")


def _find_unconverged_nodes(forest_df: DataFrame) -> DataFrame:
    """Return nodes with multiple parents, or a parent and ``count`` children.

    There are no such nodes once every component is a star graph.
    """
    as_child = struct(col("node").alias("id"), col("parent").alias("above"))
    as_parent = struct(col("parent").alias("id"), lit(None).cast("long").alias("above"))
    min_parent = col("grandparent")
    return (
        forest_df.select(inline(array(as_child, as_parent)))
        .groupBy(col("id").alias("parent"))
        .agg(
            F.min("above").alias("grandparent"),
            F.max("above").alias("highest"),
            count_if(col("above").isNull()).alias("count"),
        )
        .filter(
            (min_parent < col("highest"))
            | (min_parent.isNotNull() & (col("count") > 0))
        )
        .drop("highest")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite edges so each node points directly to the smallest node in its local component."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(np.array([batch["node"].to_numpy(), batch["parent"].to_numpy()]))
        n_buffered += batch.num_rows
        if n_buffered >= EDGES_AT_ONCE:
            edges = np.hstack(buffer)
            star_edges = _to_star_edges(edges)
            # The last node may have more edges in the next batch; keep its edge to merge with them.
            carry_over = star_edges[0] == edges[0, -1]
            yield pa.record_batch(list(star_edges[:, ~carry_over]), ["node", "parent"])
            buffer = [star_edges[:, carry_over]]
            n_buffered = 0
    if buffer:
        yield pa.record_batch(
            list(_to_star_edges(np.hstack(buffer))), ["node", "parent"]
        )


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    star_edges = np.array([nodes, nodes[root]])
    return star_edges[:, star_edges[0] != star_edges[1]]
