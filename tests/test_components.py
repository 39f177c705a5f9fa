"""Tests for connected components against a brute-force reference implementation."""

import random

from gridclim.operators import components
from gridclim.operators.components import connected_components
from tests.brute_force import find_component_roots
from tests.building import collect_sorted


def test_chain_and_star_components_match_reference_in_small_batches(
    spark, configure, monkeypatch
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"}
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    monkeypatch.setattr(components, "EDGES_AT_ONCE", 16)
    nodes = random.Random(0).sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *((999, leaf) for leaf in nodes[200:]),
    ] * 2
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long").coalesce(2)
    )
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    assert collect_sorted(components_df, "node", "root") == sorted(expected.items())
