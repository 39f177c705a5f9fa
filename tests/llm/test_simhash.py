"""Tests for SimHash fingerprints, edges and connected components against an all-pairs reference."""

import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from gridclim import frames
from gridclim.llm import queries
from gridclim.llm.hamming import (
    ProbePlan,
    allocate_thresholds,
    partition_bits,
    find_spanning_edges,
)
from gridclim.llm.simhash import drop_near_duplicates, near_duplicate_groups
from gridclim.operators import salting
from tests.brute_force import find_component_roots
from tests.building import collect_sorted
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    read_document_texts,
)


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def compute_reference_groups(texts):
    fingerprints = {doc_id: simhash(text) for doc_id, text in texts.items()}
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    )
    roots = find_component_roots(fingerprints, edges)
    return sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in fingerprints
    )


def create_fingerprints_df(spark, fingerprints):
    return spark.createDataFrame(
        pa.table({"fingerprint": pa.array(fingerprints, pa.int64())})
    )


def test_sample_corpus_groups_match_reference(spark, medium_data):
    groups_df = queries.simhash_groups(spark, medium_data)
    assert collect_sorted(groups_df, *groups_df.columns) == compute_reference_groups(
        read_document_texts(medium_data)
    )


def test_groups_edge_case_texts_and_many_duplicates_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 10)
    texts = [
        *EDGE_CASE_TEXTS,
        *[prose(30, 1)] * 50,
        *(f"{prose(300, 2)} {i} {i}" for i in range(60)),
    ]
    groups_df = near_duplicate_groups(create_documents_df(spark, texts))
    actual = collect_sorted(
        groups_df, "doc_id", "lpad(lower(hex(fingerprint)), 16, '0')", "component_id"
    )
    assert actual == compute_reference_groups(dict(enumerate(texts)))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    texts = [prose(30, 1)] * 3 + [prose(30, 2), None, "", prose(30, 3)]
    documents_df = create_documents_df(spark, texts, [5, 4, 4, 6, 8, 7, None])
    deduplicated_df = drop_near_duplicates(documents_df)
    assert (deduplicated_df.columns, collect_sorted(deduplicated_df, "doc_id")) == (
        documents_df.columns,
        [None, 4, 6, 7],
    )
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_deduplication_preserves_groups_with_duplicate_or_null_ids(spark):
    a, b, c, d, e = (
        f"{prefix} {prose(30, seed)}" for seed, prefix in enumerate("abcde")
    )
    rows = [(1, a), (2, a), (2, b), (2, c), (None, c), (None, d), (None, d), (None, e)]
    ids, texts = zip(*rows)
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, texts, ids))
    assert collect_sorted(deduplicated_df, "text", "doc_id") == [
        (a, 1),
        (b, 2),
        (c, 2),
        (d, None),
        (e, None),
    ]


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(0, 9), (1, 3), (2, 999), (2, 8), (3, 8)]
)
def test_spanning_edges_give_same_components_as_brute_force(
    spark, distance, max_bucket
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(25)]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = sorted({fingerprint - 2**63 for fingerprint in fingerprints})
    edges = find_spanning_edges(
        create_fingerprints_df(spark, fingerprints), distance, max_bucket
    ).collect()
    reference_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= distance
    ]
    assert all(hamming_distance(*edge) <= distance for edge in edges)
    assert find_component_roots(fingerprints, edges) == find_component_roots(
        fingerprints, reference_edges
    )


def test_threshold_allocation_minimises_cost():
    costs = np.random.default_rng(0).exponential(size=(3, 5, 50)).cumsum(axis=1)
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    for i, thresholds in enumerate(allocate_thresholds(costs).T):
        optimal_allocation = min(
            valid_allocations,
            key=lambda allocation: costs[range(3), allocation, i].sum(),
        )
        assert tuple(thresholds + 1) == optimal_allocation


def test_correlated_bits_are_assigned_to_same_partition():
    bit_groups = np.arange(12) % 3
    partitions = partition_bits((bit_groups[:, None] == bit_groups) * 0.9, 3)
    assert sorted(map(sorted, partitions)) == [
        [0, 3, 6, 9],
        [1, 4, 7, 10],
        [2, 5, 8, 11],
    ]


def test_probes_skip_skewed_bit_partition(spark):
    rng = np.random.default_rng(0)
    correlated_mask = sum(1 << bit for bit in range(0, 63, 3))
    fingerprints = (
        rng.integers(0, 2**63, 4000) & ~correlated_mask
        | rng.integers(0, 2, 4000) * correlated_mask
    )
    plan = ProbePlan.fit(create_fingerprints_df(spark, fingerprints), 2)
    assert sorted(plan.parts[0]) == list(range(0, 63, 3))
    assert {
        tuple(thresholds)
        for thresholds in allocate_thresholds(plan.costs(fingerprints)).T
    } <= {(-1, 0, 1), (-1, 1, 0)}
