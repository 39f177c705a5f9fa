"""Hamming similarity join for 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into parts and give part i a threshold t_i ≥ -1 with Σ (t_i + 1) = max_distance + 1.
Two fingerprints within ``max_distance`` then differ by at most t_i bits in some part. Any such
allocation finds all neighbours, so each fingerprint uses the one with the fewest estimated
candidates, skipping parts where its value is frequent in exchange for a larger radius elsewhere.
See Qin et al., "GPH: Similarity Search in Hamming Space" (ICDE 2018).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, col, explode, lit, posexplode, when

from gridclim.frames import broadcast_if_small, repartition_across_cores
from gridclim.llm.tasks import Batches, sum_arrays
from gridclim.runtime import checkpoint_with_count

_BITS = 64

# Exact histograms are kept for chunks of this many bits. Chunks are assumed to be independent.
_CHUNK_BITS = 11

# Shuffling and sorting one probe takes about as long as verifying this many candidates.
_PROBE_COST = 20


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 512
) -> DataFrame:
    """Return edges (``a``, ``b``) between fingerprints at most ``max_distance`` bits apart.

    The edges form the same connected components as the full set of such pairs.

    ``fingerprints`` must be materialised, with a unique long ``fingerprint`` per row. Fingerprints
    are indexed by their value in each part, then probed and verified. Buckets larger than
    ``max_bucket_size`` skip pairwise comparison: fingerprints that belong to or probe them are
    linked by ``_find_edges_by_midpoint``, which is also exact and runs in linear time.
    """
    if max_distance < 0:
        raise ValueError("distance must not be negative")
    df = fingerprints.select("fingerprint")
    plan = ProbePlan.fit(df, max_distance)
    masks = array(*(lit(_mask(bits)).cast("long") for bits in plan.parts))
    index = df.select("fingerprint", posexplode(masks).alias("part", "mask")).select(
        "part", col("fingerprint").bitwiseAND(col("mask")).alias("key"), "fingerprint"
    )
    probes = df.mapInArrow(plan.probes, "part int, key long, fingerprint long")

    bucket_keys = ["part", "key"]
    bucket_sizes = index.groupBy(*bucket_keys).count()
    hot_buckets, n_hot_buckets = checkpoint_with_count(
        bucket_sizes.filter(col("count") > max_bucket_size)
    )
    if not n_hot_buckets:
        return _verify_candidates(probes, index, max_distance)
    hot_buckets = broadcast_if_small(hot_buckets, n_hot_buckets)
    hot_fingerprints = (
        index.union(probes)
        .join(hot_buckets, bucket_keys, "left_semi")
        .select("fingerprint")
        .distinct()
    )
    probes, index = (
        side.join(hot_buckets, bucket_keys, "left_anti") for side in (probes, index)
    )
    return _verify_candidates(probes, index, max_distance).union(
        _find_edges_by_midpoint(hot_fingerprints, max_distance)
    )


@dataclass(frozen=True)
class ProbePlan:
    """A bit partitioning (``parts``) and the statistics used to estimate candidates per probe.

    ``nearby[part][chunk][value, d]`` is the fraction of fingerprints that differ from ``value``
    in exactly ``d`` bits of that chunk.
    """

    distance: int
    n_fingerprints: int
    parts: list[list[int]]
    nearby: list[list[np.ndarray]]

    @classmethod
    def fit(cls, fingerprints: DataFrame, max_distance: int) -> ProbePlan:
        """Compute bit correlations and then chunk histograms, both over all fingerprints."""

        def add_products(total: np.ndarray, batches: Batches) -> None:
            for batch in batches:
                bits = _unpack_bits(batch["fingerprint"].to_numpy())
                augmented = np.column_stack([bits, np.ones(len(bits))])
                total += (augmented.T @ augmented).astype(np.int64)

        gram_matrix = sum_arrays(
            fingerprints, add_products, (_BITS + 1, _BITS + 1), np.int64
        )
        n_fingerprints = int(gram_matrix[-1, -1])
        # About log2(n_fingerprints) bits per part keeps buckets small.
        # At most max_distance + 1 parts can be used.
        n_parts = min(
            max(round(_BITS / math.log2(n_fingerprints + 2)), 2), max_distance + 1
        )
        parts = partition_bits(_bit_correlations(gram_matrix), n_parts)
        chunks = [chunk for bits in parts for chunk in _chunk_bits(bits)]

        def add_histograms(total: np.ndarray, batches: Batches) -> None:
            for batch in batches:
                bits = _unpack_bits(batch["fingerprint"].to_numpy())
                for histogram, chunk in zip(total, chunks):
                    histogram += np.bincount(
                        _value(bits, chunk), minlength=len(histogram)
                    )

        counts = sum_arrays(
            fingerprints, add_histograms, (len(chunks), 1 << _CHUNK_BITS), np.int64
        )
        frequencies = iter(counts / max(n_fingerprints, 1))
        distance_tables = [
            [
                _shares_by_distance(next(frequencies), len(chunk), max_distance)
                for chunk in _chunk_bits(bits)
            ]
            for bits in parts
        ]
        return cls(max_distance, n_fingerprints, parts, distance_tables)

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate probe and verification costs.

        Entry ``[part, t + 1, i]`` is the cost for fingerprint i at threshold t.
        """
        bits = _unpack_bits(fingerprints)
        radii = range(self.distance + 1)
        costs = np.zeros((len(self.parts), self.distance + 2, len(fingerprints)))
        for cost, part, tables in zip(costs, self.parts, self.nearby):
            n_candidates = np.zeros_like(cost[1:])
            n_candidates[0] = self.n_fingerprints
            for chunk, table in zip(_chunk_bits(part), tables):
                frequencies = table[_value(bits, chunk)].T
                n_candidates = np.array(
                    [(n_candidates[: d + 1] * frequencies[d::-1]).sum(0) for d in radii]
                )
            n_probes = np.array([[math.comb(len(part), d)] for d in radii])
            cost[1:] = np.cumsum(n_candidates + _PROBE_COST * n_probes, axis=0)
        return costs

    def probes(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the buckets (``part``, ``key``) to probe for each ``fingerprint``."""
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            for part, thresholds in enumerate(
                allocate_thresholds(self.costs(fingerprints))
            ):
                bits = self.parts[part]
                for threshold in np.unique(thresholds[thresholds >= 0]):
                    queries = fingerprints[thresholds == threshold]
                    flip_masks = _hamming_ball_masks(bits, threshold)
                    keys = ((queries & _mask(bits))[:, None] ^ flip_masks).ravel()
                    columns = [
                        np.full(len(keys), part, np.int32),
                        keys,
                        queries.repeat(len(flip_masks)),
                    ]
                    yield pa.record_batch(columns, ["part", "key", "fingerprint"])


def partition_bits(correlations: np.ndarray, n_parts: int) -> list[list[int]]:
    """Split bits into equal-sized parts, greedily adding the most correlated unassigned bit.

    This concentrates skew in a few parts that probes can skip, and keeps the others selective.
    """
    abs_correlations = np.abs(correlations - np.diag(np.diag(correlations)))
    unassigned = list(range(len(abs_correlations)))
    parts = []
    for n_remaining in range(n_parts, 0, -1):
        part: list[int] = []
        for _ in range(len(unassigned) // n_remaining):
            scores = abs_correlations[np.ix_(unassigned, part or unassigned)].sum(
                axis=1
            )
            part.append(unassigned.pop(int(scores.argmax())))
        parts.append(part)
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost valid thresholds ``[part, i]`` for each fingerprint i.

    ``costs`` comes from ``ProbePlan.costs``. Uses dynamic programming over the parts, where the
    state is the amount of the budget Σ (t + 1) allocated so far.
    """
    budget = costs.shape[1] - 1
    indices = np.arange(costs.shape[2])
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: allocated + 1] + min_costs[allocated::-1]
            for allocated in range(budget + 1)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(len(indices), budget)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, indices])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def _verify_candidates(
    probes: DataFrame, index: DataFrame, max_distance: int
) -> DataFrame:
    a, b = col("a"), col("b")
    return (
        probes.withColumnRenamed("fingerprint", "a")
        .join(index.withColumnRenamed("fingerprint", "b"), ["part", "key"])
        .filter((a < b) & (bit_count(a.bitwiseXOR(b)) <= max_distance))
        .select(a, b)
    )


def _find_edges_by_midpoint(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find edges with a meet-in-the-middle search, avoiding pairwise comparisons.

    Two fingerprints are within ``max_distance`` if and only if some midpoint is within half that
    distance of both (rounded down for one and up for the other). Each fingerprint is exploded into
    its possible midpoints and linked to the smallest fingerprint within each midpoint's
    rounded-down radius.
    """
    flip_masks = lit(_hamming_ball_masks(range(_BITS), (max_distance + 1) // 2))
    exploded = repartition_across_cores(fingerprints).select(
        "fingerprint", explode(flip_masks).alias("flip")
    )
    midpoint_window = Window.partitionBy(col("fingerprint").bitwiseXOR(col("flip")))
    representative = F.min(
        when(bit_count("flip") <= max_distance // 2, col("fingerprint"))
    ).over(midpoint_window)
    edges = exploded.select(representative.alias("a"), col("fingerprint").alias("b"))
    return edges.filter(col("a") != col("b"))


def _bit_correlations(gram_matrix: np.ndarray) -> np.ndarray:
    """Compute bit correlations from a Gram matrix whose last row corresponds to a constant bit."""
    moments = gram_matrix / max(gram_matrix[-1, -1], 1)
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    return covariance / np.outer(stddev, stddev)


def _shares_by_distance(
    frequencies: np.ndarray, n_bits: int, max_distance: int
) -> np.ndarray:
    values = np.arange(1 << n_bits)
    table = np.zeros((len(values), max_distance + 1))
    for flip_mask in _hamming_ball_masks(range(n_bits), max_distance):
        table[:, flip_mask.bit_count()] += frequencies[values ^ flip_mask]
    return table


def _hamming_ball_masks(bits: Sequence[int], radius: int) -> np.ndarray:
    """Return all XOR masks that flip at most ``radius`` of the given bits."""
    subsets = (
        subset for size in range(radius + 1) for subset in combinations(bits, size)
    )
    return np.array([_mask(subset) for subset in subsets], np.int64)


def _mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in bits)


def _chunk_bits(bits: list[int]) -> list[list[int]]:
    return [
        bits[start : start + _CHUNK_BITS] for start in range(0, len(bits), _CHUNK_BITS)
    ]


def _unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    raw_bytes = fingerprints.astype("<i8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(raw_bytes, axis=1, bitorder="little")


def _value(bits: np.ndarray, chunk: list[int]) -> np.ndarray:
    return bits[:, chunk] @ (1 << np.arange(len(chunk)))
