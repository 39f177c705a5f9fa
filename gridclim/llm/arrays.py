"""NumPy utilities for ragged arrays, hashing and probabilities."""

from __future__ import annotations

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_SPAN = 64

# Required buffer suffix for ``hash_spans``, which reads eight bytes at a time.
PADDING = b" " * 8


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values per segment. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    ordered = np.sort(values)
    return ordered[np.r_[True, ordered[1:] != ordered[:-1]][: len(ordered)]]


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two unsigned 64-bit values into an order-dependent 64-bit hash."""
    hashes = first * _HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(32)
    hashes += second
    hashes *= _HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    return hashes


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``data[start:end]``. ``data`` must end with ``PADDING``."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    sizes = ends - starts
    hashes = combine_hashes(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)],
        sizes.astype(np.uint64),
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_SPAN, 8):
        remaining = sizes[pending] - offset
        next_bytes = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = combine_hashes(hashes[pending], next_bytes)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh64_intdigest(data[starts[span] : ends[span]])
    return hashes


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class HashIndex:
    """Constant-time lookup of 64-bit hashes. ``keys`` must be unique and sorted ascending."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        n_bits = len(keys).bit_length() + 2
        self._shift = np.uint64(64 - n_bits)
        self._closed = np.append(keys, np.uint64(np.iinfo(np.uint64).max))
        slots = np.arange(1 << n_bits, dtype=np.uint64) << self._shift
        self._first_of_slot = np.searchsorted(keys, slots).astype(np.int32)

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash in ``keys``, or ``len(self)`` if it is missing."""
        indices = self._first_of_slot.take(
            (hashes >> self._shift).view(np.int64)
        ).astype(np.intp)
        pending = np.flatnonzero(self._closed.take(indices) < hashes)
        while len(pending):
            indices[pending] += 1
            pending = pending[self._closed[indices[pending]] < hashes[pending]]
        return np.where(self._closed.take(indices) == hashes, indices, len(self))
