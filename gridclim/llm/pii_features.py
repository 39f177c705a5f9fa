"""Vectorised extraction of candidate PII spans and span-level features from a batch of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np

from gridclim.llm.arrays import (
    sizes_to_offsets,
    hash_spans,
    combine_hashes,
    segment_indices,
)
from gridclim.llm.semi_crf import Segments
from gridclim.llm.words import SPACE, concatenate_texts

MAX_TOKENS = 8

_UPPER, _LOWER, _DIGIT, _LINE_END = b"Aa9\n"


def _byte_shape(byte: int) -> int:
    character = chr(byte)
    if character in string.ascii_uppercase:
        return _UPPER
    if character in string.digits:
        return _DIGIT
    if character in string.punctuation or byte == _LINE_END:
        return byte
    return _LOWER if byte > SPACE else SPACE


_SHAPE_OF_BYTE = bytes(map(_byte_shape, range(256)))


@dataclass(frozen=True)
class Tokens:
    """Tokens (alphanumeric runs, punctuation marks, newlines) as byte spans of concatenated texts.

    ``shape`` is ``data`` with uppercase letters mapped to A, other letters to a and digits to 9.
    Each text is surrounded by newlines, and text ``t`` starts at byte ``text_bounds[t]``.
    """

    data: bytes
    shape: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Tokens:
        data, text_bounds = concatenate_texts(texts)
        byte_values = np.frombuffer(data, np.uint8)
        shape = np.frombuffer(data.translate(_SHAPE_OF_BYTE), np.uint8).copy()
        accent_offsets = np.flatnonzero(byte_values == 0xC3)
        shape[accent_offsets[byte_values[accent_offsets + 1] < 0x9F]] = _UPPER
        is_alnum = (shape == _LOWER) | (shape == _UPPER) | (shape == _DIGIT)
        is_boundary = ~(is_alnum[:-1] & is_alnum[1:])
        is_non_space = shape != SPACE
        starts = np.flatnonzero(is_non_space & np.r_[True, is_boundary])
        ends = np.flatnonzero(is_non_space[:-1] & is_boundary) + 1
        return cls(data, shape, starts, ends, text_bounds)

    def candidates(self, taken: list[tuple[int, int]]) -> Segments:
        """Return all single-line candidate entity spans of at most ``MAX_TOKENS`` tokens.

        A candidate starts and ends with a token containing an uppercase letter or digit; it may
        also start with "(" followed by a digit. Candidates never overlap the ``taken`` byte spans.
        """
        upper_offsets, digit_offsets = (
            np.flatnonzero(self.shape == shape) for shape in (_UPPER, _DIGIT)
        )
        leading_shape = self.shape[self.starts]
        is_anchor = np.zeros(len(leading_shape), bool)
        for offsets in (upper_offsets, digit_offsets):
            is_anchor[np.searchsorted(self.ends, offsets, "right")] = True
        is_excluded = leading_shape == _LINE_END
        for start, end in taken:
            is_excluded[
                self.ends.searchsorted(start, "right") : self.starts.searchsorted(end)
            ] = True
        is_paren_start = np.r_[
            (leading_shape[:-1] == ord("(")) & (leading_shape[1:] == _DIGIT), False
        ]

        start_tokens = np.flatnonzero((is_anchor | is_paren_start) & ~is_excluded)
        excluded_tokens = np.flatnonzero(is_excluded)
        max_end = np.minimum(
            start_tokens + MAX_TOKENS,
            excluded_tokens[np.searchsorted(excluded_tokens, start_tokens)],
        )
        n_anchors_before = sizes_to_offsets(is_anchor)
        start_idx, anchor_rank = segment_indices(
            n_anchors_before[max_end] - n_anchors_before[start_tokens]
        )
        first = start_tokens[start_idx]
        end = np.flatnonzero(is_anchor)[n_anchors_before[first] + anchor_rank] + 1
        return Segments(
            first, end, self._features(first, end, upper_offsets, digit_offsets)
        )

    def _features(
        self,
        first: np.ndarray,
        end: np.ndarray,
        upper_offsets: np.ndarray,
        digit_offsets: np.ndarray,
    ) -> np.ndarray:
        start = self.starts[first]
        stop = self.ends[end - 1]
        lowercased = self.data.lower()

        def hash_token(token: np.ndarray) -> np.ndarray:
            return hash_spans(lowercased, self.starts[token], self.ends[token])

        def get_previous_token(token: np.ndarray) -> np.ndarray:
            return token - (self.shape[self.starts[token]] != _LINE_END)

        def count_in_span(offsets: np.ndarray) -> np.ndarray:
            return np.searchsorted(offsets, stop) - np.searchsorted(offsets, start)

        # The short word shape collapses each run to one character, e.g. "Aa Aa" or "(9) 9-9".
        run_starts = np.flatnonzero(np.r_[True, self.shape[1:] != self.shape[:-1]])
        short_shapes = self.shape[run_starts].tobytes() + lowercased[-8:]
        short_shape_hash = hash_spans(
            short_shapes,
            np.searchsorted(run_starts, start),
            np.searchsorted(run_starts, stop),
        )
        n_bytes = stop - start
        n_tokens = end - first
        n_digits = count_in_span(digit_offsets)
        composition = (
            np.log2(n_bytes).astype(int) * 25 + -(-4 * n_digits // n_bytes) * 5
        )
        composition += 4 * count_in_span(upper_offsets) // n_bytes
        second_previous = get_previous_token(first - 1)
        left_context = [
            hash_token(first - 1),
            hash_token(second_previous),
            hash_token(get_previous_token(second_previous)),
        ]
        features = [
            short_shape_hash,
            hash_spans(self.shape.tobytes(), start, stop),
            (n_tokens * 32 + np.minimum(n_digits, 31)).astype(np.uint64),
            (composition * 2 + (n_tokens == 1)).astype(np.uint64),
            hash_spans(self.data, start, np.minimum(start + 4, stop)),
            combine_hashes(hash_token(first), short_shape_hash),
            hash_token(end - 1),
            hash_token(end),
            left_context[0],
            *(
                combine_hashes(token_hash, short_shape_hash)
                for token_hash in left_context
            ),
            combine_hashes(left_context[0], left_context[1]),
            combine_hashes(left_context[1], left_context[2]),
        ]
        return np.array(
            [
                combine_hashes(values, feature_idx)
                for feature_idx, values in enumerate(features)
            ]
        )
