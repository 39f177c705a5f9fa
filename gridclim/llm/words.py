"""Tokenise a batch of texts into offsets in a shared buffer, avoiding a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridclim.llm.arrays import (
    PADDING,
    HashIndex,
    sizes_to_offsets,
    distinct,
    hash_spans,
    combine_hashes,
)

SPACE = ord(" ")
_WHITESPACE = string.whitespace.encode()
_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WHITESPACE_TO_SPACE = bytes.maketrans(_WHITESPACE, b" " * len(_WHITESPACE))
_NON_ALPHANUMERIC_TO_SPACE = bytes.maketrans(
    _NON_ALPHANUMERIC, b" " * len(_NON_ALPHANUMERIC)
)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def concatenate_texts(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """Return a padded buffer of the texts, each surrounded by newlines, and their offsets."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    return b"\n".join([b"", *texts, PADDING]), sizes_to_offsets(sizes + 1) + 1


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts, stored as offsets into one buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t + 1]``.
    All bytes between words are spaces.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def as_written(cls, texts: pa.Array) -> Words:
        """Split the texts on ASCII whitespace, preserving case and punctuation."""
        data, text_bounds = concatenate_texts(to_utf8_bytes(texts))
        return cls._between_spaces(data.translate(_WHITESPACE_TO_SPACE), text_bounds)

    @classmethod
    def normalised(cls, texts: pa.Array) -> Words:
        """Lower-case the texts and split them on whitespace and punctuation."""
        data, text_bounds = concatenate_texts(to_utf8_bytes(pc.utf8_lower(texts)))
        return cls._between_spaces(
            _blank_unicode_punctuation(data.translate(_NON_ALPHANUMERIC_TO_SPACE)),
            text_bounds,
        )

    @classmethod
    def _between_spaces(cls, data: bytes, text_bounds: np.ndarray) -> Words:
        in_word = np.frombuffer(data, np.uint8) != SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = edges[::2] + 1, edges[1::2] + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


def find_repeated_windows(
    hashes: np.ndarray, text_ids: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return the start index of every word n-gram that occurs more than once in the same text."""
    n_windows = max(len(hashes) - ngram_size + 1, 0)
    keys = text_ids[:n_windows].astype(np.uint64)
    for offset in range(ngram_size):
        keys = combine_hashes(keys, hashes[offset : offset + n_windows])
    starts = np.flatnonzero(text_ids[:n_windows] == text_ids[ngram_size - 1 :])
    keys = keys[starts]
    sorted_keys = np.sort(keys)
    duplicates = HashIndex(
        distinct(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    )
    return starts[duplicates.find(keys) < len(duplicates)]


def _blank_unicode_punctuation(data: bytes) -> bytes:
    """Replace non-ASCII punctuation with spaces, preserving byte offsets.

    Covers Latin-1 symbols (U+0080-00BF) and general and CJK punctuation (U+2000-203F, U+3000-303F).
    """
    if not any(lead_byte in data for lead_byte in b"\xc2\xe2\xe3"):
        return data
    buffer = np.frombuffer(data, np.uint8).copy()
    pairs = np.flatnonzero(buffer == 0xC2)
    triples = np.flatnonzero((buffer == 0xE2) | (buffer == 0xE3))
    triples = triples[buffer[triples + 1] == 0x80]
    buffer[np.concatenate([pairs, pairs + 1, triples, triples + 1, triples + 2])] = (
        SPACE
    )
    return buffer.tobytes()
