"""A multiple-instance quality classifier that treats each document as a bag of passages.

Labels are per document, not per passage. Gated attention learns which passages matter, so a
low-quality passage can determine a document's score instead of being averaged out.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from gridclim.llm import attention_pooling
from gridclim.llm.arrays import sizes_to_offsets, segment_indices
from gridclim.llm.attention_pooling import GatedAttention
from gridclim.llm.labels import SampleLimit, collect_examples, sample_labelled_documents
from gridclim.llm.tasks import map_text
from gridclim.llm.words import Words, find_repeated_windows

PASSAGE_WORDS = 64

# Character classes whose rates are passage features. Lowercase letters fall in the default class.
_CHARACTER_KINDS = [
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x20)),
    bytes(range(0xC0, 0xE0)),
    bytes(range(0xE0, 0x100)),
    *(char.encode() for char in string.punctuation),
]
_KIND_OF_BYTE = bytes(
    next(
        (
            char_class
            for char_class, members in enumerate(_CHARACTER_KINDS, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_WORD_LENGTHS = 16
_WORD_BUCKETS = 32
N_FEATURES = len(_CHARACTER_KINDS) + _WORD_LENGTHS + _WORD_BUCKETS + 5


@dataclass(frozen=True)
class QualityModel:
    """A trained network of a few thousand parameters, serialised in the task closure."""

    network: GatedAttention

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        limit: SampleLimit = SampleLimit(12_000),
    ) -> QualityModel:
        """Fit a model on a bounded sample of the labelled documents (label 1 is good).

        Every sampled passage is encoded on the executors. Without labels, all scores are 0.5.
        """

        def encode_and_flatten(texts: pa.Array) -> pa.Array:
            features, bag_sizes = encode_passages(texts)
            return _to_list_array(features.ravel(), bag_sizes * N_FEATURES)

        sample = sample_labelled_documents(documents, labels, limit)
        examples, targets = collect_examples(
            sample, map_text("text", encode_and_flatten, "array<float>")
        )
        bags = [example.reshape(-1, N_FEATURES) for example in examples]
        return cls(attention_pooling.fit(bags, targets, N_FEATURES))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is good, using all its passages and no other input.

        Null or empty text counts as one empty passage; long text is not truncated. The result is a
        column expression usable on any DataFrame, and duplicate rows get identical scores.
        """
        network = self.network

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            return pa.array(network.forward(*encode_passages(texts)).probability)

        return map_text(text, predict_probabilities, "double")

    def attention(self, text: Column | str = "text") -> Column:
        """Return a text's attention weights in passage order. The weights sum to 1."""
        network = self.network

        def compute_attention(texts: pa.Array) -> pa.Array:
            features, bag_sizes = encode_passages(texts)
            return _to_list_array(
                network.forward(features, bag_sizes).attention, bag_sizes
            )

        return map_text(text, compute_attention, "array<double>")


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of ``N_FEATURES`` features per passage, and the passage count of each text.

    Each text is split evenly into the fewest passages of at most ``PASSAGE_WORDS`` words. Features
    are per-word rates of character classes, word lengths, hashed words and repetition.
    """
    words = Words.as_written(texts)
    bag_sizes = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text_ids, positions = segment_indices(bag_sizes)
    passage_starts = (
        words.bounds[text_ids]
        + positions * words.counts[text_ids] // bag_sizes[text_ids]
    )
    n_words = np.diff(passage_starts, append=len(words.starts))
    passage_ids = np.repeat(np.arange(len(text_ids)), n_words)
    hashes = words.hashes()

    def compute_rates(
        passages: np.ndarray, bins: np.ndarray | int = 0, n_bins: int = 1
    ) -> np.ndarray:
        counts = np.bincount(passages * n_bins + bins, minlength=len(text_ids) * n_bins)
        return counts.reshape(-1, n_bins) / np.maximum(n_words, 1)[:, None]

    char_classes = np.frombuffer(words.data.translate(_KIND_OF_BYTE), np.uint8)
    char_offsets = np.flatnonzero(char_classes > 0)
    first_char_idx = np.searchsorted(
        char_offsets, np.append(words.starts, len(char_classes))[passage_starts]
    )
    char_passage_ids = np.repeat(
        np.arange(len(text_ids)), np.diff(first_char_idx, append=len(char_offsets))
    )
    length_bins = np.minimum(words.ends - words.starts, _WORD_LENGTHS) - 1
    is_adjacent_repeat = (hashes[1:] == hashes[:-1]) & (
        passage_ids[1:] == passage_ids[:-1]
    )
    features = [
        np.sqrt(
            compute_rates(
                char_passage_ids, char_classes[char_offsets] - 1, len(_CHARACTER_KINDS)
            ).clip(max=9)
        ),
        compute_rates(passage_ids, length_bins, _WORD_LENGTHS),
        compute_rates(
            passage_ids, hashes.view(np.int64) & (_WORD_BUCKETS - 1), _WORD_BUCKETS
        ),
        compute_rates(passage_ids[1:][is_adjacent_repeat]),
        compute_rates(passage_ids[find_repeated_windows(hashes, passage_ids, 1)]),
        compute_rates(passage_ids[find_repeated_windows(hashes, words.owners(), 3)]),
        np.log((n_words + 1) / PASSAGE_WORDS),
        np.ones(len(text_ids)),
    ]
    return np.column_stack(features).astype(np.float32), bag_sizes


def _to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)
