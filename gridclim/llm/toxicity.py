"""A toxicity classifier: sparse logistic regression over hashed word n-grams and skip-grams.

It is trained with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches",
KDD 2013). Per-feature learning rates let the weights of rare insults converge as fast as those of
common words. The L1 penalty leaves most weights at exactly zero, so the model is cheap to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from gridclim.llm.arrays import (
    HashIndex,
    sizes_to_offsets,
    distinct,
    combine_hashes,
    sigmoid,
)
from gridclim.llm.labels import SampleLimit, collect_examples, sample_labelled_documents
from gridclim.llm.tasks import Batches, PortableBroadcast, map_text, text_slices
from gridclim.llm.words import Words

# Distances between the two words of the pair features used alongside unigrams.
# 1 gives bigrams; 2 and 3 give skip-grams that skip one and two words.
_GAPS = (1, 2, 3)

# Critical value of the G-test for independence of feature and label at p = 0.001.
MIN_G_STATISTIC = 10.83


@dataclass(frozen=True)
class FtrlParams:
    """FTRL-proximal hyperparameters. Each learning rate is ``alpha / (beta + sqrt(sum(grad**2)))``."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.1
    epochs: int = 5

    def fit(
        self, examples: list[np.ndarray], labels: np.ndarray, n_features: int
    ) -> np.ndarray:
        """Fit on each example's distinct feature indices and return the weights, with bias last."""
        z_sums = np.zeros(n_features + 1)
        grad_sq_sums = np.zeros(n_features + 1)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                active = np.append(examples[i], n_features)
                z, n = z_sums[active], grad_sq_sums[active]
                sqrt_n = np.sqrt(n)
                weights = self._weights(z, sqrt_n)
                gradient = sigmoid(weights.sum()) - labels[i]
                n += gradient**2
                z_sums[active] = (
                    z + gradient - (np.sqrt(n) - sqrt_n) / self.alpha * weights
                )
                grad_sq_sums[active] = n
        return self._weights(z_sums, np.sqrt(grad_sq_sums))

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        numerator = z.clip(-self.l1, self.l1) - z
        numerator[-1] = -z[-1]
        return numerator / ((self.beta + sqrt_n) / self.alpha + self.l2)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted 64-bit feature hashes, their non-zero weights and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        limit: SampleLimit = SampleLimit(),
        params: FtrlParams = FtrlParams(),
        max_features: int = 500_000,
        min_g_statistic: float = MIN_G_STATISTIC,
    ) -> ToxicityModel:
        """Fit a model to a bounded sample of the labelled documents (label 1 is toxic).

        Candidate features must occur in at least two toxic texts, and only the ``max_features``
        most common are used. This keeps the model small without hashing into a few buckets, where
        a long non-toxic text would pick up toxic weights through collisions. A feature's
        ``g_statistic`` must also reach ``min_g_statistic``; otherwise the model fits the many
        ordinary words of a toxic text before its one rare insult. Without labels, all scores are 0.5.
        """
        sample = sample_labelled_documents(documents, labels, limit)
        index = HashIndex(
            _common_features(sample.filter(col("label") == 1), max_features)
        )
        broadcast_index = PortableBroadcast(index)
        encoded = map_text(
            "text",
            lambda texts: _active_feature_indices(texts, broadcast_index.value),
            "array<int>",
        )
        examples, targets = collect_examples(sample, encoded)
        is_significant = g_statistic(examples, targets, len(index)) >= min_g_statistic
        examples = [example[is_significant[example]] for example in examples]
        *weights, bias = params.fit(examples, targets, len(index))
        nonzero = np.flatnonzero(weights)
        return cls(index.keys[nonzero], np.array(weights)[nonzero], float(bias))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic.

        Features are binary, so repeated occurrences count once. A null or empty text is scored on
        the bias alone. The score depends only on the text, so the column works on any DataFrame
        and duplicate rows get the same score.
        """
        broadcast_model = PortableBroadcast((HashIndex(self.features), self.weights))
        bias = self.bias

        def predict_proba(texts: pa.Array) -> pa.Array:
            index, weights = broadcast_model.value
            active = _active_feature_indices(texts, index)
            text_idx = active.value_parent_indices().to_numpy()
            feature_idx = active.values.to_numpy()
            return pa.array(
                sigmoid(bias + np.bincount(text_idx, weights[feature_idx], len(texts)))
            )

        return map_text(text, predict_proba, "double")


def g_statistic(
    examples: list[np.ndarray], labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Compute the G-test statistic for independence between each feature and the label.

    Unlike chi-squared, it remains reliable for rare features (Dunning, "Accurate Methods for the
    Statistics of Surprise and Coincidence", 1993).
    """
    feature_counts = np.zeros((2, n_features))
    for example, label in zip(examples, labels):
        feature_counts[label, example] += 1
    class_counts = np.bincount(labels, minlength=2)[:, None]
    observed = np.array([feature_counts, class_counts - feature_counts])
    expected = observed.sum(axis=1, keepdims=True) * class_counts / max(len(labels), 1)
    log_ratio = np.log(
        np.divide(observed, expected, out=np.ones_like(observed), where=observed > 0)
    )
    return 2 * (observed * log_ratio).sum(axis=(0, 1)).clip(min=0)


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hashes of all occurrences of each feature type."""
    words = Words.normalised(texts)
    text_idx, hashes = words.owners(), words.hashes()
    yield text_idx, hashes
    for gap in _GAPS:
        same_text = text_idx[:-gap] == text_idx[gap:]
        yield text_idx[gap:][same_text], combine_hashes(
            hashes[:-gap] + np.uint64(gap), hashes[gap:]
        )[same_text]


def _active_feature_indices(texts: pa.Array, index: HashIndex) -> pa.ListArray:
    """Return the distinct positions in ``index`` of each text's features."""
    pairs = []
    for text_idx, hashes in _features(texts):
        feature_idx = index.find(hashes)
        matched = np.flatnonzero(feature_idx < len(index))
        pairs.append(text_idx[matched] << 32 | feature_idx[matched])
    unique_pairs = distinct(np.concatenate(pairs))
    offsets = sizes_to_offsets(np.bincount(unique_pairs >> 32, minlength=len(texts)))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), unique_pairs.astype(np.int32)
    )


def _common_features(texts: DataFrame, limit: int) -> np.ndarray:
    """Return the sorted hashes of the top ``limit`` features by document frequency (minimum 2)."""

    def extract_distinct_features(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            for text_idx, hashes in _features(batch["text"]):
                _, first_idx = np.unique(
                    combine_hashes(hashes, text_idx.astype(np.uint64)),
                    return_index=True,
                )
                yield pa.record_batch([hashes[first_idx].view(np.int64)], ["feature"])

    features = texts.select("text").mapInArrow(
        extract_distinct_features, "feature long"
    )
    counts = features.groupBy("feature").count()
    common = (
        counts.filter(col("count") >= 2).orderBy(desc("count"), "feature").limit(limit)
    )
    return np.sort(
        common.select("feature").toArrow()["feature"].to_numpy().view(np.uint64)
    )
