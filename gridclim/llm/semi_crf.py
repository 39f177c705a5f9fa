"""A semi-Markov conditional random field (Sarawagi and Cohen, NIPS 2004).

A token sequence is split into segments, each a labelled entity or a single non-entity token.
An entity's score is the sum of its span-level feature weights and the transition weight from the
previous segment; non-entity tokens score 0. Dynamic programming infers boundaries and labels jointly.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from gridclim.llm.arrays import HashIndex, distinct

# Label for non-entity tokens. As an index it selects the last state, after all entity labels.
OUTSIDE_LABEL = -1

_LOG_ZERO = -1e4


@dataclass(frozen=True)
class Segments:
    """Candidate entities as token ranges ``[first, end)``, each with a column of feature hashes."""

    first: np.ndarray
    end: np.ndarray
    features: np.ndarray


class _Path(NamedTuple):
    total: float
    segment: int
    kind: int
    before: _Path | None


@dataclass(frozen=True)
class SemiCrf:
    """Feature ``weights[feature, label]`` (last row 0) and transitions ``steps[previous, label]``."""

    features: HashIndex
    weights: np.ndarray
    steps: np.ndarray

    @classmethod
    def fit(
        cls,
        segments: Segments,
        sequence_ids: np.ndarray,
        gold_labels: np.ndarray,
        n_labels: int,
        epochs: int = 4,
        batch_size: int = 128,
        learning_rate: float = 0.3,
    ) -> SemiCrf:
        """Fit the model by maximising the likelihood of the segments' ``gold_labels`` with AdaGrad.

        ``sequence_ids`` maps each segment to its sequence. Token indices start at 0 per sequence.
        """
        feature_index = HashIndex(distinct(segments.features.ravel()))
        feature_ids = np.array(
            [feature_index.find(hashes) for hashes in segments.features]
        )
        weights = np.zeros((len(feature_index) + 1, n_labels))
        transitions = np.zeros((n_labels + 1, n_labels))
        weight_grad_sq = np.ones_like(weights)
        transition_grad_sq = np.ones_like(transitions)
        n_batches = sequence_ids.max(initial=-1) // batch_size + 1
        batches = [
            np.flatnonzero(sequence_ids % n_batches == batch)
            for batch in range(n_batches)
        ]
        for batch in filter(len, batches * epochs):
            batch_sequence_ids = sequence_ids[batch] // n_batches
            lattice = Lattice(
                batch_sequence_ids, segments.first[batch], segments.end[batch]
            )
            score_grad, transition_grad = lattice.gradient(
                weights[feature_ids[:, batch]].sum(0), transitions, gold_labels[batch]
            )
            active_ids, inverse = np.unique(feature_ids[:, batch], return_inverse=True)
            weight_grad = np.zeros((len(active_ids), n_labels))
            np.add.at(weight_grad, inverse, score_grad[None])
            weight_grad_sq[active_ids] += weight_grad**2
            weights[active_ids] -= (
                learning_rate * weight_grad / np.sqrt(weight_grad_sq[active_ids])
            )
            transition_grad_sq += transition_grad**2
            transitions -= learning_rate * transition_grad / np.sqrt(transition_grad_sq)
        return cls(feature_index, weights.astype(np.float32), transitions)

    def scores(self, segments: Segments) -> np.ndarray:
        """Return each segment's summed feature weights, indexed by ``[segment, label]``."""
        return sum(
            self.weights.take(self.features.find(row), axis=0)
            for row in segments.features
        )

    def decode(self, segments: Segments) -> list[tuple[int, int]]:
        """Return the entities of the best segmentation as (segment, label), from left to right."""
        return best_segmentation(
            segments.first, segments.end, self.scores(segments), self.steps
        )


def best_segmentation(
    first: np.ndarray, end: np.ndarray, scores: np.ndarray, transitions: np.ndarray
) -> list[tuple[int, int]]:
    """Run Viterbi decoding after pruning candidates that cannot be in the best segmentation.

    A candidate that scores below 0 even with the best transitions cannot beat non-entity tokens.
    """
    max_transition_gain = 2 * (transitions - transitions[OUTSIDE_LABEL]).max()
    candidates = np.argwhere(
        scores + (transitions[OUTSIDE_LABEL] + max_transition_gain) > 0
    )
    get_score = attrgetter("total")
    best_outside = _Path(0.0, -1, OUTSIDE_LABEL, None)
    paths_by_end = {}
    for segment, label in candidates[
        np.argsort(first[candidates[:, 0]], kind="stable")
    ].tolist():
        for earlier_end in [
            position for position in paths_by_end if position < first[segment]
        ]:
            best_outside = max(
                [best_outside, *paths_by_end.pop(earlier_end)], key=get_score
            )
        predecessors = [
            (best_outside, OUTSIDE_LABEL),
            *((p, p.kind) for p in paths_by_end.get(first[segment], ())),
        ]
        extended_paths = (
            _Path(
                path.total + transitions[prev_label, label] + scores[segment, label],
                segment,
                label,
                path,
            )
            for path, prev_label in predecessors
        )
        paths_by_end.setdefault(end[segment], []).append(
            max(extended_paths, key=get_score)
        )
    path = max(
        [best_outside, *(path for paths in paths_by_end.values() for path in paths)],
        key=get_score,
    )
    entities = []
    while path.before is not None:
        entities.append((path.segment, path.kind))
        path = path.before
    return entities[::-1]


@dataclass(frozen=True)
class Lattice:
    """The candidate segments of a batch of short sequences."""

    sequence: np.ndarray
    first: np.ndarray
    end: np.ndarray

    def gradient(
        self, scores: np.ndarray, transitions: np.ndarray, gold_labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradients with respect to scores and transitions."""
        score_grad, transition_grad = self.expectations(scores, transitions)
        entities = np.flatnonzero(gold_labels != OUTSIDE_LABEL)
        sequence_ids = self.sequence[entities]
        labels = gold_labels[entities]
        label_by_end = np.full(
            (self.sequence.max() + 1, self.end.max() + 1), OUTSIDE_LABEL
        )
        label_by_end[sequence_ids, self.end[entities]] = labels
        score_grad[entities, labels] -= 1
        np.subtract.at(
            transition_grad,
            (label_by_end[sequence_ids, self.first[entities]], labels),
            1,
        )
        return score_grad, transition_grad

    def expectations(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (segment, label) marginal probabilities and expected transition counts."""
        n_tokens = self.end.max()
        max_length = (self.end - self.first).max()
        n_sequences = self.sequence.max() + 1
        n_labels = scores.shape[1]
        span_scores = np.full((n_tokens, max_length, n_sequences, n_labels), _LOG_ZERO)
        span_scores[self.first, self.end - self.first - 1, self.sequence] = scores

        # Forward-backward: log-sum over all segmentations before and after each position, by label.
        alpha = np.full((n_tokens + 1, n_sequences, n_labels + 1), _LOG_ZERO)
        alpha[0, :, OUTSIDE_LABEL] = 0
        entity_alpha = np.empty((n_tokens, n_sequences, n_labels))
        for t in range(n_tokens):
            entity_alpha[t] = _logsumexp(alpha[t][:, :, None] + transitions, axis=1)
            lags = np.arange(min(max_length, t + 1))
            alpha[t + 1, :, :-1] = _logsumexp(
                entity_alpha[t - lags] + span_scores[t - lags, lags], axis=0
            )
            alpha[t + 1, :, OUTSIDE_LABEL] = _logsumexp(alpha[t], axis=1)
        beta = np.zeros((n_tokens + max_length, *alpha.shape[1:]))
        entity_beta = np.empty_like(entity_alpha)
        for t in reversed(range(n_tokens)):
            entity_beta[t] = _logsumexp(
                span_scores[t] + beta[t + 1 : t + 1 + max_length, :, :-1], axis=0
            )
            to_entity_score = _logsumexp(
                transitions + entity_beta[t][:, None, :], axis=2
            )
            beta[t] = np.logaddexp(to_entity_score, beta[t + 1, :, OUTSIDE_LABEL, None])

        log_partition = beta[0, :, OUTSIDE_LABEL, None]
        segment_log_mass = (
            entity_alpha[self.first, self.sequence]
            + scores
            + beta[self.end, self.sequence, :-1]
        )
        transition_log_probs = (
            (alpha[:-1] - log_partition)[..., None]
            + transitions
            + entity_beta[:, :, None, :]
        )
        return np.exp(segment_log_mass - log_partition[self.sequence]), np.exp(
            transition_log_probs
        ).sum(axis=(0, 1))


def _logsumexp(log_values: np.ndarray, axis: int) -> np.ndarray:
    max_value = log_values.max(axis=axis, keepdims=True)
    return np.log(np.exp(log_values - max_value).sum(axis=axis)) + max_value.squeeze(
        axis
    )
