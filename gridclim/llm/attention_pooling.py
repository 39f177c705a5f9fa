"""Gated attention pooling for multiple-instance learning, where only bags are labelled.

Each instance is encoded and weighted within its bag by a learned gate, and the weighted mean is
classified. See Ilse et al., "Attention-based Deep Multiple Instance Learning" (ICML 2018).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from gridclim.llm.arrays import sizes_to_offsets, sigmoid


class ForwardPass(NamedTuple):
    """Network activations. ``pooled`` and ``probability`` are per bag, the rest per instance."""

    hidden: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


class GatedAttention(NamedTuple):
    """Network parameters. Instances should include a constant feature as a bias term."""

    encoder: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    focus: np.ndarray
    head: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, n_features: int, hidden_dim: int = 32, gate_dim: int = 16
    ) -> GatedAttention:
        rng = np.random.default_rng(0)
        shapes = [
            (n_features, hidden_dim),
            (hidden_dim, gate_dim),
            (hidden_dim, gate_dim),
            (gate_dim,),
        ]
        weights = [rng.normal(0, shape[0] ** -0.5, shape) for shape in shapes]
        return cls(*weights, np.zeros(hidden_dim), np.zeros(1))

    def forward(self, instances: np.ndarray, bag_sizes: np.ndarray) -> ForwardPass:
        """Run a forward pass over contiguous bags of instances. Bags must be non-empty."""
        bag_starts = sizes_to_offsets(bag_sizes)[:-1]
        hidden = np.tanh(instances @ self.encoder)
        content = np.tanh(hidden @ self.content)
        gate = sigmoid(hidden @ self.gate)
        scores = (content * gate) @ self.focus
        attention = np.exp(
            scores - np.maximum.reduceat(scores, bag_starts).repeat(bag_sizes)
        )
        attention /= np.add.reduceat(attention, bag_starts).repeat(bag_sizes)
        pooled = np.add.reduceat(attention[:, None] * hidden, bag_starts)
        probability = sigmoid(pooled @ self.head + self.bias)
        return ForwardPass(hidden, content, gate, attention, pooled, probability)

    def gradient(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> GatedAttention:
        """Compute the gradient of the mean bag-level cross-entropy for each parameter."""
        outputs = self.forward(instances, bag_sizes)
        grad_logits = (outputs.probability - labels) / len(labels)
        grad_instance_logits = grad_logits.repeat(bag_sizes) * outputs.attention
        grad_scores = grad_instance_logits * (
            outputs.hidden @ self.head - (outputs.pooled @ self.head).repeat(bag_sizes)
        )
        grad_gated = np.outer(grad_scores, self.focus) * outputs.gate
        grad_content = grad_gated * (1 - outputs.content**2)
        grad_gate = grad_gated * outputs.content * (1 - outputs.gate)
        grad_hidden = np.outer(grad_instance_logits, self.head)
        grad_hidden += grad_content @ self.content.T + grad_gate @ self.gate.T
        return GatedAttention(
            encoder=instances.T @ (grad_hidden * (1 - outputs.hidden**2)),
            content=outputs.hidden.T @ grad_content,
            gate=outputs.hidden.T @ grad_gate,
            focus=grad_scores @ (outputs.content * outputs.gate),
            head=grad_logits @ outputs.pooled,
            bias=grad_logits.sum(keepdims=True),
        )


def fit(
    bags: list[np.ndarray],
    labels: np.ndarray,
    n_features: int,
    steps: int = 1500,
    batch_size: int = 48,
    learning_rate: float = 0.02,
    weight_decay: float = 1e-4,
) -> GatedAttention:
    """Train with Adam on random mini-batches of bags, decaying the learning rate to zero."""
    model = GatedAttention.random(n_features)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    rng = np.random.default_rng(1)
    for step in range(1, steps + 1 if bags else 0):
        batch_indices = rng.integers(len(bags), size=batch_size)
        batch = [bags[i] for i in batch_indices]
        bag_sizes = np.array([len(bag) for bag in batch])
        gradients = model.gradient(
            np.vstack(batch, dtype=float), bag_sizes, labels[batch_indices]
        )
        step_size = (
            learning_rate
            * (1 - step / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            model, gradients, first_moments, second_moments
        ):
            gradient += weight_decay * param
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model
