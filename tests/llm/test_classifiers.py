"""Tests for the toxicity and quality classifiers: numerics, held-out accuracy and edge cases."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from gridclim.llm import queries
from gridclim.llm.attention_pooling import GatedAttention
from gridclim.llm.labels import SampleLimit, is_held_out, sample_labelled_documents
from gridclim.llm.quality_classifier import QualityModel, encode_passages
from gridclim.llm.toxicity import FtrlParams, ToxicityModel, g_statistic
from tests.building import collect_sorted
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    junk,
    create_labels_df,
    prose,
    read_rows,
)


def score_texts(spark, model, texts):
    scored_df = create_documents_df(spark, texts).select(
        "doc_id", model.score().alias("score")
    )
    return np.array(
        [score for _, score in collect_sorted(scored_df, "doc_id", "score")]
    )


def remark(seed):
    """Generate text with a synthetic two-word insult for odd seeds, reversed for even seeds."""
    first, second = ("utter", "zorblat") if seed % 2 else ("zorblat", "utter")
    return f"{prose(30, seed)} {first} filler{seed} {second} {prose(30, -seed)}"


def with_junk(seed):
    """Generate six passages of prose, replacing one with junk for even seeds."""
    passages = [prose(64, 10 * seed + i) for i in range(6)]
    if seed % 2 == 0:
        passages[seed % 5] = junk(64, seed)
    return " ".join(passages)


def test_ftrl_matches_published_update_rule():
    rng = random.Random(1)
    params = FtrlParams(alpha=0.5, l1=0.7, epochs=1)
    examples = [np.array(rng.sample(range(9), 3)) for _ in range(60)]
    labels = np.array([int(0 in example) for example in examples])
    z, n = [0.0] * 10, [0.0] * 10

    def compute_weight(i):
        l1 = params.l1 * (i < 9)
        denominator = (params.beta + math.sqrt(n[i])) / params.alpha + params.l2
        return (
            0.0 if abs(z[i]) <= l1 else -(z[i] - math.copysign(l1, z[i])) / denominator
        )

    for example_idx in np.random.default_rng(0).permutation(60):
        active_weights = {i: compute_weight(i) for i in [*examples[example_idx], 9]}
        gradient = (
            1 / (1 + math.exp(-sum(active_weights.values()))) - labels[example_idx]
        )
        for i, weight in active_weights.items():
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.5 * weight
            )
            n[i] += gradient**2
    np.testing.assert_allclose(
        params.fit(examples, labels, 9), list(map(compute_weight, range(10)))
    )


def test_toxicity_model_learns_skip_gram_with_sparse_weights(spark):
    train_df = create_documents_df(spark, map(remark, range(200)))
    model = ToxicityModel.train(train_df, create_labels_df(spark, [0, 1] * 100))
    assert 0 < len(model.weights) < 40
    held_out_scores = score_texts(
        spark, model, [*map(remark, range(200, 240)), "calm " * 200_000 + remark(1)]
    )
    assert list(held_out_scores >= 0.5) == [False, True] * 20 + [True]
    edge_scores = score_texts(spark, model, EDGE_CASE_TEXTS)
    assert (
        edge_scores[0]
        == edge_scores[1]
        == pytest.approx(1 / (1 + math.exp(-model.bias)))
    )
    assert ((0 <= edge_scores) & (edge_scores <= 1)).all()


def test_g_statistic_for_predictive_independent_and_unseen_features():
    examples = list(map(np.array, [[0, 1, 3], [0, 3], [1, 3], [3]]))
    actual = g_statistic(examples, np.array([1, 1, 0, 0]), 4)
    np.testing.assert_allclose(actual, [8 * math.log(2), 0, 0, 0])


def test_toxicity_model_learns_insults_seen_in_only_five_documents(spark):
    def make_text(seed):
        """Generate prose, appending one of twenty synthetic insults for every tenth seed."""
        return prose(150, seed) + ("" if seed % 10 else f" zorblat{seed // 10 % 20}")

    labels = [int(seed % 10 == 0) for seed in range(1000)]
    train_df = create_documents_df(spark, map(make_text, range(1000)))
    model = ToxicityModel.train(train_df, create_labels_df(spark, labels))
    held_out_scores = score_texts(spark, model, map(make_text, range(1000, 1200)))
    assert list(held_out_scores >= 0.5) == labels[:200]


def test_attention_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    instances = rng.normal(size=(9, 4))
    bag_sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])
    shapes = (layer.shape for layer in GatedAttention.random(4, 3, 2))
    network = GatedAttention(*(rng.normal(size=shape) for shape in shapes))

    def compute_loss():
        probability = network.forward(instances, bag_sizes).probability
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    for layer, gradient in zip(network, network.gradient(instances, bag_sizes, labels)):
        for idx in np.ndindex(layer.shape):
            base_loss = compute_loss()
            layer[idx] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[idx], abs=1e-4
            )


def test_attention_identifies_low_quality_passage(spark):
    train_df = create_documents_df(spark, map(with_junk, range(100)))
    model = QualityModel.train(train_df, create_labels_df(spark, [0, 1] * 50))
    held_out_scores = score_texts(spark, model, map(with_junk, range(100, 120)))
    assert list(held_out_scores >= 0.5) == [False, True] * 10
    weights = (
        create_documents_df(spark, [with_junk(102)])
        .select(model.attention())
        .first()[0]
    )
    assert (np.argmax(weights), sum(weights)) == (102 % 5, pytest.approx(1))
    edge_scores = score_texts(spark, model, EDGE_CASE_TEXTS)
    assert (
        edge_scores[0] == pytest.approx(edge_scores[1])
        and ((0 <= edge_scores) & (edge_scores <= 1)).all()
    )


def test_passage_encoding_is_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [prose(130, 1)]
    batched, passage_counts = encode_passages(pa.array(texts))
    unbatched = [encode_passages(pa.array([text]))[0] for text in texts]
    assert list(passage_counts) == [
        max(math.ceil(len(text.encode().split()) / 64), 1) for text in texts
    ]
    np.testing.assert_array_equal(batched, np.vstack(unbatched))


@pytest.mark.parametrize("kind", [ToxicityModel, QualityModel])
def test_model_returns_neutral_score_without_valid_labels(spark, kind):
    invalid_labels_df = create_labels_df(spark, [None, 5, 0, 1, 1], [0, 1, 2, 2, None])
    model = kind.train(create_documents_df(spark, EDGE_CASE_TEXTS), invalid_labels_df)
    assert set(score_texts(spark, model, EDGE_CASE_TEXTS)) == {0.5}
    assert not len(
        score_texts(
            spark,
            kind.train(create_documents_df(spark, []), create_labels_df(spark, [])),
            [],
        )
    )


def test_sampling_respects_limits_and_deduplicates_texts(spark):
    texts = [f"text {i % 300:05}" for i in range(600)]
    labels_df = create_labels_df(spark, [1] * 600)

    def count_sampled(*limits):
        return sample_labelled_documents(
            create_documents_df(spark, texts), labels_df, SampleLimit(*limits)
        ).count()

    assert (count_sampled(1000, 10**6), count_sampled(1000, 105)) == (300, 10)
    assert 15 <= count_sampled(20, 10**6) <= 20


@pytest.mark.parametrize(
    ("query", "column", "threshold"),
    [(queries.toxicity_scores, "toxic", 0.5), (queries.quality_scores, "quality", 0.3)],
)
def test_accuracy_on_held_out_sample_documents(
    spark, medium_data, query, column, threshold
):
    labels = {row["doc_id"]: row[column] for row in read_rows(medium_data, "labels")}
    rows = query(spark, medium_data).collect()
    assert len(rows) == len(read_rows(medium_data, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= threshold) for row in rows)
    assert (
        queries.training_labels(spark, medium_data, column)
        .filter(is_held_out())
        .isEmpty()
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.94
    )
