"""Tests for quality scoring: word vectors against reference counts, calibration and held-out evaluation."""

import math
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from hearthstat.llm import jobs, network, quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    frame,
    generate_text,
    with_conflicting_columns,
)

NUM_BUCKETS = 512
TEXTS = [*EDGE_CASE_TEXTS, "a,b!!\n\nc", "glued", "to this", generate_text(1, 300)]


def reference_buckets(text):
    tokens = re.findall(
        rb"[!-/:-@\[-`{-~]+|\n+|[^!-/:-@\[-`{-~\s]+", (text or "").encode()
    )
    return [xxhash.xxh32(token).intdigest() % NUM_BUCKETS for token in tokens]


def labels(spark, rows):
    return frame(spark, rows, doc_id="int64", quality="int32")


def test_context_sums_count_every_adjacent_token_pair(spark):
    expected, (left_positions, right_positions) = np.zeros(
        (NUM_BUCKETS, quality.DIMENSIONS), int
    ), quality.get_index_positions(NUM_BUCKETS)
    for left, right in (
        pair for text in 3 * TEXTS for pair in pairwise(reference_buckets(text))
    ):
        for i, sign in enumerate(quality.INDEX_SIGNS):
            expected[right, left_positions[i, left]] += sign
            expected[left, right_positions[i, right]] += sign
    assert (
        quality.compute_context_sums(
            make_documents_df(spark, list(enumerate(3 * TEXTS))), NUM_BUCKETS
        )
        == expected
    ).all()


def test_pooling_covers_whole_texts(monkeypatch):
    monkeypatch.setattr(quality, "WORDS_AT_ONCE", 7)
    monkeypatch.setattr(quality, "BLOCK_BYTES", 30)
    vectors = np.random.default_rng(1).normal(size=(NUM_BUCKETS, quality.DIMENSIONS))
    for text, features in zip(
        TEXTS, quality.extract_pooled_features(vectors, pa.array(TEXTS)), strict=True
    ):
        token_vectors = vectors[reference_buckets(text)]
        sums = np.append(
            token_vectors.sum(axis=0), (np.diff(token_vectors, axis=0) ** 2).sum(axis=0)
        )
        assert features == pytest.approx(
            np.append(sums / max(len(token_vectors), 1), np.log1p(len(token_vectors)))
        )


def reference_logit(weights, inputs):
    hidden_weights, hidden_bias, output_weights, (output_bias,) = weights
    activations = [
        max(bias + math.fsum(inputs * column), 0)
        for column, bias in zip(hidden_weights.T, hidden_bias)
    ]
    return output_bias + math.fsum(activations * output_weights)


def random_weights(rng, num_inputs):
    return tuple(rng.normal(0, 0.3, shape) for shape in [(num_inputs, 5), 5, 5, 1])


def test_scores_match_reference_forward_pass(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(NUM_BUCKETS, quality.DIMENSIONS))
    mean, std = rng.random((2, quality.NUM_FEATURES)) + 1
    model = quality.QualityModel(
        vectors,
        network.MLPClassifier(
            mean, std, random_weights(rng, quality.NUM_FEATURES), 2.5
        ),
    )
    inputs = (quality.extract_pooled_features(vectors, pa.array(TEXTS)) - mean) / std
    expected = [
        1 / (1 + math.exp(-reference_logit(model.network.weights, features) / 2.5))
        for features in inputs
    ]
    scored_df = make_documents_df(spark, list(enumerate(TEXTS))).select(
        "doc_id", quality.predict_quality(spark, model)
    )
    assert [score for _, score in sorted(scored_df.collect())] == pytest.approx(
        expected
    )


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(5)
    weights = random_weights(rng, 3)
    inputs = rng.normal(size=(9, 3))
    targets = rng.integers(0, 2, 9)

    def compute_perturbed_loss(weight, idx, delta):
        weight[idx] += delta
        logits = np.array([reference_logit(weights, features) for features in inputs])
        l2_penalty = (
            network.WEIGHT_DECAY
            / 2
            * ((weights[0] ** 2).sum() + (weights[2] ** 2).sum())
        )
        weight[idx] -= delta
        return np.mean(np.logaddexp(0, logits) - targets * logits) + l2_penalty

    for weight, gradient in zip(
        weights, network.compute_loss_gradients(weights, inputs, targets)
    ):
        for idx in np.ndindex(weight.shape):
            expected = (
                compute_perturbed_loss(weight, idx, 1e-6)
                - compute_perturbed_loss(weight, idx, -1e-6)
            ) / 2e-6
            assert gradient[idx] == pytest.approx(expected, abs=1e-7)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 5000)
    targets = rng.random(5000) < 1 / (1 + np.exp(-logits))
    assert network.fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.1)


def test_mlp_learns_calibrated_probabilities_on_noisy_xor():
    rng = np.random.default_rng(3)
    inputs = rng.choice([-1.0, 1.0], (4000, 2))
    true_labels = inputs.prod(axis=1) > 0
    scores = network.fit_mlp(
        inputs, (true_labels ^ (rng.random(4000) < 0.2)).astype(int)
    ).probabilities(inputs)
    assert scores == pytest.approx(np.where(true_labels, 0.8, 0.2), abs=0.06)


def test_handles_edge_case_documents_and_labels(spark):
    # Odd IDs simulate low-quality documents by inserting noise between words.
    rows = [
        (n, generate_text(n, 30).replace(" ", " ### " if n % 2 else " "))
        for n in range(80)
    ]
    rows += [
        *rows[:5],
        *((None, text) for text in EDGE_CASE_TEXTS),
        (100, generate_text(0, 200_000)),
    ]
    label_rows = [(n, 1 - n % 2) for n in range(60)] + [
        (0, 1),
        (1, 1),
        (2, None),
        (None, 0),
        (60, 7),
        (999, 0),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    model = quality.train_quality_model(
        docs, with_conflicting_columns(labels(spark, label_rows)), buckets=NUM_BUCKETS
    )
    scores = docs.select("doc_id", quality.predict_quality(spark, model)).collect()
    assert len(scores) == len(rows)
    assert all(0 <= score <= 1 for _, score in scores)
    assert all(
        (score >= 0.5) == (doc_id % 2 == 0)
        for doc_id, score in scores
        if doc_id in range(80)
    )

    untrained_model = quality.train_quality_model(
        docs, labels(spark, []), buckets=NUM_BUCKETS
    )
    assert {
        score
        for (score,) in docs.select(
            quality.predict_quality(spark, untrained_model)
        ).collect()
    } == {0.5}


def test_held_out_recall_for_both_classes(spark, sample_dir):
    scored_df = jobs.document_quality(spark, sample_dir).filter("held_out")
    labeled_df = scored_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    recalls = (
        labeled_df.groupBy("quality")
        .agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
        .collect()
    )
    assert len(recalls) == 2
    assert min(recall for _, recall in recalls) >= 0.9


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    docs = make_documents_df(
        spark, [(doc_id, generate_text(doc_id, 20)) for doc_id in range(40)]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    held_out_df = docs.filter("crc32(string(doc_id)) % 3 = 1")
    held_out_df.select("doc_id", F.lit(0).alias("quality")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert {
        row.score for row in jobs.document_quality(spark, str(tmp_path)).collect()
    } == {0.5}
