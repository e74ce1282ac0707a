import math

import numpy as np
import pyarrow as pa
import pytest

from tagtide.llm import queries
from tagtide.llm.quality_classifier import (
    FEATURE_BITS,
    TrainingConfig,
    fit_quality_model,
    hashed_features,
    score_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    read_parquet_rows,
    table,
)

LABELS_SCHEMA = "doc_id long, quality int"


def extract_feature_pairs(text: str) -> list[tuple[int, float]]:
    indices, values, _ = hashed_features(pa.array([text]))
    return list(zip(indices.tolist(), values.tolist()))


def test_update_matches_per_coordinate_ftrl_proximal():
    config = TrainingConfig(passes_per_epoch=2)
    examples = [("good words here", 1), ("bad ### words", 0), ("more good words", 1)]
    z, n = np.zeros((2, 1 << FEATURE_BITS))

    def compute_weight(i: int) -> float:
        denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        return (
            0
            if abs(z[i]) <= config.l1
            else -(z[i] - math.copysign(config.l1, z[i])) / denominator
        )

    for text, label in examples * 2:
        features = [(i, x, compute_weight(i)) for i, x in extract_feature_pairs(text)]
        error = 1 / (1 + math.exp(-sum(x * w for _, x, w in features))) - label
        for i, x, w in features:
            sigma = (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / config.alpha
            z[i], n[i] = z[i] + error * x - sigma * w, n[i] + (error * x) ** 2

    actual = np.zeros((2, 1 << FEATURE_BITS))
    texts, labels = zip(*examples)
    config.learn(pa.array(texts), np.array(labels), *actual)
    np.testing.assert_allclose(actual, [z, n], atol=1e-12)


def test_score_is_sigmoid_of_per_document_dot_product(spark):
    weights = np.random.default_rng(0).normal(0, 1, 1 << FEATURE_BITS)
    margins = [
        sum(weights[i] * x for i, x in extract_feature_pairs(text or ""))
        for text in EDGE_CASE_TEXTS
    ]
    scores = collect_by_doc_id(
        score_quality(documents(spark, enumerate(EDGE_CASE_TEXTS)), weights), "score"
    )
    assert scores == pytest.approx(
        {n: 1 / (1 + math.exp(-m)) for n, m in enumerate(margins)}
    )


def test_learns_word_order_at_end_of_text_from_bounded_sample(spark):
    def make_text(doc_id: int) -> str:
        return f"{prose(doc_id, 9)} " + (
            "dog bites man" if doc_id % 2 else "man bites dog"
        )

    docs = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(900)])
    labels = table(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(800)]
    )
    weights = fit_quality_model(docs, labels, TrainingConfig(max_examples=500))
    predicted = collect_by_doc_id(
        score_quality(docs.filter("doc_id >= 800"), weights), "predicted"
    )
    assert sum(label == doc_id % 2 for doc_id, label in predicted.items()) >= 98


def test_max_examples_limits_training_set_size(spark):
    docs = documents(spark, [(doc_id, str(doc_id)) for doc_id in range(300)])
    labels = table(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(300)]
    )
    weights = fit_quality_model(docs, labels, TrainingConfig(l1=0, max_examples=40))
    n_shared_features = 3
    assert 20 < np.count_nonzero(weights) <= 40 + n_shared_features


def test_all_documents_score_one_half_and_are_accepted_without_valid_labels(spark):
    docs = documents(spark, [(1, "text"), (None, "text")])
    weights = fit_quality_model(
        docs, table(spark, LABELS_SCHEMA, [(1, None), (1, 7), (None, 0), (2, 0)])
    )
    assert {row[2:] for row in score_quality(docs, weights).collect()} == {(0.5, 1)}


def test_per_class_recall_on_held_out_documents(spark, sample_dir):
    predicted = collect_by_doc_id(
        queries.quality_scores(spark, sample_dir).filter("held_out"), "predicted"
    )
    labels = [
        row
        for row in read_parquet_rows(sample_dir, "labels")
        if row["doc_id"] in predicted
    ]
    for label in (0, 1):
        hits = [
            predicted[row["doc_id"]] == label
            for row in labels
            if row["quality"] == label
        ]
        assert np.mean(hits) >= 0.95
