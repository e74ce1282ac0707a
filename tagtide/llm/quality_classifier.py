"""Quality scoring with logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Tasks
train on shards of the examples, and their optimizer states are averaged after each epoch.
"""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.batches import (
    Words,
    classify_bytes,
    distinct,
    mix64,
    hash_ngrams,
    iter_text_slices,
    to_bytes_and_offsets,
)
from tagtide.llm.columns import sanitized_text
from tagtide.llm.groups import in_hash_sample
from tagtide.storage.scratch import Workspace

ACCEPT_THRESHOLD = 0.5
FEATURE_BITS = 19

_NUM_FEATURES = 1 << FEATURE_BITS
_LETTER, _DIGIT, _SYMBOL, _CAPITAL = 1, 2, 3, 4
_TEXT_SLICE_BYTES = 512 << 10
_SHARD_BYTES = 4 << 20
_MIN_EXAMPLE_BYTES = 1 << 10


@dataclass(frozen=True)
class TrainingConfig:
    """FTRL hyperparameters. ``max_examples`` caps the number of training documents."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2
    passes_per_epoch: int = 3
    max_examples: int = 20_000

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute FTRL weights from accumulated gradients ``z`` and squared gradients ``n``."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, texts: pa.Array, labels: np.ndarray, z: np.ndarray, n: np.ndarray
    ) -> None:
        """Update ``z`` and ``n`` in place, one example at a time."""
        rows = [
            row
            for features, values, offsets in map(
                hashed_features, iter_text_slices([texts], _TEXT_SLICE_BYTES)
            )
            for row in zip(
                np.split(features, offsets[1:-1]), np.split(values, offsets[1:-1])
            )
        ]
        for _ in range(self.passes_per_epoch):
            for (features, values), label in zip(rows, labels):
                old_z, old_n = z[features], n[features]
                weights = self.weights(old_z, old_n)
                gradient = (_sigmoid(weights @ values) - label) * values
                n[features] = new_n = old_n + gradient * gradient
                sigma = (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha
                z[features] = old_z + gradient - sigma * weights


class SparseRows(NamedTuple):
    """A CSR matrix: text i spans ``offsets[i]:offsets[i + 1]`` of ``features`` and ``values``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


def hashed_features(texts: pa.Array) -> SparseRows:
    """Extract hashed n-gram features from full texts, as L2-normalized square roots of counts.

    Tokens are runs of letters, digits or symbols. Features are token unigrams and bigrams, plus
    unigrams and trigrams of token shapes: case, length, and whether the token ends a trigram seen
    earlier in the text. Shapes generalize to out-of-vocabulary words. A one-hot feature encodes
    the order of magnitude of the text length, and feature 0 is the intercept.
    """
    data, offsets = to_bytes_and_offsets(texts)
    classes = classify_bytes(data, _character_class)
    words = Words.of_classes(data, offsets, classes & (_CAPITAL - 1))
    tokens = words.hashes()
    text_indices = words.owners()

    length_bucket = np.minimum(words.ends - words.starts, 8) // 4
    shapes = classes[words.starts] | classes[words.ends - 1] << 3 | length_bucket << 6
    starts, trigrams = hash_ngrams(tokens, text_indices, 3)
    shapes[
        starts[_duplicate_indices(trigrams + text_indices[starts].astype(np.uint64))]
        + 2
    ] = -1
    shapes = mix64(shapes.view(np.uint64))

    keys = []
    for sequence, ngram_size in ((tokens, 1), (tokens, 2), (shapes, 1), (shapes, 3)):
        starts, hashes = hash_ngrams(sequence, text_indices, ngram_size)
        keys.append(
            text_indices[starts] << FEATURE_BITS
            | hashes.view(np.int64) & (_NUM_FEATURES - 1)
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = keys >> FEATURE_BITS
    values = np.sqrt(counts / np.bincount(rows, counts, len(texts))[rows])

    row_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    length_features = 1 + np.log2(1 + words.counts()).astype(np.int64)
    indicator_features = np.column_stack(
        [np.zeros_like(length_features), length_features]
    ).ravel()
    insert_positions = np.repeat(row_offsets[:-1], 2)
    return SparseRows(
        np.insert(keys & (_NUM_FEATURES - 1), insert_positions, indicator_features),
        np.insert(values, insert_positions, 1.0),
        row_offsets + 2 * np.arange(len(row_offsets)),
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> np.ndarray:
    """Train on ``labels`` (``doc_id``, ``quality``) and return the weight of each hashed feature.

    Labels other than 0 and 1, null ids and ids without a matching document are ignored. Each id
    yields one example, using its mean label and its lexicographically greatest text. If there are
    more than ``max_examples`` ids, they are sampled by hash. At most that many ids are broadcast,
    and only their texts are shuffled. All weights are 0 if there are no examples.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    texts = docs.select(doc_id, sanitized_text().alias("text"))
    targets = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy(doc_id)
        .agg(F.avg("quality").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id")
    )
    z = np.zeros(_NUM_FEATURES)
    n = np.zeros(_NUM_FEATURES)
    with Workspace() as workspace:
        targets, num_targets = workspace.save_measured(targets, F.count("*"))
        in_sample = in_hash_sample(
            F.col("doc_id"), 1.05 * config.max_examples / max(1, num_targets)
        )
        sampled_targets = (
            targets.filter(in_sample)
            .orderBy(F.xxhash64("doc_id"))
            .limit(config.max_examples)
        )
        sampled_texts = texts.filter(in_sample).join(
            F.broadcast(sampled_targets), "doc_id"
        )
        examples, total_bytes = workspace.save_measured(
            sampled_texts.groupBy("doc_id", "label").agg(F.max("text").alias("text")),
            F.sum(F.greatest(F.octet_length("text"), F.lit(_MIN_EXAMPLE_BYTES))),
        )
        for epoch in range(config.epochs if total_bytes else 0):
            z, n = _train_epoch(
                examples, math.ceil(total_bytes / _SHARD_BYTES), epoch, z, n, config
            )
    return config.weights(z, n)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` (1 if score >= ACCEPT_THRESHOLD).

    Rows are scored independently without a shuffle, so duplicate rows get identical results. Null
    text is treated as empty and is scored by the intercept and length features alone.
    """
    scored = docs.withColumn("score", quality_score(weights))
    return scored.withColumn(
        "predicted", (F.col("score") >= ACCEPT_THRESHOLD).cast("int")
    )


def quality_score(weights: np.ndarray) -> Column:
    """Return a column that scores the full ``text`` as the sigmoid of a sparse dot product."""
    nonzero_indices = np.flatnonzero(weights)
    nonzero_weights = weights[nonzero_indices]

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        dense_weights = np.bincount(nonzero_indices, nonzero_weights, _NUM_FEATURES)
        for texts in iter_text_slices(batches, _TEXT_SLICE_BYTES):
            features, values, offsets = hashed_features(texts)
            yield pa.array(
                _sigmoid(
                    np.add.reduceat(dense_weights[features] * values, offsets[:-1])
                )
            )

    return score(sanitized_text())


def _train_epoch(
    examples: DataFrame,
    num_shards: int,
    epoch: int,
    z: np.ndarray,
    n: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Train all shards from the same state; average each feature over shards that updated it."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        local_z = z.copy()
        local_n = n.copy()
        config.learn(
            shard["text"].combine_chunks(), shard["label"].to_numpy(), local_z, local_n
        )
        updated = np.flatnonzero(local_n != n)
        return pa.table(
            {"feature": updated, "z": local_z[updated], "n": local_n[updated]}
        )

    averaged_state = (
        examples.withColumn("turn", F.xxhash64(F.lit(epoch), "doc_id"))
        .withColumn("shard", F.pmod("turn", F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(train_shard, "feature long, z double, n double")
        .groupBy("feature")
        .agg(F.avg("z").alias("z"), F.avg("n").alias("n"))
        .toArrow()
    )
    z, n, updated = z.copy(), n.copy(), averaged_state["feature"].to_numpy()
    z[updated], n[updated] = (
        averaged_state["z"].to_numpy(),
        averaged_state["n"].to_numpy(),
    )
    return z, n


def _duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of duplicate values, excluding each first occurrence."""
    codes = distinct(pa.array(values))[1]
    return np.flatnonzero(codes[1:] <= np.maximum.accumulate(codes)[:-1]) + 1


def _character_class(char: str) -> int:
    if unicodedata.category(char)[0] in "LM":
        return _LETTER | _CAPITAL if char.isupper() else _LETTER
    return 0 if char.isspace() else _DIGIT if char.isdecimal() else _SYMBOL


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
