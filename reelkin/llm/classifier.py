"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The features are unigrams and bigrams of words and of word shapes. Shapes help a model trained on few labels
generalize to unseen words. Tasks run follow-the-regularized-leader updates (McMahan et al., 2013) on shards of
the training examples, and Spark averages the resulting weights.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, octet_length, pmod, xxhash64

from reelkin.llm.batches import (
    as_bytes,
    changes,
    iter_chunks,
    mix,
    segment_offsets,
    segment_ids,
    rolling_hashes,
    split_words,
    string_hashes,
)
from reelkin.llm.frames import document_id, lookup_join, text_or_empty
from reelkin.operators.skew import group_by_task
from reelkin.sources.scratch import discard, materialize

FEATURE_BITS = 20
# Index of the intercept, stored after the hashed feature weights.
INTERCEPT = 1 << FEATURE_BITS
# Target shard size per task, in examples or bytes of text, whichever is reached first.
SHARD_EXAMPLES = 2_500
SHARD_BYTES = 12 << 20
# A word's shape records which of these character classes it contains. All other characters count as lowercase.
CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Attributes:
        max_examples: maximum number of labelled documents to train on, sampled by a hash of their ids.
        epochs: number of passes over each shard.
        alpha, beta: the per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
        l1, l2: regularization strengths. L1 keeps the weights of features with little evidence at zero.
    """

    max_examples: int = 40_000
    epochs: int = 10
    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01


def train_classifier(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> np.ndarray:
    """Train on the documents labelled 0 or 1 in `labels`, a ``(doc_id, label)`` table, and return the weights.

    Other labels and null ids are ignored. Multiple labels for a document are averaged, null text is treated as
    empty, and duplicate documents count as separate examples. With no examples, all weights are 0.
    """
    valid_labels = (
        labels.select(document_id(), col("label").cast("double"))
        .dropna()
        .filter(col("label").isin(0, 1))
    )
    targets = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    sampled_targets = targets.orderBy(xxhash64("doc_id"), "doc_id").limit(
        config.max_examples
    )
    examples = materialize(
        lookup_join(
            documents.select(document_id(), text_or_empty()), sampled_targets, "doc_id"
        )
    )
    num_examples, total_bytes = examples.agg(
        count("*"), F.sum(octet_length("text"))
    ).first()
    num_shards = max(
        math.ceil(num_examples / SHARD_EXAMPLES),
        math.ceil((total_bytes or 0) / SHARD_BYTES),
        1,
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        weights = _train_ftrl(
            shard.sort_by([("doc_id", "ascending"), ("text", "ascending")]), config
        )
        features = np.flatnonzero(weights)
        return pa.table(
            {
                "feature": features,
                "share": weights[features] * len(shard) / num_examples,
            }
        )

    sharded = group_by_task(
        examples, pmod(F.hash("doc_id"), lit(num_shards)), num_shards
    )
    averaged = (
        sharded.applyInArrow(fit_shard, "feature long, share double")
        .groupBy("feature")
        .sum("share")
        .toArrow()
    )
    discard(examples)
    weights = np.zeros(INTERCEPT + 1)
    weights[averaged.column(0).to_numpy()] = averaged.column(1).to_numpy()
    return weights


def classify(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return ``(doc_id, score)`` per row, where the score is the probability of label 1 given only its full text.

    Text that is null or has no words is scored by the intercept alone. Duplicate rows and null ids are kept.
    """
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(weights)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            row_ids, features, values = hashed_features(chunk["text"])
            margins = broadcast_weights.value[INTERCEPT] + np.bincount(
                row_ids, broadcast_weights.value[features] * values, len(chunk)
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "score": _sigmoid(margins)}
            )

    return documents.select(document_id(), text_or_empty()).mapInArrow(
        score_batches, "doc_id long, score double"
    )


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse feature matrix with one row per text, as sorted COO arrays ``(row, feature, value)``.

    Each value is the square root of the feature's relative frequency among the text's n-grams, so every row with
    at least one word has unit L2 norm.
    """
    words = split_words(texts, fold_case=False)
    word_row_ids = segment_ids(words.lengths)
    has_previous_word = ~changes(word_row_ids)
    repeats_previous_word = has_previous_word & ~changes(words.codes)
    shape_hashes = mix(
        (
            _word_shapes(words.vocabulary)[words.codes] * 2 + repeats_previous_word
        ).astype(np.uint64)
    )
    cell_keys = []
    for hashes in (
        string_hashes(pc.ascii_lower(words.vocabulary))[words.codes],
        shape_hashes,
    ):
        cell_keys += [
            _cells(word_row_ids, hashes),
            _cells(word_row_ids[1:], rolling_hashes(hashes, 2))[has_previous_word[1:]],
        ]
    cell_keys, counts = np.unique(np.concatenate(cell_keys), return_counts=True)
    row_ids = cell_keys >> FEATURE_BITS
    return (
        row_ids,
        cell_keys & INTERCEPT - 1,
        np.sqrt(counts / np.bincount(row_ids, counts)[row_ids]),
    )


def _cells(row_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return row_ids << FEATURE_BITS | (hashes >> np.uint64(64 - FEATURE_BITS)).view(
        np.int64
    )


def _word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Encode each word's shape as an integer that combines its character class bitmask and log2 length bucket."""
    byte_classes = np.ones(256, np.uint8)
    for bit, characters in enumerate(CHARACTER_KINDS, start=1):
        byte_classes[list(characters.encode())] = 1 << bit
    lengths = pc.binary_length(vocabulary).to_numpy()
    class_masks = np.bitwise_or.reduceat(
        byte_classes[np.frombuffer(b"".join(as_bytes(vocabulary)), np.uint8)],
        segment_offsets(lengths)[:-1],
    )
    return np.log2(lengths).astype(np.int64) << 8 | class_masks


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _train_ftrl(shard: pa.Table, config: TrainingConfig) -> np.ndarray:
    examples = []
    for chunk in iter_chunks(shard.to_batches()):
        row_ids, features, values = hashed_features(chunk["text"])
        offsets = np.searchsorted(row_ids, np.arange(len(chunk) + 1))
        for row_slice, label in zip(
            map(slice, offsets, offsets[1:]), chunk["label"].to_pylist()
        ):
            examples.append(
                (
                    np.append(features[row_slice], INTERCEPT),
                    np.append(values[row_slice], 1.0),
                    label,
                )
            )

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the regularized cumulative loss, given the FTRL state z and sqrt(n)."""
        return (z.clip(-config.l1, config.l1) - z) / (
            (config.beta + sqrt_n) / config.alpha + config.l2
        )

    z_state = np.zeros(INTERCEPT + 1)
    sqrt_n_state = np.zeros(INTERCEPT + 1)
    for epoch in range(config.epochs):
        for index in np.random.default_rng(epoch).permutation(len(examples)):
            features, values, label = examples[index]
            z, sqrt_n = z_state[features], sqrt_n_state[features]
            weights = compute_weights(z, sqrt_n)
            gradient = (_sigmoid(weights @ values) - label) * values
            sqrt_n_state[features] = new_sqrt_n = np.sqrt(
                sqrt_n * sqrt_n + gradient * gradient
            )
            z_state[features] = (
                z + gradient - (new_sqrt_n - sqrt_n) / config.alpha * weights
            )
    return compute_weights(z_state, sqrt_n_state)
