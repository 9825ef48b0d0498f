"""Topic modelling of user tastes with full-batch expectation-maximization (EM).

The model is latent Dirichlet allocation, with both priors applied as pseudo-counts. Its vocabulary consists of
hash buckets, so the only driver-side state is a bucket-by-topic matrix, regardless of the size of the log.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit, posexplode, size

from reelkin.convergence import until_settled
from reelkin.functions.hashing import NUM_BUCKETS, SEED
from reelkin.limits import are_small, parallelism
from reelkin.operators.dense import (
    MAX_BROADCAST_VALUES,
    flat_values,
    sum_matrices,
    to_lists,
)
from reelkin.operators.matrix import collect_cells
from reelkin.operators.ranking import DEFAULT_TOP_K, top_per_group
from reelkin.operators.skew import skew_aware_join
from reelkin.operators.tfidf import compute_hashed_tf
from reelkin.sources.scratch import materialize

# Pseudo-count for each topic in a user's mixture. It is small because most users have one or two tastes.
MIXTURE_PRIOR = 0.1
# Total pseudo-count of each topic's prior, in plays, spread across all buckets.
TOPIC_PRIOR_PLAYS = 20
# A user's mixture has converged once every topic proportion changes by less than this.
MIXTURE_TOLERANCE = 0.005


def build_topic_histories(
    interactions: DataFrame, num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Materialize user histories as ``(user_id, buckets, counts)``.

    Each distinct item counts once, so that replays do not form topics of their own.
    """
    tf = compute_hashed_tf(interactions.withColumn("plays", lit(1)), num_buckets)
    histories = collect_cells(tf, ["user_id"], buckets="bucket", counts="tf")
    return materialize(
        histories.repartition(parallelism(interactions), "user_id")
        if are_small(interactions)
        else histories
    )


def fit_topics(
    histories: DataFrame,
    n_topics: int,
    tolerance: float = 0.001,
    max_iter: int = 100,
    num_buckets: int = NUM_BUCKETS,
    seed: int = SEED,
) -> np.ndarray:
    """Fit the topic model and return a matrix with one column of bucket probabilities per topic.

    Training converges when the relative improvement in total log-likelihood is at most `tolerance`.
    """
    if num_buckets * n_topics > MAX_BROADCAST_VALUES:
        raise ValueError(
            f"{n_topics} topics over {num_buckets} buckets are too large to broadcast"
        )
    topics = (
        np.random.default_rng(seed).dirichlet(np.ones(num_buckets), n_topics).T.copy()
    )
    log_likelihood = -np.inf
    for _ in until_settled("the topics", max_iter):
        prev_log_likelihood, (counts, log_likelihood) = (
            log_likelihood,
            _compute_expected_counts(histories, topics),
        )
        topics = (counts + TOPIC_PRIOR_PLAYS / num_buckets) / (
            counts.sum(axis=0) + TOPIC_PRIOR_PLAYS
        )
        if log_likelihood - prev_log_likelihood <= tolerance * abs(log_likelihood):
            break
    return topics


def infer_topic_mixtures(histories: DataFrame, topics: np.ndarray) -> DataFrame:
    """Return each user's topic proportions as ``(user_id, mix)``."""
    topics_bc = histories.sparkSession.sparkContext.broadcast(topics)

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                {
                    "user_id": batch["user_id"],
                    "mix": to_lists(_estimate_mixtures(batch, topics_bc.value)),
                }
            )

    return histories.mapInArrow(infer, "user_id bigint, mix array<double>")


def rank_topic_items(
    interactions: DataFrame, mixtures: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top `k` films by share of each topic's views as ``(topic, item_id, weight, rank)``."""
    n_topics = mixtures.limit(1).agg(F.max(size("mix"))).first()[0] or 1
    # Aggregate all topics in one row per film, so a task holds only one aggregation group per film.
    topic_sums = array(*(F.sum(col("mix")[topic]) for topic in range(n_topics))).alias(
        "masses"
    )
    item_totals = materialize(
        skew_aware_join(interactions, mixtures, "user_id")
        .groupBy("item_id")
        .agg(topic_sums)
    )
    masses = item_totals.select("item_id", posexplode("masses").alias("topic", "mass"))
    top_items = top_per_group(masses, ["topic"], [desc("mass"), col("item_id")], k)
    with_totals = top_items.join(
        masses.groupBy("topic").agg(F.sum("mass").alias("total")), "topic"
    )
    return with_totals.selectExpr("topic", "item_id", "mass / total as weight", "rank")


def _estimate_mixtures(histories: pa.RecordBatch, topics: np.ndarray) -> np.ndarray:
    """Estimate the most likely topic mixture for each history.

    Each history converges independently, so the result does not depend on batching.
    """
    lengths = pc.list_value_length(histories["buckets"]).to_numpy()
    bucket_probs = topics[flat_values(histories["buckets"])]
    counts = flat_values(histories["counts"])
    mixtures = np.full((len(histories), topics.shape[1]), 1 / topics.shape[1])
    active = np.arange(len(histories))
    while len(active):
        likelihoods = np.einsum(
            "ct,ct->c", bucket_probs, np.repeat(mixtures[active], lengths, axis=0)
        )
        update_factors = np.add.reduceat(
            bucket_probs * (counts / likelihoods)[:, None], np.cumsum(lengths) - lengths
        )
        updated = mixtures[active] * update_factors + MIXTURE_PRIOR
        updated /= updated.sum(axis=1, keepdims=True)
        unconverged = (
            np.abs(updated - mixtures[active]).max(axis=1) >= MIXTURE_TOLERANCE
        )
        mixtures[active], entry_mask = updated, np.repeat(unconverged, lengths)
        active = active[unconverged]
        lengths = lengths[unconverged]
        bucket_probs = bucket_probs[entry_mask]
        counts = counts[entry_mask]
    return mixtures


def _compute_expected_counts(
    histories: DataFrame, topics: np.ndarray
) -> tuple[np.ndarray, float]:
    """Compute the expected bucket-by-topic counts and the log-likelihood in a single scan (the E-step)."""
    topics_bc = histories.sparkSession.sparkContext.broadcast(topics)

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        buckets = flat_values(batch["buckets"])
        counts = flat_values(batch["counts"])
        joint_probs = (
            topics_bc.value[buckets]
            * _estimate_mixtures(batch, topics_bc.value)[
                pc.list_parent_indices(batch["buckets"]).to_numpy()
            ]
        )
        likelihoods = joint_probs.sum(axis=1)
        expected_counts = joint_probs.T * (counts / likelihoods)
        stats = np.stack(
            [
                np.bincount(buckets, topic_counts, len(topics_bc.value) + 1)
                for topic_counts in expected_counts
            ],
            axis=1,
        )
        # Store the log-likelihood in an extra row after the last bucket.
        stats[-1, 0] = counts @ np.log(likelihoods)
        return stats

    total = sum_matrices(
        histories, compute_batch_stats, (len(topics) + 1, topics.shape[1])
    )
    topics_bc.unpersist()
    return total[:-1], total[-1, 0]
