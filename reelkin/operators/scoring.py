"""User-based recommendations: an item's score is the similarity-weighted sum of its plays by other users."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from reelkin.concurrency import run_concurrently
from reelkin.functions.hashing import NUM_BUCKETS
from reelkin.functions.scores import DECIMALS
from reelkin.operators.item_blocks import ItemBlocks
from reelkin.operators.matrix import play_counts, watched_counts
from reelkin.operators.paths import path_factors
from reelkin.operators.products import (
    PairFilter,
    as_vectors,
    dot_products,
    dot_products_for_pairs,
)
from reelkin.operators.pruning import best_dots
from reelkin.operators.ranking import DEFAULT_TOP_K, top_k_rows, top_per_group
from reelkin.operators.similarity import nearest_neighbors, find_neighbors, user_vectors
from reelkin.operators.skew import skew_aware_join
from reelkin.operators.tfidf import fit_profiles, extract_profiles
from reelkin.operators.tile import CANCELLED
from reelkin.sources.scratch import materialize


@dataclass(frozen=True)
class Recommender:
    """The two matrices used for scoring, as materialized DataFrames.

    Attributes:
        profiles: ``(user_id, bucket, weight)``, each user's L2-normalized TF-IDF vector.
        counts: ``(user_id, item_id, plays)``, one row for each entry of the watched matrix.
    """

    profiles: DataFrame
    counts: DataFrame

    @classmethod
    def fit(cls, plays: DataFrame, num_buckets: int = NUM_BUCKETS) -> "Recommender":
        """Fit a model from play events, with one ``(user_id, item_id)`` row per play."""
        counts = materialize(play_counts(plays))
        return cls(fit_profiles(counts, num_buckets), counts)

    @classmethod
    def from_tables(cls, watched: DataFrame, features: DataFrame) -> "Recommender":
        """Load a saved model from its two tables, which need not contain the same users."""
        counts = watched_counts(watched).withColumnRenamed("value", "plays")
        return cls(
            *run_concurrently(
                watched.sparkSession,
                lambda: extract_profiles(features),
                lambda: materialize(counts),
            )
        )

    def audiences(self) -> DataFrame:
        """Return each item as a vector of play counts keyed by user."""
        return as_vectors(self.counts, "item_id", "user_id", "plays")


def top_items(
    targets: DataFrame,
    users: DataFrame,
    audiences: DataFrame,
    k: int,
    discounts: DataFrame | None,
) -> DataFrame:
    """Return ``(a, b, dot, rank)`` for each target's top `k` items in ``targets @ users.T @ audiences.T``."""
    factors = path_factors(targets, users, audiences)
    return best_dots(factors.targets, factors.items, PairFilter(top=k), discounts)


def own_play_discounts(
    counts: DataFrame, users: DataFrame | None = None, rule_out: bool = False
) -> DataFrame:
    """Build discounts that subtract users' own plays from their scores, or exclude played items if `rule_out` is set."""
    if users is not None:
        counts = skew_aware_join(counts, users, "user_id", "left_semi")
    return counts.select(
        "user_id", "item_id", lit(math.inf) if rule_out else "plays"
    ).toDF("a", "b", "amount")


def _self_discounts(targets: DataFrame, rule_out: bool) -> DataFrame:
    """Build the equivalent of `own_play_discounts` for user targets, in the format `ItemBlocks` expects."""
    self_pairs = targets.selectExpr("id as a", "id as viewer").distinct()
    return materialize(
        self_pairs.withColumn("share", lit(math.inf if rule_out else 1.0))
    )


def recompute_cancelled_scores(
    recs: DataFrame,
    discounts: DataFrame,
    vectors: DataFrame,
    k: int,
    recompute: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Call `recompute` to replace recommendations that may have lost an item when `discounts` were subtracted.

    A score far smaller than its discount is lost to floating-point cancellation. Every score is at least the square
    of the minimum weight in the unit `vectors`, which often rules this out. Otherwise it affects only the few users
    whose recommendations omit a played item and have a cutoff low enough to admit such a small score.
    """
    error_bound = 2 * CANCELLED * col("amount")
    bounds = vectors.select("weight").unionByName(
        discounts.select("amount"), allowMissingColumns=True
    )
    if not bounds.agg(F.min("weight") ** 2 <= F.max(error_bound)).first()[0]:
        return recs
    recs = materialize(recs)
    cutoffs = recs.filter(col("rank") == k).select(
        "user_id", (col("score") - 10.0**-DECIMALS).alias("floor")
    )
    with_cutoffs = skew_aware_join(
        discounts.toDF("user_id", "item_id", "amount"), cutoffs, "user_id", "left"
    )
    missing = with_cutoffs.filter(zeroifnull("floor") <= error_bound).join(
        recs, ["user_id", "item_id"], "left_anti"
    )
    users_to_rescore = materialize(missing.select("user_id").distinct())
    return skew_aware_join(recs, users_to_rescore, "user_id", "left_anti").union(
        recompute(users_to_rescore)
    )


def recommend(
    model: Recommender,
    users: DataFrame | None = None,
    k: int = DEFAULT_TOP_K,
    *,
    unseen: bool = False,
) -> DataFrame:
    """Return ``(user_id, item_id, score, rank)`` for the exact top `k` items of `users` (all users by default).

    All neighbours contribute. A user's own plays never add to their scores, but played items may still be
    recommended unless `unseen` is set. Unknown users and users without neighbours get no rows.
    """
    all_vectors = user_vectors(model.profiles)
    users = None if users is None else materialize(users)
    targets = all_vectors if users is None else user_vectors(model.profiles, users)
    # Self-similarity is always 1, so a user's own play counts can be subtracted directly.
    discounts = own_play_discounts(model.counts, users, unseen)
    if blocks := ItemBlocks.if_suited(targets, all_vectors, model.audiences()):
        recs = blocks.best_items(k, _self_discounts(targets, unseen))
    else:
        recs = top_items(targets, all_vectors, model.audiences(), k, discounts)
    recs = recs.toDF("user_id", "item_id", "score", "rank")
    if unseen:
        return recs
    return recompute_cancelled_scores(
        recs,
        discounts,
        all_vectors,
        k,
        lambda ids: score_items(model, find_neighbors(model.profiles, ids), k),
    )


def recommend_for_profiles(
    model: Recommender,
    profiles: DataFrame,
    id_col: str,
    accounts: DataFrame | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return ``(id_col, item_id, score, rank)`` for unit-length profiles ``(id_col, bucket, weight)`` not in the model.

    Args:
        accounts: a materialized ``(id_col, user_id)`` mapping from a profile to a user excluded from its neighbours.
    """
    targets = materialize(as_vectors(profiles, id_col, "bucket", "weight"))
    excluded = (
        None if accounts is None else accounts.select(id_col, "user_id").toDF("a", "b")
    )
    all_vectors = user_vectors(model.profiles)
    if blocks := ItemBlocks.if_suited(targets, all_vectors, model.audiences()):
        sims = (
            None
            if excluded is None
            else materialize(dot_products_for_pairs(excluded, targets, all_vectors))
        )
        recs = blocks.best_items(
            k, None if sims is None else sims.toDF("a", "viewer", "share")
        )
    else:
        factors = path_factors(targets, all_vectors, model.audiences(), excluded)
        recs = best_dots(
            factors.targets, factors.items, PairFilter(top=k), factors.discounts
        )
    return recs.toDF(id_col, "item_id", "score", "rank")


def score_items(
    model: Recommender,
    neighbors: DataFrame,
    k: int | None = None,
    discounts: DataFrame | None = None,
) -> DataFrame:
    """Compute ``(user_id, item_id, score)`` from ``(user_id, neighbor_id, sim)``; if `k` is set, keep and rank the top `k`."""
    weights = as_vectors(materialize(neighbors), "user_id", "neighbor_id", "sim")
    multiply = dot_products if k is None else best_dots
    scores = multiply(weights, model.audiences(), PairFilter(top=k), discounts)
    return scores.withColumnsRenamed({"a": "user_id", "b": "item_id", "dot": "score"})


def all_scores(model: Recommender, users: DataFrame) -> DataFrame:
    """Compute `score_items` over all neighbours of `users`, avoiding a row per neighbour for large inputs.

    Own plays are subtracted from the sums. Users who could lose a tiny score to rounding are rescored directly.
    """
    users = materialize(users)
    all_vectors = user_vectors(model.profiles)
    targets = user_vectors(model.profiles, users)
    if not (blocks := ItemBlocks.if_suited(targets, all_vectors, model.audiences())):
        return score_items(model, find_neighbors(model.profiles, users))
    scores = blocks.all_items(_self_discounts(targets, rule_out=False)).toDF(
        "user_id", "item_id", "score"
    )
    min_sim = F.min("weight") * lit(all_vectors.agg(F.min("weight")).first()[0])
    lower_bounds = targets.groupBy(col("id").alias("a")).agg(min_sim.alias("least"))
    error_bounds = (
        own_play_discounts(model.counts, users)
        .groupBy("a")
        .agg((2 * CANCELLED * F.max("amount")).alias("noise"))
    )
    users_to_rescore = materialize(
        lower_bounds.join(error_bounds, "a")
        .filter("least <= noise")
        .selectExpr("a as user_id")
    )
    if users_to_rescore.isEmpty():
        return scores
    reliable_scores = skew_aware_join(scores, users_to_rescore, "user_id", "left_anti")
    return reliable_scores.union(
        score_items(model, find_neighbors(model.profiles, users_to_rescore))
    )


def recommend_from_nearest(
    model: Recommender, users: DataFrame, n_neighbors: int, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Like `recommend`, but score items by the similarity-weighted mean over only the nearest neighbours."""
    neighbors = nearest_neighbors(model.profiles, users, n_neighbors)
    normalized_sim = col("sim") / F.sum("sim").over(Window.partitionBy("user_id"))
    return score_items(model, neighbors.withColumn("sim", normalized_sim), k)


def fill_with_popular(
    recs: DataFrame, users: DataFrame, counts: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Pad each user's recommendations to `k` with the items that have the most viewers, and add a ``source`` column."""
    popular = top_k_rows(
        counts.groupBy("item_id").count(), [desc("count"), col("item_id")], k
    )
    fallback_items = popular.agg(
        collect_list(struct("item_id", (col("rank") + k).alias("rank")))
    ).scalar()
    fallback_recs = users.select("user_id", fallback_items.alias("fillers")).select(
        "user_id", inline("fillers")
    )
    merged = (
        recs.unionByName(fallback_recs, allowMissingColumns=True)
        .groupBy("user_id", "item_id")
        .agg(F.max("score").alias("score"), F.min("rank").alias("place"))
    )
    source = when(col("score").isNull(), "popular").otherwise("neighbors")
    return (
        top_per_group(merged, ["user_id"], [col("place")], k)
        .drop("place")
        .withColumn("source", source)
    )


def explain(
    model: Recommender, users: DataFrame, n_contributors: int, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top contributing neighbours for each recommended item, with their share of its score.

    With composite (item, bucket) keys, a contribution is the dot product of a recommendation vector and a viewer
    vector. Each task emits only its largest contributions, which avoids a row per viewer of each popular recommendation.
    """
    recs = _with_row_ids(recommend(model, users, k).drop("rank"), "a")
    rec_profiles = materialize(
        skew_aware_join(model.profiles, recs.drop("score"), "user_id")
    )
    keys = _with_row_ids(rec_profiles.select("item_id", "bucket").distinct(), "key")
    rec_vectors = materialize(
        as_vectors(
            skew_aware_join(rec_profiles, keys, ["item_id", "bucket"]),
            "a",
            "key",
            "weight",
        )
    )
    plays = skew_aware_join(
        model.counts, recs.select("item_id").distinct(), "item_id", "left_semi"
    )
    viewer_entries = skew_aware_join(
        plays.join(model.profiles, "user_id"), keys, ["item_id", "bucket"]
    )
    viewer_vectors = materialize(
        as_vectors(viewer_entries, "user_id", "key", col("weight") * col("plays"))
    )

    self_exclusions = recs.select(
        "a", col("user_id").alias("b"), lit(math.inf).alias("amount")
    )
    contributions = dot_products(
        rec_vectors, viewer_vectors, PairFilter(top=n_contributors), self_exclusions
    )
    return skew_aware_join(contributions, recs, "a").selectExpr(
        "user_id",
        "item_id",
        "b as neighbor_id",
        "dot as contribution",
        "dot / score as share",
        "rank as place",
    )


def _with_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add unique row ids and materialize the result so that they are stable across reads."""
    return materialize(
        materialize(df).withColumn(id_col, monotonically_increasing_id())
    )


def top_users_per_item(model: Recommender, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return ``(item_id, user_id, score, rank)`` for each item's `k` highest-scoring users who have not played it."""
    all_vectors = user_vectors(model.profiles)
    if blocks := ItemBlocks.if_suited(all_vectors, all_vectors, model.audiences()):
        return blocks.best_targets(k, _self_discounts(all_vectors, rule_out=True)).toDF(
            "item_id", "user_id", "score", "rank"
        )
    exclusions = own_play_discounts(model.counts, rule_out=True).selectExpr(
        "b as a", "a as b", "amount"
    )
    factors = path_factors(all_vectors, all_vectors, model.audiences())
    return best_dots(
        factors.items, factors.targets, PairFilter(top=k), exclusions
    ).toDF("item_id", "user_id", "score", "rank")
