"""Approximate jobs that trade some accuracy for scalability on very large logs."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import approximate, sketches
from reelkin.operators.scoring import Recommender
from reelkin.operators.tfidf import extract_profile_rows
from reelkin.plans.inputs import build_feed_counts, build_feed_profiles
from reelkin.sources.ledger import Appended, Ledger
from reelkin.sources.model_store import saved_features
from reelkin.sources.scratch import new_scratch_path
from reelkin.sources.tables import read_feed_plays

SKETCH_TABLES = {"days": Appended("day date, bucket int, users binary")}
HEAVY_SHARE = 0.001
PERMILLES = (100, 250, 500, 750, 900, 990, 999)
THRESHOLDS_PCT = (0, 1, 5, 10, 20, 30)


def approx_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly all user pairs with a cosine similarity of at least 0.5, without an all-pairs comparison."""
    return approximate.approx_pairs(build_feed_profiles(spark, data_dir))


def approx_neighbor_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours per user, with exact cosine scores and no all-pairs comparison."""
    return approximate.approx_neighbors(build_feed_profiles(spark, data_dir))


def approx_recommend_all_users(
    spark: SparkSession, data_dir: str, depth: int = 64
) -> DataFrame:
    """Approximate each user's top ten recommendations, using each bucket's top-weighted films as candidates.

    The search starts with `depth` films per bucket and increases the depth until a check on sampled users passes.
    """
    return approximate.approx_recommend(
        Recommender.fit(read_feed_plays(spark, data_dir)), depth=depth
    )


def approx_idf(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Store compact daily sketches of each bucket's distinct users and estimate the IDF from the sketches alone.

    Runs with the same `location` are incremental: new sketches are appended, and the estimate covers all days
    without rereading old plays. The feed is ingested as one batch, identified by its content unless `batch` is set.
    """
    ledger = Ledger(
        spark, location or new_scratch_path(spark, "sketches"), SKETCH_TABLES
    )
    plays = read_feed_plays(spark, data_dir)
    ledger.apply_rows(
        plays, lambda: {"days": sketches.daily_user_sketches(plays)}, batch
    )
    return sketches.idf_from_sketches(ledger.read("days"))


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, share: float = HEAVY_SHARE
) -> DataFrame:
    """Find, in bounded memory, the films and accounts with at least `share` of all plays, which skew scores."""
    return sketches.heavy_hitters(read_feed_plays(spark, data_dir), share)


def approx_history_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of history length and audience size, to show the sparsity of the user-item matrix."""
    return sketches.size_quantiles(build_feed_counts(spark, data_dir), PERMILLES)


def approx_similarity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of user pairs above each similarity threshold, to help choose one before a full run."""
    return approximate.estimate_similarity_distribution(
        extract_profile_rows(saved_features(spark, data_dir)), THRESHOLDS_PCT
    )
