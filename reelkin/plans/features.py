"""Jobs for user histories, the watched matrix and TF-IDF features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelkin.functions.hashing import SEED
from reelkin.operators import matrix, ranking, tfidf
from reelkin.plans.inputs import load_unaggregated_plays
from reelkin.sources.model_store import saved_features, saved_watched
from reelkin.sources.scratch import materialize, new_scratch_path
from reelkin.sources.tables import read_feed_plays, visitor_histories
from reelkin.sources.versions import read_table, replace_table

SAMPLE_SIZE = 50
INDEX_PAGE_USERS = 64
HISTORY_PAGE_PLAYS = 256


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's played item IDs into an ascending array, which serves as their TF-IDF document."""
    return matrix.user_histories(matrix.play_counts(read_feed_plays(spark, data_dir)))


def history_pages(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    page_plays: int = HISTORY_PAGE_PLAYS,
) -> DataFrame:
    """Write each user's full history in numbered pages to bound row size, then read the pages back."""
    location = location or new_scratch_path(spark, "histories")
    replace_table(
        matrix.history_pages(
            matrix.play_counts(read_feed_plays(spark, data_dir)), page_plays
        ),
        location,
    )
    return read_history_pages(spark, location)


def read_history_pages(spark: SparkSession, location: str) -> DataFrame:
    """Read the pages written by `history_pages`. Raises a `StorageError` if a user has missing pages."""
    pages = read_table(spark, location)
    matrix.validate_history_pages(pages)
    return pages


def history_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode visitor histories into watched-matrix entries, one per play."""
    return matrix.history_entries(
        visitor_histories(spark, data_dir), "visitor_id", "item_ids"
    )


def watched_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the entries of the saved watched matrix by user and item."""
    return matrix.watched_counts(saved_watched(spark, data_dir))


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimensions and sparsity statistics of the saved watched matrix."""
    return matrix.matrix_shape(saved_watched(spark, data_dir))


def sample_users(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible uniform sample of the feed's users, e.g. for spot checks."""
    return ranking.sample_users(read_feed_plays(spark, data_dir), size, seed)


def hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw term frequencies by counting plays per user and hash bucket."""
    return tfidf.compute_hashed_tf(load_unaggregated_plays(spark, data_dir))


def fit_idf(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Fit and save each bucket's inverse document frequency, which downweights popular items."""
    return replace_table(
        tfidf.fit_idf(materialize(hashed_tf(spark, data_dir))), location
    )


def tfidf_vectors(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Save each user's term frequencies and TF-IDF weights as sparse vectors, and return them as arrays."""
    vectors = replace_table(
        tfidf.build_feature_vectors(
            tfidf.fit_weights(load_unaggregated_plays(spark, data_dir))
        ),
        location,
    )
    return vectors.select(
        "user_id",
        col("features.indices").alias("buckets"),
        col("raw_features.values").cast("array<bigint>").alias("counts"),
        col("features.values").alias("weights"),
    )


def feature_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the saved feature vectors, sparse or dense, into one row per non-zero weight."""
    return tfidf.feature_entries(saved_features(spark, data_dir))


def transpose_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose the saved features into an inverted index from buckets to users and their weights."""
    return matrix.transpose(feature_entries(spark, data_dir))


def bucket_index_pages(
    spark: SparkSession, data_dir: str, page_users: int = INDEX_PAGE_USERS
) -> DataFrame:
    """Build the bucket-to-user inverted index in fixed-size pages to bound row size for popular items."""
    return matrix.transpose_in_pages(feature_entries(spark, data_dir), page_users)


def user_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the L2 norm of each saved user vector, used in the cosine similarity denominator."""
    return tfidf.user_norms(saved_features(spark, data_dir)).select("user_id", "norm")
