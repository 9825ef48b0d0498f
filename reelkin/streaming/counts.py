"""Streaming jobs that incrementally update the model's play counts and TF-IDF features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, lit
from pyspark.sql.streaming import StreamingQuery

from reelkin.functions.hashing import NUM_BUCKETS, hash_bucket
from reelkin.operators.matrix import play_counts
from reelkin.operators.tfidf import compute_tfidf, with_idf
from reelkin.sources.ledger import Appended, Ledger, Summed
from reelkin.sources.scratch import new_scratch_path
from reelkin.sources.tables import is_play
from reelkin.sources.text_log import bad_lines, parse_in_place
from reelkin.streaming.arrivals import replay
from reelkin.streaming.runner import follow

LINE_TABLES = {
    "counts": Summed(
        "user_id bigint, item_id bigint, plays bigint", ("user_id", "item_id")
    ),
    "rejects": Appended("file string, line_no bigint, line string, error string"),
}
# In `users`, the row with a null bucket holds the total number of users with at least one play.
FEATURE_TABLES = {
    "tf": Summed("user_id bigint, bucket int, tf bigint", ("user_id", "bucket")),
    "users": Summed("bucket int, doc_freq bigint", ("bucket",)),
}


def start_line_ingestion(
    lines: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert an `arriving_lines` stream into `LINE_TABLES` at `location`.

    Malformed lines are quarantined in the `rejects` table with their line numbers.
    """

    def compute_updates(parsed_df: DataFrame) -> dict[str, DataFrame]:
        return {
            "counts": play_counts(parsed_df.filter(is_play())),
            "rejects": bad_lines(parsed_df),
        }

    return follow(
        lines,
        Ledger(lines.sparkSession, location, LINE_TABLES),
        compute_updates,
        interval,
        prepare=parse_in_place,
    )


def read_current_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return ``(user_id, item_id, plays)`` aggregated over all lines ingested by `start_line_ingestion`."""
    return Ledger(spark, location, LINE_TABLES).read("counts")


def stream_ingest_lines(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the text log file by file and return the resulting play counts."""
    location = location or new_scratch_path(spark, "stream")
    start_line_ingestion(
        replay(spark, data_dir, "watch_lines", location), location
    ).awaitTermination()
    return read_current_counts(spark, location)


def start_feature_stream(
    watches: DataFrame,
    location: str,
    num_buckets: int = NUM_BUCKETS,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update `FEATURE_TABLES` at `location` from a stream of plays.

    A single new user changes every IDF, so the tables store the underlying counts instead of weights, and
    each micro-batch only increments them. Stateful deduplication detects a user's first play in a bucket.
    """
    plays = watches.filter(is_play()).select(
        "user_id", hash_bucket("item_id", num_buckets).alias("bucket")
    )
    first_plays = plays.withColumn(
        "bucket", explode(array("bucket", lit(None)))
    ).dropDuplicates()
    events = plays.withColumn("is_first", lit(False)).union(
        first_plays.withColumn("is_first", lit(True))
    )

    def compute_updates(batch_df: DataFrame) -> dict[str, DataFrame]:
        return {
            "tf": batch_df.filter("not is_first")
            .groupBy("user_id", "bucket")
            .agg(count("*").alias("tf")),
            "users": batch_df.filter("is_first")
            .groupBy("bucket")
            .agg(count("*").alias("doc_freq")),
        }

    return follow(
        events,
        Ledger(watches.sparkSession, location, FEATURE_TABLES),
        compute_updates,
        interval,
    )


def read_current_features(spark: SparkSession, location: str) -> DataFrame:
    """Return ``(user_id, bucket, tf, weight)`` for all plays processed by `start_feature_stream`.

    The result matches batch training on the same plays.
    """
    tables = Ledger(spark, location, FEATURE_TABLES).read_all()
    n_users = tables["users"].filter("bucket is null").agg(F.max("doc_freq")).scalar()
    return compute_tfidf(
        tables["tf"],
        with_idf(tables["users"].withColumn("n_users", n_users)),
        num_buckets=None,
    )


def stream_feature_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Incrementally update the TF-IDF features from the watch feed, reading each play once, and return them."""
    location = location or new_scratch_path(spark, "stream")
    start_feature_stream(
        replay(spark, data_dir, "watches", location), location
    ).awaitTermination()
    return read_current_features(spark, location)
