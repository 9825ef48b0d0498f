"""Diagnostics for stored models, item hashing and input files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from reelkin.functions.hashing import NUM_BUCKETS, hash_bucket
from reelkin.functions.vectors import count_nonzero
from reelkin.operators.skew import skew_aware_join
from reelkin.operators.tfidf import feature_entries, compute_hashed_tf, user_norms
from reelkin.sources.scratch import materialize


def summarize_model(watched: DataFrame, features: DataFrame) -> DataFrame:
    """Return ``(user_id, n_watched, n_buckets, n_weights)``, with nulls where a user is missing from a table."""
    watched_counts = watched.groupBy("user_id").agg(count("*").alias("n_watched"))
    feature_counts = features.select(
        "user_id",
        count_nonzero("raw_features.values").alias("n_buckets"),
        count_nonzero("features.values").alias("n_weights"),
    )
    return watched_counts.join(feature_counts, "user_id", "full")


def audit_model(
    watched: DataFrame, features: DataFrame, history_plays: DataFrame
) -> DataFrame:
    """Return ``(user_id, problem, extra_watched, extra_history)`` for users whose data differs across stored tables.

    Args:
        history_plays: one ``(user_id, item_id)`` row for each element of the histories in `features`.
    """
    signed_plays = watched.selectExpr("user_id", "item_id", "1 as sign").union(
        history_plays.selectExpr("user_id", "item_id", "-1 as sign")
    )
    diffs = signed_plays.groupBy("user_id", "item_id").agg(
        F.sum("sign").alias("excess"), F.max("sign").alias("sign")
    )
    users = diffs.groupBy("user_id").agg(
        (F.max("sign") > 0).alias("in_watched"),
        F.sum(greatest("excess", lit(0))).alias("extra_watched"),
        F.sum(greatest(-col("excess"), lit(0))).alias("extra_history"),
    )
    joined = users.join(
        features.selectExpr("user_id", "true as in_features"), "user_id", "full"
    ).fillna(
        {
            "in_watched": False,
            "in_features": False,
            "extra_watched": 0,
            "extra_history": 0,
        }
    )
    problem = (
        when(~col("in_features"), "no_features")
        .when(~col("in_watched"), "no_watched")
        .when(col("extra_watched") + col("extra_history") > 0, "plays_differ")
    )
    return joined.select(
        "user_id", problem.alias("problem"), "extra_watched", "extra_history"
    ).dropna()


def diff_models(
    old: DataFrame, new: DataFrame, histories: DataFrame, audit_results: DataFrame
) -> DataFrame:
    """Return ``(user_id, action, n_plays, norm, sim)`` for each user in the `old` or `new` features.

    ``action`` is ``added``, ``dropped``, ``corrected`` if the history changed, or ``reweighted`` otherwise.
    ``n_plays`` and ``norm`` describe the new history and weights. ``sim`` is the cosine similarity of the old and
    new weights, or null if either is missing or all zero.

    Args:
        histories: the new model's paginated histories, as ``(user_id, movie_ids)``.
        audit_results: the result of `audit_model` for the new plays and the old features.
    """
    terms = feature_entries(old).join(
        feature_entries(new).withColumnRenamed("weight", "new"), ["user_id", "bucket"]
    )
    users = (
        user_norms(new)
        .select("user_id", "norm")
        .join(
            user_norms(old).selectExpr("user_id", "norm as old_norm"), "user_id", "full"
        )
    )
    for user_stats in (
        audit_results,
        histories.groupBy("user_id").agg(F.sum(size("movie_ids")).alias("n_plays")),
        terms.groupBy("user_id").agg(F.sum(col("weight") * col("new")).alias("dot")),
    ):
        users = users.join(user_stats, "user_id", "left")
    action = (
        when(col("old_norm").isNull(), "added")
        .when(col("norm").isNull(), "dropped")
        .when(col("problem").isNotNull(), "corrected")
        .otherwise("reweighted")
    )
    sim = try_divide(zeroifnull("dot"), col("norm") * col("old_norm"))
    return users.select(
        "user_id", action.alias("action"), "n_plays", "norm", sim.alias("sim")
    )


def recommendation_coverage(watched: DataFrame, features: DataFrame) -> DataFrame:
    """Return ``(user_id, status)``, indicating whether each user can receive recommendations and, if not, why.

    Uses two counts per bucket, so no pairwise user comparison is needed.
    """
    viewers = watched.selectExpr("user_id", "1 as watches").distinct()
    entries = materialize(
        feature_entries(features).join(viewers, "user_id", "left").drop("weight")
    )
    bucket_counts = entries.groupBy("bucket").agg(
        count("*").alias("n_users"), count("watches").alias("n_watchers")
    )
    user_flags = (
        skew_aware_join(entries, bucket_counts, "bucket")
        .groupBy("user_id")
        .agg(
            bool_or(col("n_users") > 1).alias("has_neighbor"),
            bool_or(col("n_watchers") > zeroifnull("watches")).alias("has_items"),
        )
    )
    status = (
        when(col("has_neighbor").isNull(), "zero_vector")
        .when(~col("has_neighbor"), "no_neighbors")
        .when(~col("has_items"), "no_items")
        .otherwise("served")
    )
    return features.join(user_flags, "user_id", "left").select(
        "user_id", status.alias("status")
    )


def hash_collisions(counts: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Return ``(bucket, n_items, n_users, plays, top_item_id, top_share)`` for buckets with multiple items."""
    item_plays = counts.groupBy("item_id").agg(F.sum("plays").alias("item_plays"))
    bucket_stats = item_plays.groupBy(
        hash_bucket("item_id", num_buckets).alias("bucket")
    ).agg(
        count("*").alias("n_items"),
        F.sum("item_plays").alias("plays"),
        min_by("item_id", struct(-col("item_plays"), "item_id")).alias("top_item_id"),
        (F.max("item_plays") / F.sum("item_plays")).alias("top_share"),
    )
    user_counts = (
        compute_hashed_tf(counts, num_buckets)
        .groupBy("bucket")
        .agg(count("*").alias("n_users"))
    )
    collisions = bucket_stats.filter("n_items > 1").join(user_counts, "bucket")
    return collisions.select(
        "bucket", "n_items", "n_users", "plays", "top_item_id", "top_share"
    )


def sweep_bucket_counts(counts: DataFrame, bucket_counts: Sequence[int]) -> DataFrame:
    """Return ``(n_buckets, n_occupied, n_colliding_items, n_cells, n_overlaps)`` for each of `bucket_counts`.

    ``n_overlaps`` sums the user pairs in each bucket, which measures the cost of an all-pairs comparison.
    """
    n_buckets_col = explode(lit(list(bucket_counts))).alias("n_buckets")

    def assign_buckets(df: DataFrame) -> DataFrame:
        return df.select("*", n_buckets_col).withColumn(
            "bucket", hash_bucket("item_id", col("n_buckets"))
        )

    item_counts = (
        assign_buckets(counts.select("item_id").distinct())
        .groupBy("n_buckets", "bucket")
        .count()
    )
    item_totals = item_counts.groupBy("n_buckets").agg(
        count("*").alias("n_occupied"),
        expr("sum(if(count > 1, count, 0))").alias("n_colliding_items"),
    )
    user_counts = (
        assign_buckets(counts)
        .groupBy("n_buckets", "bucket")
        .agg(count_distinct("user_id").alias("n"))
    )
    user_totals = user_counts.groupBy("n_buckets").agg(
        F.sum("n").alias("n_cells"), expr("sum(n * (n - 1) div 2)").alias("n_overlaps")
    )
    all_bucket_counts = counts.sparkSession.range(1).select(n_buckets_col)
    return all_bucket_counts.join(
        item_totals.join(user_totals, "n_buckets"), "n_buckets", "left"
    ).fillna(0)


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return ``(file_name, copy_of, n_bytes)`` for non-empty duplicates, treating the first by name as the original."""
    digests = files.selectExpr(
        "file_name",
        "sha2(content, 256) as digest",
        "bigint(length(content)) as n_bytes",
    )
    digests = materialize(digests.filter("n_bytes > 0"))
    originals = digests.groupBy("digest").agg(
        F.min("file_name").alias("copy_of"), count("*").alias("n_files")
    )
    duplicates = skew_aware_join(
        digests, originals.filter("n_files > 1"), "digest"
    ).filter("file_name != copy_of")
    return duplicates.select("file_name", "copy_of", "n_bytes")
