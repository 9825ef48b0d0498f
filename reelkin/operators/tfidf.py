"""Hashed TF-IDF features, treating each user's history as a document and its items as terms.

Features are processed in long format, with one row per user and bucket. Vectors are used only for storage.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    lit,
    sqrt,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from reelkin.functions.hashing import NUM_BUCKETS, hash_bucket
from reelkin.functions.scores import smoothed_idf
from reelkin.functions.vectors import euclidean_norm, sparse_vector, vector_cells
from reelkin.limits import Limits
from reelkin.operators.matrix import distinct_count, collect_cells
from reelkin.operators.skew import skew_aware_join
from reelkin.sources.scratch import materialize, row_count


def compute_hashed_tf(
    counts: DataFrame, num_buckets: int = NUM_BUCKETS, group_col: str = "user_id"
) -> DataFrame:
    """Aggregate ``plays`` by hashed ``item_id`` into ``(group_col, bucket, tf)``. Colliding items are summed."""
    return counts.groupBy(
        group_col, hash_bucket("item_id", num_buckets).alias("bucket")
    ).agg(F.sum("plays").alias("tf"))


def fit_idf(tf: DataFrame) -> DataFrame:
    """Return ``(bucket, doc_freq, n_users, idf)`` for every bucket with at least one play."""
    doc_freq = tf.groupBy("bucket").agg(count("*").alias("doc_freq"))
    return with_idf(doc_freq.withColumn("n_users", distinct_count(tf, "user_id")))


def with_idf(frequencies: DataFrame) -> DataFrame:
    """Add an ``idf`` column computed from ``doc_freq`` and ``n_users``."""
    return frequencies.withColumn("idf", smoothed_idf(col("n_users"), col("doc_freq")))


def compute_tfidf(
    tf: DataFrame, idf: DataFrame, num_buckets: int | None = NUM_BUCKETS
) -> DataFrame:
    """Add a TF-IDF ``weight`` column. `num_buckets` bounds the row count of `idf`; if None, its rows are counted."""
    joined = skew_aware_join(
        tf, idf.select("bucket", "idf"), "bucket", lookup_rows=num_buckets
    )
    return joined.select(*tf.columns, (col("tf") * col("idf")).alias("weight"))


def fit_weights(counts: DataFrame, num_buckets: int | None = NUM_BUCKETS) -> DataFrame:
    """Compute ``(user_id, bucket, tf, weight)`` from play counts. If `num_buckets` is None, items are not hashed."""
    if num_buckets is None:
        tf = counts.selectExpr("user_id", "item_id as bucket", "plays as tf")
    else:
        tf = materialize(compute_hashed_tf(counts, num_buckets))
    return compute_tfidf(tf, fit_idf(tf), num_buckets)


def l2_normalize(
    entries: DataFrame, group_col: str, max_entries: int | None
) -> DataFrame:
    """Keep entries with a positive ``weight`` and scale each `group_col` group to unit L2 norm.

    `max_entries` must be a guaranteed upper bound on the entries per vector. If it is None or exceeds the
    per-task row limit, norms are computed with a distributed aggregation and joined back.
    """
    entries = entries.filter(col("weight") > 0)
    squared_norm = F.sum(col("weight") * col("weight"))
    if max_entries is not None and max_entries <= Limits.of(entries).task_rows:
        with_norms = entries.withColumn(
            "_squares", squared_norm.over(Window.partitionBy(group_col))
        )
    else:
        with_norms = skew_aware_join(
            entries,
            entries.groupBy(group_col).agg(squared_norm.alias("_squares")),
            group_col,
        )
    return with_norms.withColumn("weight", col("weight") / sqrt("_squares")).select(
        *entries.columns
    )


def fit_profiles(counts: DataFrame, num_buckets: int | None = NUM_BUCKETS) -> DataFrame:
    """Materialize user profiles as ``(user_id, bucket, weight)``.

    Profiles are L2-normalized TF-IDF vectors, so their dot products are cosine similarities.
    """
    return materialize(
        l2_normalize(
            fit_weights(counts, num_buckets).drop("tf"), "user_id", num_buckets
        )
    )


def build_feature_vectors(
    weights: DataFrame, num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Pack counts and weights into sparse vectors ``(user_id, raw_features, features)``, keeping zero weights."""
    grouped = collect_cells(
        weights, ["user_id"], buckets="bucket", counts="tf", weights="weight"
    )
    return grouped.select(
        "user_id",
        sparse_vector(num_buckets, "buckets", "counts").alias("raw_features"),
        sparse_vector(num_buckets, "buckets", "weights").alias("features"),
    )


def explode_weights(vectors: DataFrame) -> DataFrame:
    """Explode vectors into ``(user_id, bucket, tf, weight)``. This is the inverse of `build_feature_vectors`."""
    tf = col("raw_features.values").cast("array<bigint>").alias("tf")
    entries = arrays_zip(
        col("features.indices").alias("bucket"),
        tf,
        col("features.values").alias("weight"),
    )
    return vectors.select("user_id", inline(entries))


def feature_entries(features: DataFrame) -> DataFrame:
    """Return ``(user_id, bucket, weight)`` for each non-zero value of the stored ``features`` vectors."""
    entries = features.select("user_id", inline(vector_cells("features")))
    return entries.filter("value != 0").withColumnRenamed("value", "weight")


def explode_term_frequencies(features: DataFrame) -> DataFrame:
    """Return ``(user_id, bucket, tf)`` for each non-zero value of the stored ``raw_features`` vectors."""
    entries = features.select("user_id", inline(vector_cells("raw_features")))
    return entries.filter("value != 0").selectExpr(
        "user_id", "bucket", "bigint(value) as tf"
    )


def user_norms(features: DataFrame) -> DataFrame:
    """Add the Euclidean ``norm`` of each stored ``features`` vector."""
    return features.withColumn("norm", euclidean_norm("features.values"))


def extract_profiles(features: DataFrame) -> DataFrame:
    """Extract the same profiles as `fit_profiles` from stored vectors, without a shuffle."""
    entries = user_norms(features).select(
        "user_id", "norm", inline(vector_cells("features"))
    )
    return materialize(
        entries.filter("value != 0").selectExpr(
            "user_id", "bucket", "value / norm as weight"
        )
    )


def extract_profile_rows(features: DataFrame) -> DataFrame:
    """Return one ``(user_id, buckets, weights)`` profile row per stored vector, with empty arrays for zero vectors."""
    with_entries = user_norms(features).withColumn(
        "cells", F.filter(vector_cells("features"), lambda entry: entry["value"] != 0)
    )
    weights = transform("cells", lambda entry: entry["value"] / col("norm"))
    # Referencing the norm twice stops the optimizer from inlining it and recomputing it for every element.
    weights = when(col("norm") > 0, weights).otherwise(col("cells.value"))
    return with_entries.select(
        "user_id", col("cells.bucket").alias("buckets"), weights.alias("weights")
    )


def collect_profile_rows(profiles: DataFrame) -> DataFrame:
    """Aggregate each profile into one ``(user_id, buckets, weights)`` row. The bucket count bounds the row size."""
    return collect_cells(profiles, ["user_id"], buckets="bucket", weights="weight")


def recover_idf(features: DataFrame) -> DataFrame:
    """Recover ``(bucket, n_users, idf)`` from stored vectors by dividing total weight by total term frequency."""
    entries = explode_term_frequencies(features).unionByName(
        feature_entries(features), allowMissingColumns=True
    )
    idf = try_divide(zeroifnull(F.sum("weight")), F.sum("tf"))
    return (
        entries.groupBy("bucket")
        .agg(count("tf").alias("n_users"), idf.alias("idf"))
        .filter("n_users > 0")
    )


@dataclass(frozen=True)
class FrozenIdf:
    """The IDF of a trained model, used to weight unseen histories.

    Attributes:
        table: materialized ``(bucket, idf)`` for the buckets that the model uses.
        n_users: number of training users. Buckets missing from `table` get a document frequency of zero.
    """

    table: DataFrame
    n_users: int

    @classmethod
    def recover(cls, features: DataFrame) -> "FrozenIdf":
        return cls(
            materialize(recover_idf(features).select("bucket", "idf")), features.count()
        )

    def weigh(self, tf: DataFrame) -> DataFrame:
        """Add a TF-IDF ``weight`` column."""
        idf = coalesce("idf", lit(math.log1p(self.n_users)))
        joined = skew_aware_join(
            tf, self.table, "bucket", "left", lookup_rows=row_count(self.table)
        )
        return joined.select(*tf.columns, (col("tf") * idf).alias("weight"))
