"""Cluster users into broad taste segments with Spark ML."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from reelkin.convergence import report_unsettled
from reelkin.functions.hashing import NUM_BUCKETS, SEED
from reelkin.functions.vectors import sparse_vector
from reelkin.operators.matrix import collect_cells
from reelkin.operators.skew import skew_aware_join
from reelkin.operators.tfidf import l2_normalize
from reelkin.sources.scratch import row_count, spill


def _to_ml_vectors(entries: DataFrame, value_col: str, num_buckets: int) -> DataFrame:
    grouped = collect_cells(entries, ["user_id"], buckets="bucket", values=value_col)
    path = spill(
        grouped.select(
            "user_id", sparse_vector(num_buckets, "buckets", "values").alias("features")
        )
    )
    # Spark cannot cast a struct to an ML vector, but it can read one from Parquet as a VectorUDT.
    schema = StructType().add("user_id", "long").add("features", VectorUDT())
    return entries.sparkSession.read.schema(schema).parquet(path)


def segment_users(
    profiles: DataFrame,
    num_segments: int,
    tolerance: float = 0.001,
    max_iter: int = 100,
    num_buckets: int = NUM_BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Cluster L2-normalized profiles with k-means and return ``(user_id, segment)``.

    Training converges when no centroid moves by more than `tolerance` in cosine distance.
    """
    vectors = _to_ml_vectors(profiles, "weight", num_buckets)
    if not row_count(vectors):
        return vectors.select("user_id", lit(0).alias("segment"))
    model = KMeans(
        k=num_segments,
        distanceMeasure="cosine",
        tol=tolerance,
        maxIter=max_iter,
        seed=seed,
    ).fit(vectors)
    if model.summary.numIter >= max_iter:
        report_unsettled("the segments", max_iter)
    return model.transform(vectors).selectExpr("user_id", "prediction as segment")


def compute_segment_centroids(profiles: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the mean user profile of each segment as ``(segment, bucket, weight)``."""
    totals = (
        profiles.join(assignments, "user_id")
        .groupBy("segment", "bucket")
        .agg(F.sum("weight").alias("total"))
    )
    with_counts = skew_aware_join(
        totals, assignments.groupBy("segment").count(), "segment"
    )
    return with_counts.selectExpr("segment", "bucket", "total / count as weight")


def compute_segment_affinities(
    profiles: DataFrame, assignments: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Return each user's cosine similarity to their segment centroid as ``(user_id, segment, affinity)``."""
    num_entries = row_count(centroids)
    unit_centroids = l2_normalize(centroids, "segment", num_entries).withColumnRenamed(
        "weight", "centre"
    )
    joined = skew_aware_join(
        profiles.join(assignments, "user_id"),
        unit_centroids,
        ["segment", "bucket"],
        lookup_rows=num_entries,
    )
    return joined.groupBy("user_id", "segment").agg(
        F.sum(col("weight") * col("centre")).alias("affinity")
    )
