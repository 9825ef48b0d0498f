"""Mergeable, bounded-size sketches of play events."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from reelkin.functions.hashing import NUM_BUCKETS, hash_bucket
from reelkin.functions.times import utc_date
from reelkin.operators.tfidf import with_idf

# HyperLogLog sketches with 2^13 registers use at most 8 kB and have a relative error of about 1%.
SKETCH_BITS = 13
# Number of intermediate groups that per-task sketches are merged into before the final merge.
MERGE_GROUPS = 64


def daily_user_sketches(plays: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Return ``(day, bucket, users)``, with an HLL sketch of users per bucket and UTC day of ``received_at``.

    The row with a null bucket holds the sketch of all users for that day.
    """
    buckets = explode(array(hash_bucket("item_id", num_buckets), lit(None))).alias(
        "bucket"
    )
    bucketed_plays = plays.select(
        utc_date("received_at").alias("day"), buckets, "user_id"
    )
    return bucketed_plays.groupBy("day", "bucket").agg(
        hll_sketch_agg("user_id", SKETCH_BITS).alias("users")
    )


def idf_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate ``(bucket, doc_freq, n_users, idf)`` from the sketches of any set of days."""
    merged = sketches.groupBy("bucket").agg(
        hll_sketch_estimate(hll_union_agg("users")).alias("estimate")
    )
    n_users = merged.filter("bucket is null").agg(F.max("estimate")).scalar()
    estimates = merged.filter("bucket is not null").withColumn("n_users", n_users)
    return with_idf(
        estimates.selectExpr(
            "bucket", "greatest(1, least(estimate, n_users)) as doc_freq", "n_users"
        )
    )


def heavy_hitters(plays: DataFrame, min_share: float) -> DataFrame:
    """Return ``(kind, key_id, plays)`` for users and items with at least `min_share` of all plays, in one scan.

    Frequent-items sketches bound each count's error to a quarter of that threshold. Filtering at three
    quarters of the threshold therefore returns every heavy hitter, and no key below half of it.
    """
    # A sketch with m counters has an error of at most 3.5 / m of the total count.
    num_counters = math.ceil(3.5 * 4 / min_share)
    keys = plays.selectExpr(
        "stack(2, 'user', user_id, 'item', item_id) as (kind, key_id)"
    )
    # Each task maps to one group, so it holds only one sketch of each kind in memory.
    partial = (
        keys.withColumn("group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("kind", "group")
        .agg(
            expr(f"approx_top_k_accumulate(key_id, {num_counters})").alias("sketch"),
            count("*").alias("total"),
        )
    )
    merged = partial.groupBy("kind").agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_keys = merged.selectExpr(
        "kind",
        "total",
        f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))",
    )
    frequent_keys = top_keys.filter(col("count") >= 0.75 * min_share * col("total"))
    return frequent_keys.selectExpr("kind", "item as key_id", "count as plays")


def size_quantiles(counts: DataFrame, permilles: Sequence[int]) -> DataFrame:
    """Return ``(measure, permille, amount)`` quantiles of history and audience sizes, with a relative rank error of 0.0001."""
    users = counts.groupBy("user_id").agg(
        F.sum("plays").alias("plays_per_user"), count("*").alias("items_per_user")
    )
    items = counts.groupBy("item_id").agg(count("*").alias("users_per_item"))
    sizes = (
        users.drop("user_id")
        .unpivot([], None, "measure", "size")
        .union(items.drop("item_id").unpivot([], None, "measure", "size"))
    )
    quantiles = percentile_approx(
        "size", [permille / 1000 for permille in permilles], 10_000
    )
    summary = (
        sizes.groupBy("measure")
        .agg(quantiles.alias("amount"))
        .withColumn("permille", lit(list(permilles)))
    )
    return summary.select("measure", inline(arrays_zip("permille", "amount")))
