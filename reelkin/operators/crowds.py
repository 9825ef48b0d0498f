"""Exact similarity search within hot buckets: buckets that are dominant in many user profiles.

The number of pairs in a hot bucket is quadratic in its user count. Pairs are compared in tiles of bounded size and
emitted only for the first hot bucket the two users share, which avoids a shuffle to deduplicate them.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    zeroifnull,
)

from reelkin.functions.hashing import hash_shard
from reelkin.limits import Limits, parallelism
from reelkin.operators.matches import MATCHES, block_matches
from reelkin.operators.skew import MAX_PARTITIONS, broadcast_size, skew_aware_join
from reelkin.sources.scratch import materialize, row_count

# Minimum weight for a bucket to be dominant in a profile. A unit-norm profile has at most eleven such buckets.
DOMINANT_WEIGHT_THRESHOLD = 0.3


def hot_bucket_members(profiles: DataFrame, size_threshold: int) -> DataFrame:
    """Materialize ``(user_id, crowds)``, listing each user's dominant buckets that are hot.

    A bucket is hot if it is dominant for more than `size_threshold` users. Users with no such bucket are omitted.
    """
    dominant = profiles.filter(F.col("weight") >= DOMINANT_WEIGHT_THRESHOLD)
    hot_buckets = (
        dominant.groupBy("bucket")
        .count()
        .filter(F.col("count") > size_threshold)
        .select("bucket")
    )
    members = skew_aware_join(dominant, hot_buckets, "bucket", "left_semi")
    return materialize(
        members.groupBy("user_id").agg(collect_list("bucket").alias("crowds"))
    )


def exclude_hot_bucket_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return the pairs whose users ``a`` and ``b`` share no hot bucket."""
    joined = pairs
    for side in ("a", "b"):
        joined = skew_aware_join(
            joined,
            members.toDF(side, f"_of_{side}"),
            side,
            "left",
            lookup_rows=broadcast_size(members),
        )
    return joined.filter("arrays_overlap(_of_a, _of_b) is not true").select(
        *pairs.columns
    )


def hot_bucket_pairs(
    profile_rows: DataFrame, members: DataFrame, min_similarity: float
) -> DataFrame:
    """Return ``(user_a, user_b, sim)`` for pairs that share a hot bucket and have cosine >= `min_similarity`."""
    joined = materialize(profile_rows.join(members, "user_id")).withColumn(
        "crowd", explode("crowds")
    )
    limits = Limits.of(profile_rows)
    num_entries = F.sum(size("buckets"))
    num_blocks = ceil(
        greatest(
            num_entries / limits.task_rows, count("*") / math.sqrt(limits.task_terms)
        )
    ).cast("int")
    bucket_sizes = materialize(
        joined.groupBy("crowd").agg(
            num_blocks.alias("blocks"), (num_blocks * num_entries).alias("routed")
        )
    )
    shuffle_entries = bucket_sizes.agg(zeroifnull(F.sum("routed"))).first()[0]
    replicated = skew_aware_join(
        joined, bucket_sizes, "crowd", lookup_rows=row_count(bucket_sizes)
    ).select(
        *profile_rows.columns,
        "crowd",
        F.filter("crowds", lambda bucket: bucket < F.col("crowd")).alias("listed"),
        hash_shard(F.col("blocks"), "user_id").alias("block"),
        explode(sequence(lit(0), F.col("blocks") - 1)).alias("partner"),
    )
    replicated = replicated.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )

    def compare_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        sides = [
            tile.filter(pc.field("block") == block)
            for block in {tile[col][0].as_py() for col in ("low", "high")}
        ]
        if all(map(len, sides)):
            yield from block_matches(sides, min_similarity)

    num_tasks = min(
        max(parallelism(profile_rows), math.ceil(shuffle_entries / limits.task_rows)),
        MAX_PARTITIONS,
    )
    tiles = replicated.repartition(num_tasks, "crowd", "low", "high").groupBy(
        "crowd", "low", "high"
    )
    return tiles.applyInArrow(compare_tile, MATCHES).filter("shared = 0").drop("shared")
