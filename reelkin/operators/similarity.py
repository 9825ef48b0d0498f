"""Exact cosine similarity between users, from their unit-length profiles ``(user_id, bucket, weight)``.

A neighbour is any other user with a positive cosine similarity.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    size,
    when,
    zeroifnull,
)

from reelkin.functions.hashing import hash_shard
from reelkin.functions.scores import threshold_lower_bound
from reelkin.limits import Limits, parallelism
from reelkin.operators.matches import all_matches
from reelkin.operators.products import (
    PairFilter,
    as_vectors,
    dot_products,
    dot_products_for_pairs,
)
from reelkin.operators.pruning import best_dots, fingerprints
from reelkin.operators.ranking import DEFAULT_TOP_K, rank_all
from reelkin.operators.skew import MAX_PARTITIONS, broadcast_size, skew_aware_join
from reelkin.operators.tile import SAFETY
from reelkin.sources.scratch import materialize, row_count

CLOSE_MATCH_THRESHOLD = 0.5
# Maximum length of a history that can be inlined as an array in each of its user's pair rows.
MAX_INLINE_ITEMS = 512
# Prefix filter: two histories are intersected only if they share this many of their rarest items.
MIN_PREFIX_MATCHES = 3
# Number of 64-bit words in a history's bitmap signature. Each item flips one bit.
SIGNATURE_WORDS = 4


def filter_by_users(df: DataFrame, users: DataFrame | None) -> DataFrame:
    """Filter `df` to the given distinct users and materialize it. Return `df` unchanged if `users` is None."""
    return (
        df
        if users is None
        else materialize(skew_aware_join(df, users, "user_id", "left_semi"))
    )


def user_vectors(profiles: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Convert profiles to vectors for a dot product. Filtering to `users` avoids an all-pairs comparison."""
    return as_vectors(filter_by_users(profiles, users), "user_id", "bucket", "weight")


def user_similarity(profiles: DataFrame) -> DataFrame:
    """Return ``(user_a, user_b, sim)`` for all neighbours, with ``user_a < user_b``. The output size is quadratic."""
    vectors = user_vectors(profiles)
    return dot_products(vectors, vectors, PairFilter(pairs="ascending")).toDF(
        "user_a", "user_b", "sim"
    )


def similar_pairs(
    profiles: DataFrame,
    threshold: float = CLOSE_MATCH_THRESHOLD,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of `user_similarity` with a similarity of at least `threshold`.

    Given the profiles' materialized play `counts`, the search also computes ``n_shared_items`` to avoid reshuffling
    the pairs. The column is null when a history is too large for one task; use `with_shared_items` to fill it in.
    """
    vectors = user_vectors(profiles)
    pair_filter = PairFilter(
        at_least=threshold_lower_bound(threshold), pairs="ascending"
    )
    if counts is None:
        return best_dots(vectors, vectors, pair_filter).toDF("user_a", "user_b", "sim")

    task_rows = Limits.of(counts).task_rows
    heavy_users = materialize(
        counts.groupBy("user_id")
        .count()
        .filter(F.col("count") > task_rows)
        .select("user_id")
    )
    entries = profiles.unionByName(
        counts.select("user_id", "item_id"), allowMissingColumns=True
    )
    entries = skew_aware_join(
        entries, heavy_users, "user_id", "left_anti", lookup_rows=row_count(heavy_users)
    )
    num_partitions = min(
        max(parallelism(counts), math.ceil(2 * row_count(counts) / task_rows)),
        MAX_PARTITIONS,
    )
    users = entries.repartition(num_partitions, "user_id").groupBy("user_id")
    users = users.agg(*map(collect_list, ("bucket", "weight", "item_id")))
    users = materialize(
        users.toDF("user_id", "buckets", "weights", "listed").filter(
            "size(buckets) > 0"
        )
    )
    # Coalesce makes the column non-nullable, so Spark can skip the search when filtering for null counts.
    pairs = all_matches(users, row_count(counts), pair_filter.at_least).withColumn(
        "shared", coalesce("shared", lit(0))
    )
    if row_count(heavy_users):
        heavy_pairs = best_dots(
            user_vectors(profiles, heavy_users),
            vectors,
            PairFilter(at_least=pair_filter.at_least, pairs="distinct"),
        )
        heavy_pairs = materialize(
            heavy_pairs.groupBy(least("a", "b"), greatest("a", "b"))
            .max("dot")
            .toDF(*pairs.columns[:3])
        )
        pairs = pairs.unionByName(heavy_pairs, allowMissingColumns=True)
    return pairs.withColumnRenamed("shared", "n_shared_items")


def find_neighbors(profiles: DataFrame, users: DataFrame) -> DataFrame:
    """Return ``(user_id, neighbor_id, sim)`` for every neighbour of the given users."""
    pairs = dot_products(
        user_vectors(profiles, users),
        user_vectors(profiles),
        PairFilter(pairs="distinct"),
    )
    return pairs.toDF("user_id", "neighbor_id", "sim")


def nearest_neighbors(
    profiles: DataFrame, users: DataFrame | None = None, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return ``(user_id, neighbor_id, sim, rank)`` for the `k` nearest neighbours of `users` (all users by default)."""
    pairs = best_dots(
        user_vectors(profiles, users),
        user_vectors(profiles),
        PairFilter(top=k, pairs="distinct"),
    )
    return pairs.toDF("user_id", "neighbor_id", "sim", "rank")


def cells_with_neighbors(profiles: DataFrame) -> DataFrame:
    """Return the profile entries in buckets shared by multiple users. These are exactly the users with a neighbour."""
    shared_buckets = (
        profiles.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return skew_aware_join(profiles, shared_buckets, "bucket", "left_semi")


def group_identical_profiles(profiles: DataFrame) -> DataFrame:
    """Return a materialized ``(user_id, first)`` mapping from each user to the smallest id with the same profile."""
    profile_hashes = materialize(fingerprints(user_vectors(profiles)))
    canonical_ids = profile_hashes.groupBy("fingerprint").agg(
        F.min("id").alias("first")
    )
    return materialize(
        skew_aware_join(profile_hashes, canonical_ids, "fingerprint").selectExpr(
            "id as user_id", "first"
        )
    )


def spanning_edges(
    profiles: DataFrame, threshold: float = CLOSE_MATCH_THRESHOLD
) -> DataFrame:
    """Return an edge list with the same connected components as `similar_pairs` but far fewer rows.

    Users with identical profiles are linked to the smallest id in their group, and only that user is compared.
    """
    members = group_identical_profiles(profiles)
    pairs = similar_pairs(
        filter_by_users(profiles, members.filter("user_id = first")), threshold
    )
    return pairs.drop("sim").union(
        members.filter("user_id != first").select("first", "user_id")
    )


def with_shared_items(
    pairs: DataFrame, counts: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Add ``n_shared_items`` to distinct user pairs, or fill in its nulls if the column already exists.

    Two short histories are intersected as arrays within the pair's row. If either is long, the items of the shorter
    are looked up in the longer, so that a shared account's history is never replicated across its many pairs.
    """
    if "n_shared_items" in pairs.columns:
        missing = materialize(
            pairs.filter("n_shared_items is null").drop("n_shared_items")
        )
        if not row_count(missing):
            return pairs
        return pairs.filter("n_shared_items is not null").unionByName(
            with_shared_items(missing, counts, left_col, right_col)
        )
    sizes = materialize(counts.groupBy("user_id").count())
    with_sizes = pairs
    for user_col, size_col in ((left_col, "_first"), (right_col, "_second")):
        with_sizes = skew_aware_join(
            with_sizes,
            sizes.toDF(user_col, size_col),
            user_col,
            lookup_rows=row_count(sizes),
        )
    left_is_shorter = F.col("_first") <= F.col("_second")
    inline_limit = min(MAX_INLINE_ITEMS, Limits.of(counts).task_rows)
    ordered_pairs = materialize(
        with_sizes.select(
            *pairs.columns,
            when(left_is_shorter, F.col(left_col))
            .otherwise(F.col(right_col))
            .alias("a"),
            when(left_is_shorter, F.col(right_col))
            .otherwise(F.col(left_col))
            .alias("b"),
            (greatest("_first", "_second") <= inline_limit).alias("_listed"),
        )
    )
    inline_counts = _count_shared_by_intersection(
        ordered_pairs.filter("_listed"), counts
    )
    lookup_counts = _count_shared_by_lookup(ordered_pairs.filter("not _listed"), counts)
    output_cols = [
        *pairs.columns,
        F.col("_shared").cast("long").alias("n_shared_items"),
    ]
    return inline_counts.select(output_cols).union(lookup_counts.select(output_cols))


def _count_shared_by_intersection(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    users = pairs.select(explode(array("a", "b")).alias("user_id")).distinct()
    user_items = skew_aware_join(counts, users, "user_id", "left_semi")
    histories = materialize(
        user_items.groupBy("user_id").agg(collect_list("item_id").alias("items"))
    )
    for side in ("a", "b"):
        pairs = skew_aware_join(
            pairs,
            histories.toDF(side, f"_items_{side}"),
            side,
            lookup_rows=broadcast_size(histories),
        )
    return pairs.withColumn("_shared", size(array_intersect("_items_a", "_items_b")))


def _count_shared_by_lookup(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    histories = as_vectors(counts, "user_id", "item_id", lit(1))
    shared_counts = dot_products_for_pairs(
        pairs.select("a", "b").distinct(), histories, histories
    )
    return pairs.join(shared_counts, ["a", "b"], "left").withColumn(
        "_shared", zeroifnull("dot")
    )


def overlapping_histories(
    counts: DataFrame, min_jaccard: float, min_items: int
) -> DataFrame:
    """Return ``(user_a, user_b, n_shared_items, jaccard)`` for pairs with a Jaccard similarity of at least `min_jaccard`.

    Only users with at least `min_items` items are compared. Exact bounds prune nearly all non-matching pairs,
    and the remaining candidates are verified by intersecting their full histories.
    """
    if min_jaccard <= 0:
        raise ValueError("min_jaccard must be positive")
    candidates = materialize(
        _jaccard_candidates(counts, min_jaccard * (1 - SAFETY), min_items)
    )
    overlaps = with_shared_items(candidates, counts, "user_a", "user_b")
    scored = overlaps.withColumn(
        "jaccard", expr("n_shared_items / (total - n_shared_items)")
    ).drop("total")
    return scored.filter(F.col("jaccard") >= min_jaccard)


def _rarest_items(counts: DataFrame, min_jaccard: float, min_items: int) -> DataFrame:
    """Materialize each history's prefix (its rarest items) with their ``rank``, the history's size ``n`` and its signature."""
    user_items = skew_aware_join(
        counts.select("user_id", "item_id"),
        counts.groupBy("item_id").count(),
        "item_id",
    )
    ranked = materialize(
        rank_all(user_items, ["user_id"], [F.col("count"), F.col("item_id")]).drop(
            "count"
        )
    )
    bit = f"int(pmod(xxhash64(item_id), {64 * SIGNATURE_WORDS}))"
    signature = (
        expr(
            f"bit_xor(if({bit} div 64 = {word}, shiftleft(1L, {bit} % 64), 0L)) as word{word}"
        )
        for word in range(SIGNATURE_WORDS)
    )
    histories = (
        ranked.groupBy("user_id")
        .agg(count("*").alias("n"), *signature)
        .filter(F.col("n") >= min_items)
    )
    in_prefix = F.col("rank") <= F.col("n") * (1 - min_jaccard) + MIN_PREFIX_MATCHES
    return materialize(skew_aware_join(ranked, histories, "user_id").filter(in_prefix))


def _jaccard_candidates(
    counts: DataFrame, min_jaccard: float, min_items: int
) -> DataFrame:
    """Return ``(user_a, user_b, total)``: a superset of the pairs reaching `min_jaccard`, with their summed history sizes.

    Prefix filter: if a history of `n` items shares `m` with another, the `i`-th rarest shared item is among its
    ``n - m + i`` rarest, so users only need to be joined on rare items. Bitmap filter: the Hamming distance between
    two signatures is a lower bound on the number of items in which the histories differ.
    """
    prefixes = _rarest_items(counts, min_jaccard, min_items)
    limits = Limits.of(counts)
    num_partitions = min(
        max(parallelism(prefixes), math.ceil(row_count(prefixes) / limits.task_rows)),
        MAX_PARTITIONS,
    )
    # Split the self-join into tiles for items that appear in many users' prefixes.
    block_counts = prefixes.groupBy("item_id").agg(
        ceil(count("*") / math.sqrt(limits.task_terms)).alias("blocks")
    )
    tiled = skew_aware_join(
        prefixes, block_counts.filter("blocks > 1"), "item_id", "left"
    ).fillna({"blocks": 1})
    tiled = tiled.withColumn("block", hash_shard(F.col("blocks"), "user_id"))
    tiled = tiled.selectExpr("*", "explode(sequence(0, int(blocks) - 1)) as partner")
    tile_keys = ["item_id", "row", "column"]
    overlap_ratio = min_jaccard / (1 + min_jaccard)

    def build_join_side(df: DataFrame, suffix: str, row: str, column: str) -> DataFrame:
        aliases = (
            f"{col} as {col}_{suffix}" for col in prefixes.drop("item_id").columns
        )
        return df.selectExpr(
            "item_id", f"{row} as row", f"{column} as column", *aliases
        ).repartition(num_partitions, *tile_keys)

    shorter = build_join_side(
        tiled.filter(
            F.col("rank") <= F.col("n") * (1 - 2 * overlap_ratio) + MIN_PREFIX_MATCHES
        ),
        "a",
        "block",
        "partner",
    )
    total_size = F.col("n_a") + F.col("n_b")
    min_overlap = ceil(overlap_ratio * total_size)
    hamming_distance = sum(
        expr(f"bit_count(word{word}_a ^ word{word}_b)")
        for word in range(SIGNATURE_WORDS)
    )
    prefix_matches = shorter.join(
        build_join_side(tiled, "b", "partner", "block").hint("merge"), tile_keys
    ).filter(
        expr("n_a < n_b or n_a = n_b and user_id_a < user_id_b")
        & (
            expr(
                f"least(n_a, least(n_a - rank_a, n_b - rank_b) + {MIN_PREFIX_MATCHES})"
            )
            >= min_overlap
        )
        & (hamming_distance <= total_size - 2 * min_overlap)
    )
    pair_cols = least("user_id_a", "user_id_b").alias("user_a"), greatest(
        "user_id_a", "user_id_b"
    ).alias("user_b")
    pairs = prefix_matches.groupBy(*pair_cols, total_size.alias("total")).count()
    return pairs.filter(
        F.col("count") >= least(lit(MIN_PREFIX_MATCHES), overlap_ratio * F.col("total"))
    ).drop("count")
