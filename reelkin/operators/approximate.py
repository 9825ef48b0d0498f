"""Approximate neighbours and recommendations.

Cost is linear in the number of users, except for pairs within hot buckets (see `crowds`).

Neighbour search uses sort-based blocking. For each of several orderings, a few buckets are sampled from
every profile, favouring higher weights. All users share the same random values, so similar users tend
to sample the same buckets. Users are sorted by those buckets and compared exactly within fixed-size
blocks. A frequently sampled bucket therefore produces more blocks rather than larger ones.
"""

import logging
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
    try_divide,
    xxhash64,
    zeroifnull,
)

from reelkin.concurrency import run_concurrently
from reelkin.functions.hashing import SEED, hash_shard
from reelkin.functions.scores import threshold_lower_bound
from reelkin.limits import Limits, parallelism
from reelkin.operators.crowds import (
    hot_bucket_members,
    hot_bucket_pairs,
    exclude_hot_bucket_pairs,
)
from reelkin.operators.dense import flat_values, to_lists
from reelkin.operators.matches import Sets
from reelkin.operators.products import (
    PAIRS,
    PairFilter,
    as_vectors,
    dot_products,
    transposed,
)
from reelkin.operators.pruning import best_dots
from reelkin.operators.ranking import (
    DEFAULT_TOP_K,
    ranking_order,
    sample_users,
    top_per_group,
)
from reelkin.operators.scoring import Recommender, own_play_discounts, recommend
from reelkin.operators.similarity import (
    CLOSE_MATCH_THRESHOLD,
    group_identical_profiles,
    filter_by_users,
    user_vectors,
)
from reelkin.operators.skew import MAX_PARTITIONS, group_by_task, skew_aware_join
from reelkin.operators.tfidf import collect_profile_rows
from reelkin.operators.tile import filter_pairs, compute_row_thresholds
from reelkin.sources.scratch import discard, materialize, row_count

log = logging.getLogger(__name__)

# Number of users compared pairwise in each sorted block.
RUN_LENGTH = 128
# Size of the random lookup table used for each sample. Buckets equal modulo this size share an entry.
LUCK_TABLE = 1 << 16
# Number of users sampled to validate the search against exact results.
PROBE_USERS = 1_000
# Recommendations need a smaller validation sample because each user contributes many rows.
PROBE_LISTS = 256
# Maximum number of times to double the orderings before falling back to exact search for some users.
DOUBLINGS = 3
# Number of users per random group when estimating the density of the similarity graph.
GROUP_SIZE = 512


def _pairwise_cosines(profiles: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Compute pairwise cosines for a few hundred profiles, using only buckets shared by at least two of them."""
    user_idx = np.repeat(
        np.arange(len(profiles)), pc.list_value_length(profiles["buckets"]).to_numpy()
    )
    _, bucket_idx, user_counts = np.unique(
        flat_values(profiles["buckets"]), return_inverse=True, return_counts=True
    )
    column_idx = np.cumsum(user_counts > 1) - 1
    is_shared = user_counts[bucket_idx] > 1
    matrix = np.zeros((len(profiles), np.count_nonzero(user_counts > 1)))
    matrix[user_idx[is_shared], column_idx[bucket_idx[is_shared]]] = flat_values(
        profiles["weights"]
    )[is_shared]
    return matrix @ matrix.T


def _sort_keys(batch: pa.RecordBatch, ordering: int, seed: int) -> np.ndarray:
    """Sample two buckets per user, with probability proportional to weight cubed, and pack them into a sort key."""
    lengths = pc.list_value_length(batch["buckets"]).to_numpy()
    offsets = np.cumsum(lengths) - lengths
    buckets = flat_values(batch["buckets"]).astype(np.int64)
    rates = flat_values(batch["weights"]) ** 3
    keys = np.zeros(len(batch), np.int64)
    for random_values in np.random.default_rng([seed, ordering]).exponential(
        size=(2, LUCK_TABLE)
    ):
        priorities = random_values[buckets % LUCK_TABLE] / rates
        is_min = priorities == np.repeat(
            np.minimum.reduceat(priorities, offsets), lengths
        )
        keys = keys << 31 | np.maximum.reduceat(buckets * is_min, offsets)
    return keys


def _compare_in_sorted_blocks(
    rows: DataFrame, orderings: range, keep: PairFilter, seed: int
) -> DataFrame:
    """Return pairs that pass `keep`, once for each ordering that puts both users in the same block.

    If `rows` has a ``crowds`` column, pairs that share a hot bucket are excluded.
    """

    def add_sort_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.stack(
                [_sort_keys(batch, ordering, seed) for ordering in orderings], axis=1
            )
            yield batch.append_column("keys", to_lists(keys))

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), RUN_LENGTH):
                block = batch.slice(start, RUN_LENGTH)
                ids, first_indices = np.unique(
                    block["user_id"].to_numpy(), return_index=True
                )
                cosines = _pairwise_cosines(block := block.take(first_indices))
                a, b = np.nonzero(cosines >= compute_row_thresholds(cosines, keep))
                if "crowds" in block.column_names:
                    is_disjoint = Sets(block["crowds"]).shared(a, b) == 0
                    a, b = a[is_disjoint], b[is_disjoint]
                yield filter_pairs(ids[a], ids[b], cosines[a, b], keep)

    keyed = materialize(
        rows.mapInArrow(add_sort_keys, f"{rows.schema.toDDL()}, keys array<bigint>")
    )
    exploded = keyed.select(*rows.columns, posexplode("keys").alias("ordering", "key"))
    sort_cols = [
        "ordering",
        "key",
        xxhash64("user_id", col("ordering") + orderings.start),
    ]
    num_waves = math.ceil(
        row_count(rows)
        * len(orderings)
        / (Limits.of(rows).task_rows * parallelism(rows))
    )
    partitioned = exploded.repartitionByRange(
        max(num_waves, 1) * parallelism(rows), *sort_cols
    )
    return (
        partitioned.sortWithinPartitions(*sort_cols)
        .select(*rows.columns)
        .mapInArrow(compare_blocks, PAIRS)
    )


def _merge_pairs(pairs: DataFrame, keep: PairFilter, lists: int) -> DataFrame:
    """Deduplicate pairs and apply any top-k limit, scaling partitions with the number of `lists` to bound task size."""
    num_tasks = max(
        parallelism(pairs),
        math.ceil(lists * (keep.top or DEFAULT_TOP_K) / Limits.of(pairs).task_rows),
    )
    partitioned = pairs.repartition(
        min(num_tasks, MAX_PARTITIONS), *(["a"] if keep.top else ["a", "b"])
    )
    pairs = partitioned.groupBy("a", "b").agg(F.max("dot").alias("dot"))
    return (
        top_per_group(pairs, ["a"], ranking_order("dot", "b"), keep.top)
        if keep.top
        else pairs
    )


def _search_pairs(
    profiles: DataFrame,
    keep: PairFilter,
    metric: Column,
    target_ratio: float,
    orderings: int,
    seed: int,
    crowds: DataFrame | None = None,
) -> DataFrame:
    """Search for pairs ``(a, b, dot)`` until `metric` on sampled users reaches `target_ratio` of its exact value.

    Pairs that share a hot bucket in `crowds` (from `hot_bucket_members`) count as found but are not returned.
    """
    all_vectors = user_vectors(profiles)

    def filter_eligible(pairs: DataFrame) -> DataFrame:
        return pairs if crowds is None else exclude_hot_bucket_pairs(pairs, crowds)

    def compute_metric(pairs: DataFrame) -> float:
        return pairs.agg(metric).first()[0] or 0

    def compute_baseline() -> tuple[DataFrame, float]:
        users = materialize(sample_users(profiles, PROBE_USERS, seed).select("user_id"))
        exact = materialize(
            dot_products(user_vectors(profiles, users), all_vectors, keep)
        )
        return users.toDF("a"), compute_metric(filter_eligible(exact)) - (
            1 - target_ratio
        ) * compute_metric(exact)

    def deduplicate(pairs: DataFrame) -> DataFrame:
        return materialize(_merge_pairs(pairs, keep, row_count(rows) * orderings))

    rows = collect_profile_rows(profiles)
    if crowds is not None:
        rows = rows.join(crowds, "user_id", "left").withColumn(
            "crowds", coalesce("crowds", array())
        )
    rows = materialize(rows)
    (sampled_users, min_metric), matches = run_concurrently(
        profiles.sparkSession,
        compute_baseline,
        lambda: deduplicate(
            _compare_in_sorted_blocks(rows, range(orderings), keep, seed)
        ),
    )

    def meets_target(pairs: DataFrame) -> bool:
        return compute_metric(pairs.join(broadcast(sampled_users), "a")) >= min_metric

    previous = matches
    for _ in range(DOUBLINGS):
        if meets_target(matches):
            return matches
        new_matches = _compare_in_sorted_blocks(
            rows, range(orderings, 2 * orderings), keep, seed
        )
        previous, matches, orderings = (
            matches,
            deduplicate(new_matches.union(matches.drop("rank"))),
            2 * orderings,
        )
    # Users who still gained matches in the last iteration have more than the sorted blocks can find.
    unconverged = (
        matches.join(previous, ["a", "b"], "left_anti")
        .selectExpr("a as user_id")
        .distinct()
    )
    for users in (unconverged, rows.select("user_id").subtract(unconverged)):
        if meets_target(matches):
            break
        users = materialize(users)
        log.warning(
            "sorted runs fell short, so %d of %d users are searched exactly",
            row_count(users),
            row_count(rows),
        )
        matches = deduplicate(
            filter_eligible(
                best_dots(user_vectors(profiles, users), all_vectors, keep)
            ).union(matches)
        )
    return matches


def approx_neighbors(
    profiles: DataFrame,
    k: int = DEFAULT_TOP_K,
    target_ratio: float = 0.93,
    seed: int = SEED,
) -> DataFrame:
    """Return approximate nearest neighbours as ``(user_id, neighbor_id, sim, rank)``.

    Each cosine is exact, and their sum is about `target_ratio` of the sum for the true nearest neighbours.
    """
    keep = PairFilter(top=k, pairs="distinct")
    matches = _search_pairs(
        profiles, keep, F.sum("dot"), target_ratio, orderings=8, seed=seed
    )
    # Unmatched users have only rare buckets, so an exact search for them is cheap.
    unmatched = (
        profiles.select("user_id")
        .distinct()
        .join(matches.selectExpr("a as user_id"), "user_id", "left_anti")
    )
    exact_matches = dot_products(
        user_vectors(profiles, unmatched), user_vectors(profiles), keep
    )
    return matches.union(exact_matches).toDF("user_id", "neighbor_id", "sim", "rank")


def approx_pairs(
    profiles: DataFrame,
    threshold: float = CLOSE_MATCH_THRESHOLD,
    recall: float = 0.96,
    seed: int = SEED,
) -> DataFrame:
    """Return ``(user_a, user_b, sim)`` for about `recall` or more of the pairs at or above `threshold`.

    There are no false positives. Identical profiles are deduplicated before the search, and each representative's
    pairs are expanded to its whole group. Groups larger than a sorted block are searched exactly, because each
    miss would lose one pair per member.

    Sorted blocks cannot cover all pairs in a hot bucket that exceeds the block size, and each extra ordering
    replicates every profile. Hot buckets are therefore compared exactly and excluded from the approximate search.
    """
    keep = PairFilter(at_least=threshold_lower_bound(threshold), pairs="distinct")
    members = group_identical_profiles(profiles)
    representatives = materialize(
        members.groupBy(col("first").alias("user_id")).count()
    )
    deduped = filter_by_users(profiles, representatives)
    hot_members = hot_bucket_members(profiles, RUN_LENGTH)
    matches = _search_pairs(
        deduped, keep, count("*"), recall, orderings=16, seed=seed, crowds=hot_members
    )
    exact = representatives.selectExpr("user_id as a", "user_id as b", "1d as dot")
    if not (
        large_groups := representatives.filter(col("count") > RUN_LENGTH)
    ).isEmpty():
        exact = materialize(
            exact.union(
                best_dots(
                    user_vectors(deduped, large_groups), user_vectors(deduped), keep
                )
            )
        )
    matches = matches.union(exclude_hot_bucket_pairs(exact, hot_members))

    edges = matches.union(matches.select("b", "a", "dot").filter("a != b"))
    edges = materialize(
        as_vectors(
            edges.groupBy("a", "b").agg(F.max("dot").alias("dot")), "a", "b", "dot"
        )
    )
    # Expand groups to their members with a matrix product, which spreads large groups across tasks.
    membership = as_vectors(members, "user_id", "first", lit(1))
    user_group_sims = materialize(
        as_vectors(dot_products(membership, edges), "a", "b", "dot")
    )
    pairs = dot_products(
        user_group_sims, membership, PairFilter(pairs="ascending")
    ).toDF("user_a", "user_b", "sim")
    if not row_count(hot_members):
        return pairs
    log.warning(
        "%d users are in crowds that outgrow the sorted runs, and are searched exactly",
        row_count(hot_members),
    )
    return pairs.union(
        hot_bucket_pairs(
            collect_profile_rows(
                filter_by_users(profiles, hot_members.select("user_id"))
            ),
            hot_members,
            keep.at_least,
        )
    )


def approx_recommend(
    model: Recommender,
    k: int = DEFAULT_TOP_K,
    depth: int = 64,
    recall: float = 0.88,
    seed: int = SEED,
) -> DataFrame:
    """Return ``(user_id, item_id, rank)`` for all users, scoring only the top items in each bucket.

    Starts with `depth` items per bucket and increases it until sampled users reach the target `recall` against
    their exact recommendations. Estimates are lower bounds, so every returned item has a positive true score.
    """
    all_vectors = user_vectors(model.profiles)
    users = materialize(
        sample_users(model.profiles, PROBE_LISTS, seed).select("user_id")
    )
    sample_vectors = user_vectors(model.profiles, users)
    exact = materialize(
        recommend(model, users, k).selectExpr("user_id as a", "item_id as b")
    )
    while True:
        top_items = materialize(
            dot_products(
                transposed(all_vectors), model.audiences(), PairFilter(top=depth)
            )
        )
        item_vectors = as_vectors(top_items, "b", "a", "dot")
        approx = dot_products(
            sample_vectors,
            item_vectors,
            PairFilter(top=k),
            own_play_discounts(model.counts, users),
        )
        num_matches = skew_aware_join(
            approx, exact, ["a", "b"], lookup_rows=PROBE_LISTS * k
        ).count()
        if (
            num_matches >= recall * row_count(exact)
            or top_items.filter(col("rank") == depth).isEmpty()
        ):
            break
        discard(top_items)
        depth *= 4
    recommendations = dot_products(
        all_vectors, item_vectors, PairFilter(top=k), own_play_discounts(model.counts)
    )
    return recommendations.selectExpr("a as user_id", "b as item_id", "rank")


def estimate_similarity_distribution(
    rows: DataFrame, thresholds_pct: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Estimate the fraction of user pairs above each similarity threshold, as ``(threshold_pct, share)``.

    Users are hashed into groups of about `GROUP_SIZE`, and pairs are counted within each group. Every pair
    is equally likely to be sampled, and the result is exact when there is only one group.
    """
    num_groups = max(1, math.ceil(rows.count() / GROUP_SIZE))
    percents = list(thresholds_pct)

    def count_pairs(group: pa.Table) -> pa.Table:
        cosines = _pairwise_cosines(group)[np.triu_indices(len(group), 1)]
        counts_above = [
            int(np.count_nonzero(cosines > percent / 100)) for percent in percents
        ]
        return pa.table(
            {
                "percent": percents,
                "above": counts_above,
                "pairs": [len(cosines)] * len(percents),
            }
        )

    counts = group_by_task(
        rows, hash_shard(num_groups, "user_id", lit(seed)), num_groups
    ).applyInArrow(count_pairs, "percent bigint, above bigint, pairs bigint")
    zero_counts = rows.sparkSession.range(1).select(
        explode(lit(percents)), lit(0), lit(0)
    )
    share = zeroifnull(try_divide(F.sum("above"), F.sum("pairs"))).alias("share")
    return (
        counts.union(zero_counts)
        .groupBy(col("percent").cast("int").alias("threshold_pct"))
        .agg(share)
    )
