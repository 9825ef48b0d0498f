"""Near-duplicate clustering from MinHash buckets, without enumerating the pairs within a bucket.

Any two members of a bucket whose full shingle sets are similar enough end up in the same connected component, and
every edge is verified on the full sets. Each step passes on only the buckets that still span several components:

1. Deduplicate identical sets.
2. Compare each member with one pivot, the smallest node in the largest number of its buckets.
3. Prune members that share too few shingles with other components to match them.
4. Compare each remaining member with the most central member of its buckets.
5. Compare the rest in tiles of bounded size, which return only spanning edges.

Steps 1 to 4 are linear, even for a huge cluster of duplicates or a passage shared by very many texts.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from reelkin.limits import Limits
from reelkin.llm.batches import changes, segment_ids
from reelkin.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from reelkin.llm.frames import find_duplicate_keys, lookup_join
from reelkin.llm.minhash import SimilarityConfig, shingle_sets
from reelkin.operators.skew import find_hot_keys, salted_join, skew_aware_join
from reelkin.sources.scratch import discard, materialize, row_count

# Per-set overhead, in shingles, used when sizing tiles. This also bounds the square overlap matrix.
SET_OVERHEAD = 1_000
SHINGLES_AT_ONCE = 2_048
# When sizing a join, each set counts as this many narrow rows.
SET_ROWS = 100


def cluster_near_duplicates(
    sketches: DataFrame,
    load_texts: Callable[[DataFrame], DataFrame],
    config: SimilarityConfig,
) -> DataFrame:
    """Return a materialized ``(node, component)`` table, labelling each component with its smallest node.

    The smallest node of each component is omitted from the rows.

    Args:
        sketches: materialized output of `minhash.sketch` with a 64-bit ``node``. Empty sets and null nodes are
            never matched.
        load_texts: returns ``(node, text)`` for a table of nodes. Only texts that share a bucket are re-read.
    """
    nodes = sketches.filter((col("size") > 0) & col("node").isNotNull()).select(
        "node", "digest", "buckets"
    )
    nodes = lookup_join(
        nodes, find_duplicate_keys(nodes, "digest", "node"), "digest", "left"
    )
    is_duplicate = coalesce(col("node") != col("first"), lit(False))
    node_buckets = nodes.filter(~is_duplicate).select(
        "node", explode("buckets").alias("bucket")
    )
    shared_buckets = find_duplicate_keys(
        node_buckets, "bucket", "node"
    ).withColumnRenamed("first", "pivot")
    members = materialize(lookup_join(node_buckets, shared_buckets, "bucket"))
    sets = materialize(
        shingle_sets(
            load_texts(members.select("node").distinct()), config.shingle_words
        )
    )

    duplicate_edges = nodes.filter(is_duplicate).select("node", "first")
    groups = connected_components(
        duplicate_edges.union(_match_to_pivots(members, sets, config.percent))
    )
    members = _unresolved_bucket_members(members.drop("pivot"), groups)
    if row_count(members):
        members = _prune_candidates(members, sets, config.percent)
    if row_count(members):
        groups = connected_components(
            groups.union(
                _match_to_pivots(members.filter("apart"), sets, config.percent)
            )
        )
        members = _unresolved_bucket_members(members.drop("apart"), groups)
    if row_count(members):
        groups = connected_components(
            groups.union(_links_in_tiles(members, groups, sets, config.percent))
        )
    discard(sets)
    return groups


def _meets_jaccard_threshold(
    common: Column | np.ndarray, size_sum: Column | np.ndarray, percent: int
) -> Column | np.ndarray:
    """Return whether the intersection size `common` is at least `percent` of the union, ``size_sum - common``."""
    return (100 + percent) * common >= percent * size_sum


def _match_to_pivots(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare each node with the most frequent ``pivot`` among its buckets, and return the verified edges."""
    pair_counts = (
        members.filter(col("node") != col("pivot"))
        .groupBy("node", "pivot")
        .agg(count("*").alias("times"))
    )
    pairs = materialize(
        pair_counts.groupBy("node").agg(
            F.min(struct(-col("times"), "pivot"))["pivot"].alias("pivot")
        )
    )
    pivots = pairs.select("pivot").distinct()
    pivot_sets = sets.toDF("pivot", "pivot_shingles")
    pivot_sets = skew_aware_join(
        pivot_sets, pivots, "pivot", "left_semi", lookup_rows=row_count(pairs)
    )
    hot_keys = find_hot_keys(
        pairs, ["pivot"], max(Limits.of(pairs).task_rows // SET_ROWS, 1)
    )
    paired_sets = salted_join(lookup_join(sets, pairs, "node"), pivot_sets, hot_keys)
    overlap = size(array_intersect("shingles", "pivot_shingles")).cast("long")
    size_sum = size("shingles").cast("long") + size("pivot_shingles")
    return paired_sets.filter(
        _meets_jaccard_threshold(overlap, size_sum, percent)
    ).select("node", "pivot")


def _unresolved_bucket_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components, each with its ``component``."""
    labelled = lookup_join(members, groups, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    unresolved_buckets = find_duplicate_keys(labelled, "bucket", "component").select(
        "bucket"
    )
    return materialize(lookup_join(labelled, unresolved_buckets, "bucket", "left_semi"))


def _prune_candidates(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the members that could still match another component, and pick a central ``pivot`` for each bucket.

    Components can overlap only on shingles that occur in more than one component. A node's count of these shared
    shingles bounds its overlap, and therefore the size of any set it can match (``reach``). ``apart`` is true when
    the member and the pivot are in different components.
    """
    unresolved_sets = lookup_join(
        sets, members.select("node", "component").distinct(), "node"
    )
    node_shingles = unresolved_sets.withColumn("size", size("shingles").cast("long"))
    node_shingles = node_shingles.select(
        "node", "component", "size", explode("shingles").alias("shingle")
    )
    # Use a shuffle join, because the shared shingles scale with text volume rather than row count.
    shared_shingles = materialize(
        find_duplicate_keys(node_shingles, "shingle", "component").select("shingle")
    )
    shared_counts = (
        node_shingles.join(shared_shingles, "shingle", "left_semi")
        .groupBy("node", "size")
        .count()
    )
    candidates = shared_counts.filter(
        100 * col("count") >= percent * col("size")
    ).select(
        "node",
        "size",
        (floor((100 + percent) * col("count") / percent) - col("size")).alias("reach"),
        (col("count") / col("size")).alias("centrality"),
    )
    members = lookup_join(members, candidates, "node")
    bucket_stats = members.groupBy("bucket").agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.max(struct("centrality", "node", "component")).alias("centre"),
        (F.min("component") < F.max("component")).alias("is_open"),
    )
    within_size_bounds = (col("least_size") <= col("reach")) & (
        col("size") <= col("most_reach")
    )
    is_cross_component = (col("component") != col("centre.component")).alias("apart")
    remaining = lookup_join(members, bucket_stats.filter("is_open"), "bucket").filter(
        within_size_bounds
    )
    return materialize(
        remaining.select(
            "bucket",
            "node",
            "size",
            col("centre.node").alias("pivot"),
            is_cross_component,
        )
    )


def _links_in_tiles(
    members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Compare all members of the buckets that share a pivot, and return spanning edges for the matches.

    Members are hash-partitioned into blocks, with separate blocks for the pivot's component. A tile is a pair of
    blocks. Pairs of blocks within the pivot's component are already connected and are skipped.
    """
    candidates = members.select("pivot", "node", "component", "size").distinct()
    candidates = lookup_join(candidates, groups.toDF("pivot", "home"), "pivot", "left")
    candidates = materialize(
        candidates.withColumn("inside", col("component") == coalesce("home", "pivot"))
    )

    def count_blocks(condition: Column) -> Column:
        total_size = F.sum(when(condition, col("size") + SET_OVERHEAD))
        return greatest(
            ceil(2 * total_size / max(Limits.of(members).task_rows, 4 * SET_OVERHEAD)),
            lit(1),
        )

    in_pivot_component = col("inside")
    n_outer = col("outer")
    n_inner = col("inner")
    block = col("block")
    block_counts = candidates.groupBy("pivot").agg(
        count_blocks(~in_pivot_component).alias("outer"),
        count_blocks(in_pivot_component).alias("inner"),
    )
    node_hash = xxhash64("node")
    block_assignments = lookup_join(candidates, block_counts, "pivot").select(
        "pivot",
        "node",
        "component",
        when(in_pivot_component, n_outer + pmod(node_hash, n_inner))
        .otherwise(pmod(node_hash, n_outer))
        .alias("block"),
        when(in_pivot_component, n_outer)
        .otherwise(n_outer + n_inner)
        .alias("partners"),
    )
    tiled_sets = (
        lookup_join(sets, block_assignments, "node")
        .withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
        .filter(col("partner") != block)
        .withColumns(
            {"low": least(block, "partner"), "high": greatest(block, "partner")}
        )
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingles = tile["shingles"].combine_chunks()
        nodes = tile["node"].to_numpy()
        sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        overlaps = _intersection_sizes(
            shingles.flatten().to_numpy(), sizes, tile["component"].to_numpy()
        )
        left, right = np.nonzero(
            np.triu(
                _meets_jaccard_threshold(overlaps, sizes[:, None] + sizes, percent), 1
            )
        )
        return build_star_edges(nodes[left], nodes[right])

    return tiled_sets.groupBy("pivot", "low", "high").applyInArrow(
        find_tile_edges, EDGE_SCHEMA
    )


def _intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, components: np.ndarray
) -> np.ndarray:
    """Compute pairwise overlaps of the concatenated sets. Exact across components, but may undercount within one."""
    order = np.argsort(shingles)
    set_ids = segment_ids(sizes)[order]
    is_first = changes(shingles[order])
    shingle_ids = np.cumsum(is_first) - 1
    is_shared = (
        np.bincount(shingle_ids, changes(components[set_ids]) & ~is_first) > 0
    )[shingle_ids]
    set_ids = set_ids[is_shared]
    is_first = is_first[is_shared]
    column_ids = (np.cumsum(is_first) - 1) % SHINGLES_AT_ONCE
    bounds = [*np.flatnonzero(is_first)[::SHINGLES_AT_ONCE], len(set_ids)]
    overlaps = np.zeros((len(sizes), len(sizes)))
    for chunk in map(slice, bounds, bounds[1:]):
        incidence = np.zeros((len(sizes), column_ids[chunk][-1] + 1), np.float32)
        incidence[set_ids[chunk], column_ids[chunk]] = 1
        overlaps += incidence @ incidence.T
    return overlaps
