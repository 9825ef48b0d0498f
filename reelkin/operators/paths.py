"""Weighted sums over target -> key -> user -> item paths.

A path sum is a product of three matrices, and both multiplication orders have a quadratic step. Matching
targets with users first pairs everyone who shares a hot key. Aggregating over users first pairs each key of
a shared account with each of its items. Each cell of the middle matrix therefore uses the cheaper order:
keys common to many targets are aggregated into key-item affinities, and users with many items are matched with
the targets. Neither a popular item nor a shared account then produces more than one row per item or target.
"""

import itertools
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, xxhash64

from reelkin.concurrency import run_concurrently
from reelkin.limits import Limits, are_small, estimated_bytes
from reelkin.operators.products import (
    as_vectors,
    dot_products,
    dot_products_for_pairs,
    transposed,
)
from reelkin.operators.skew import skew_aware_join
from reelkin.sources.scratch import materialize

# A target-user match is multiplied again by all of the user's items, so it costs more than a key-item affinity.
# The cost is higher still with many targets, because each match is then sent to many item blocks.
MATCH_COST, MANY_TARGETS_MATCH_COST = 4, 24
# Roughly the number of cells in a typical user vector.
SMALL_TARGET_COUNT = 32


class Factors(NamedTuple):
    """Target and item vectors whose dot products, minus any `discounts`, equal the path sums."""

    targets: DataFrame
    items: DataFrame
    discounts: DataFrame | None = None


def path_factors(
    targets: DataFrame,
    users: DataFrame,
    audiences: DataFrame,
    exclusions: DataFrame | None = None,
) -> Factors:
    """Reduce ``targets @ users.T @ audiences.T`` to a single matrix product.

    Args:
        targets: materialized sparse vectors.
        users: materialized sparse vectors over the same keys as `targets`.
        audiences: one materialized vector per item, keyed by user.
        exclusions: ``(a, b)`` pairs with at most one user `b` per target `a`, whose paths are excluded.
    """
    spark = targets.sparkSession
    exclusion_discounts = (
        None if exclusions is None else exclusions.withColumn("amount", lit(math.inf))
    )

    def match_targets(cells: DataFrame) -> DataFrame:
        return materialize(dot_products(targets, cells, discounts=exclusion_discounts))

    if targets is not users and is_pair_count_small(targets, users):
        return Factors(as_vectors(match_targets(users), "a", "b", "dot"), audiences)

    (match_cells, affinity_cells), mask = run_concurrently(
        spark,
        lambda: _split_cells_by_cost(targets, users, audiences, exclusions),
        lambda: _disjoint_key_mask(targets, audiences),
    )
    matches, affinities = run_concurrently(
        spark,
        lambda: match_targets(match_cells),
        lambda: materialize(dot_products(transposed(affinity_cells), audiences)),
    )
    return Factors(
        targets.union(as_vectors(matches, "a", col("b").bitwiseXOR(mask), "dot")),
        as_vectors(affinities, "b", "a", "dot").union(
            audiences.withColumn("key", col("key").bitwiseXOR(mask))
        ),
        (
            None
            if exclusions is None
            else _affinity_contributions(exclusions, targets, affinity_cells, audiences)
        ),
    )


def is_pair_count_small(targets: DataFrame, users: DataFrame) -> bool:
    """Return whether even a cross join of targets and users would be small, or no larger than `users`."""
    if (
        estimated_bytes(targets) * estimated_bytes(users)
        < (Limits.of(targets).small_bytes / 10) ** 2
    ):
        return True
    return (
        are_small(targets)
        and targets.select("id").distinct().count() <= SMALL_TARGET_COUNT
    )


def _split_cells_by_cost(
    targets: DataFrame,
    users: DataFrame,
    audiences: DataFrame,
    exclusions: DataFrame | None,
) -> tuple[DataFrame, DataFrame]:
    """Split the user cells on a path into those cheaper to match and those cheaper to aggregate into affinities."""
    match_rows = targets.groupBy("key").agg(count("*").alias("match_rows"))
    affinity_rows = audiences.groupBy(col("key").alias("id")).agg(
        count("*").alias("tie_rows")
    )
    if exclusions is not None:
        # A user's contribution to item affinities must be subtracted for every target that excludes the user.
        exclusion_counts = exclusions.groupBy(col("b").alias("id")).count()
        affinity_rows = affinity_rows.join(exclusion_counts, "id", "left").selectExpr(
            "id", "tie_rows * (1 + zeroifnull(count)) as tie_rows"
        )
    with_costs = skew_aware_join(
        skew_aware_join(users, match_rows, "key"), affinity_rows, "id"
    )
    cost = MATCH_COST if are_small(targets) else MANY_TARGETS_MATCH_COST
    cells = materialize(
        with_costs.selectExpr(
            "id", "key", "weight", f"{cost} * match_rows < tie_rows as match"
        )
    )
    return cells.filter("match").drop("match"), cells.filter("not match").drop("match")


def _affinity_contributions(
    pairs: DataFrame,
    targets: DataFrame,
    affinity_cells: DataFrame,
    audiences: DataFrame,
) -> DataFrame:
    """Return ``(a, b, amount)``: the paired user's contribution, via affinities, to target `a`'s sum for item `b`."""
    user_scores = dot_products_for_pairs(
        pairs, targets, affinity_cells
    ).withColumnRenamed("b", "key")
    return skew_aware_join(audiences, user_scores, "key").selectExpr(
        "a", "id as b", "dot * weight as amount"
    )


def _disjoint_key_mask(targets: DataFrame, audiences: DataFrame) -> Column:
    """Find an XOR mask that keeps user ids from colliding with target keys, so both can share one key space."""
    user_ids = audiences.select("key").distinct()
    target_keys = targets.select("key").distinct()
    masks = (xxhash64(lit(attempt)) for attempt in itertools.count())
    return next(
        mask
        for mask in masks
        if user_ids.select(col("key").bitwiseXOR(mask)).intersect(target_keys).isEmpty()
    )
