"""Exact top-k and threshold dot products that prune most of the work on hot keys.

The weights of a key shared by many right vectors, such as a popular film or a shared account, are clipped at a
*ceiling* that only its few largest weights exceed. Each dot product then splits into an *excess* above the ceilings,
which is cheap to compute, and a remainder bounded by the left vector's *slack*: the dot product of its weights
and the ceilings. A pair can reach a score threshold only if its excess covers the *gap*, or threshold minus slack.
Remainders are looked up for those few candidates, and all other pairs are pruned. Left vectors that these bounds
cannot resolve move on to a pass with lower ceilings and finally fall back to `tails` or the full product, so
the result is exact. The approach follows Cao and Wang's three-phase uniform threshold algorithm (PODC 2004).
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    desc,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from reelkin.functions.hashing import SEED
from reelkin.functions.scores import DECIMALS
from reelkin.limits import Limits, are_small
from reelkin.operators.products import (
    PairFilter,
    Workload,
    as_vectors,
    dot_products,
    dot_products_for_pairs,
    key_counts,
)
from reelkin.operators.ranking import ranking_order, top_per_group
from reelkin.operators.skew import skew_aware_join
from reelkin.operators.tails import exceeds_replication_limit, tail_dot_products
from reelkin.operators.tile import SAFETY
from reelkin.sources.scratch import materialize

# Candidate pruning depths, as multiples of `Limits.prune_depth`.
DEPTH_FACTORS = [8**step for step in range(6)]
# Number of sampled weights above each ceiling.
SAMPLED_DEPTH = 16
# A pass runs only if it costs less than this fraction of the full product.
WORTHWHILE_SHARE = 0.25
# A power of two, so that dividing by it and multiplying back introduces no rounding error.
TINY_GAP = 2.0**-500


def best_dots(
    left: DataFrame,
    right: DataFrame,
    keep: PairFilter,
    discounts: DataFrame | None = None,
) -> DataFrame:
    """Compute `dot_products` for a selective `keep` filter, pruning when the key counts show it is cheaper."""
    if are_small(left, right):
        return dot_products(left, right, keep, discounts)
    limits = Limits.of(left)
    depths = [limits.prune_depth * factor for factor in DEPTH_FACTORS]
    workload, depth = _plan_next_pass(left, right, keep, depths)
    # Discounts and pair ordering constraints can each exclude a larger product from the top k.
    is_unconstrained = discounts is None and not (
        keep.top and keep.pairs == "ascending"
    )
    if (
        is_unconstrained
        and keep.top
        and (depth or exceeds_replication_limit(workload, keep, limits))
    ):
        right = _drop_excess_duplicates(right, keep.top + 1)
    pass_results = []
    while depth:
        pairs, left = _PruningPass(left, right, depth).settle(keep, discounts)
        pass_results.append(pairs)
        workload, depth = _plan_next_pass(
            left, right, keep, [d for d in depths if d > depth]
        )
    if is_unconstrained and exceeds_replication_limit(workload, keep, limits):
        return reduce(
            DataFrame.unionByName,
            pass_results,
            tail_dot_products(left, right, keep, workload),
        )
    return reduce(
        DataFrame.unionByName,
        pass_results,
        dot_products(left, right, keep, discounts, workload),
    )


def fingerprints(vectors: DataFrame) -> DataFrame:
    """Return ``(id, fingerprint)``, where the 128-bit fingerprint identifies identical vectors."""
    halves = [
        bit_xor(xxhash64(lit(half), "key", "weight")).alias(f"half{half}")
        for half in (0, 1)
    ]
    return vectors.groupBy("id").agg(struct(*halves).alias("fingerprint"))


def _drop_excess_duplicates(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep up to `max_copies` of each vector. Duplicates always tie, so only the smallest ids can reach the top k."""
    retained = top_per_group(
        fingerprints(vectors), ["fingerprint"], [col("id")], max_copies
    )
    return materialize(
        skew_aware_join(vectors, retained.select("id"), "id", "left_semi")
    )


def _plan_next_pass(
    left: DataFrame, right: DataFrame, keep: PairFilter, depths: list[int]
) -> tuple[Workload, int | None]:
    """Return the full product's workload and the smallest cost-effective depth in `depths`, or None if there is none."""
    limits = Limits.of(left)
    lookup_cost = limits.lookup_terms * (keep.top or 1)
    n_left = col("n_left").cast("double")
    n_right = col("n_right")
    costs = [
        F.sum(
            n_left
            * when(n_right > depth, 2 * depth + lookup_cost).otherwise(2 * n_right)
        )
        for depth in depths
    ]
    totals, *costs = key_counts(left, right).agg(Workload.totals(), *costs).first()
    workload = Workload(*totals)
    if workload.terms <= limits.prune_terms:
        return workload, None
    return workload, next(
        (
            d
            for d, cost in zip(depths, costs)
            if cost < WORTHWHILE_SHARE * workload.terms
        ),
        None,
    )


class _PruningPass:
    """A single pass that tries to resolve the left vectors using roughly the `depth` largest weights per key."""

    def __init__(self, left: DataFrame, right: DataFrame, depth: int):
        self.left = left
        self.right = right
        self.depth = depth
        # The choice of ceiling does not affect the result, so estimate it from the top of a sample.
        sample_depth = min(depth, SAMPLED_DEPTH)
        sample = right.select("key", "weight").sample(
            fraction=sample_depth / depth, seed=SEED
        )
        top_weights = top_per_group(sample, ["key"], [desc("weight")], sample_depth + 1)
        self.ceilings = materialize(
            top_weights.filter(col("rank") > sample_depth).selectExpr(
                "key", "weight as ceiling"
            )
        )
        self.heads = materialize(self._with_ceilings(right).filter("weight > ceiling"))

    def _with_ceilings(self, vectors: DataFrame) -> DataFrame:
        return skew_aware_join(vectors, self.ceilings, "key", "left").fillna(
            {"ceiling": 0.0}
        )

    def settle(
        self, keep: PairFilter, discounts: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the final pairs for the left vectors resolved by this pass, and the unresolved vectors."""
        gaps = self._gaps(keep, discounts)
        max_candidates = 4 * max(self.depth, keep.top or 0)
        candidates = self._candidates(
            gaps, PairFilter(max_candidates, 1.0, keep.pairs), discounts
        )
        # A candidate list at the limit may have been truncated, so its vector stays unresolved.
        truncated = candidates.filter(col("rank") == max_candidates).select("a")
        resolved = materialize(gaps.join(truncated, "a", "left_anti"))
        excess = materialize(
            skew_aware_join(candidates, resolved, "a").selectExpr(
                "a", "b", "dot * gap as dot"
            )
        )

        totals = (
            excess.union(self._remainders(excess))
            .groupBy("a", "b")
            .agg(F.sum("dot").alias("dot"))
        )
        pairs = totals.filter(col("dot") >= keep.at_least)
        if keep.top:
            pairs = top_per_group(pairs, ["a"], ranking_order("dot", "b"), keep.top)
        return pairs, materialize(
            skew_aware_join(
                self.left, resolved.selectExpr("a as id"), "id", "left_anti"
            )
        )

    def _gaps(self, keep: PairFilter, discounts: DataFrame | None) -> DataFrame:
        """Return ``(a, gap)`` for the left vectors whose score threshold exceeds their slack."""
        slack = F.sum(col("weight") * col("ceiling")).alias("slack")
        bounds = self._with_ceilings(self.left).groupBy(col("id").alias("a")).agg(slack)
        threshold = lit(keep.at_least)
        if keep.top:
            # Partial sums over the heads are lower bounds, so the k-th largest is a safe threshold.
            lower_bounds = dot_products(
                self.left,
                as_vectors(self.heads, "id", "key", "weight"),
                keep,
                discounts,
            )
            bounds = bounds.join(
                lower_bounds.filter(col("rank") == keep.top).select("a", "dot"),
                "a",
                "left",
            )
            threshold = greatest(threshold, col("dot") - 10.0**-DECIMALS)
        # With zero slack, any positive excess can qualify, so clamp the gap to a tiny positive minimum.
        gap = threshold * (1 - SAFETY) - col("slack")
        gap = when(col("slack") > 0, gap).otherwise(greatest(gap, lit(TINY_GAP)))
        return materialize(bounds.select("a", gap.alias("gap")).filter("gap > 0"))

    def _candidates(
        self, gaps: DataFrame, keep: PairFilter, discounts: DataFrame | None
    ) -> DataFrame:
        """Return the pairs whose excess is at least the gap, with the excess normalized by the gap."""
        with_gaps = skew_aware_join(self.left.withColumnRenamed("id", "a"), gaps, "a")
        left = materialize(
            as_vectors(with_gaps, "a", "key", col("weight") / col("gap"))
        )
        if discounts is not None:
            discounts = skew_aware_join(discounts, gaps, "a").selectExpr(
                "a", "b", "amount / gap as amount"
            )
        excess = as_vectors(self.heads, "id", "key", col("weight") - col("ceiling"))
        return materialize(dot_products(left, excess, keep, discounts))

    def _remainders(self, pairs: DataFrame) -> DataFrame:
        """Compute each pair's dot product with the right weights clipped to the ceilings."""
        hot_left = as_vectors(
            skew_aware_join(self.left, self.ceilings, "key"), "id", "key", "weight"
        )
        candidate_right = skew_aware_join(
            self.right, pairs.selectExpr("b as id").distinct(), "id", "left_semi"
        )
        clipped = as_vectors(
            skew_aware_join(candidate_right, self.ceilings, "key"),
            "id",
            "key",
            least("weight", "ceiling"),
        )
        return dot_products_for_pairs(pairs, hot_left, clipped)
