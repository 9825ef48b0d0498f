"""Top-k scores summed over target -> key -> user -> item paths, for a small number of distinct keys.

The full key-item affinity matrix is many times larger than the plays table, so it is never materialized.
Items are hash-partitioned so that each partition's plays fit in a task, and each viewer's vector is sent once to
every partition with an item they played. A task computes affinities for one item block at a time and scores a band
of targets against them. The most viewed items are processed first, with their affinities aggregated map-side. This
spreads their large audiences across tasks and gives each target a score threshold for pruning task output.
"""

import math
from collections.abc import Iterator
from functools import cached_property, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    greatest,
    lit,
    zeroifnull,
)

from reelkin.concurrency import run_concurrently
from reelkin.functions.hashing import hash_shard
from reelkin.functions.scores import DECIMALS
from reelkin.limits import Limits, parallelism
from reelkin.operators.blocks import (
    BAND_BLOCKS,
    iter_chunks,
    each_with_each,
    packed_blocks,
    deserialize_blocks,
)
from reelkin.operators.item_tile import (
    all_items,
    top_items_in_partition,
    best_targets,
    iter_item_blocks,
    partial_affinities,
    sum_affinities,
)
from reelkin.operators.paths import is_pair_count_small
from reelkin.operators.products import (
    MIN_TASK_TERMS,
    PAIRS,
    PairFilter,
    as_vectors,
    dot_products,
)
from reelkin.operators.ranking import ranking_order, top_k_rows, top_per_group
from reelkin.operators.skew import skew_aware_join
from reelkin.operators.tile import SAFETY, SMALLEST_POSITIVE
from reelkin.sources.scratch import materialize, row_count

# Maximum key count for which slots are encoded as 16-bit integers.
SHORT_KEYS = 2**15
# Above this key count, the affinities of a single group of items would overload a task.
MAX_KEYS = 2**19
# An affinity is a single double, so this many count as one row of a task's budget.
TIES_PER_ROW = 24
# Maximum number of scoring waves. Only one wave's replicated viewer vectors are on disk at a time.
WAVES = 4


class ItemBlocks:
    """Find the largest entries of ``targets @ users.T @ audiences.T``, given materialized `path_factors` inputs.

    Every search accepts `own` plays as ``(a, viewer, share)``, with at most one row per target `a`. That share of
    the viewer's plays is subtracted from the target's scores. An infinite share excludes the viewer's items.
    """

    def __init__(
        self,
        targets: DataFrame,
        users: DataFrame,
        audiences: DataFrame,
        slots: DataFrame,
    ):
        self.targets = targets
        self.users = users
        self.audiences = audiences
        self.slots = slots
        self.limits = Limits.of(targets)

    @classmethod
    def if_suited(
        cls, targets: DataFrame, users: DataFrame, audiences: DataFrame
    ) -> "ItemBlocks | None":
        """Return an instance, or None if the targets have too many keys or comparing them to all users is cheaper."""
        if targets is not users and is_pair_count_small(targets, users):
            return None
        keys = top_k_rows(targets.select("key").distinct(), [col("key")], MAX_KEYS + 1)
        slots = materialize(keys.selectExpr("key", "rank - 1 as slot"))
        return (
            cls(targets, users, audiences, slots)
            if row_count(slots) <= MAX_KEYS
            else None
        )

    def best_items(
        self, k: int, own: DataFrame | None = None, owed: DataFrame | None = None
    ) -> DataFrame:
        """Return the top `k` items `b` for each target `a`, as ``(a, b, dot, rank)``.

        Args:
            owed: audience entries for the viewers in `own`, with the weights to subtract instead of their plays.
        """
        # Materialize the results: they are far smaller than the viewer vectors, which would accumulate across batches and models.
        return materialize(self._best(k, own, for_items=False, owed=owed))

    def best_targets(self, k: int, own: DataFrame | None = None) -> DataFrame:
        """Return the top `k` targets `b` for each item `a`, as ``(a, b, dot, rank)``."""
        return self._best(k, own, for_items=True)

    def all_items(self, own: DataFrame | None = None) -> DataFrame:
        """Return ``(a, b, dot)`` for each target `a` and item `b` with a positive score. The output is not shuffled."""
        return self._best(None, own, for_items=False)

    def _best(
        self,
        k: int | None,
        own: DataFrame | None,
        for_items: bool,
        owed: DataFrame | None = None,
    ) -> DataFrame:
        audience_sizes = materialize(self.audiences.groupBy("id").count())
        most_viewed = audience_sizes.orderBy(desc("count"), "id").limit(
            2 * self.limits.prune_depth + (k or 0)
        )
        hot_items = materialize(
            most_viewed.union(
                audience_sizes.filter(col("count") > self.limits.task_rows)
            ).select("id")
        )
        hot_scores, (num_items, num_plays), num_target_entries = run_concurrently(
            audience_sizes.sparkSession,
            lambda: materialize(self._among(hot_items, k, own, for_items, owed)),
            lambda: audience_sizes.join(hot_items, "id", "left_anti")
            .agg(count("*"), F.sum("count"))
            .first(),
            lambda: row_count(self.targets),
        )
        if not num_items or not num_target_entries:
            return hot_scores

        num_keys = row_count(self.slots)
        task_rows = self.limits.task_rows
        cores = parallelism(audience_sizes)
        min_partitions = min(cores, num_items * num_keys / MIN_TASK_TERMS)
        items_per_block = max(1, TIES_PER_ROW * task_rows // num_keys)
        # More keys mean fewer items per block. Use more blocks per partition, as each extra partition replicates viewers.
        items_per_partition = BAND_BLOCKS * max(
            items_per_block, TIES_PER_ROW * task_rows // SHORT_KEYS
        )
        num_partitions = math.ceil(
            max(num_items / items_per_partition, num_plays / task_rows, min_partitions)
        )
        num_target_blocks = math.ceil(num_target_entries / task_rows)
        # Each band recomputes all affinities, so use only enough bands to fit in memory and occupy idle cores.
        num_bands = min(
            num_target_blocks,
            max(math.ceil(num_target_blocks / BAND_BLOCKS), cores // num_partitions),
        )
        tail_audiences = skew_aware_join(self.audiences, hot_items, "id", "left_anti")
        kth_scores = (
            hot_scores.limit(0)
            if for_items or k is None
            else hot_scores.filter(col("rank") == k)
        )
        targets = self._target_rows(kth_scores, own, num_target_blocks)

        def sort_by_length_desc(block: pa.Table) -> pa.Table:
            return block.take(
                pc.array_sort_indices(
                    pc.list_value_length(block["slots"]), order="descending"
                )
            )

        def score_partition(
            partition: pa.Table, band: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            blocks = iter_item_blocks(partition, items_per_block)
            if k is None:
                return (
                    batch
                    for block in blocks
                    for batch in all_items(block, deserialize_blocks(band), num_keys)
                )
            if for_items:
                return (
                    batch
                    for block in blocks
                    for batch in best_targets(
                        block, deserialize_blocks(band), num_keys, k
                    )
                )
            return top_items_in_partition(
                blocks, deserialize_blocks(band), num_keys, k, task_rows
            )

        num_waves = (
            1
            if for_items or k is None
            else min(
                WAVES, num_partitions, math.ceil(num_partitions * num_bands / cores)
            )
        )
        partitions_per_wave = math.ceil(num_partitions / num_waves)
        target_bands = packed_blocks(
            materialize(targets) if num_waves > 1 else targets,
            num_target_blocks,
            num_bands,
            sort_by_length_desc,
        )

        def score_items(audiences: DataFrame) -> DataFrame:
            viewers = self._viewers(
                audiences, num_plays // num_waves, partitions_per_wave, owed
            )
            return each_with_each(
                viewers,
                target_bands,
                (partitions_per_wave, num_bands),
                score_partition,
                PAIRS,
            )

        if num_waves == 1:
            tail_scores = score_items(tail_audiences)
        else:
            wave_id = hash_shard(num_waves, lit(num_waves), "id")
            tail_scores = reduce(
                DataFrame.union,
                (
                    materialize(score_items(tail_audiences.filter(wave_id == i)))
                    for i in range(num_waves)
                ),
            )
        if k is None:
            return hot_scores.union(tail_scores)
        return top_per_group(
            hot_scores.drop("rank").union(tail_scores),
            ["a"],
            ranking_order("dot", "b"),
            k,
        )

    def _among(
        self,
        items: DataFrame,
        k: int | None,
        own: DataFrame | None,
        for_items: bool,
        owed: DataFrame | None,
    ) -> DataFrame:
        """Compute results for a subset of `items` whose affinities are small enough to materialize."""
        audiences = materialize(
            skew_aware_join(self.audiences, items, "id", "left_semi")
        )
        affinities = materialize(self._ties(audiences))
        discounts = None
        if own is not None:
            plays = (
                audiences
                if owed is None
                else materialize(skew_aware_join(owed, items, "id", "left_semi"))
            )
            own_plays = skew_aware_join(
                own,
                plays.toDF("b", "viewer", "plays"),
                "viewer",
                lookup_rows=row_count(plays),
            )
            pair_cols = ("b as a", "a as b") if for_items else ("a", "b")
            discounts = own_plays.selectExpr(*pair_cols, "share * plays as amount")
        operands = (
            (affinities, self.targets) if for_items else (self.targets, affinities)
        )
        return dot_products(*operands, PairFilter(top=k), discounts)

    def _ties(self, audiences: DataFrame) -> DataFrame:
        """Compute key affinity vectors for a few items, aggregating map-side to avoid replicating viewer vectors."""
        num_keys = row_count(self.slots)
        items_per_block = max(
            1, TIES_PER_ROW * self.limits.task_rows // max(num_keys, 1)
        )

        def compute_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for viewers in iter_chunks(batches):
                for block in iter_item_blocks(viewers, items_per_block):
                    yield from partial_affinities(block, num_keys)

        def merge_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield sum_affinities(batches, num_keys)

        viewers = self._viewers(audiences, row_count(audiences), 1, None)
        partials = viewers.mapInArrow(
            compute_partials, "id bigint, slots array<int>, weights array<double>"
        )
        partials_by_item = partials.repartition(parallelism(partials), "id").groupBy(
            "id"
        )
        affinities = partials_by_item.applyInArrow(
            merge_partials, "id bigint, slot bigint, weight double"
        )
        return as_vectors(
            affinities.join(broadcast(self.slots), "slot"), "id", "key", "weight"
        )

    @cached_property
    def _user_rows(self) -> DataFrame:
        num_tasks = max(
            parallelism(self.users),
            math.ceil(row_count(self.users) / self.limits.task_rows),
        )
        return materialize(self._in_rows(self.users, num_tasks))

    def _in_rows(self, vectors: DataFrame, num_tasks: int) -> DataFrame:
        """Aggregate each vector into an ``(id, slots, weights)`` row, keeping only keys present in the targets."""
        slot = col("slot").cast(
            "smallint" if row_count(self.slots) <= SHORT_KEYS else "int"
        )
        entries = vectors.join(broadcast(self.slots), "key").select(
            "id", slot, "weight"
        )
        agg_exprs = collect_list("slot").alias("slots"), collect_list("weight").alias(
            "weights"
        )
        return entries.repartition(num_tasks, "id").groupBy("id").agg(*agg_exprs)

    def _viewers(
        self,
        audiences: DataFrame,
        plays: int,
        num_partitions: int,
        owed: DataFrame | None,
    ) -> DataFrame:
        """Group plays by user and item partition (``part``), and join each group to the user's vector."""
        num_tasks = max(
            parallelism(audiences),
            math.ceil((plays + row_count(self.users)) / self.limits.task_rows),
        )
        entries = audiences.selectExpr("key as id", "id as item", "weight").repartition(
            num_tasks, "id"
        )
        agg_exprs = [
            collect_list("item").alias("items"),
            collect_list("weight").alias("plays"),
        ]
        if owed is not None:
            discounts = owed.selectExpr("key as id", "id as item", "weight as amount")
            entries = skew_aware_join(
                entries, discounts, ["id", "item"], "left", lookup_rows=row_count(owed)
            )
            agg_exprs.append(collect_list(zeroifnull("amount")).alias("owed"))
        user_plays = entries.groupBy(
            "id", hash_shard(num_partitions, "item").alias("part")
        ).agg(*agg_exprs)
        return user_plays.join(
            self._user_rows.repartition(num_tasks, "id").hint("merge"), "id"
        )

    def _target_rows(
        self, kth_scores: DataFrame, own: DataFrame | None, blocks: int
    ) -> DataFrame:
        """Return each target with its ``block``, `own` plays and a score threshold (``floor``) from `kth_scores`."""
        rows = self._in_rows(self.targets, max(blocks, parallelism(kth_scores)))
        rows = rows.join(kth_scores.selectExpr("a as id", "dot"), "id", "left")
        if own is None:
            rows = rows.selectExpr("*", "0L as viewer", "0d as share")
        else:
            rows = rows.join(own.withColumnRenamed("a", "id"), "id", "left")
        min_score = greatest(
            col("dot") * (1 - SAFETY) - 10.0**-DECIMALS, lit(SMALLEST_POSITIVE)
        ).alias("floor")
        discount_cols = (zeroifnull(name).alias(name) for name in ("viewer", "share"))
        return rows.select(
            "id",
            min_score,
            *discount_cols,
            "slots",
            "weights",
            hash_shard(blocks, "id").alias("block")
        )
