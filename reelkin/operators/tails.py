"""Exact top-k and threshold dot products that use norm bounds to reduce shuffle volume.

When every grid block contains most keys, `dot_products` replicates each entry to all blocks of the other side.
This module instead orders keys from rare to common. A vector's *tail* is its suffix starting at a given
*lead* key. The dot product of two vectors equals that of their tails at their rarest shared key, and is
bounded by the product of the tails' norms. Tails are therefore joined only on their lead key, and those that
cannot reach the score threshold are pruned before the shuffle. Popular films sort last, so few tails that
start at them survive pruning.
The bound comes from prefix filtering with norms (Anastasiu and Karypis, ICDE 2014).
"""

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reelkin.functions.hashing import hash_shard
from reelkin.functions.scores import DECIMALS
from reelkin.limits import Limits, parallelism
from reelkin.operators.products import (
    PAIRS,
    SHUFFLE_COST,
    Grid,
    Workload,
    dot_products,
    key_counts,
    long_vector_ids,
)
from reelkin.operators.ranking import ranking_order, top_weights_per_key, top_per_group
from reelkin.operators.skew import MAX_PARTITIONS, skew_aware_join
from reelkin.operators.tile import (
    LEFT,
    RIGHT,
    SAFETY,
    PairFilter,
    filter_pairs,
    compute_tile_dot_products,
)
from reelkin.sources.scratch import materialize, row_count

# The total size of a vector's tails is quadratic in its length, so longer vectors fall back to the grid.
LONGEST_VECTOR = 1024
# Tiles with fewer entries than this are batched together.
BATCH_CELLS = 20_000
# Lower bound on norms, because squaring smaller weights can underflow in double precision.
TINY_NORM = 1e-150


def exceeds_replication_limit(work: Workload, keep: PairFilter, limits: Limits) -> bool:
    """Return whether the grid would replicate the average entry to more than `Limits.cell_copies` tiles."""
    return _grid_shuffle_cells(work, keep, limits) > limits.cell_copies * work.cells


def tail_dot_products(
    left: DataFrame, right: DataFrame, keep: PairFilter, work: Workload
) -> DataFrame:
    """Compute the same result as `dot_products`, using tails when shuffling them is cheaper than fetching blocks.

    ``keep`` must not combine top-k with ascending pairs, because no valid threshold exists for that case.
    """
    limits = Limits.of(left)
    left_short, left_long = _split_by_length(
        left, min(LONGEST_VECTOR, limits.task_rows)
    )
    right_short, right_long = _split_by_length(
        right, min(LONGEST_VECTOR, limits.task_rows)
    )
    keys = _shared_keys(left_short, right_short, keep)
    # Building all tails shuffles every entry, so estimate the cost on a sample of the vectors first.
    sample_step = math.ceil(work.cells / limits.task_rows) if limits.cell_copies else 1
    for step in sorted({max(sample_step, 1), 1}, reverse=True):
        in_sample = hash_shard(step, "id") == 0
        sides = _tails(left_short.filter(in_sample), keys, keep, LEFT), _tails(
            right_short.filter(in_sample), keys, keep, RIGHT
        )
        tails = _prune_tails(sides[0].union(sides[1]))
        block_counts = _block_counts_per_lead(tails, limits)
        routed_cells = (
            step * block_counts.agg(zeroifnull(F.sum("routed_cells"))).first()[0]
        )
        if (
            SHUFFLE_COST * routed_cells >= _grid_shuffle_cells(work, keep, limits)
            and limits.cell_copies
        ):
            return dot_products(left, right, keep, work=work)

    pair_dfs = [
        _multiply(skew_aware_join(tails, block_counts, "lead"), routed_cells, keep)
    ]
    if left_long is not None:
        pair_dfs.append(dot_products(left_long, right, keep).drop("rank"))
    if right_long is not None:
        pair_dfs.append(dot_products(left_short, right_long, keep).drop("rank"))
    pairs = reduce(DataFrame.unionByName, pair_dfs)
    return (
        pairs
        if keep.top is None
        else top_per_group(pairs, ["a"], ranking_order("dot", "b"), keep.top)
    )


def _grid_shuffle_cells(work: Workload, keep: PairFilter, limits: Limits) -> float:
    return Grid.fit(work, keep, limits, cores=1).routed_cells(work)


def _split_by_length(
    vectors: DataFrame, max_length: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split vectors into those with at most `max_length` entries and the rest (None if there are none)."""
    long_ids = long_vector_ids(vectors, max_length)
    if not row_count(long_ids):
        return vectors, None
    return skew_aware_join(vectors, long_ids, "id", "left_anti"), materialize(
        skew_aware_join(vectors, long_ids, "id", "left_semi")
    )


def _shared_keys(left: DataFrame, right: DataFrame, keep: PairFilter) -> DataFrame:
    """Return the keys present on both sides.

    ``terms`` is the key's number of product terms, and ``assured`` is a lower bound on its top-k right weights.
    """
    keys = (
        key_counts(left, right)
        .selectExpr("key", "1d * n_left * n_right as terms")
        .filter("terms > 0")
    )
    if keep.top is None:
        return materialize(keys.withColumn("assured", lit(0.0)))
    # Use rank k + 1, because one of the top weights may belong to the left vector itself.
    top_weights = top_weights_per_key(right.select("key", "weight"), keep.top + 1)
    lower_bounds = top_weights.filter(col("rank") > keep.top).selectExpr(
        "key", "weight as assured"
    )
    return materialize(keys.join(lower_bounds, "key", "left"))


def _tails(
    vectors: DataFrame, keys: DataFrame, keep: PairFilter, role: int
) -> DataFrame:
    """Explode vectors into tails with their ``norm``, ``size`` and ``floor`` (a left vector's score threshold)."""
    suffix_window = Window.partitionBy("id").orderBy(desc("terms"), desc("key"))
    norm = (
        sqrt(
            F.sum(col("weight") ** 2).over(
                suffix_window.rowsBetween(Window.unboundedPreceding, 0)
            )
        )
        + TINY_NORM
    )
    threshold = greatest(
        F.max(col("weight") * col("assured")) - 10.0**-DECIMALS, lit(keep.at_least)
    )
    entries = sort_array(collect_list(struct("terms", "key", "weight", "norm")))
    with_norms = skew_aware_join(vectors, keys, "key").withColumn("norm", norm)
    grouped = with_norms.groupBy("id").agg(
        (threshold * (1 - SAFETY)).alias("floor"), entries.alias("cells")
    )
    materialized = materialize(
        grouped.select("id", "floor", "cells.key", "cells.weight", "cells.norm")
    )
    return materialized.select(
        "*", posexplode("key").alias("place", "lead")
    ).selectExpr(
        f"{role} as role",
        "id",
        "floor",
        "lead",
        "norm[place] as norm",
        "size(key) - place as size",
        "slice(key, place + 1, size(key)) as keys",
        "slice(weight, place + 1, size(key)) as weights",
    )


def _when_role(role: int, value: Column) -> Column:
    return when(col("role") == role, value)


def _prune_tails(tails: DataFrame) -> DataFrame:
    """Drop tails that cannot reach the threshold with any tail on the other side that shares their lead key."""
    norm = col("norm")
    required_norm = col("floor") / col("norm")
    bounds = tails.groupBy("lead").agg(
        F.min(_when_role(LEFT, required_norm)).alias("least"),
        F.max(_when_role(RIGHT, norm)).alias("most"),
    )
    is_candidate = _when_role(LEFT, required_norm <= col("most")).otherwise(
        norm >= col("least")
    )
    return (
        skew_aware_join(tails, materialize(bounds), "lead")
        .filter(is_candidate)
        .drop("least", "most")
    )


def _block_counts_per_lead(tails: DataFrame, limits: Limits) -> DataFrame:
    """For each lead key, compute the blocks per side needed to bound tile size and the resulting shuffle volume."""
    agg_exprs = []
    for side, role in (("left", LEFT), ("right", RIGHT)):
        sizes = _when_role(role, col("size"))
        num_blocks = greatest(
            F.sum(sizes) / limits.task_rows, count(sizes) / math.sqrt(limits.task_terms)
        )
        agg_exprs += [
            F.sum(sizes).alias(f"{side}_cells"),
            ceil(num_blocks).cast("int").alias(f"{side}_blocks"),
        ]
    shuffle_size_expr = "1d * left_cells * right_blocks + 1d * right_cells * left_blocks as routed_cells"
    return materialize(
        tails.groupBy("lead")
        .agg(*agg_exprs)
        .selectExpr("lead", "left_blocks", "right_blocks", shuffle_size_expr)
    )


def _multiply(tails: DataFrame, routed_cells: float, keep: PairFilter) -> DataFrame:
    """Compute the dot products of tails that share a lead key, keeping the maximum for each pair.

    A pair can match on several lead keys. The rarest gives the full dot product, which is also the largest.
    """
    own_blocks, other_blocks = (
        expr(f"if(role = {role}, left_blocks, right_blocks)") for role in (LEFT, RIGHT)
    )
    with_blocks = tails.withColumn(
        "block", hash_shard(own_blocks, "role", "id").cast("int")
    )
    tile_id = xxhash64(
        "lead", *(expr(f"if(role = {role}, block, partner)") for role in (LEFT, RIGHT))
    )
    replicated = (
        with_blocks.withColumn("partner", explode(sequence(lit(0), other_blocks - 1)))
        .select(tile_id.alias("tile"), "role", "id", "floor", "keys", "weights")
        .withColumn("batch", pmod("tile", lit(1 + int(routed_cells / BATCH_CELLS))))
    )

    def multiply_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sum_tiles(pa.Table.from_batches(batches), keep)

    num_partitions = min(
        max(parallelism(tails), math.ceil(routed_cells / Limits.of(tails).task_rows)),
        MAX_PARTITIONS,
    )
    partial_dots = (
        replicated.repartition(num_partitions, "batch")
        .groupBy("batch")
        .applyInArrow(multiply_tiles, PAIRS)
    )
    return partial_dots.groupBy("a", "b").agg(F.max("dot").alias("dot"))


def _sum_tiles(tails: pa.Table, keep: PairFilter) -> Iterator[pa.RecordBatch]:
    """Compute the dot products for a batch of tiles, treating each tail as a separate vector.

    Tails are numbered in id order to keep tie-breaking consistent.
    """
    tails = tails.sort_by("id")
    ids = tails["id"].to_numpy()
    thresholds = tails["floor"].to_numpy()
    row_indices = pc.list_parent_indices(tails["keys"].combine_chunks())
    entries = {name: tails[name].take(row_indices) for name in ("tile", "role")}
    entries |= {
        "key": pc.list_flatten(tails["keys"]),
        "row": row_indices,
        "weight": pc.list_flatten(tails["weights"]),
    }
    by_key = pa.table(entries).group_by(["tile", "role", "key"], use_threads=False)
    segments = by_key.aggregate([("row", "list"), ("weight", "list")])
    segments = segments.rename_columns({"row_list": "ids", "weight_list": "weights"})
    for pairs in compute_tile_dot_products(
        segments.to_batches(), PairFilter(keep.top and keep.top + 1, keep.at_least)
    ):
        a, b, dots = (column.to_numpy() for column in pairs.columns)
        mask = dots >= thresholds[a]
        yield filter_pairs(
            ids[a[mask]], ids[b[mask]], dots[mask], PairFilter(pairs=keep.pairs)
        )
