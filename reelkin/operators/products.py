"""Dot products between two tables of sparse vectors, without emitting a row for each pair that shares a key.

Cosine similarities, item scores and co-viewing counts are all such products. The naive plan, a join on the key
followed by a sum, emits one row per multiplication, and a key shared by a third of the vectors makes
that quadratic within one task. Instead, the vectors of each side are hash-partitioned into blocks of bounded size.
An equi-join on the key routes each cell to the tiles (pairs of blocks) in which its key has a match.
This spreads a hot key across all tiles and never pairs blocks with no key in common. Each task aggregates
its own tiles and emits only the requested pairs. When there are many tiles and all are active, that
join would shuffle each cell once per tile, so the blocks are written once and fetched whole instead.

A table of vectors has one ``(id, key, weight)`` row for each positive value.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    struct,
)

from reelkin.functions.hashing import hash_shard
from reelkin.limits import Limits, are_small, estimated_bytes, parallelism
from reelkin.operators.blocks import (
    BAND_BLOCKS,
    band_count,
    each_with_each,
    map_blocks,
    packed_blocks,
    deserialize_blocks,
)
from reelkin.operators.ranking import ranking_order, top_weights_per_key, top_per_group
from reelkin.operators.skew import MAX_PARTITIONS, group_by_task, skew_aware_join
from reelkin.operators.tile import (
    CANCELLED,
    DISCOUNT,
    LEFT,
    RIGHT,
    PairFilter,
    as_segments,
    compute_band_dot_products,
    merge_top_k,
    compute_tile_dot_products,
    with_thresholds,
)
from reelkin.sources.scratch import materialize, row_count

# Below this many multiplications or input bytes, the overhead of another task outweighs the gain.
MIN_TASK_TERMS = 100_000
MIN_TASK_BYTES = 50_000
# Up to this many tiles, replicating cells to each tile writes about as little data as packing blocks.
FEW_TILES = 16
# Approximate cost of a cell's shuffle write, relative to fetching it as part of a block.
SHUFFLE_COST = 32
PAIRS = "a bigint, b bigint, dot double"


def as_vectors(
    cells: DataFrame, id_col: str, key: str | Column, weight: str | Column
) -> DataFrame:
    """Convert a table of distinct cells to one sparse vector per value of `id_col`."""
    renamed = cells.select(id_col, key, weight).toDF("id", "key", "weight")
    return renamed.selectExpr(
        "bigint(id) as id", "bigint(key) as key", "double(weight) as weight"
    )


def transposed(vectors: DataFrame) -> DataFrame:
    """Transpose the matrix by swapping ids and keys, without a shuffle."""
    return vectors.selectExpr("key as id", "id as key", "weight")


@dataclass(frozen=True)
class Workload:
    """Size statistics for a matrix product.

    Attributes:
        keys: number of distinct keys across both sides.
        cells: number of cells across both sides.
        left_cells: number of left cells whose key also appears on the right.
        right_cells: number of right cells whose key also appears on the left.
        terms: number of multiplications.
    """

    keys: int
    cells: int
    left_cells: int
    right_cells: int
    terms: float

    @staticmethod
    def totals() -> Column:
        """Return an aggregate over `key_counts` that computes the fields in declaration order."""
        exprs = (
            "n_left + n_right",
            "if(n_right > 0, n_left, 0)",
            "if(n_left > 0, n_right, 0)",
            "1d * n_left * n_right",
        )
        return struct(
            F.count("*"), *(F.expr(f"coalesce(sum({expr}), 0)") for expr in exprs)
        )

    @classmethod
    def of(cls, left: DataFrame, right: DataFrame) -> "Workload":
        return cls(*key_counts(left, right).agg(cls.totals()).first()[0])


def key_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count the cells per key on each side, returning ``(key, n_left, n_right)``."""
    sides = left.selectExpr("key", "true as is_left").union(
        right.selectExpr("key", "false as is_left")
    )
    return sides.groupBy("key").agg(
        count_if("is_left").alias("n_left"), count_if(~col("is_left")).alias("n_right")
    )


@dataclass(frozen=True)
class Grid:
    """Partitioning of a product: the number of hash blocks per side and of tasks that process the tiles."""

    left_blocks: int
    right_blocks: int
    tasks: int

    @classmethod
    def fit(
        cls, work: Workload, keep: PairFilter, limits: Limits, cores: int
    ) -> "Grid":
        """Return the coarsest grid that bounds each task's cells and multiplications and uses all cores."""
        min_tasks = max(
            work.terms / limits.task_terms, min(cores, work.terms / MIN_TASK_TERMS), 1
        )
        left = max(1, math.ceil(work.left_cells / limits.task_rows))
        right = max(1, math.ceil(work.right_cells / limits.task_rows))
        left, right = _refine_block_sizes(
            left, right, work.left_cells, work.right_cells, min_tasks, keep
        )
        if left * right > cores:
            # Tiles run in waves of one per core, so a partial last wave leaves cores idle.
            right = math.ceil(left * right / cores) * cores // left
        # When few pairs share a key, most tiles are nearly empty and one task processes many of them.
        return cls(
            left,
            right,
            min(left * right, math.ceil(max(min_tasks, work.terms / limits.task_rows))),
        )

    @classmethod
    def for_small(cls, left: DataFrame, right: DataFrame, keep: PairFilter) -> "Grid":
        """Return a grid of up to one tile per core, for tables too small to justify computing statistics."""
        sizes = estimated_bytes(left), estimated_bytes(right)
        block_counts = _refine_block_sizes(
            1, 1, *sizes, min(parallelism(left), sum(sizes) / MIN_TASK_BYTES), keep
        )
        return cls(*block_counts, math.prod(block_counts))

    def routed_cells(self, work: Workload) -> float:
        """Return an upper bound on the number of cell copies sent to all tiles."""
        copies = (
            work.left_cells * self.right_blocks,
            work.right_cells * self.left_blocks,
        )
        return sum(min(count, work.terms) for count in copies)

    def block(self, role: int, id_col: str) -> Column:
        # Hash the two sides differently; otherwise a table's self-matches would be concentrated in a few tiles.
        return hash_shard(
            self.left_blocks if role == LEFT else self.right_blocks, lit(role), id_col
        )

    def tile(self, left_block: Column, right_block: Column) -> Column:
        return (left_block.cast("long") * self.right_blocks + right_block).alias("tile")


def _refine_block_sizes(
    left: int,
    right: int,
    left_size: float,
    right_size: float,
    min_tiles: float,
    keep: PairFilter,
) -> tuple[int, int]:
    """Halve whichever side's blocks are larger until there are at least `min_tiles` tiles, minimizing data movement."""
    # Each additional right block also emits another top-k list for every left vector.
    left_size *= keep.top or 1
    while left * right < min_tiles:
        if left_size / left > right_size / right:
            left *= 2
        else:
            right *= 2
    return left, right


def dot_products(
    left: DataFrame,
    right: DataFrame,
    keep: PairFilter = PairFilter(),
    discounts: DataFrame | None = None,
    work: Workload | None = None,
) -> DataFrame:
    """Return ``(a, b, dot)`` for the pairs of left vector `a` and right vector `b` that pass the `keep` filter.

    With ``keep.top`` the result also has a ``rank`` column. Both sides are read several times, so they
    should be scans of materialized tables.

    Args:
        discounts: ``(a, b, amount)`` rows, at most one per pair, subtracted before `keep` is applied.
            An infinite amount excludes the pair.
        work: size statistics for the product, if the caller has already computed them.
    """
    if work is None and are_small(left, right):
        grid = Grid.for_small(left, right, keep)
        pairs = _multiply(
            _replicate_to_all_blocks(left, right, grid), grid, keep, discounts
        )
    else:
        work = work or Workload.of(left, right)
        may_have_long_vectors = (
            min(work.left_cells, work.right_cells, work.keys)
            > Limits.of(left).task_rows
        )
        pairs = (
            _multiply_with_long_vectors if may_have_long_vectors else _multiply_tiled
        )(left, right, keep, discounts, work)
    return (
        pairs
        if keep.top is None
        else top_per_group(pairs, ["a"], ranking_order("dot", "b"), keep.top)
    )


def _multiply_tiled(
    left: DataFrame,
    right: DataFrame,
    keep: PairFilter,
    discounts: DataFrame | None,
    work: Workload,
) -> DataFrame:
    grid = Grid.fit(work, keep, Limits.of(left), parallelism(left))
    if _should_use_whole_blocks(left, right, grid, work):
        return _multiply_whole_blocks(left, right, grid, keep, discounts, work)
    return _multiply(
        _to_blocks_with_key(left, right, grid, work), grid, keep, discounts
    )


def _should_use_whole_blocks(
    left: DataFrame, right: DataFrame, grid: Grid, work: Workload
) -> bool:
    """Return whether there are many active tiles and no vector is so long that its block would overload a task."""
    num_tiles = grid.left_blocks * grid.right_blocks
    max_length = BAND_BLOCKS * Limits.of(left).task_rows
    fetched_cells = (
        work.left_cells * grid.right_blocks + work.right_cells * grid.left_blocks
    )
    cost = 2 * (work.left_cells + work.right_cells) + fetched_cells / SHUFFLE_COST
    if (
        not FEW_TILES < num_tiles <= BAND_BLOCKS * MAX_PARTITIONS
        or cost > grid.routed_cells(work)
    ):
        return False
    return work.keys <= max_length or not any(
        row_count(long_vector_ids(side, max_length)) for side in (left, right)
    )


def _multiply_whole_blocks(
    left: DataFrame,
    right: DataFrame,
    grid: Grid,
    keep: PairFilter,
    discounts: DataFrame | None,
    work: Workload,
) -> DataFrame:
    """Multiply each left block by bands of right blocks, producing one result list per left vector and band."""
    if keep.top:
        # A task buffers the top-k lists of its left block, so they count toward its row limit.
        top_k_rows = left.agg(approx_count_distinct("id")).first()[0] * keep.top
        grid = replace(
            grid,
            left_blocks=max(
                grid.left_blocks, math.ceil(top_k_rows / Limits.of(left).task_rows)
            ),
        )
    cells = _prune_unmatched_cells(left, right, grid, work)
    left_cells, right_cells = (
        cells.filter(col("role") == role) for role in (LEFT, RIGHT)
    )
    if discounts is not None:
        discount_cells = as_vectors(discounts, "b", "a", "amount").withColumn(
            "role", lit(DISCOUNT)
        )
        left_cells = left_cells.unionByName(
            discount_cells.withColumn("block", grid.block(LEFT, "key"))
        )

    def multiply_band(band: pa.Table, block: pa.Table) -> Iterator[pa.RecordBatch]:
        return compute_band_dot_products(
            *deserialize_blocks(block), deserialize_blocks(band), keep
        )

    num_bands = band_count(grid.right_blocks, grid.left_blocks, parallelism(left))
    pairs = each_with_each(
        packed_blocks(right_cells, grid.right_blocks, num_bands, as_segments),
        packed_blocks(
            left_cells,
            grid.left_blocks,
            grid.left_blocks,
            _choose_left_layout(right, keep, work),
        ),
        (num_bands, grid.left_blocks),
        multiply_band,
        PAIRS,
    )
    return (
        _one_list_each(pairs, grid, keep.top, top_k_rows * num_bands)
        if keep.top
        else pairs
    )


def _choose_left_layout(
    right: DataFrame, keep: PairFilter, work: Workload
) -> Callable[[pa.Table], pa.Table]:
    """Return the layout function for left blocks.

    When keys are few and frequent, their largest weights give each top-k list a score threshold.
    Without a threshold, every band emits a full list for every vector.
    """
    if not keep.top or work.keys * (keep.top + 1) > min(
        Limits.of(right).broadcast_rows, work.right_cells / 2
    ):
        return as_segments
    # Take one extra, because one of the top weights may be the left vector's own.
    top_weights = top_weights_per_key(right, keep.top + 1)
    broadcast_weights = right.sparkSession.sparkContext.broadcast(
        as_segments(top_weights.withColumn("role", lit(RIGHT)).toArrow())
    )
    return lambda block: with_thresholds(
        as_segments(block), broadcast_weights.value, keep
    )


def _one_list_each(pairs: DataFrame, grid: Grid, top: int, rows: int) -> DataFrame:
    """Merge about `rows` candidate rows into the `top` pairs for each left vector.

    Every band may emit a list for a vector, so the candidates can be larger than the input. They are shuffled as
    packed blocks to as many tasks as needed, and only the merged lists are sorted row by row.
    """
    # Subdividing the left blocks, rather than rehashing them, keeps each task's output in a few large chunks.
    num_blocks = grid.left_blocks * max(
        1, math.ceil(rows / (grid.left_blocks * Limits.of(pairs).task_rows))
    )
    block = replace(grid, left_blocks=num_blocks).block(LEFT, "a")

    def merge(candidates: pa.Table) -> pa.Table:
        return pa.table(merge_top_k(candidates.drop_columns("block").to_batches(), top))

    return map_blocks(pairs.withColumn("block", block), num_blocks, merge, PAIRS)


def _multiply(
    segments: DataFrame, grid: Grid, keep: PairFilter, discounts: DataFrame | None
) -> DataFrame:
    """Route each segment to the tile for its ``block`` and ``partner`` block, then compute dot products per tile."""
    blocks = (F.expr(f"if(role = {role}, block, partner)") for role in (LEFT, RIGHT))
    routed = segments.select(grid.tile(*blocks), "role", "key", "ids", "weights")
    if discounts is not None:
        routed = routed.unionByName(_route_discounts(discounts, grid))

    def multiply_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return compute_tile_dot_products(batches, keep)

    return group_by_task(routed, col("tile") % grid.tasks, grid.tasks).applyInArrow(
        multiply_tiles, PAIRS
    )


def _assign_blocks(left: DataFrame, right: DataFrame, grid: Grid) -> DataFrame:
    left, right = (
        cells.select(
            "id",
            "key",
            "weight",
            lit(role).alias("role"),
            grid.block(role, "id").alias("block"),
        )
        for cells, role in ((left, LEFT), (right, RIGHT))
    )
    return left.union(right)


def _build_segments(cells: DataFrame) -> DataFrame:
    """Collect each block's cells into one row per key. Block size is bounded, so row size is too."""
    return cells.groupBy("key", "role", "block").agg(
        *_collect_ids_and_weights("id", "weight")
    )


def _replicate_to_all_blocks(
    left: DataFrame, right: DataFrame, grid: Grid
) -> DataFrame:
    """Pair each segment with every block on the other side of a small grid. Tasks skip unmatched keys."""
    partners = (
        f"sequence(0, if(role = {LEFT}, {grid.right_blocks}, {grid.left_blocks}) - 1)"
    )
    return _build_segments(_assign_blocks(left, right, grid)).selectExpr(
        "*", f"explode({partners}) as partner"
    )


def _prune_unmatched_cells(
    left: DataFrame, right: DataFrame, grid: Grid, work: Workload
) -> DataFrame:
    """Assign both sides' cells to blocks, dropping cells with unmatched keys if they are the majority."""
    cells = _assign_blocks(left, right, grid)
    if work.left_cells + work.right_cells < work.cells / 2:
        shared_keys = key_counts(left, right).filter("n_left > 0 and n_right > 0")
        cells = skew_aware_join(cells, shared_keys.select("key"), "key", "left_semi")
    return cells


def _to_blocks_with_key(
    left: DataFrame, right: DataFrame, grid: Grid, work: Workload
) -> DataFrame:
    """Pair each segment with every block on the other side that contains its key."""
    limits = Limits.of(left)
    cells = _prune_unmatched_cells(left, right, grid, work)
    partners = cells.selectExpr(
        "key", f"if(role = {LEFT}, {RIGHT}, {LEFT}) as role", "block as partner"
    ).distinct()
    if work.keys * (grid.left_blocks + grid.right_blocks) <= limits.broadcast_rows:
        return _build_segments(cells).join(broadcast(partners), ["key", "role"])
    # A join key produces at most one row per tile. On large grids, salt it to stay within the per-task row limit.
    num_salts = math.ceil(grid.left_blocks * grid.right_blocks / limits.task_rows)
    salted = partners.selectExpr("*", f"explode(sequence(0, {num_salts - 1})) as salt")
    return (
        _build_segments(cells)
        .withColumn("salt", col("block") % num_salts)
        .join(salted, ["key", "role", "salt"])
    )


def _route_discounts(discounts: DataFrame, grid: Grid) -> DataFrame:
    """Convert discounts to the segment schema: keyed by left id, with arrays of right ids and amounts."""
    tile = grid.tile(grid.block(LEFT, "a"), grid.block(RIGHT, "b"))
    typed = discounts.selectExpr(
        "bigint(a) as a", "bigint(b) as b", "double(amount) as amount"
    )
    segments = typed.groupBy(tile, col("a").alias("key")).agg(
        *_collect_ids_and_weights("b", "amount")
    )
    return segments.withColumn("role", lit(DISCOUNT))


def _collect_ids_and_weights(ids: str, weights: str) -> list[Column]:
    return [collect_list(ids).alias("ids"), collect_list(weights).alias("weights")]


def _multiply_with_long_vectors(
    left: DataFrame,
    right: DataFrame,
    keep: PairFilter,
    discounts: DataFrame | None,
    work: Workload,
) -> DataFrame:
    """Compute the product when both sides may have vectors too long for one task, such as two very popular items.

    A tile receives only the keys that its two blocks share, so multiplying a long vector by short
    ones is safe. Pairs of long vectors use a distributed join on the key instead; such vectors
    are few, so Spark's partial aggregation combines nearly all of those terms before the shuffle.
    """
    long_left_ids, long_right_ids = (
        long_vector_ids(side, Limits.of(side).task_rows) for side in (left, right)
    )
    if not row_count(long_left_ids) or not row_count(long_right_ids):
        return _multiply_tiled(left, right, keep, discounts, work)
    left_long, left_short = (
        skew_aware_join(left, long_left_ids, "id", how)
        for how in ("left_semi", "left_anti")
    )
    right_long, right_short = (
        skew_aware_join(right, long_right_ids, "id", how)
        for how in ("left_semi", "left_anti")
    )
    return (
        _multiply_tiled(
            left_short, right, keep, discounts, Workload.of(left_short, right)
        )
        .union(
            _multiply_tiled(
                left_long,
                right_short,
                keep,
                discounts,
                Workload.of(left_long, right_short),
            )
        )
        .union(_joined(left_long, right_long, keep, discounts))
    )


def long_vector_ids(vectors: DataFrame, max_length: int) -> DataFrame:
    """Return the materialized ids of vectors with more than `max_length` cells."""
    return materialize(
        vectors.groupBy("id").count().filter(col("count") > max_length).select("id")
    )


def _joined(
    left: DataFrame, right: DataFrame, keep: PairFilter, discounts: DataFrame | None
) -> DataFrame:
    terms = _alias_for_side(left, "a").join(_alias_for_side(right, "b"), "key")
    if keep.pairs != "all":
        terms = terms.filter("a < b" if keep.pairs == "ascending" else "a != b")
    pairs = _sum_products(terms)
    if discounts is not None:
        net_score = col("dot") - coalesce("amount", lit(0.0))
        pairs = pairs.join(discounts, ["a", "b"], "left").filter(
            net_score > CANCELLED * col("dot")
        )
        pairs = pairs.select("a", "b", net_score.alias("dot"))
    return pairs.filter(col("dot") >= keep.at_least)


def dot_products_for_pairs(
    pairs: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Return ``(a, b, dot)`` for the given distinct pairs, omitting those with no key in common.

    Each cell of `a` is looked up in `b`, so the cost per pair is the length of `a`.
    """
    probe_cells = skew_aware_join(
        _alias_for_side(left, "a"), pairs.select("a", "b"), "a"
    )
    return _sum_products(
        skew_aware_join(
            probe_cells,
            _alias_for_side(right, "b"),
            ["b", "key"],
            lookup_rows=row_count(right),
        )
    )


def _alias_for_side(vectors: DataFrame, side: str) -> DataFrame:
    return vectors.selectExpr(f"id as {side}", "key", f"weight as weight_{side}")


def _sum_products(terms: DataFrame) -> DataFrame:
    return terms.groupBy("a", "b").agg(
        F.sum(col("weight_a") * col("weight_b")).alias("dot")
    )
