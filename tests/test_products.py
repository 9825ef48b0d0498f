"""Compare sparse and dense dot products with NumPy on every size-dependent execution path."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.limits import Limits
from reelkin.operators import products, pruning, tails, tile
from reelkin.operators.paths import path_factors
from reelkin.operators.products import (
    Grid,
    PairFilter,
    Workload,
    dot_products,
    dot_products_for_pairs,
)
from reelkin.operators.pruning import best_dots
from reelkin.sources.scratch import materialize
from tests.brute_force import normalize_rows
from tests.support import assert_tables_equal

PAIR_FILTERS = [
    PairFilter(),
    PairFilter(top=3),
    PairFilter(top=2, pairs="distinct"),
    PairFilter(at_least=0.6, pairs="ascending"),
    PairFilter(top=4, at_least=0.3),
]


def ids(numbers: np.ndarray) -> np.ndarray:
    """Map row numbers to order-preserving IDs, some negative and some too large to represent exactly as a double."""
    return (numbers.astype(np.int64) - 7) * (2**53 + 1)


def cells(matrix: np.ndarray, names=("id", "key", "weight")) -> pa.Table:
    rows, columns = np.nonzero(matrix)
    return pa.table([ids(rows), ids(columns), matrix[rows, columns]], names=names)


def expected_pairs(dots: np.ndarray, pair_filter: PairFilter) -> pa.Table:
    a, b = np.indices(dots.shape)
    mask = {"all": True, "distinct": a != b, "ascending": a < b}[pair_filter.pairs] & (
        dots >= pair_filter.at_least
    )
    if pair_filter.top is None:
        return cells(np.where(mask, dots, 0), ("a", "b", "dot"))
    ranks = np.argsort(np.argsort(np.where(mask, -dots.round(6), 1), kind="stable")) + 1
    mask &= ranks <= pair_filter.top
    return cells(np.where(mask, dots, 0), ("a", "b", "dot")).append_column(
        "rank", [ranks[mask]]
    )


def make_skewed_vectors(
    seed: int, num_vectors: int, num_keys: int, density: float
) -> np.ndarray:
    """Generate unit vectors with one hot key, a few dense vectors and a group of duplicates."""
    rng = np.random.default_rng(seed)
    matrix = rng.random((num_vectors, num_keys)) * (
        rng.random((num_vectors, num_keys)) < density
    )
    matrix[:, 0] = 0.4 * rng.random(num_vectors) * (rng.random(num_vectors) < 0.8)
    matrix[:2] = rng.random(matrix[:2].shape)
    matrix[num_vectors - num_vectors // 4 :] = matrix[-1]
    return normalize_rows(matrix)


def make_discounts(dots: np.ndarray, seed: int) -> np.ndarray:
    """Generate discounts that halve, zero out or exclude the scores of random pairs, including some that share no key."""
    choice = np.random.default_rng(seed).integers(0, 15, dots.shape)
    return np.select([choice == 0, choice == 1, choice == 2], [dots / 2, dots, np.inf])


def stored(spark, table: pa.Table):
    return materialize(spark.createDataFrame(table))


def make_segments(role: int, matrix: np.ndarray) -> list[dict]:
    return [
        {
            "tile": 0,
            "role": role,
            "key": key,
            "ids": ids(np.flatnonzero(column)),
            "weights": column[column > 0],
        }
        for key, column in zip(ids(np.arange(matrix.shape[1])), matrix.T)
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(
    seed=st.integers(0, 10_000),
    sizes=st.tuples(st.integers(1, 30), st.integers(1, 90), st.integers(1, 25)),
    density=st.sampled_from([0.02, 0.2, 0.9]),
    keep=st.sampled_from(PAIR_FILTERS),
    sparse_cost=st.sampled_from([0, 3, 1000]),
    strip_size=st.sampled_from([1, 200, 1 << 18]),
)
def test_tile_dot_products_match_numpy(
    seed, sizes, density, keep, sparse_cost, strip_size
):
    left, right = (
        make_skewed_vectors(seed + side, sizes[side], sizes[2], density)
        for side in (0, 1)
    )
    discounts = make_discounts(left @ right.T, seed)
    segments = (
        make_segments(tile.LEFT, left)
        + make_segments(tile.RIGHT, right)
        + make_segments(tile.DISCOUNT, discounts.T)
    )
    with patch.multiple(
        tile, SPARSE_COST=sparse_cost, STRIP_SIZE=strip_size, MATRIX_SIZE=500
    ):
        result = pa.Table.from_batches(
            tile.compute_tile_dot_products(
                pa.Table.from_pylist(segments).to_batches(7), keep
            )
        )
    assert_tables_equal(
        result,
        expected_pairs(left @ right.T - discounts, keep).select(["a", "b", "dot"]),
    )


EXECUTION_PATHS = {
    "small": {},
    "measured": {"small_bytes": 0, "task_terms": 500},
    "shuffled and long": {"small_bytes": 0, "broadcast_rows": 0, "task_rows": 25},
}


@pytest.mark.parametrize("path", EXECUTION_PATHS)
@pytest.mark.parametrize("keep", PAIR_FILTERS[::2] + PAIR_FILTERS[3:4], ids=repr)
def test_dot_products(spark, limits, path, keep):
    limits(**EXECUTION_PATHS[path])
    left = make_skewed_vectors(1, 40, 60, 0.04)
    right = make_skewed_vectors(2, 50, 60, 0.04)
    discounts = make_discounts(left @ right.T, 3)
    with patch.object(products, "_joined", wraps=products._joined) as join_spy:
        result = dot_products(
            stored(spark, cells(left)),
            stored(spark, cells(right)),
            keep,
            stored(spark, cells(discounts, ("a", "b", "amount"))),
        )
    assert join_spy.called == (path == "shuffled and long")
    assert_tables_equal(result, expected_pairs(left @ right.T - discounts, keep))


def test_sparse_tiles_are_coalesced_into_fewer_tasks(spark, limits):
    limits(small_bytes=0, task_rows=20)
    matrix = np.random.default_rng(4).random((150, 900))
    matrix[matrix < 0.997] = 0
    left = stored(spark, cells(matrix[:25]))
    right = stored(spark, cells(matrix))
    grid = Grid.fit(Workload.of(left, right), PairFilter(), Limits.of(left), 8)
    assert grid.tasks < grid.left_blocks * grid.right_blocks
    assert_tables_equal(
        dot_products(left, right), expected_pairs(matrix[:25] @ matrix.T, PairFilter())
    )


def test_grid_respects_task_limits_at_any_scale():
    limits = Limits()
    for entries_per_side, num_terms in [
        (10**4, 10**5),
        (10**7, 10**11),
        (10**9, 10**14),
        (10**12, 10**14),
    ]:
        workload = Workload(
            10**4, 2 * entries_per_side, entries_per_side, entries_per_side, num_terms
        )
        grid = Grid.fit(workload, PairFilter(top=10), limits, 8000)
        assert (
            entries_per_side / min(grid.left_blocks, grid.right_blocks)
            <= limits.task_rows
        )
        assert num_terms / grid.tasks <= limits.task_terms


@pytest.mark.parametrize(
    ("keep", "discounted"),
    [
        (PairFilter(top=3), True),
        (PairFilter(top=2, pairs="distinct"), False),
        (PairFilter(at_least=0.6, pairs="ascending"), False),
    ],
    ids=repr,
)
def test_pruning_reduces_full_product_input_and_preserves_results(
    spark, limits, keep, discounted
):
    limits(small_bytes=0, prune_terms=0, prune_depth=8, lookup_terms=1)
    matrix = make_skewed_vectors(5, 400, 300, 0.01)
    dots = matrix @ matrix.T
    discounts = make_discounts(dots, 6) if discounted else np.zeros_like(dots)
    vectors = stored(spark, cells(matrix))
    with patch.object(pruning, "dot_products", wraps=dot_products) as dot_products_spy:
        result = best_dots(
            vectors,
            vectors,
            keep,
            (
                stored(spark, cells(discounts, ("a", "b", "amount")))
                if discounted
                else None
            ),
        )
    num_unpruned_vectors = (
        dot_products_spy.call_args.args[0].select("id").distinct().count()
    )
    assert num_unpruned_vectors < len(matrix) / 2
    assert_tables_equal(result, expected_pairs(dots - discounts, keep))


@pytest.mark.parametrize(
    ("keep", "task_rows"),
    [
        (PAIR_FILTERS[1], 10**6),
        (PAIR_FILTERS[2], 50),
        (PAIR_FILTERS[3], 50),
        (PAIR_FILTERS[4], 10**6),
    ],
    ids=repr,
)
def test_tail_products_are_exact_with_hot_key_and_long_vectors(
    spark, limits, keep, task_rows
):
    limits(small_bytes=0, cell_copies=0, task_rows=task_rows)
    right = make_skewed_vectors(12, 120, 80, 0.06)
    left = right * np.random.default_rng(13).uniform(0.5, 2, (len(right), 1))
    with patch.object(tails, "dot_products", wraps=dot_products) as dot_products_spy:
        result = best_dots(
            stored(spark, cells(left)), stored(spark, cells(right)), keep
        )
    assert dot_products_spy.call_count == (2 if task_rows < right.shape[1] else 0)
    assert_tables_equal(result, expected_pairs(left @ right.T, keep))


def test_no_tail_starts_at_low_weight_hot_key(spark, limits):
    limits(small_bytes=0, cell_copies=0)
    matrix = normalize_rows(
        np.column_stack([np.full(60, 0.3), np.tile(np.eye(30), (2, 1))])
    )
    vectors = stored(spark, cells(matrix))
    pair_filter = PairFilter(at_least=0.5, pairs="ascending")
    with patch.object(tails, "_multiply", wraps=tails._multiply) as multiply_spy:
        result = best_dots(vectors, vectors, pair_filter)
    assert multiply_spy.call_args.args[0].count() == 2 * len(matrix)
    assert_tables_equal(result, expected_pairs(matrix @ matrix.T, pair_filter))


def test_dot_products_for_pairs(spark):
    matrix = make_skewed_vectors(7, 30, 20, 0.1)
    pair_mask = np.random.default_rng(8).random((30, 30)) < 0.2
    vectors = stored(spark, cells(matrix))
    pairs = stored(spark, cells(pair_mask, ("a", "b", "wanted")))
    assert_tables_equal(
        dot_products_for_pairs(pairs, vectors, vectors),
        expected_pairs(matrix @ matrix.T * pair_mask, PairFilter()),
    )


def test_path_factors_exclude_skipped_users(spark, limits):
    limits(small_bytes=0)
    shapes = [(20, 30), (40, 30), (25, 40)]
    targets, users, audiences = (
        make_skewed_vectors(seed, *shape, 0.1) for seed, shape in enumerate(shapes)
    )
    skip_mask = np.eye(20, 40, dtype=bool)
    skip_mask[10:] = np.arange(40) == 5
    pairs = stored(
        spark, cells(skip_mask, ("a", "b", "skipped")).drop_columns("skipped")
    )
    factors = path_factors(
        *(stored(spark, cells(matrix)) for matrix in (targets, users, audiences)), pairs
    )
    assert 0 < factors.discounts.count() < (skip_mask @ audiences.T > 0).sum()
    result = dot_products(
        factors.targets, factors.items, PairFilter(), factors.discounts
    )
    assert_tables_equal(
        result,
        expected_pairs((targets @ users.T * ~skip_mask) @ audiences.T, PairFilter()),
    )


def test_pair_filter_rejects_zero_threshold_and_zero_top_k():
    for kwargs in ({"at_least": 0.0}, {"top": 0}):
        with pytest.raises(ValueError):
            PairFilter(**kwargs)
