"""Tests for block matrix products against NumPy, and for the size of their scratch tables."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.operators import approximate, item_tile, products, scoring, tile, topics
from reelkin.operators.blocks import each_with_each
from reelkin.operators.item_blocks import ItemBlocks
from reelkin.operators.products import PairFilter, dot_products
from reelkin.operators.scoring import Recommender
from reelkin.sources import scratch
from tests.support import assert_tables_equal, rows
from tests.test_products import (
    PAIR_FILTERS,
    cells,
    make_discounts,
    expected_pairs,
    ids,
    make_skewed_vectors,
    stored,
)


def measure_max_scratch_rows(spark, job) -> int:
    """Run `job` and return the row count of the largest scratch table it writes."""
    original_spill, paths = scratch.spill, []

    def record_spill(table):
        paths.append(path := original_spill(table))
        return path

    with patch.object(scratch, "spill", record_spill):
        assert job().count()
    return max(spark.read.schema("id bigint").parquet(path).count() for path in paths)


@pytest.fixture
def model(spark, limits) -> Recommender:
    """Fit a model on 600 users, each with a popular item and 15 others out of 1,000, and force large-model scoring."""
    plays = spark.range(9_600).selectExpr(
        "id % 600 as user_id", "if(id < 500, 0, pmod(xxhash64(id), 1000)) as item_id"
    )
    fitted = Recommender.fit(plays)
    limits(small_bytes=0, prune_depth=2)
    return fitted


def test_each_partition_pair_is_processed_once(spark):
    def sum_ids(left, right):
        yield pa.record_batch(
            {"x": [sum(left["id"].to_pylist())], "y": [sum(right["id"].to_pylist())]}
        )

    left, right = (
        spark.range(6).selectExpr(f"int(id % {num_partitions}) as part", "id")
        for num_partitions in (2, 3)
    )
    result = each_with_each(left, right, (3, 4), sum_ids, "x bigint, y bigint")
    assert rows(result) == [(x, y) for x in (6, 9) for y in (3, 5, 7)]


@pytest.mark.parametrize("keep", PAIR_FILTERS, ids=repr)
def test_large_grid_does_not_replicate_cells_across_tiles(spark, limits, keep):
    limits(small_bytes=0, task_rows=100)
    left = make_skewed_vectors(1, 40, 30, 0.2)
    right = make_skewed_vectors(2, 110, 30, 0.2)
    discounts = make_discounts(left @ right.T, 3)
    tables = cells(left), cells(right), cells(discounts, ("a", "b", "amount"))
    *input_dfs, discounts_df = (stored(spark, table) for table in tables)
    with patch.object(
        products, "_to_blocks_with_key", side_effect=AssertionError("cells are copied")
    ):
        assert_tables_equal(
            dot_products(*input_dfs, keep, discounts_df),
            expected_pairs(left @ right.T - discounts, keep),
        )


def make_path_sum_case(seed: int, num_targets: int, num_items: int, density: float):
    """Return the target, user and audience matrices, each target's self-contribution, and the expected path sums."""
    shapes = [(num_targets, 12), (25, 12), (num_items, 25)]
    targets, users, audiences = (
        make_skewed_vectors(seed + offset, *shape, density)
        for offset, shape in enumerate(shapes)
    )
    rng = np.random.default_rng(seed)
    viewer = rng.integers(0, len(users), num_targets)
    share = np.choose(
        rng.integers(0, 3, num_targets),
        [0, (targets * users[viewer]).sum(axis=1) / 2, np.inf],
    )
    plays = audiences.T[viewer]
    path_sums = (
        targets @ users.T @ audiences.T - np.where(plays > 0, share[:, None], 0) * plays
    )
    return (
        (targets, users, audiences),
        {"viewer": ids(viewer), "share": share},
        path_sums,
    )


def to_sparse_rows(matrix: np.ndarray) -> dict:
    list_columns = {
        "slots": [np.flatnonzero(row) for row in matrix],
        "weights": [row[row > 0] for row in matrix],
    }
    return {"id": ids(np.arange(len(matrix))), **list_columns}


@settings(max_examples=100, deadline=None, database=None)
@given(
    seed=st.integers(0, 10_000),
    sizes=st.tuples(st.integers(1, 150), st.integers(1, 40)),
    density=st.sampled_from([0.05, 0.3]),
    k=st.integers(1, 4),
    strip_size=st.sampled_from([1, 200, 1 << 18]),
)
def test_pruning_by_item_group_bounds_preserves_top_k(
    seed, sizes, density, k, strip_size
):
    (targets, users, audiences), self_contributions, path_sums = make_path_sum_case(
        seed, *sizes, density
    )
    user_plays = to_sparse_rows(audiences.T)
    viewers = pa.table(
        to_sparse_rows(users)
        | {"items": list(map(ids, user_plays["slots"])), "plays": user_plays["weights"]}
    )
    lower_bounds = np.maximum(
        np.sort(path_sums)[:, -min(k, sizes[1])] - 2e-6, tile.SMALLEST_POSITIVE
    )
    nnz = np.count_nonzero(targets, axis=1)
    block = pa.table(
        to_sparse_rows(targets) | self_contributions | {"floor": lower_bounds}
    ).take(np.argsort(-nnz)[: (nnz > 0).sum()])
    for search, scores in (
        (item_tile.best_items, path_sums),
        (item_tile.best_targets, path_sums.T),
    ):
        expected = expected_pairs(scores, PairFilter(top=k)).drop_columns("rank")
        with patch.multiple(item_tile, GROUP=4, STRIP_SIZE=strip_size):
            assert_tables_equal(
                pa.Table.from_batches(
                    search(viewers, [block], users.shape[1], k), expected.schema
                ),
                expected,
            )


@pytest.mark.parametrize("for_items", [False, True])
def test_item_blocks_return_top_k_path_sums(spark, limits, for_items):
    limits(small_bytes=0, task_rows=150, prune_depth=1)
    matrices, self_contributions, path_sums = make_path_sum_case(3, 60, 50, 0.3)
    blocks = ItemBlocks.if_suited(
        *(stored(spark, cells(matrix)) for matrix in matrices)
    )
    search = blocks.best_targets if for_items else blocks.best_items
    result = search(
        3, stored(spark, pa.table({"a": ids(np.arange(60)), **self_contributions}))
    )
    assert_tables_equal(
        result,
        expected_pairs(path_sums.T if for_items else path_sums, PairFilter(top=3)),
    )


def test_recommend_does_not_materialize_bucket_item_matrix(spark, model):
    requesting_users = spark.range(200).toDF("user_id")
    assert (
        measure_max_scratch_rows(
            spark, lambda: scoring.recommend(model, requesting_users)
        )
        <= model.counts.count()
    )


def test_top_users_per_item_does_not_materialize_bucket_item_matrix(spark, model):
    assert (
        measure_max_scratch_rows(spark, lambda: scoring.top_users_per_item(model))
        <= model.counts.count()
    )


def test_explain_does_not_materialize_a_row_per_neighbor(spark, model):
    requesting_users = spark.range(400).toDF("user_id")
    assert (
        measure_max_scratch_rows(
            spark, lambda: scoring.explain(model, requesting_users, 3, k=2)
        )
        <= 3 * model.counts.count()
    )


def test_recommend_for_profiles_does_not_materialize_bucket_item_matrix(spark, model):
    visitors = model.profiles.filter("user_id < 200").withColumnRenamed(
        "user_id", "visitor_id"
    )
    max_rows = measure_max_scratch_rows(
        spark, lambda: scoring.recommend_for_profiles(model, visitors, "visitor_id")
    )
    assert max_rows <= model.counts.count()


def test_merge_partition_count_scales_with_list_count(spark, limits):
    limits(task_rows=4)
    scores = np.random.default_rng(5).random((20, 3))
    pairs = spark.createDataFrame(cells(scores, ("a", "b", "dot")))
    merged = approximate._merge_pairs(pairs.union(pairs), PairFilter(top=2), lists=40)
    assert merged.rdd.getNumPartitions() >= 20
    assert_tables_equal(merged, expected_pairs(scores, PairFilter(top=2)))


def test_rank_topic_items_aggregates_all_topics_in_one_row_per_item(spark):
    plays = spark.range(40).selectExpr("id % 4 as user_id", "id div 4 as item_id")
    topic_mixtures = spark.range(4).selectExpr(
        "id as user_id", "array(0.5d, 0.25d, 0.25d) as mix"
    )
    assert rows(topics.rank_topic_items(plays, topic_mixtures, 1)) == [
        (topic, 0, 0.1, 1) for topic in range(3)
    ]
    assert (
        measure_max_scratch_rows(
            spark, lambda: topics.rank_topic_items(plays, topic_mixtures)
        )
        == 10
    )
