"""Tests for peak disk usage during training and scoring."""

from unittest.mock import patch

from reelkin.operators import item_blocks
from reelkin.operators.item_blocks import ItemBlocks
from reelkin.operators.products import PairFilter
from reelkin.plans.training import train_and_save_model
from tests.shuffles import wait_until_below, track_shuffle_bytes
from tests.support import assert_tables_equal
from tests.test_products import cells, expected_pairs, make_skewed_vectors, stored


def test_shuffle_files_are_released_after_saving_model(spark, tmp_path):
    shuffle_tracker = track_shuffle_bytes(spark)
    train_and_save_model(
        spark.range(50_000).selectExpr(
            "id % 5000 as user_id", "xxhash64(id) as item_id"
        ),
        str(tmp_path),
    )
    assert wait_until_below(shuffle_tracker, 100_000)


def test_viewers_are_replicated_per_batch_of_partitions(spark, limits):
    limits(small_bytes=0, task_rows=150, prune_depth=1)
    shapes = [(10, 12), (25, 12), (200, 25)]
    targets, users, audiences = (
        make_skewed_vectors(seed, *shape, 0.3) for seed, shape in enumerate(shapes)
    )
    blocks = ItemBlocks.if_suited(
        *(stored(spark, cells(matrix)) for matrix in (targets, users, audiences))
    )
    with (
        patch.object(
            item_blocks, "each_with_each", wraps=item_blocks.each_with_each
        ) as join_spy,
        patch.object(item_blocks, "parallelism", return_value=2),
    ):
        assert_tables_equal(
            blocks.best_items(8),
            expected_pairs(targets @ users.T @ audiences.T, PairFilter(top=8)),
        )
    replica_counts = [call.args[0].count() for call in join_spy.call_args_list]
    assert max(replica_counts) < sum(replica_counts) / 2
