"""Tests for the disk usage of item-block scoring."""

from unittest.mock import patch

import numpy as np

from reelkin.operators import item_blocks
from reelkin.operators.item_blocks import ItemBlocks
from reelkin.operators.products import PairFilter
from tests.shuffles import wait_until_below, track_shuffle_bytes
from tests.support import assert_tables_equal
from tests.test_products import cells, expected_pairs, stored


def wide_model(spark, limits) -> tuple[ItemBlocks, np.ndarray]:
    """Return a model and its expected scores. Ten users have 1,000 keys and 300 items each, so few items fit a task."""
    rng = np.random.default_rng(4)
    targets = rng.random((2, 1_000))
    users = rng.random((10, 1_000))
    audiences = np.zeros((3_000, 10))
    audiences[np.arange(3_000), np.arange(3_000) % 10] = rng.random(3_000)
    slots = stored(
        spark, cells(np.arange(1, 1_001)[None], ("id", "key", "slot"))
    ).selectExpr("key", "slot - 1 as slot")
    limits(task_rows=4_000, prune_depth=1)
    tables = (stored(spark, cells(matrix)) for matrix in (targets, users, audiences))
    return ItemBlocks(*tables, slots), targets @ users.T @ audiences.T


def test_item_blocks_share_viewer_replicas(spark, limits):
    blocks, expected_scores = wide_model(spark, limits)
    with (
        patch.object(
            item_blocks, "each_with_each", wraps=item_blocks.each_with_each
        ) as join_spy,
        patch.object(item_blocks, "parallelism", return_value=2),
    ):
        assert_tables_equal(
            blocks.best_items(20), expected_pairs(expected_scores, PairFilter(top=20))
        )
    assert join_spy.call_args.args[0].count() <= 4 * 10


def test_viewer_shuffle_files_are_released_after_scoring(spark, limits):
    (blocks, _), shuffle_trackers, original_viewers = (
        wide_model(spark, limits),
        [],
        ItemBlocks._viewers,
    )

    def tracked_viewers(*args):
        shuffle_trackers.append(track_shuffle_bytes(spark))
        return original_viewers(*args)

    with patch.object(ItemBlocks, "_viewers", tracked_viewers):
        recs = blocks.best_items(3)
    assert len(recs.collect()) == 6
    assert wait_until_below(shuffle_trackers[0], 10 * 1_000 * 8)
