"""Tests for how often scoring aggregates a partition's bucket-item weights."""

from unittest.mock import patch

from reelkin.operators import item_blocks
from reelkin.operators.item_blocks import ItemBlocks
from reelkin.operators.products import PairFilter
from tests.support import assert_tables_equal
from tests.test_blocks import make_path_sum_case
from tests.test_products import cells, expected_pairs, stored


def test_bucket_item_weights_are_aggregated_once_when_targets_fit_one_band(
    spark, limits
):
    limits(small_bytes=0, task_rows=250, prune_depth=1)
    (targets, users, audiences), _, _ = make_path_sum_case(3, 150, 90, 0.3)
    blocks = ItemBlocks.if_suited(
        *(stored(spark, cells(matrix)) for matrix in (targets, users, audiences))
    )
    with (
        patch.object(
            item_blocks, "packed_blocks", wraps=item_blocks.packed_blocks
        ) as packed_blocks_spy,
        patch.object(item_blocks, "parallelism", return_value=2),
    ):
        assert_tables_equal(
            blocks.best_items(8),
            expected_pairs(targets @ users.T @ audiences.T, PairFilter(top=8)),
        )
    _, num_target_blocks, num_bands, _ = packed_blocks_spy.call_args.args
    assert num_target_blocks > num_bands == 1
