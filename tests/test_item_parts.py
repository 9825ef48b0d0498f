"""Tests for top-k scoring within a single item partition, checked against NumPy."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa

from reelkin.operators import item_tile, tile
from tests.support import assert_tables_equal
from tests.test_blocks import to_sparse_rows, make_path_sum_case
from tests.test_products import expected_pairs, ids


def part_and_band() -> tuple[pa.Table, pa.Table, np.ndarray]:
    """Return the viewers of 90 items, a target block over 12 keys with no score threshold yet, and the expected scores."""
    (targets, users, audiences), own_columns, scores = make_path_sum_case(
        7, 40, 90, 0.3
    )
    user_plays = to_sparse_rows(audiences.T)
    nonzero_counts = np.count_nonzero(targets, axis=1)
    viewers = pa.table(
        to_sparse_rows(users)
        | {"items": list(map(ids, user_plays["slots"])), "plays": user_plays["weights"]}
    )
    block = pa.table(
        to_sparse_rows(targets)
        | own_columns
        | {"floor": np.full(len(targets), tile.SMALLEST_POSITIVE)}
    )
    return (
        viewers,
        block.take(np.argsort(-nonzero_counts)[: (nonzero_counts > 0).sum()]),
        scores,
    )


def test_partition_emits_one_top_k_list_per_target():
    viewers, block, scores = part_and_band()
    batches = item_tile.top_items_in_partition(
        item_tile.iter_item_blocks(viewers, 10), [block], 12, 3, 1_000
    )
    assert_tables_equal(
        pa.Table.from_batches(batches),
        expected_pairs(scores, tile.PairFilter(top=3)).drop_columns("rank"),
    )


def test_early_flush_preserves_top_k_results():
    viewers, block, scores = part_and_band()
    batches = list(
        item_tile.top_items_in_partition(
            item_tile.iter_item_blocks(viewers, 10), [block], 12, 3, 20
        )
    )
    assert len(batches) > 1
    assert_tables_equal(
        pa.table(tile.merge_top_k(batches, 3)),
        expected_pairs(scores, tile.PairFilter(top=3)).drop_columns("rank"),
    )


def test_targets_pruned_at_block_level_skip_per_group_bounds():
    viewers, block, _ = part_and_band()
    thresholds = np.where(np.arange(len(block)) < 5, tile.SMALLEST_POSITIVE, 1e12)
    block = block.drop_columns("floor").append_column("floor", [thresholds])
    with patch.object(item_tile, "_bounds", wraps=item_tile._bounds) as bounds_spy:
        assert list(item_tile.best_items(viewers, [block], 12, 3))
    assert sum(len(call.args[0].id) for call in bounds_spy.call_args_list) == 5
