"""Tests for per-task memory use and intermediate output in block matrix products."""

from unittest.mock import patch
from weakref import WeakSet

import pyarrow as pa

from reelkin.operators import products, tile
from reelkin.operators.products import PairFilter
from tests.support import assert_tables_equal
from tests.test_products import cells, expected_pairs, make_skewed_vectors, stored


def test_per_band_top_k_lists_are_merged_before_ranking(spark, limits):
    limits(small_bytes=0, task_rows=100)
    left = make_skewed_vectors(1, 40, 30, 0.2)
    right = make_skewed_vectors(2, 110, 30, 0.2)
    expected = expected_pairs(left @ right.T, PairFilter(top=3))
    with patch.object(products, "top_per_group") as mock_top_per_group:
        products.dot_products(
            stored(spark, cells(left)), stored(spark, cells(right)), PairFilter(top=3)
        )
    assert_tables_equal(
        mock_top_per_group.call_args.args[0], expected.drop_columns("rank")
    )


def test_task_keeps_one_tile_in_memory_at_a_time():
    live_tiles, live_counts = WeakSet(), []

    class TrackedTile(tile._Tile):
        def __init__(self, table):
            live_counts.append(len(live_tiles))
            live_tiles.add(self)
            super().__init__(table)

    def make_block(role: int, vector_id: int) -> pa.Table:
        return tile.as_segments(
            pa.table(
                {
                    "role": [role],
                    "key": [0],
                    "id": [vector_id],
                    "weight": [float(vector_id)],
                }
            )
        )

    with patch.object(tile, "_Tile", TrackedTile):
        (top_pairs,) = tile.compute_band_dot_products(
            make_block(tile.LEFT, 1),
            (make_block(tile.RIGHT, n) for n in (2, 4, 3)),
            PairFilter(top=1),
        )
    assert top_pairs.to_pylist() == [{"a": 1, "b": 4, "dot": 4.0}]
    assert live_counts == [0, 0, 0]
