"""Tests for the amount of data shuffled by exact nearest-neighbor search."""

from unittest.mock import patch

import numpy as np

from reelkin.operators import products, tails
from reelkin.operators.products import PairFilter, Workload
from tests.brute_force import normalize_rows
from tests.support import assert_tables_equal
from tests.test_products import cells, expected_pairs, make_skewed_vectors, stored


def test_bands_emit_only_top_k_candidates(spark, limits):
    limits(small_bytes=0, task_rows=100)
    matrix = normalize_rows(
        np.column_stack([np.linspace(0.1, 0.2, 240), np.tile(np.eye(60), (4, 1))])
    )
    matrix = np.vstack([matrix, matrix / 10])
    pair_filter = PairFilter(top=3, pairs="distinct")
    with patch.object(
        products, "_one_list_each", wraps=products._one_list_each
    ) as merge_spy:
        result = products.dot_products(
            stored(spark, cells(matrix[:240])),
            stored(spark, cells(matrix)),
            pair_filter,
        )
    assert_tables_equal(result, expected_pairs(matrix[:240] @ matrix.T, pair_filter))
    assert merge_spy.call_args.args[0].count() == 3 * 240


def test_tails_are_built_only_for_a_sample_when_grid_is_cheaper(spark, limits):
    limits(task_rows=400)
    vectors = stored(spark, cells(make_skewed_vectors(1, 200, 30, 0.3)))
    with patch.object(tails, "_tails", wraps=tails._tails) as tails_spy, patch.object(
        tails, "dot_products"
    ) as grid_mock:
        assert (
            tails.tail_dot_products(
                vectors, vectors, PairFilter(top=3), Workload.of(vectors, vectors)
            )
            is grid_mock.return_value
        )
    assert (
        sum(call.args[0].count() for call in tails_spy.call_args_list)
        < vectors.count() / 2
    )
