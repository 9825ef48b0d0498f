"""Tests for near-duplicate history detection, checked against Python set operations."""

from itertools import combinations

import numpy as np
import pytest

from reelkin.operators import similarity
from reelkin.sources.scratch import materialize
from tests.support import rows


@pytest.mark.parametrize(
    ("min_jaccard", "min_items", "task_terms"), [(0.6, 5, 10**8), (0.25, 1, 100)]
)
def test_rare_item_pruning_preserves_all_matching_pairs(
    spark, limits, min_jaccard, min_items, task_terms
):
    limits(task_terms=task_terms)
    rng = np.random.default_rng(1)
    base_histories = [
        rng.choice(900, size, replace=False) for size in (2, 5, 8, 10, 20, 60, 700)
    ]
    histories = [
        set(items[rng.random(len(items)) < 0.78].tolist())
        for items in base_histories
        for _ in range(14)
    ]
    plays = [(user, item) for user, items in enumerate(histories) for item in items]
    counts = materialize(spark.createDataFrame(plays, "user_id bigint, item_id bigint"))
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(histories), 2)
        if min(len(x), len(y)) >= min_items and len(x & y) / len(x | y) >= min_jaccard
    ]
    assert (
        rows(similarity.overlapping_histories(counts, min_jaccard, min_items))
        == expected
    )


def test_users_sharing_only_popular_items_are_not_candidates(spark):
    plays = spark.range(5_000).selectExpr(
        "id div 10 as user_id", "if(id % 10 < 5, id % 10, id % 4990) as item_id"
    )
    assert rows(similarity._jaccard_candidates(materialize(plays), 0.6, 5)) == [
        (0, 499, 20)
    ]
