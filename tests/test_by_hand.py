"""Tests with hand-computed expected results, and edge cases that generated data does not cover."""

import math

import pytest

from reelkin.jobs import JOBS
from reelkin.sources.scratch import materialize
from tests.support import at, query, rows, write_folder

# Hash bucket of item 1.
BUCKET = 669


def make_sparse_vector(entries: dict[int, float]) -> dict:
    return {
        "type": 0,
        "size": 10_000,
        "indices": list(entries),
        "values": list(entries.values()),
    }


def test_already_watched_item_with_tiny_score_is_included(spark, tmp_path):
    weights_by_user = {1: {0: 10, 1: 1e-6}, 2: {1: 1e-6, 2: 10}}
    data_dir = write_folder(
        tmp_path,
        saved_features=[
            (user, [], make_sparse_vector(weights), make_sparse_vector(weights))
            for user, weights in weights_by_user.items()
        ],
        saved_watched=[(1, 5, 1.0), (1, 7, 1.0), (2, 5, 1.0), (2, 6, 1.0)],
        rec_requests=[(1, 1, at(1, 1))],
    )
    expected_score = pytest.approx(1e-14, abs=0, rel=1e-9)
    for job in ("recommend_requested_users", "rank_all_items"):
        assert rows(JOBS[job](spark, data_dir)) == [
            (1, 5, expected_score, 1),
            (1, 6, expected_score, 2),
        ]


def test_upserts_new_watches_and_repairs_saved_model(spark, tmp_path):
    features = make_sparse_vector({BUCKET: 3.0, BUCKET + 1: 4.0})
    data_dir = write_folder(
        tmp_path,
        saved_watched=[(1, 1, 1.0), (2, 1, 1.0), (2, 1, 1.0), (3, 2, 1.0)],
        saved_features=[(user, [1], features, features) for user in (1, 2, 4)],
        watches=[
            (2, 1, None, at(1, 1)),
            (5, 1, None, at(1, 1)),
            (None, 1, None, at(1, 1)),
        ],
    )
    expected_merged = [
        (1, 1, 1.0, "kept"),
        (2, 1, 3.0, "updated"),
        (3, 2, 1.0, "kept"),
        (5, 1, 1.0, "inserted"),
    ]
    assert rows(JOBS["merge_new_watches"](spark, data_dir)) == expected_merged
    assert rows(JOBS["repair_saved_model"](spark, data_dir)) == [
        (1, "reweighted", 1, pytest.approx(math.log(4 / 3)), pytest.approx(0.6)),
        (2, "corrected", 2, pytest.approx(2 * math.log(4 / 3)), pytest.approx(0.6)),
        (3, "added", 1, pytest.approx(math.log(2)), None),
        (4, "dropped", None, None, None),
    ]
