"""Compare scores aggregated by item block with scores aggregated per neighbor."""

import pytest

from reelkin.operators import item_blocks, scoring
from reelkin.operators.scoring import Recommender
from reelkin.operators.similarity import find_neighbors
from reelkin.sources.scratch import materialize
from tests.support import assert_tables_equal
from tests.test_blocks import measure_max_scratch_rows


def small_model(spark) -> Recommender:
    """Fit a model on 200 users with six plays each, drawn from 150 items and skewed toward one popular item."""
    plays = spark.range(1_200).selectExpr(
        "id % 200 as user_id", "if(id < 170, 0, pmod(xxhash64(id), 150)) as item_id"
    )
    return Recommender.fit(plays)


def test_all_scores_does_not_materialize_per_neighbor_rows(spark, limits):
    model = small_model(spark)
    target_users = spark.range(60).toDF("user_id")
    results = []
    expected = scoring.score_items(
        model, find_neighbors(model.profiles, target_users)
    ).toArrow()
    limits(small_bytes=0, prune_depth=2)

    def run_scoring():
        results.append(scoring.all_scores(model, target_users))
        return results[0]

    assert measure_max_scratch_rows(spark, run_scoring) <= model.counts.count()
    assert_tables_equal(results[0], expected)


def test_all_scores_preserves_score_much_smaller_than_self_contribution(spark, limits):
    weights = [(1, 0, 1.0), (1, 1, 1e-9), (2, 1, 1e-9), (2, 2, 1.0)]
    plays = [(1, 7, 1), (2, 7, 1), (1, 8, 1)]
    profiles = materialize(
        spark.createDataFrame(weights, "user_id bigint, bucket int, weight double")
    )
    counts = materialize(
        spark.createDataFrame(plays, "user_id bigint, item_id bigint, plays bigint")
    )
    limits(small_bytes=0)
    (row,) = scoring.all_scores(
        Recommender(profiles, counts), spark.range(1, 2).toDF("user_id")
    ).collect()
    assert tuple(row) == (1, 7, pytest.approx(1e-18, abs=0, rel=1e-9))
