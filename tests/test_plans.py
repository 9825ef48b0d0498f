"""Tests for physical plan properties that affect performance on large inputs."""

import pytest

from reelkin.jobs import JOBS
from reelkin.operators.matrix import play_counts
from reelkin.operators.paths import path_factors
from reelkin.operators.scoring import Recommender
from reelkin.operators.similarity import user_vectors
from reelkin.sources.tables import read_feed_plays


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = get_physical_plan(play_counts(read_feed_plays(spark, odd_dir)))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(item_id)]" in plan
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint>" in plan
    assert "partial_count" in plan


@pytest.mark.parametrize(
    "name", ["parse_watch_lines", "scan_interactions", "feature_entries", "user_norms"]
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, odd_dir, name):
    plan = get_physical_plan(JOBS[name](spark, odd_dir))
    assert not any(node in plan for node in ("Exchange", "Python", "InArrow"))


def test_line_parsing_runs_one_regex_per_id(spark, odd_dir):
    assert (
        get_physical_plan(JOBS["scan_interactions"](spark, odd_dir)).count(
            "regexp_extract"
        )
        == 2
    )


def test_top_k_limit_is_applied_before_shuffle(spark, limits, odd_dir):
    limits(small_bytes=0, task_terms=500)
    assert "row_number(), 10, Partial" in get_physical_plan(
        JOBS["similar_items"](spark, odd_dir)
    )


def test_scoring_stays_linear_with_item_and_user_skew(spark):
    popular_item_plays = spark.range(1, 3_000).selectExpr(
        "id as user_id", "if(id % 3 = 0, id, 0) as item_id"
    )
    heavy_user_plays = spark.range(3_000).selectExpr("0L as user_id", "id as item_id")
    model = Recommender.fit(popular_item_plays.union(heavy_user_plays))
    vectors = user_vectors(model.profiles)
    factors = path_factors(vectors, vectors, model.audiences())
    assert factors.targets.count() + factors.items.count() < 4 * model.counts.count()
