"""Tests for join, ranking, history, window and graph operators, using low limits to force partitioning of small inputs."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from reelkin.operators import matrix
from reelkin.operators.ranking import (
    ranking_order,
    rank_all,
    sample_users,
    top_per_group,
)
from reelkin.operators.similarity import with_shared_items
from reelkin.operators.skew import find_hot_keys, skew_aware_join, with_salt
from tests.brute_force import bucket
from tests.support import INT64_MAX, at, rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, limits, how):
    limits(small_bytes=0, broadcast_rows=0, task_rows=20)
    join_key_expr = (
        "case id % 3 when 0 then 1 when 1 then nullif(id % 50, 4) else 2 end as k"
    )
    facts = spark.range(600).selectExpr(join_key_expr, "id")
    lookup = spark.range(60).selectExpr("id % 20 * 2 + 1 as k", "id as note")
    assert rows(skew_aware_join(facts, lookup, "k", how)) == rows(
        facts.join(lookup, "k", how)
    )


def test_counts_shared_items_for_short_and_long_histories(spark, limits):
    limits(task_rows=20)
    histories = {
        1: {1, 2, 3},
        2: {2, 3, 40},
        3: {-9},
        4: set(range(30)),
        5: set(range(2, 60, 2)),
    }
    plays = [(user, item) for user, items in histories.items() for item in items]
    counts = spark.createDataFrame(plays, "user_id long, item_id long")
    pairs = list(permutations(histories, 2))
    result = with_shared_items(
        spark.createDataFrame(pairs, "one long, other long"), counts, "one", "other"
    )
    assert rows(result) == [(a, b, len(histories[a] & histories[b])) for a, b in pairs]


def test_hot_key_is_distributed_across_salts(spark):
    facts = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id) as k", "id")
    group_sizes = (
        with_salt(facts, find_hot_keys(facts, ["k"], 1_000))
        .groupBy("k", "_salt")
        .count()
    )
    assert group_sizes.agg(F.max("count")).first()[0] < 1_200


def test_lookup_is_broadcast_only_within_threshold(spark, limits):
    limits(small_bytes=0, broadcast_rows=1_000)
    wide_df = spark.range(1_000).selectExpr(
        "id", "transform(sequence(1, 50), n -> xxhash64(id, n)) as payload"
    )
    for lookup, expect_broadcast in [
        (spark.range(1_000), True),
        (spark.range(1_001), False),
        (wide_df, False),
    ]:
        plan = (
            skew_aware_join(spark.range(100), lookup, "id")
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )
        assert ("strategy=broadcast" in plan) == expect_broadcast


def test_ranking_many_small_groups_uses_enough_partitions(spark, limits):
    limits(small_bytes=0, task_rows=25)
    ranked_df = rank_all(
        spark.range(500).selectExpr("id div 5 as g", "id", "-id as v"),
        ["g"],
        ranking_order("v", "id"),
    )
    assert ranked_df.rdd.getNumPartitions() >= 20
    assert rows(ranked_df) == [(n // 5, n, -n, n % 5 + 1) for n in range(500)]


@pytest.mark.parametrize("group", [["g"], []])
def test_large_groups_are_ranked_with_range_partitioning(spark, limits, group):
    limits(small_bytes=0, task_rows=40)
    df = spark.range(500).selectExpr(
        "if(id % 3 = 0, id % 7, 0) as g", "id", "if(id % 2 = 0, 1d, id % 11) as v"
    )
    rank_by_group, expected = Counter(), []
    for g, row_id, value in sorted(rows(df), key=lambda row: (-row[2], row[1])):
        rank_by_group[g if group else None] += 1
        expected.append((g, row_id, value, rank_by_group[g if group else None]))
    assert rows(rank_all(df, group, ranking_order("v", "id"))) == sorted(expected)


def test_top_per_group_truncates_after_ranking_for_large_k(spark):
    df = spark.range(3_000).selectExpr("id % 2 as g", "id")
    top_df = top_per_group(df, ["g"], [col("id")], 1_200)
    assert rows(top_df) == sorted(
        (row_id % 2, row_id, row_id // 2 + 1) for row_id in range(2_400)
    )


def test_scores_equal_to_six_decimals_are_tied(spark):
    df = spark.createDataFrame(
        [(0, 1, 0.5), (0, 2, 0.5000004), (0, 3, 0.5000006)], "g int, id int, v double"
    )
    assert rows(
        top_per_group(df, ["g"], ranking_order("v", "id")).select("rank", "id")
    ) == [(1, 3), (2, 1), (3, 2)]


def test_sample_depends_on_seed_and_ignores_duplicates(spark):
    users = spark.range(200).toDF("user_id")
    sample = rows(sample_users(users, 5))
    assert (
        rows(sample_users(users.union(users.filter("user_id < 9")).repartition(3), 5))
        == sample
    )
    assert rows(sample_users(users, 5, seed=1)) != sample


def test_history_pages_respect_page_size_and_preserve_all_plays(spark, limits):
    limits(small_bytes=0, broadcast_rows=0, task_rows=100)
    counts = [(1, item, 1) for item in range(900)] + [
        (1, -5, 1_050),
        (2, 7, 3),
        (2, 4, 1),
    ]
    pages = rows(
        matrix.history_pages(
            spark.createDataFrame(counts, "user_id long, item_id long, plays long"), 100
        )
    )
    history = [-5] * 1_050 + list(range(900))
    assert pages[:-1] == [
        (1, page, history[100 * page : 100 * page + 100], 1_950, 20)
        for page in range(20)
    ]
    assert pages[-1] == (2, 0, [4, 7, 7, 7], 4, 1)


def test_matrix_dimension_is_null_on_int64_overflow(spark):
    entries = spark.createDataFrame(
        [(INT64_MAX, -3), (0, -1), (0, -1)], "user_id long, item_id long"
    )
    assert rows(matrix.matrix_shape(entries)) == [(None, 0, 2, 2, 2, 3, 3)]
