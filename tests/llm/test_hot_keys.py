"""Test skew handling when most documents share a pivot, word or benchmark passage, with AQE disabled."""

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from reelkin.llm import linking
from reelkin.llm.contamination import find_contamination
from reelkin.llm.lattice import Vocabulary
from reelkin.llm.likelihood import COMMON_WORD_BYTES, score_documents
from tests.llm.support import documents, generate_text
from tests.support import assert_tables_equal, rows


@pytest.fixture(autouse=True)
def shuffled_joins(session, limits):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    limits(broadcast_rows=0)
    yield
    for name in settings:
        session.conf.unset(name)


def test_hot_pivot_comparisons_are_spread_across_partitions(spark, limits):
    limits(task_rows=10 * linking.SET_ROWS)
    members = spark.range(601).selectExpr("id as node", "0L as pivot")
    shingle_sets = members.selectExpr(
        "node", "array_append(sequence(-20L, -1L), node) as shingles"
    )
    edges = linking._match_to_pivots(members, shingle_sets, 80)
    partition_sizes = [
        count for _, count in edges.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600
    assert max(partition_sizes) < 200


def test_salting_preserves_scores_for_frequent_word_too_long_to_broadcast(
    spark, limits
):
    docs_df = documents(
        spark,
        [f"{generate_text(seed, 3)} {'ab' * COMMON_WORD_BYTES}" for seed in range(60)],
    )
    vocabulary = Vocabulary.from_weights({b" ": 3, b"a": 2, b"ab": 1})
    unsalted_scores = score_documents(
        docs_df, vocabulary, lit(False), passes=0
    ).toArrow()
    limits(task_rows=5)
    assert_tables_equal(
        score_documents(docs_df, vocabulary, lit(False), passes=0).toArrow(),
        unsalted_scores,
    )


def test_detects_passage_shared_by_all_documents_and_multiple_benchmark_items(
    spark, limits
):
    limits(task_rows=10)
    passage = generate_text(0, 10)
    benchmark = spark.createDataFrame(
        [(item_id, passage) for item_id in range(3)], "item_id long, text string"
    )
    result = find_contamination(
        documents(
            spark, [f"{generate_text(seed, 5)} {passage}" for seed in range(1, 61)]
        ),
        benchmark,
    )
    assert rows(result.select("doc_id", "n_hit", "items")) == [
        (doc_id, 10, ["0", "1", "2"]) for doc_id in range(60)
    ]
