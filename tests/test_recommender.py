"""Numerical tests for the recommender: worked examples, parity with Spark ML and consistency across strategies."""

import numpy as np
import pytest
from pyspark.ml.feature import IDF, HashingTF
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, transform, when

from reelkin.functions.hashing import hash_bucket
from reelkin.operators import tfidf
from reelkin.operators.scoring import Recommender, recommend
from reelkin.operators.similarity import user_similarity
from reelkin.plans.inputs import build_feed_profiles, load_unaggregated_plays
from reelkin.sources.model_store import load_features
from tests.brute_force import Matrix
from tests.support import assert_tables_equal, rows

BIG_ITEM, BIG_USER = 1099511627783, 8589934592
# Each case holds plays, expected similarities and selected users' recommendations as (item, score) in rank order.
EXAMPLES = {
    "replays count and ties go to the smaller id": (
        [(0, 0), (0, 1), (1, 0), (1, 2), (1, 2), (2, 1), (2, 3)],
        [(0, 1, 0.143677), (0, 2, 0.271057)],
        {0: [(2, 0.287354), (1, 0.271057), (3, 0.271057), (0, 0.143677)]},
    ),
    "an item that everyone played links nobody": (
        [(0, 0), (1, 0), (1, 1), (2, 0), (2, 1), (3, 0), (3, 2)],
        [(1, 2, 1.0)],
        {0: [], 1: [(0, 1.0), (1, 1.0)], 3: []},
    ),
    "colliding items make neighbours": (
        [(0, 267), (1, 317), (2, 1)],
        [(0, 1, 1.0)],
        {0: [(317, 1.0)], 99: []},
    ),
    "ids may be negative or large": (
        [(-1, BIG_ITEM), (BIG_USER, BIG_ITEM), (BIG_USER, -1), (5, 1)],
        [(-1, BIG_USER, 0.383333)],
        {-1: [(-1, 0.383333), (BIG_ITEM, 0.383333)]},
    ),
}


@pytest.mark.parametrize("example", EXAMPLES)
def test_worked_example(spark, example):
    plays, expected_similarities, expected_recs = EXAMPLES[example]
    model = Recommender.fit(spark.createDataFrame(plays, "user_id long, item_id long"))
    assert (
        rows(user_similarity(model.profiles).withColumn("sim", F.round("sim", 6)))
        == expected_similarities
    )
    for users in (
        None,
        spark.createDataFrame([(user,) for user in expected_recs], "user_id long"),
    ):
        recs = recommend(model, users).orderBy("rank").collect()
        assert {
            user: [(r.item_id, round(r.score, 6)) for r in recs if r.user_id == user]
            for user in expected_recs
        } == expected_recs


def test_hash_buckets_match_for_int_and_long_ids(spark):
    expected_buckets = {-1: 9993, 0: 5805, 1: 669, 267: 6792, 317: 6792}
    for id_type in ("int", "long"):
        items = spark.createDataFrame(
            [(item,) for item in expected_buckets], f"item {id_type}"
        )
        assert dict(rows(items.select("item", hash_bucket("item")))) == expected_buckets


def test_tfidf_weights_match_saved_spark_ml_features(spark, odd_dir, tmp_path):
    plays = load_unaggregated_plays(spark, odd_dir)
    histories = plays.groupBy("user_id").agg(collect_list("item_id").alias("movie_ids"))
    tf_df = HashingTF(
        inputCol="movie_ids", outputCol="rawFeatures", numFeatures=10_000
    ).transform(histories)
    IDF(inputCol="rawFeatures", outputCol="features").fit(tf_df).transform(
        tf_df
    ).write.parquet(f"{tmp_path}/ml")
    ml_features = load_features(spark, f"{tmp_path}/ml")
    weights = tfidf.fit_weights(plays)
    assert_tables_equal(
        weights.drop("weight"), tfidf.explode_term_frequencies(ml_features)
    )
    assert_tables_equal(
        weights.drop("tf").filter("weight > 0"), tfidf.feature_entries(ml_features)
    )


def test_similarities_equal_mllib_column_similarities(spark, data_root):
    profiles = build_feed_profiles(spark, str(data_root / "sf0.001"))
    by_bucket = Matrix(profiles.toArrow(), "bucket", "user_id", "weight")
    entries = (
        RowMatrix(spark.sparkContext.parallelize(list(by_bucket.values), 2))
        .columnSimilarities()
        .entries
    )
    expected = sorted(
        (by_bucket.columns[e.i], by_bucket.columns[e.j], e.value)
        for e in entries.collect()
    )
    actual = rows(user_similarity(profiles))
    assert [pair[:2] for pair in actual] == [pair[:2] for pair in expected]
    np.testing.assert_allclose(
        [pair[2] for pair in actual], [pair[2] for pair in expected]
    )


def test_profiles_are_invariant_to_feature_vector_scale(spark, odd_dir):
    features = load_features(spark, f"{odd_dir}/saved_features.parquet")
    factor = when(col("user_id") % 2 == 0, 1e200).otherwise(1e-200)
    scaled = col("features").withField(
        "values", transform("features.values", lambda value: value * factor)
    )
    assert_tables_equal(
        tfidf.extract_profiles(features.withColumn("features", scaled)),
        tfidf.extract_profiles(features),
    )
