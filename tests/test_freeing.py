"""Tests that completed steps clean up their shuffle files and scratch tables."""

from pathlib import Path
from unittest.mock import patch

from reelkin.plans import serving
from reelkin.sources import scratch
from reelkin.sources.model_store import saved_model
from reelkin.sources.tables import read_input
from tests.shuffles import wait_until_below, track_shuffle_bytes


def make_shuffled_rows(spark):
    """Return a DataFrame whose shuffle writes more than 400,000 bytes."""
    return (
        spark.range(50_000).selectExpr("xxhash64(id) as noise").repartition(2, "noise")
    )


def test_materialize_cleans_up_shuffle_files(spark):
    get_shuffle_bytes = track_shuffle_bytes(spark)
    materialized_df = scratch.materialize(make_shuffled_rows(spark))
    assert wait_until_below(get_shuffle_bytes, 100_000)
    assert materialized_df.count() == 50_000


def list_scratch_tables(spark) -> list[Path]:
    return list(
        Path(scratch.new_scratch_path(spark).removeprefix("file:")).parent.glob(
            "table-*"
        )
    )


def test_answer_requests_cleans_up_model_scratch_tables(spark, odd_dir, tmp_path):
    requests = scratch.materialize(read_input(spark, odd_dir, "rec_requests"))
    serving.answer_requests(requests, saved_model(spark, odd_dir), str(tmp_path))
    assert list(tmp_path.glob("*/answers/*.parquet"))
    assert len(list_scratch_tables(spark)) == 1


def test_training_leaves_only_the_model_for_inference(spark, odd_dir):
    scratch_dir = Path(scratch.new_scratch_path(spark).removeprefix("file:")).parent
    with patch.object(serving, "infer"):
        serving.train_then_recommend(spark, odd_dir)
    assert [subdir.name.partition("-")[0] for subdir in scratch_dir.iterdir()] == [
        "model"
    ]
