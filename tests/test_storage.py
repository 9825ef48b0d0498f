"""Stored models, replaced results, ledgers and scratch space, including runs that stop half way."""

from collections import Counter
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.ml.linalg import VectorUDT
from pyspark.sql.types import StructType

from reelkin.concurrency import run_concurrently
from reelkin.errors import SettingsError, StorageError
from reelkin.jobs import JOBS
from reelkin.operators.matrix import history_entries
from reelkin.plans import features, maintenance, serving
from reelkin.plans.training import train_and_save_model
from reelkin.sources import model_store, versions
from reelkin.sources.files import SharedPath
from reelkin.sources.scratch import materialize, scratch_scope, get_checkpoint_root
from tests.support import assert_tables_equal, at, query, rows, statement, write_folder


def plays(spark, *pairs):
    return spark.createDataFrame(pairs, "user_id long, item_id long")


def collect_user_ids(model) -> tuple[set[int], set[int]]:
    return tuple(
        {row.user_id for row in table.collect()}
        for table in (model.watched, model.features)
    )


def test_a_stop_between_the_two_tables_leaves_the_old_model(spark, tmp_path):
    location = str(tmp_path)
    newer = plays(spark, (8, 1), (9, 2))
    train_and_save_model(plays(spark, (1, 1), (2, 2)), location)
    with patch.object(
        model_store, "save_features", side_effect=OSError("stopped")
    ), pytest.raises(OSError):
        train_and_save_model(newer, location)
    assert collect_user_ids(model_store.load_model(spark, location)) == ({1, 2}, {1, 2})

    train_and_save_model(newer, location, num_buckets=64)
    model = model_store.load_model(spark, location)
    assert collect_user_ids(model) == ({8, 9}, {8, 9})
    assert model.num_buckets == model.features.first().features.size == 64
    assert len(versions.list_unused_versions(spark, location)) == 2

    next(
        Path(versions.get_current_version(spark, location).path("watched")).glob(
            "part-*"
        )
    ).write_bytes(b"")
    with pytest.raises(StorageError, match="incomplete"):
        model_store.load_model(spark, location)


def test_a_history_too_long_for_a_row_is_stored_whole(spark, limits, tmp_path):
    limits(task_rows=20)
    pairs = [(1, item % 30) for item in range(100)] + [(2, 5)]
    train_and_save_model(plays(spark, *pairs), str(tmp_path))
    model = model_store.load_model(spark, str(tmp_path))
    assert model.features.count() == 2 < model.histories().count()
    assert Counter(
        rows(history_entries(model.histories(), "user_id", "movie_ids").drop("value"))
    ) == Counter(pairs)

    paths = [
        versions.get_current_version(spark, str(tmp_path)).path(table)
        for table in ("watched", "features")
    ]
    model_store.register_model(spark, f"{tmp_path}/other", *paths)
    for loaded in (
        model,
        model_store.load_tables(spark, *paths),
        model_store.load_model(spark, f"{tmp_path}/other"),
    ):
        assert rows(maintenance.audit_model(loaded)) == []
    model.feature_rows.filter("page_no != 3").write.parquet(f"{tmp_path}/torn")
    with pytest.raises(StorageError, match="pages of user 1 do not add up"):
        model_store.load_histories(spark, f"{tmp_path}/torn")


def test_a_repaired_model_needs_no_further_repair(spark, odd_dir, tmp_path):
    first = maintenance.repair_saved_model(spark, odd_dir, str(tmp_path)).filter(
        "action != 'dropped'"
    )
    paths = [
        versions.get_current_version(spark, str(tmp_path)).path(table)
        for table in ("watched", "features")
    ]
    unchanged = (
        "user_id",
        "'reweighted' as action",
        "n_plays",
        "norm",
        "if(norm > 0, 1d, null) as sim",
    )
    assert_tables_equal(
        maintenance.repair_model(spark, *paths, str(tmp_path)),
        first.selectExpr(*unchanged),
    )


def test_a_stop_while_the_next_model_is_trained_loses_and_repeats_no_answer(
    spark, odd_dir, tmp_path
):
    with patch.object(
        model_store, "save_features", side_effect=OSError("stopped")
    ), pytest.raises(OSError):
        serving.serve_through_model_switch(spark, odd_dir, str(tmp_path))
    assert model_store.load_model(spark, f"{tmp_path}/model").version == 1
    for _ in range(2):
        served = serving.serve_through_model_switch(spark, odd_dir, str(tmp_path))
        assert_tables_equal(
            served, query(odd_dir, statement("serve_through_model_switch"))
        )


def test_missing_unfinished_and_misshapen_tables_fail(spark, odd_dir, tmp_path):
    (tmp_path / "unfinished" / "_temporary").mkdir(parents=True)
    (tmp_path / "cut.parquet").write_bytes(
        Path(odd_dir, "saved_watched.parquet").read_bytes()[:-20]
    )
    cases = [
        (model_store.load_model, tmp_path, "nothing complete"),
        (model_store.saved_model, tmp_path, "missing"),
        (model_store.load_watched, tmp_path / "unfinished", "did not finish"),
        (model_store.load_watched, tmp_path / "cut.parquet", "incomplete"),
        (
            model_store.load_watched,
            f"{odd_dir}/watch_lines.parquet",
            "no watched matrix",
        ),
        (
            model_store.load_features,
            f"{odd_dir}/watches.parquet",
            "movie_ids is missing",
        ),
    ]
    for load, path, message in cases:
        with pytest.raises(StorageError, match=message):
            load(spark, str(path))


def test_the_watched_matrix_is_bound_by_position(spark, tmp_path):
    spark.createDataFrame([(1, 2, 3.0)], "j int, i int, weight float").write.parquet(
        f"{tmp_path}/watched"
    )
    loaded = model_store.load_watched(spark, f"{tmp_path}/watched")
    assert loaded.first().asDict() == {"user_id": 1, "item_id": 2, "value": 3.0}


def test_stored_vectors_can_be_read_by_spark_ml(spark, odd_dir, tmp_path):
    lists = (
        features.tfidf_vectors(spark, odd_dir, str(tmp_path))
        .filter("user_id = 77")
        .first()
    )
    schema = StructType().add("user_id", "long").add("features", VectorUDT())
    stored = spark.read.schema(schema).parquet(
        versions.get_current_version(spark, str(tmp_path)).path("data")
    )
    vector = stored.filter("user_id = 77").first().features
    assert (vector.size, list(vector.indices), list(vector.values)) == (
        10_000,
        lists.buckets,
        lists.weights,
    )


def test_replacing_a_table_leaves_other_files_alone(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for size in (5, 2):
        versions.replace_table(spark.range(size), str(tmp_path))
    assert rows(versions.read_table(spark, str(tmp_path))) == [(0,), (1,)]
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_a_writer_that_was_overtaken_fails(spark, tmp_path):
    with pytest.raises(StorageError, match="another job"), versions.new_version(
        spark, str(tmp_path)
    ):
        versions.replace_table(spark.range(1), str(tmp_path))
    assert rows(versions.read_table(spark, str(tmp_path))) == [(0,)]


@pytest.mark.parametrize(
    "job", [maintenance.merge_new_watches, maintenance.update_saved_features]
)
def test_a_batch_that_is_stopped_and_repeated_counts_once(
    spark, odd_dir, tmp_path, job
):
    rename = SharedPath.rename

    def stop_at_the_second_commit(pending, target):
        if "/0000000002-" in str(target):
            raise OSError("stopped")
        rename(pending, target)

    with patch.object(SharedPath, "rename", stop_at_the_second_commit), pytest.raises(
        OSError
    ):
        job(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        assert_tables_equal(
            job(spark, odd_dir, str(tmp_path)), query(odd_dir, statement(job.__name__))
        )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("merge_new_watches", "value"),
        ("update_saved_features", "tf"),
        ("approx_idf", "doc_freq"),
    ],
)
def test_a_batch_is_known_by_its_rows_and_not_by_its_folder(
    spark, tmp_path, name, column
):
    def total_after(folder: str, user: int, batch: str | None = None) -> float:
        data_dir = write_folder(tmp_path / folder, watches=[(user, 1, None, at(1, 1))])
        return sum(
            row[column]
            for row in JOBS[name](
                spark, data_dir, str(tmp_path / "store"), batch
            ).collect()
        )

    assert [total_after("a", 1), total_after("b", 1), total_after("a", 2)] == [1, 1, 2]
    assert total_after("a", 3, "monday") == 3
    with pytest.raises(StorageError, match="'monday' with other rows"):
        total_after("a", 4, "monday")


def test_a_scope_frees_only_its_own_scratch_tables(spark):
    outer = materialize(spark.range(3))
    with scratch_scope(spark):
        inner = run_concurrently(
            spark,
            lambda: materialize(spark.range(1)),
            lambda: materialize(spark.range(2)),
        )
        files = [SharedPath(spark, table.inputFiles()[0]) for table in inner]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer.count() == 3


def test_scratch_space_on_a_cluster_is_the_shared_folder_or_nothing():
    cluster = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster.conf.get.return_value = "hdfs:///shared/"
    assert get_checkpoint_root(cluster) == "hdfs:///shared"
    cluster.conf.get.return_value = None
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_checkpoint_root(cluster)
