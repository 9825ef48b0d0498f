"""End-to-end CLI tests, from converting archives to generating recommendations."""

import re

import numpy as np
import pytest

from reelkin.cli import main
from reelkin.jobs import JOBS
from reelkin.sources.versions import read_table
from tests.support import assert_tables_equal, npz, query, rows, statement

PLAYS = np.array([(0, 0), (0, 1), (1, 0), (1, 2), (1, 2), (2, 1), (2, 3)])


def test_convert_train_and_recommend(spark, tmp_path, capsys):
    (tmp_path / "dump.npz").write_bytes(npz(pairs=PLAYS))
    (tmp_path / "settings.toml").write_text(
        f'log_path = "{tmp_path}/log"\nmodel_location = "{tmp_path}/model"\nlist_length = 3\nstrict = true\n'
    )
    common_args = [
        "--settings",
        f"{tmp_path}/settings.toml",
        "--log-file",
        f"{tmp_path}/run.log",
    ]
    assert main([*common_args, "recommend"]) == 1
    assert main([*common_args, "convert", f"{tmp_path}/dump.npz"]) == 0
    assert main([*common_args, "train"]) == 0
    assert (
        main(
            [
                *common_args,
                "recommend",
                "--user",
                "0",
                "--list-length",
                "2",
                "--output",
                f"{tmp_path}/lists",
            ]
        )
        == 0
    )
    assert rows(read_table(spark, f"{tmp_path}/lists").select("rank", "item_id")) == [
        (1, 2),
        (2, 1),
    ]

    assert main([*common_args, "recommend"]) == 0
    printed_rows = re.findall(
        r"^\| +(\d)\| +(\d)\|", capsys.readouterr().out, re.MULTILINE
    )
    assert printed_rows == [("1", "0"), ("1", "1")]
    assert "wrote 7 plays" in (tmp_path / "run.log").read_text()


def test_malformed_line_fails_strict_training_and_is_quarantined_otherwise(
    spark, tmp_path, capsys
):
    # The malformed line is synthetic test data.
    (tmp_path / "log.csv").write_text("1\t2\n3\tfour\n")
    command = ["train", f"{tmp_path}/log.csv", "--model", f"{tmp_path}/model"]
    assert main([*command, "--strict"]) == 1
    assert "log.csv, line 2: not_integer in '3\\tfour'" in capsys.readouterr().err
    assert not (tmp_path / "model").exists()
    assert main(command) == 0
    assert rows(read_table(spark, f"{tmp_path}/model", "rejects").drop("file")) == [
        (2, "3\tfour", "not_integer")
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        "colour = 1",
        'num_buckets = "many"',
        "list_length = 0",
        'log_path = "/nowhere"',
    ],
)
def test_invalid_settings_exit_with_error(spark, tmp_path, text):
    (tmp_path / "settings.toml").write_text(text)
    assert main(["--settings", f"{tmp_path}/settings.toml", "train"]) == 1


def test_recommend_from_existing_watched_and_features_tables(spark, odd_dir, tmp_path):
    command = [
        "recommend",
        "--requests",
        f"{odd_dir}/rec_requests.parquet",
        "--output",
        str(tmp_path),
    ]
    command += ["--watched", f"{odd_dir}/saved_watched.parquet"]
    assert main(command) == 1
    assert main([*command, "--features", f"{odd_dir}/saved_features.parquet"]) == 0
    assert_tables_equal(
        read_table(spark, str(tmp_path)),
        query(odd_dir, statement("recommend_requested_users")),
    )


def test_job_that_writes_output_warns_without_location(spark, odd_dir, capsys):
    assert main(["run", "fit_idf", odd_dir]) == 0
    assert "without --location" in capsys.readouterr().err


def test_jobs_are_listed_and_run_by_name(spark, odd_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    for _ in range(2):
        assert main(["run", "fit_idf", odd_dir, "--location", str(tmp_path)]) == 0
    assert read_table(spark, str(tmp_path)).columns == [
        "bucket",
        "doc_freq",
        "n_users",
        "idf",
    ]
    capsys.readouterr()
    assert main(["unused", str(tmp_path)]) == 0
    assert capsys.readouterr().out.startswith(f"{tmp_path}/v0000000001-")
