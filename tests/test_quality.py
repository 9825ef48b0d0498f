"""Evaluate learned and approximate results against brute-force baselines or held-out later plays."""

from functools import cached_property
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from reelkin.jobs import JOBS
from reelkin.operators import approximate
from reelkin.plans import shared_sql as sql
from reelkin.sources.versions import read_table
from tests.brute_force import Matrix, normalize_rows
from tests.support import at, query, statement, write_folder


class Truth:
    """Dense reference matrices built from the feed in a data directory."""

    def __init__(self, data_dir: Path):
        self.data_dir = str(data_dir)
        self.counts = Matrix(
            self.table(f"FROM {sql.FEED_PLAY_COUNTS}"), "user_id", "item_id", "plays"
        )
        self.users, self.items = self.counts.rows, self.counts.columns
        self.profiles = normalize_rows(
            Matrix(
                self.table(f"FROM {sql.FEED_WEIGHTS}"), "user_id", "bucket", "weight"
            ).values
        )

    def table(self, sql_text: str):
        return query(self.data_dir, sql_text)

    @cached_property
    def cosines(self) -> np.ndarray:
        return self.profiles @ self.profiles.T * ~np.eye(len(self.users), dtype=bool)

    def played(self, comparison: str) -> np.ndarray:
        in_period_expr = f"coalesce(watched_at {comparison} TIMESTAMPTZ '2025-03-15 00:00:00+00', false)::INT AS timely"
        return (
            Matrix(
                self.table(f"SELECT *, {in_period_expr} FROM {sql.FEED}"),
                "user_id",
                "item_id",
                "timely",
            ).values
            > 0
        )

    def saved_profiles(self) -> np.ndarray:
        weights = self.table(
            f"FROM {sql.SAVED_WEIGHTS} UNION ALL SELECT user_id, 0, 0 FROM saved_features"
        )
        return normalize_rows(Matrix(weights, "user_id", "bucket", "weight").values)


@pytest.fixture(scope="module")
def truth(data_root) -> Truth:
    return Truth(data_root / "sf0.01")


@pytest.fixture
def run(spark, truth):
    return (
        lambda name, *location: JOBS[name](spark, truth.data_dir, *map(str, location))
        .toArrow()
        .to_pandas()
    )


def top_ten_scores(scores: np.ndarray) -> np.ndarray:
    return -np.sort(-scores)[:, :10]


def assert_ranked(
    rankings: pd.DataFrame, group_col: str, sort_order: dict[str, bool]
) -> None:
    sorted_df = rankings.sort_values(
        [group_col, *sort_order], ascending=[True, *sort_order.values()]
    )
    assert (sorted_df["rank"] == sorted_df.groupby(group_col).cumcount() + 1).all()
    assert sorted_df["rank"].max() <= 10


def test_approx_neighbor_graph(run, truth):
    result = run("approx_neighbor_graph")
    true_sims = truth.cosines[
        truth.users.searchsorted(result.user_id),
        truth.users.searchsorted(result.neighbor_id),
    ]
    np.testing.assert_allclose(result.sim, true_sims)
    assert (result.sim > 0).all() and not result.duplicated(
        ["user_id", "neighbor_id"]
    ).any()
    assert_ranked(
        result.round({"sim": 6}), "user_id", {"sim": False, "neighbor_id": True}
    )
    assert result.sim.sum() >= 0.9 * top_ten_scores(truth.cosines).sum()
    assert result.user_id.nunique() == truth.cosines.any(axis=1).sum()


def test_approx_similar_pairs(run, truth):
    result = run("approx_similar_pairs")
    true_sims = truth.cosines[
        truth.users.searchsorted(result.user_a), truth.users.searchsorted(result.user_b)
    ]
    np.testing.assert_allclose(result.sim, true_sims)
    assert (result.user_a < result.user_b).all() and not result.duplicated(
        ["user_a", "user_b"]
    ).any()
    assert true_sims.round(6).min() >= 0.5
    assert len(result) >= 0.9 * (truth.cosines >= 0.5).sum() / 2


def test_only_near_duplicate_cluster_falls_back_to_exact_search(
    spark, tmp_path, caplog
):
    cluster_plays = [
        (user, item) for user in range(200) for item in [*[1] * 9, 1_000 + user]
    ]
    plays = cluster_plays + [(user, user) for user in range(300, 900)]
    data_dir = write_folder(
        tmp_path, watches=[(*play, None, at(1, 1)) for play in plays]
    )
    with patch.multiple(approximate, RUN_LENGTH=8, DOUBLINGS=1):
        assert (
            JOBS["approx_similar_pairs"](spark, data_dir).where("user_b < 200").count()
            == 200 * 199 // 2
        )
    (exact_search_count,) = [
        record.args[0]
        for record in caplog.records
        if record.name == approximate.__name__
    ]
    assert exact_search_count <= 200


@pytest.mark.parametrize("depth", [1, 64])
def test_approx_recommend_all_users(spark, truth, depth):
    result = (
        JOBS["approx_recommend_all_users"](spark, truth.data_dir, depth)
        .toArrow()
        .to_pandas()
    )
    scores = truth.cosines @ truth.counts.values
    user_indices = truth.users.searchsorted(result.user_id)
    top_scores = top_ten_scores(scores)
    true_scores = scores[user_indices, truth.items.searchsorted(result.item_id)]
    assert (true_scores > 0).all() and not result.duplicated(
        ["user_id", "item_id"]
    ).any()
    assert_ranked(result, "user_id", {"rank": True})
    assert (
        true_scores.round(6) >= top_scores[user_indices, -1].round(6)
    ).sum() >= 0.8 * (top_scores > 0).sum()


def test_approx_idf(spark, run, truth, tmp_path):
    result = run("approx_idf", tmp_path).sort_values("bucket", ignore_index=True)
    exact = truth.table(statement("fit_idf")).sort_by("bucket").to_pandas()
    assert result.bucket.equals(exact.bucket)
    error = (result.doc_freq - exact.doc_freq).abs()
    assert (error <= np.maximum(0.05 * exact.doc_freq, 1)).mean() >= 0.95
    assert (error <= np.maximum(0.2 * exact.doc_freq, 3)).all()
    np.testing.assert_allclose(result.n_users, exact.n_users, rtol=0.05)
    np.testing.assert_allclose(
        result.idf, np.log((result.n_users + 1) / (result.doc_freq + 1))
    )
    days = truth.table(
        f"SELECT DISTINCT make_timestamp(epoch_us(received_at))::DATE FROM {sql.FEED}"
    )
    assert set(
        read_table(spark, str(tmp_path), "days").toArrow()["day"].to_pylist()
    ) == set(days[0].to_pylist())


def test_approx_idf_merges_sketches_across_runs(spark, tmp_path):
    for day, users in [(1, [1, 2]), (2, [2, 3, 3])]:
        data_dir = write_folder(
            tmp_path / f"day{day}",
            watches=[(user, 1, None, at(1, day)) for user in users],
        )
        estimate = JOBS["approx_idf"](
            spark, data_dir, str(tmp_path / "sketches")
        ).first()
    assert (estimate.doc_freq, estimate.n_users, estimate.idf) == (3, 3, 0.0)


def test_approx_heavy_hitters_with_more_keys_than_counters(spark, tmp_path):
    rng = np.random.default_rng(1)
    plays = pd.DataFrame(
        {"user": rng.zipf(1.15, 120_000), "item": rng.zipf(1.3, 120_000)}
    )
    data_dir = write_folder(
        tmp_path,
        watches=[(*play, None, at(1, 1)) for play in plays.itertuples(index=False)],
    )
    result = {
        (kind, key): n
        for kind, key, n in JOBS["approx_heavy_hitters"](spark, data_dir).collect()
    }
    exact = {
        (kind, key): n
        for kind in plays
        for key, n in plays[kind].value_counts().items()
    }
    assert (
        {key for key, n in exact.items() if n >= 120}
        <= set(result)
        <= {key for key, n in exact.items() if n >= 60}
    )
    assert all(abs(n - exact[key]) <= 60 for key, n in result.items())


def test_approx_history_quantiles(run, truth):
    counts = truth.counts.values
    played_mask = truth.counts.values > 0
    sizes = {
        "plays_per_user": counts.sum(1),
        "items_per_user": played_mask.sum(1),
        "users_per_item": played_mask.sum(0),
    }
    result = run("approx_history_quantiles")
    assert len(result.drop_duplicates(["measure", "permille"])) == len(result) == 21
    for measure, permille, value in result.itertuples(index=False):
        assert value in sizes[measure]
        assert (
            (sizes[measure] < value).mean() - 0.001
            <= permille / 1000
            <= (sizes[measure] <= value).mean() + 0.001
        )
