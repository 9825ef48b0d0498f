"""DuckDB SQL reference queries for the jobs in `evaluation`."""

from reelkin.plans import shared_sql as sql
from reelkin.plans.shared_sql import (
    REQUESTING_USERS,
    FEED,
    FEED_PLAY_COUNTS,
    FEED_WEIGHTS,
)

_TRAINING_PLAYS = f"(SELECT user_id, item_id FROM {FEED} WHERE watched_at < TIMESTAMPTZ '2025-03-15 00:00:00+00')"
_HOLDOUT_ITEMS = f"""(
    SELECT user_id, item_id FROM {FEED}
    WHERE watched_at >= TIMESTAMPTZ '2025-03-15 00:00:00+00' AND user_id IN (SELECT user_id FROM {_TRAINING_PLAYS})
    EXCEPT SELECT * FROM {_TRAINING_PLAYS})"""


def _hit_metrics(scores: str) -> str:
    recommendations = sql.ranked(sql.exclude_played(scores, _TRAINING_PLAYS))
    return f"""(
        SELECT user_id, count(*) AS n_new, count(rank) AS hits, min(rank) AS first_hit
        FROM {_HOLDOUT_ITEMS} LEFT JOIN {recommendations} USING (user_id, item_id) GROUP BY ALL)"""


EVALUATE_HOLDOUT = f"SELECT * FROM {_hit_metrics(sql.scores(sql.neighbors(sql.weights(_TRAINING_PLAYS)), _TRAINING_PLAYS))}"

_POPULARITY_SCORES = f"""(
    SELECT * FROM (SELECT DISTINCT user_id FROM {_TRAINING_PLAYS}),
                  (SELECT item_id, count(DISTINCT user_id) AS score FROM {_TRAINING_PLAYS} GROUP BY ALL))"""
EVALUATE_POPULARITY_BASELINE = f"SELECT * FROM {_hit_metrics(_POPULARITY_SCORES)}"

TUNE_RECOMMENDER = " UNION ALL ".join(
    f"""
    SELECT {num_buckets} AS n_buckets, {k} AS k, count(*) AS n_users, count(first_hit) AS n_hit
    FROM {_hit_metrics(sql.scores(sql.nearest_neighbors(sql.weights(_TRAINING_PLAYS, num_buckets), k=k), _TRAINING_PLAYS))}"""
    for num_buckets in (10_000, 100_000)
    for k in (20, 100)
)

RECOMMENDATION_CHURN = f"""
    WITH old_lists AS (SELECT user_id, item_id, rank AS old_rank FROM {sql.ranked(sql.SAVED_SCORES)}),
    new_lists AS (SELECT user_id, item_id, rank AS new_rank FROM {sql.ranked(sql.FEED_SCORES)}),
    lists AS (SELECT * FROM old_lists FULL JOIN new_lists USING (user_id, item_id))
    SELECT user_id, count(old_rank) AS n_old, count(new_rank) AS n_new, count(old_rank + new_rank) AS n_common
    FROM {REQUESTING_USERS} LEFT JOIN lists USING (user_id) GROUP BY ALL"""

RECOMMENDATION_EXPOSURE = f"""
    SELECT item_id, viewers, count(rank) AS n_lists, avg(rank) AS mean_rank
    FROM (SELECT j AS item_id, count(DISTINCT i) AS viewers FROM saved_watched GROUP BY ALL)
    LEFT JOIN {sql.ranked(sql.ALL_SAVED_SCORES)} USING (item_id) GROUP BY ALL"""

HASH_COLLISIONS = f"""
    SELECT bucket, count(DISTINCT item_id) AS n_items, count(DISTINCT user_id) AS n_users, count(*) AS plays,
           first(item_id ORDER BY item_plays DESC, item_id) AS top_item_id, max(item_plays) / count(*) AS top_share
    FROM (SELECT *, count(*) OVER (PARTITION BY item_id) AS item_plays FROM {sql.with_bucket(FEED)})
    GROUP BY bucket HAVING n_items > 1"""

FEATURE_SIZE_SWEEP = " UNION ALL ".join(
    f"""
    SELECT {num_buckets} AS n_buckets, count(*) AS n_occupied,
           coalesce(sum(items) FILTER (items > 1), 0)::BIGINT AS n_colliding_items,
           coalesce(sum(users), 0)::BIGINT AS n_cells, coalesce(sum(users * (users - 1) // 2), 0)::BIGINT AS n_overlaps
    FROM (SELECT count(DISTINCT item_id) AS items, count(DISTINCT user_id) AS users
          FROM {sql.with_bucket(FEED, num_buckets)} GROUP BY bucket)"""
    for num_buckets in (1_000, 10_000, 100_000, 1_000_000)
)

HASHING_NEIGHBOR_LOSS = f"""
    WITH sharing AS (
        SELECT DISTINCT a.user_id, b.user_id AS neighbor_id, true AS shares
        FROM {FEED_PLAY_COUNTS} a JOIN {FEED_PLAY_COUNTS} b USING (item_id) WHERE a.user_id IN {REQUESTING_USERS}),
    hashed AS (SELECT user_id, neighbor_id, rank AS hashed_rank FROM {sql.nearest_neighbors(FEED_WEIGHTS, REQUESTING_USERS)}),
    plain AS (SELECT user_id, neighbor_id, rank AS plain_rank FROM {sql.nearest_neighbors(sql.weights(FEED, None), REQUESTING_USERS)}),
    lists AS (
        SELECT * FROM hashed FULL JOIN plain USING (user_id, neighbor_id)
        LEFT JOIN sharing USING (user_id, neighbor_id))
    SELECT user_id, count(hashed_rank) AS n_hashed, count(plain_rank) AS n_plain,
           count(hashed_rank + plain_rank) AS n_common, count(hashed_rank) FILTER (shares IS NULL) AS n_false
    FROM {REQUESTING_USERS} LEFT JOIN lists USING (user_id) WHERE user_id IN (SELECT user_id FROM {FEED}) GROUP BY ALL"""
