"""DuckDB SQL reference queries for the jobs in `serving`."""

from reelkin.plans import shared_sql as sql
from reelkin.plans.shared_sql import (
    REQUESTING_USERS,
    LOG_PLAYS,
    SAVED_PLAYS,
    SAVED_SCORES,
    SAVED_WEIGHTS,
)

_SAMPLED_USER = f"""(
    SELECT user_id FROM {sql.neighbors(SAVED_WEIGHTS)} GROUP BY user_id ORDER BY md5('42:' || user_id) LIMIT 1)"""
RECOMMEND_RANDOM_USER = f"""
    SELECT * FROM {sql.ranked(sql.scores(sql.neighbors(SAVED_WEIGHTS, _SAMPLED_USER), SAVED_PLAYS))}"""

RECOMMEND_REQUESTED_USERS = f"SELECT * FROM {sql.ranked(SAVED_SCORES)}"

TRAIN_THEN_RECOMMEND = f"""
    WITH logged AS {LOG_PLAYS}
    SELECT * FROM {sql.ranked(sql.scores(sql.neighbors(sql.weights("(FROM logged)"), REQUESTING_USERS), "logged"))}"""

SCORE_ITEMS = f"SELECT * FROM {SAVED_SCORES}"

RANK_ALL_ITEMS = f"SELECT * FROM {sql.ranked(SAVED_SCORES, k=None)}"

RECOMMEND_WITH_FALLBACK = f"""
    WITH audiences AS (SELECT j AS item_id, count(DISTINCT i) AS viewers FROM saved_watched GROUP BY ALL)
    SELECT user_id, item_id, score,
           row_number() OVER (
               PARTITION BY user_id
               ORDER BY round(score, 6) DESC NULLS LAST, if(score IS NULL, viewers, 0) DESC, item_id) AS rank,
           if(score IS NULL, 'popular', 'neighbors') AS source
    FROM (SELECT * FROM {REQUESTING_USERS}, audiences) LEFT JOIN {SAVED_SCORES} USING (user_id, item_id)
    QUALIFY rank <= 10"""

_VISITOR_PLAYS = """(
    SELECT * FROM (SELECT visitor_id AS user_id, unnest(item_ids) AS item_id
                   FROM (SELECT DISTINCT * FROM visitor_histories))
    WHERE item_id IS NOT NULL)"""
_VISITOR_WEIGHTS = sql.with_saved_idf(
    f"(SELECT user_id, bucket, count(*) AS tf FROM {sql.with_bucket(_VISITOR_PLAYS)} GROUP BY ALL)"
)
RECOMMEND_FOR_VISITORS = f"""
    SELECT user_id AS visitor_id, item_id, score, rank
    FROM {sql.ranked(sql.scores(sql.cosines(_VISITOR_WEIGHTS, SAVED_WEIGHTS), SAVED_PLAYS))}"""

_CONTRIBUTIONS = f"""(
    SELECT listed.user_id, item_id, neighbor_id, sum(sim * value) AS contribution, sum(sim * value / score) AS share
    FROM {sql.ranked(SAVED_SCORES)} listed
    JOIN {sql.neighbors(SAVED_WEIGHTS, REQUESTING_USERS)} USING (user_id)
    JOIN saved_watched ON i = neighbor_id AND j = item_id
    GROUP BY ALL)"""
EXPLAIN_RECOMMENDATIONS = f"""
    SELECT * RENAME (rank AS place)
    FROM {sql.ranked(_CONTRIBUTIONS, "user_id, item_id", "contribution", "neighbor_id", 3)}"""

AUDIENCE_FOR_ITEMS = f"""
    SELECT item_id, user_id, score, rank
    FROM {sql.ranked(sql.exclude_played(sql.ALL_SAVED_SCORES, SAVED_PLAYS), group="item_id", tie="user_id")}"""

_MODEL_SWITCH_TIME = "TIMESTAMPTZ '2025-02-15 00:00:00+00'"
SERVE_THROUGH_MODEL_SWITCH = f"""
    WITH early AS (SELECT * FROM {sql.FEED} WHERE received_at < {_MODEL_SWITCH_TIME}),
    lists AS (
        SELECT 1 AS model_version, * FROM {sql.ranked(SAVED_SCORES)}
        UNION ALL
        SELECT 2, * FROM {sql.ranked(sql.scores(sql.neighbors(sql.weights("(FROM early)"), REQUESTING_USERS), "early"))})
    SELECT request_id, user_id, model_version, item_id, score, rank
    FROM (SELECT DISTINCT request_id, user_id, if(requested_at < {_MODEL_SWITCH_TIME}, 1, 2) AS model_version FROM rec_requests)
    JOIN lists USING (model_version, user_id)"""
