"""DuckDB SQL reference queries for the jobs in `neighbors`."""

from reelkin.plans.shared_sql import (
    REQUESTING_USERS,
    FEED,
    FEED_PLAY_COUNTS,
    FEED_WEIGHTS,
    SAVED_WEIGHTS,
    nearest_neighbors,
    neighbors,
)

USER_SIMILARITY = f"""
    SELECT user_id AS user_a, neighbor_id AS user_b, sim FROM {neighbors(SAVED_WEIGHTS)} WHERE user_id < neighbor_id"""

RANK_NEIGHBORS = (
    f"SELECT * FROM {nearest_neighbors(SAVED_WEIGHTS, REQUESTING_USERS, k=None)}"
)

USER_NEIGHBOR_GRAPH = f"SELECT * FROM {nearest_neighbors(FEED_WEIGHTS)}"

_SIMILAR_NEIGHBORS = (
    f"(SELECT * FROM {neighbors(FEED_WEIGHTS)} WHERE round(sim, 6) >= 0.5)"
)

SIMILAR_USER_PAIRS = f"""
    WITH histories AS (SELECT user_id, list(DISTINCT item_id) AS items FROM {FEED} GROUP BY ALL)
    SELECT a.user_id AS user_a, b.user_id AS user_b, sim, len(list_intersect(a.items, b.items)) AS n_shared_items
    FROM {_SIMILAR_NEIGHBORS} m JOIN histories a ON a.user_id = m.user_id JOIN histories b ON b.user_id = m.neighbor_id
    WHERE a.user_id < b.user_id"""

COPIED_ACCOUNTS = f"""
    WITH sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM {FEED_PLAY_COUNTS} QUALIFY n >= 5)
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_shared_items,
           count(*) / (max(a.n) + max(b.n) - count(*)) AS jaccard
    FROM sized a JOIN sized b ON a.item_id = b.item_id AND a.user_id < b.user_id
    GROUP BY ALL HAVING jaccard >= 0.6"""

TASTE_COMPONENTS = f"""
    WITH RECURSIVE links AS MATERIALIZED {_SIMILAR_NEIGHBORS},
    reached(user_id, start) AS (
        SELECT DISTINCT user_id, user_id FROM {FEED}
        UNION SELECT neighbor_id, start FROM reached JOIN links USING (user_id) WHERE start < neighbor_id)
    SELECT *, count(*) OVER (PARTITION BY component_id) AS n_members
    FROM (SELECT user_id, min(start) AS component_id FROM reached GROUP BY ALL)"""
