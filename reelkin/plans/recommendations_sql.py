"""DuckDB SQL reference queries for the jobs in `recommendations`."""

from reelkin.plans import shared_sql as sql
from reelkin.plans.shared_sql import (
    REQUESTING_USERS,
    FEED,
    FEED_PLAY_COUNTS,
    FEED_WEIGHTS,
)

RECOMMEND_ALL_USERS = (
    f"SELECT * FROM {sql.ranked(sql.scores(sql.neighbors(FEED_WEIGHTS), FEED))}"
)

RECOMMEND_UNSEEN = (
    f"SELECT * FROM {sql.ranked(sql.exclude_played(sql.FEED_SCORES, FEED))}"
)

_NORMALIZED_NEIGHBORS = f"""(
    SELECT user_id, neighbor_id, sim / sum(sim) OVER (PARTITION BY user_id) AS sim
    FROM {sql.nearest_neighbors(FEED_WEIGHTS, REQUESTING_USERS, 50)})"""
RECOMMEND_FROM_NEAREST = (
    f"SELECT * FROM {sql.ranked(sql.scores(_NORMALIZED_NEIGHBORS, FEED))}"
)

_ITEM_BASED_SCORES = f"""(
    SELECT user_id, similar_id AS item_id, sum(plays * sim) AS score
    FROM {FEED_PLAY_COUNTS} JOIN {sql.ITEM_COSINES} USING (item_id)
    WHERE user_id IN {REQUESTING_USERS} GROUP BY user_id, similar_id)"""
RECOMMEND_ITEM_BASED = f"SELECT * FROM {sql.ranked(_ITEM_BASED_SCORES)}"

_WALK_STEPS = ", ".join(
    f"""
    on_items{step} AS (
        SELECT start, item_id, sum(mass / n_items) AS mass FROM on_users{step - 1} JOIN links USING (user_id)
        GROUP BY ALL),
    on_users{step} AS (
        SELECT start, user_id, sum(0.85 * mass / viewers) AS mass FROM on_items{step} JOIN links USING (item_id)
        GROUP BY ALL
        UNION ALL SELECT start, user_id, 0.15 FROM on_users0)""" for step in range(1, 6)
)
_WALK_SCORES = sql.exclude_played(
    "(SELECT start AS user_id, item_id, mass AS score FROM on_items5)", "links"
)
WALK_RECOMMENDATIONS = f"""
    WITH links AS (
        SELECT *, count(*) OVER (PARTITION BY user_id) AS n_items, count(*) OVER (PARTITION BY item_id) AS viewers
        FROM {FEED_PLAY_COUNTS}),
    on_users0 AS (SELECT user_id AS start, user_id, 1::DOUBLE AS mass FROM {REQUESTING_USERS}), {_WALK_STEPS}
    SELECT * FROM {sql.ranked(_WALK_SCORES, decimals=9)}"""

_FIRST_CUSTOMERS_NEIGHBORS = sql.neighbors(
    sql.weights("(FROM bought)"), "(SELECT min(user_id) FROM bought)"
)
RECOMMEND_PARTS_FROM_ORDERS = f"""
    WITH bought AS (
        SELECT o_custkey AS user_id, l_partkey AS item_id FROM lineitem JOIN orders ON l_orderkey = o_orderkey
        WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL)
    SELECT * FROM {sql.ranked(sql.scores(_FIRST_CUSTOMERS_NEIGHBORS, "bought"))}"""
