"""DuckDB SQL reference queries for the jobs in `catalogue`."""

from reelkin.plans.shared_sql import (
    COMMON_VIEWERS,
    FEED,
    FEED_PLAY_COUNTS,
    ITEM_COSINES,
    ranked,
)

ITEM_POPULARITY = f"""
    SELECT item_id, count(*) AS plays, count(DISTINCT user_id) AS viewers,
           viewers / (SELECT count(DISTINCT user_id) FROM {FEED}) AS reach,
           row_number() OVER (ORDER BY viewers DESC, item_id) AS rank
    FROM {FEED} GROUP BY item_id"""

SIMILAR_ITEMS = f"SELECT * FROM {ranked(ITEM_COSINES, 'item_id', 'sim', 'similar_id')}"

COWATCH_RULES = f"""
    WITH popularity AS ({ITEM_POPULARITY})
    SELECT item_a AS item_id, item_b AS also_id, n_common, n_common / a.viewers AS confidence,
           confidence / b.reach AS lift
    FROM {COMMON_VIEWERS} JOIN popularity a ON a.item_id = item_a JOIN popularity b ON b.item_id = item_b
    WHERE n_common >= 5 AND 2 * n_common >= a.viewers"""

WATCH_CORE = f"""
    WITH RECURSIVE peeling(user_id, item_id, plays, settled) AS (
        SELECT *, false FROM {FEED_PLAY_COUNTS}
        UNION ALL
        SELECT user_id, item_id, plays, bool_and(strong) OVER ()
        FROM (SELECT *, least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY item_id)) >= 5 AS strong
              FROM peeling WHERE NOT settled)
        QUALIFY strong)
    SELECT user_id, item_id, plays FROM peeling WHERE settled"""
