"""DuckDB SQL reference queries for the jobs in `maintenance`."""

from reelkin.plans import shared_sql as sql
from reelkin.plans.shared_sql import FEED, FEED_PLAY_COUNTS, SAVED_PLAYS, SAVED_WEIGHTS

LOAD_MODEL = f"""
    SELECT user_id, n_watched, len([v FOR v IN raw_features.values IF v <> 0]) AS n_buckets,
           len([v FOR v IN features.values IF v <> 0]) AS n_weights
    FROM (SELECT user_id, count(*) AS n_watched FROM {SAVED_PLAYS} GROUP BY ALL)
    FULL JOIN saved_features USING (user_id)"""

AUDIT_SAVED_MODEL = f"""
    WITH listed AS (SELECT user_id, unnest(movie_ids) AS item_id FROM saved_features),
    only_watched AS (SELECT * FROM {SAVED_PLAYS} EXCEPT ALL SELECT * FROM listed),
    only_listed AS (SELECT * FROM listed EXCEPT ALL SELECT * FROM {SAVED_PLAYS}),
    excess AS (
        SELECT user_id, (SELECT count(*) FROM only_watched w WHERE w.user_id = u.user_id) AS extra_watched,
               (SELECT count(*) FROM only_listed l WHERE l.user_id = u.user_id) AS extra_history
        FROM (SELECT user_id FROM saved_features UNION SELECT i FROM saved_watched) u)
    SELECT user_id,
           CASE WHEN user_id NOT IN (SELECT user_id FROM saved_features) THEN 'no_features'
                WHEN user_id NOT IN (SELECT i FROM saved_watched) THEN 'no_watched'
                WHEN extra_watched + extra_history > 0 THEN 'plays_differ' END AS problem,
           extra_watched, extra_history
    FROM excess WHERE problem IS NOT NULL"""

USER_REACHABILITY = f"""
    WITH links AS {sql.neighbors(SAVED_WEIGHTS)}
    SELECT user_id,
           CASE WHEN user_id NOT IN (SELECT user_id FROM {SAVED_WEIGHTS}) THEN 'zero_vector'
                WHEN user_id NOT IN (SELECT user_id FROM links) THEN 'no_neighbors'
                WHEN user_id NOT IN (SELECT user_id FROM links WHERE neighbor_id IN (SELECT i FROM saved_watched))
                    THEN 'no_items'
                ELSE 'served' END AS status
    FROM saved_features"""

RECOVER_SAVED_IDF = f"SELECT * FROM {sql.SAVED_IDF}"

MERGE_NEW_WATCHES = f"""
    SELECT user_id, item_id, coalesce(old, 0) + coalesce(plays, 0) AS value,
           CASE WHEN old IS NULL THEN 'inserted' WHEN plays IS NULL THEN 'kept' ELSE 'updated' END AS outcome
    FROM (SELECT i AS user_id, j AS item_id, sum(value) AS old FROM saved_watched GROUP BY ALL)
    FULL JOIN {FEED_PLAY_COUNTS} USING (user_id, item_id)"""

_UPDATED_COUNTS = f"""(
    SELECT user_id, bucket, sum(tf)::BIGINT AS tf
    FROM (SELECT * FROM {sql.SAVED_COUNTS} UNION ALL SELECT user_id, bucket, 1 FROM {sql.with_bucket(FEED)})
    GROUP BY ALL)"""
UPDATE_SAVED_FEATURES = f"SELECT * FROM {sql.with_saved_idf(_UPDATED_COUNTS)}"

REPAIR_SAVED_MODEL = f"""
    WITH repaired AS {sql.weights(SAVED_PLAYS)},
    described AS (
        SELECT user_id, sum(tf)::BIGINT AS n_plays, sqrt(sum(r.weight * r.weight)) AS norm,
               coalesce(sum(r.weight * saved.weight), 0) AS dot
        FROM repaired r LEFT JOIN {SAVED_WEIGHTS} saved USING (user_id, bucket) GROUP BY ALL)
    SELECT user_id,
           CASE problem WHEN 'no_features' THEN 'added' WHEN 'no_watched' THEN 'dropped'
                        WHEN 'plays_differ' THEN 'corrected' ELSE 'reweighted' END AS action,
           n_plays, norm, dot / nullif(norm * old_norm, 0) AS sim
    FROM described
    FULL JOIN ({AUDIT_SAVED_MODEL}) USING (user_id)
    LEFT JOIN (SELECT user_id, sqrt(sum(weight * weight)) AS old_norm FROM {SAVED_WEIGHTS} GROUP BY ALL)
        USING (user_id)"""
