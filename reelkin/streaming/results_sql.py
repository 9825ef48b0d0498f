"""DuckDB reference queries for the expected output of each stream after all input is processed."""

from reelkin.plans import shared_sql as sql
from reelkin.plans.shared_sql import FEED, SAVED_PLAYS, SAVED_WEIGHTS

STREAM_INGEST_LINES = (
    f"SELECT user_id, item_id, count(*) AS plays FROM {sql.LOG_PLAYS} GROUP BY ALL"
)

STREAM_FEATURE_REFRESH = f"SELECT * FROM {sql.FEED_WEIGHTS}"

_DAILY_VIEWERS = f"""(
    SELECT make_timestamp(epoch_us(watched_at))::DATE AS watch_date, item_id, count(DISTINCT user_id) AS viewers
    FROM {FEED} WHERE watched_at IS NOT NULL GROUP BY ALL)"""
STREAM_TRENDING_ITEMS = (
    f"SELECT * FROM {sql.ranked(_DAILY_VIEWERS, 'watch_date', 'viewers')}"
)

STREAM_COWATCH_COUNTS = (
    f"SELECT * FROM {sql.COMMON_VIEWERS} WHERE item_a < item_b AND n_common >= 5"
)

_REQUESTS = "(SELECT DISTINCT * FROM rec_requests)"
STREAM_SERVE_REQUESTS = f"""
    SELECT request_id, user_id, item_id, score, rank
    FROM {_REQUESTS} JOIN {sql.ranked(sql.SAVED_SCORES)} USING (user_id)"""

# Alias request_id as user_id so that each request is scored as a separate user.
_RECENT_PLAYS = f"""(
    SELECT request_id AS user_id, item_id FROM {_REQUESTS} r JOIN {FEED} w ON r.user_id = w.user_id
    WHERE received_at >= requested_at - INTERVAL 168 HOUR AND received_at < requested_at)"""
_RECENT_WEIGHTS = sql.with_saved_idf(
    f"(SELECT user_id, bucket, count(*) AS tf FROM {sql.with_bucket(_RECENT_PLAYS)} GROUP BY ALL)"
)
_OTHER_USERS = f"""(
    SELECT * FROM {sql.cosines(_RECENT_WEIGHTS, SAVED_WEIGHTS)} c
    ANTI JOIN rec_requests r ON r.request_id = c.user_id AND r.user_id = c.neighbor_id)"""
STREAM_LIVE_RECOMMENDATIONS = f"""
    SELECT * RENAME (user_id AS request_id) FROM {sql.ranked(sql.scores(_OTHER_USERS, SAVED_PLAYS))}"""
