"""DuckDB reference queries for the jobs in `training`."""

from reelkin.plans.shared_sql import FEED, LOG_PLAYS, weights

TRAIN_MODEL = f"SELECT * FROM {weights(LOG_PLAYS)}"

_LATER_PLAYS = (
    f"(SELECT * FROM {FEED} WHERE received_at >= TIMESTAMPTZ '2025-02-15 00:00:00+00')"
)
RETRAIN_REPLACE_MODEL = f"""
    SELECT user_id, sum(tf)::BIGINT AS n_watched, count(*) AS n_buckets, sqrt(sum(weight * weight)) AS norm
    FROM {weights(_LATER_PLAYS)} GROUP BY ALL"""
