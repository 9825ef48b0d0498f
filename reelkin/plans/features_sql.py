"""DuckDB SQL reference queries for the jobs in `features`."""

from reelkin.plans.shared_sql import FEED, FEED_WEIGHTS, SAVED_WEIGHTS, with_bucket

USER_HISTORIES = f"""
    SELECT user_id, list(item_id ORDER BY item_id) AS item_ids, count(*) AS n_plays, count(DISTINCT item_id) AS n_items
    FROM {FEED} GROUP BY ALL"""

HISTORY_ENTRIES = """
    SELECT * FROM (SELECT visitor_id, unnest(item_ids) AS item_id, 1::DOUBLE AS value
                   FROM (SELECT DISTINCT * FROM visitor_histories))
    WHERE item_id IS NOT NULL"""

WATCHED_COUNTS = "SELECT i AS user_id, j AS item_id, sum(value) AS value FROM saved_watched GROUP BY ALL"

MATRIX_SHAPE = """
    SELECT TRY_CAST(max(i)::HUGEINT + 1 AS BIGINT) AS n_rows, TRY_CAST(max(j)::HUGEINT + 1 AS BIGINT) AS n_cols,
           count(DISTINCT i) AS n_users, count(DISTINCT j) AS n_items, count(DISTINCT (i, j)) AS n_cells,
           count(*) AS n_entries, count(*) FILTER (i < 0 OR j < 0) AS n_negative
    FROM saved_watched"""

SAMPLE_USERS = f"""
    SELECT user_id, row_number() OVER (ORDER BY md5('42:' || user_id), user_id) AS draw_no
    FROM (SELECT DISTINCT user_id FROM {FEED}) QUALIFY draw_no <= 50"""

HASHED_TF = (
    f"SELECT user_id, bucket, count(*) AS tf FROM {with_bucket(FEED)} GROUP BY ALL"
)

FIT_IDF = f"""
    SELECT *, ln((n_users + 1) / (doc_freq + 1)) AS idf
    FROM (SELECT bucket, count(DISTINCT user_id) AS doc_freq, (SELECT count(DISTINCT user_id) FROM {FEED}) AS n_users
          FROM {with_bucket(FEED)} GROUP BY bucket)"""

TFIDF_VECTORS = f"""
    SELECT user_id, list(bucket ORDER BY bucket) AS buckets, list(tf ORDER BY bucket) AS counts,
           list(weight ORDER BY bucket) AS weights
    FROM {FEED_WEIGHTS} GROUP BY ALL"""

FEATURE_ENTRIES = f"SELECT * FROM {SAVED_WEIGHTS}"

TRANSPOSE_FEATURES = f"""
    SELECT bucket, count(*) AS n_users, list(user_id ORDER BY user_id) AS user_ids,
           list(weight ORDER BY user_id) AS weights
    FROM {SAVED_WEIGHTS} GROUP BY ALL"""

BUCKET_INDEX_PAGES = f"""
    SELECT bucket, page, count(*) AS n_users, list(user_id ORDER BY user_id) AS user_ids,
           list(weight ORDER BY user_id) AS weights
    FROM (SELECT *, (row_number() OVER (PARTITION BY bucket ORDER BY user_id) - 1) // 64 AS page FROM {SAVED_WEIGHTS})
    GROUP BY ALL"""

USER_NORMS = "SELECT user_id, sqrt(coalesce(list_sum([v * v FOR v IN features.values]), 0)) AS norm FROM saved_features"

HISTORY_PAGES = f"""
    SELECT user_id, page_no, list(item_id ORDER BY item_id) AS item_ids, n_plays, (n_plays + 255) // 256 AS n_pages
    FROM (SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY item_id) - 1) // 256 AS page_no,
                 count(*) OVER (PARTITION BY user_id) AS n_plays
          FROM {FEED})
    GROUP BY user_id, page_no, n_plays"""
