"""Shared SQL fragments for the ``*_sql`` modules, which define each job's expected result in DuckDB SQL.

These unoptimized reference queries run against views named after the input tables. The tests compare
each job's output with its reference query. Every fragment is a parenthesised subquery.
"""

FEED = "(SELECT * FROM watches WHERE user_id IS NOT NULL AND item_id IS NOT NULL)"
FEED_PLAY_COUNTS = (
    f"(SELECT user_id, item_id, count(*) AS plays FROM {FEED} GROUP BY ALL)"
)
REQUESTING_USERS = (
    "(SELECT DISTINCT user_id FROM rec_requests WHERE user_id IS NOT NULL)"
)
SAVED_PLAYS = "(SELECT i AS user_id, j AS item_id FROM saved_watched)"

PARSED_LINES = r"""(
    WITH split AS (SELECT *, regexp_extract_all(line, '[^ \t\v\f]+') AS tokens FROM watch_lines),
    numbers AS (
        SELECT *, [CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END FOR t IN tokens] AS ids
        FROM split),
    checked AS (
        SELECT *, CASE WHEN len(tokens) <> 2 THEN 'token_count'
                       WHEN ids[1] IS NULL OR ids[2] IS NULL THEN 'not_integer' END AS error
        FROM numbers)
    SELECT file_name, line_no, if(error IS NULL, ids[1], NULL) AS user_id,
           if(error IS NULL, ids[2], NULL) AS item_id, error
    FROM checked)"""
LOG_PLAYS = f"(SELECT user_id, item_id FROM {PARSED_LINES} WHERE error IS NULL)"


def _rotate_left(word: str, bits: int) -> str:
    return f"(({word} << {bits}) | ({word} >> {32 - bits})) % 4294967296"


def item_hashes(plays: str) -> str:
    """Build SQL for ``(item_id, hash)``: the signed Murmur3 x86-32 hash (seed 42) of each ID's two 32-bit blocks."""
    mix_steps = []
    for block in ("bits % 4294967296", "bits >> 32"):
        mix_steps += [
            (f"({block}) * 3432918353", "h"),
            (f"({_rotate_left('k', 15)}) * 461845907", "h"),
            ("k", "xor(h, k)"),
            ("k", f"({_rotate_left('h', 13)}) * 5 + 3864292196"),
        ]
    final_steps = (
        "xor(h, 8)",
        "xor(h, h >> 16) * 2246822507",
        "xor(h, h >> 13) * 3266489909",
        "xor(h, h >> 16)",
    )
    query = f"""SELECT DISTINCT item_id, item_id::HUGEINT & 18446744073709551615 AS bits,
                       0::HUGEINT AS k, 42::HUGEINT AS h FROM {plays}"""
    for k, h in mix_steps + [("k", h) for h in final_steps]:
        query = f"SELECT item_id, bits, ({k}) % 4294967296 AS k, ({h}) % 4294967296 AS h FROM ({query})"
    return f"(SELECT item_id, if(h < 2147483648, h, h - 4294967296)::BIGINT AS hash FROM ({query}))"


def with_bucket(plays: str, num_buckets: int | None = 10_000) -> str:
    """Build SQL that adds a hash ``bucket`` to each play. If `num_buckets` is None, the item ID is the bucket."""
    if num_buckets is None:
        return f"(SELECT *, item_id AS bucket FROM {plays})"
    return f"""(
        WITH unhashed AS {plays}
        SELECT unhashed.*, ((hash % {num_buckets} + {num_buckets}) % {num_buckets})::INT AS bucket
        FROM unhashed JOIN {item_hashes("unhashed")} USING (item_id))"""


def weights(plays: str, num_buckets: int | None = 10_000) -> str:
    """Build SQL for the TF-IDF weights ``(user_id, bucket, tf, weight)`` fitted on `plays`."""
    return f"""(
        WITH counted AS (SELECT user_id, bucket, count(*) AS tf FROM {with_bucket(plays, num_buckets)} GROUP BY ALL)
        SELECT *, tf * ln(((SELECT count(DISTINCT user_id) FROM counted) + 1)
                          / (count(*) OVER (PARTITION BY bucket) + 1)) AS weight
        FROM counted)"""


def saved_vector_entries(vector: str, value: str) -> str:
    """Build SQL that explodes a saved feature vector column into non-zero ``(user_id, bucket, value)`` rows."""
    return f"""(
        SELECT * FROM (
            SELECT user_id, unnest(if({vector}.type = 0, {vector}.indices, range(len({vector}.values))))::INT AS bucket,
                   unnest({vector}.values) AS {value}
            FROM saved_features)
        WHERE {value} <> 0)"""


FEED_WEIGHTS = weights(FEED)
SAVED_WEIGHTS = saved_vector_entries("features", "weight")
SAVED_COUNTS = saved_vector_entries("raw_features", "tf")
SAVED_IDF = f"""(
    SELECT bucket, n_users, coalesce(weight, 0) / tf AS idf
    FROM (SELECT bucket, count(*) AS n_users, sum(tf) AS tf FROM {SAVED_COUNTS} GROUP BY ALL)
    LEFT JOIN (SELECT bucket, sum(weight) AS weight FROM {SAVED_WEIGHTS} GROUP BY ALL) USING (bucket))"""


def with_saved_idf(counts: str) -> str:
    """Build SQL that adds a ``weight`` to ``(user_id, bucket, tf)`` rows using the saved model's IDF."""
    return f"""(
        SELECT user_id, bucket, tf, tf * coalesce(idf, ln(1 + (SELECT count(*) FROM saved_features))) AS weight
        FROM {counts} LEFT JOIN {SAVED_IDF} USING (bucket))"""


def cosines(left: str, right: str) -> str:
    """Build SQL for the cosine similarities ``(user_id, neighbor_id, sim)`` between two weight tables.

    Only pairs of vectors that share a bucket are included.
    """
    l2_sql = "SELECT user_id, bucket, weight / sqrt(sum(weight * weight) OVER (PARTITION BY user_id)) AS unit"
    return f"""(
        SELECT l.user_id, r.user_id AS neighbor_id, sum(l.unit * r.unit) AS sim
        FROM ({l2_sql} FROM {left} WHERE weight > 0) l JOIN ({l2_sql} FROM {right} WHERE weight > 0) r USING (bucket)
        GROUP BY ALL)"""


def neighbors(vectors: str, targets: str | None = None) -> str:
    """Build SQL for ``(user_id, neighbor_id, sim)``, restricted to the users in `targets` if given."""
    subset = (
        f"(SELECT * FROM vectors WHERE user_id IN {targets})" if targets else "vectors"
    )
    return f"(WITH vectors AS {vectors} SELECT * FROM {cosines(subset, 'vectors')} WHERE user_id <> neighbor_id)"


def scores(similarities: str, plays: str) -> str:
    """Build SQL for ``(user_id, item_id, score)`` from neighbor similarities and a table with one row per play."""
    return f"""(
        SELECT n.user_id, p.item_id, sum(n.sim * p.plays) AS score
        FROM {similarities} n
        JOIN (SELECT user_id, item_id, count(*) AS plays FROM {plays} GROUP BY ALL) p ON p.user_id = n.neighbor_id
        GROUP BY ALL)"""


def ranked(
    rows: str,
    group: str = "user_id",
    value: str = "score",
    tie: str = "item_id",
    k: int | None = 10,
    decimals: int = 6,
) -> str:
    """Build SQL that adds a ``rank`` within each group and keeps the top `k` rows."""
    order_by = f"round({value}, {decimals}) DESC, {tie}"
    qualify = f"QUALIFY rank <= {k}" if k else ""
    return f"(SELECT *, row_number() OVER (PARTITION BY {group} ORDER BY {order_by}) AS rank FROM {rows} {qualify})"


def nearest_neighbors(
    vectors: str, targets: str | None = None, k: int | None = 10
) -> str:
    """Build SQL for each user's top `k` `neighbors`, ranked by similarity."""
    return ranked(neighbors(vectors, targets), value="sim", tie="neighbor_id", k=k)


def exclude_played(candidates: str, plays: str) -> str:
    """Build an anti join that drops items the user has already played."""
    return f"(SELECT * FROM {candidates} ANTI JOIN {plays} USING (user_id, item_id))"


SAVED_SCORES = scores(neighbors(SAVED_WEIGHTS, REQUESTING_USERS), SAVED_PLAYS)
ALL_SAVED_SCORES = scores(neighbors(SAVED_WEIGHTS), SAVED_PLAYS)
FEED_SCORES = scores(neighbors(FEED_WEIGHTS, REQUESTING_USERS), FEED)
ITEM_COSINES = f"""(
    SELECT user_id AS item_id, neighbor_id AS similar_id, sim
    FROM {neighbors(f"(SELECT item_id AS user_id, user_id AS bucket, plays::DOUBLE AS weight FROM {FEED_PLAY_COUNTS})")})"""
COMMON_VIEWERS = f"""(
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_common
    FROM {FEED_PLAY_COUNTS} a JOIN {FEED_PLAY_COUNTS} b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY ALL)"""
