"""DuckDB SQL reference queries for the jobs in `ingest`. Archive decoding cannot be expressed in SQL."""

from reelkin.plans.shared_sql import FEED, LOG_PLAYS, PARSED_LINES

DUPLICATE_ARCHIVES = """
    SELECT file_name, min(file_name) OVER (PARTITION BY content) AS copy_of, octet_length(content) AS n_bytes
    FROM watch_archives WHERE n_bytes > 0 QUALIFY file_name <> copy_of"""

PARSE_WATCH_LINES = f"SELECT * FROM {PARSED_LINES}"

SCAN_INTERACTIONS = f"SELECT * FROM {LOG_PLAYS}"

VALIDATE_LOG_FILES = f"""
    SELECT file_name, count(*) AS n_lines, count(error) AS n_bad,
           min(line_no) FILTER (error IS NOT NULL) AS first_bad_line_no, count(error) = 0 AS accepted,
           count(*) FILTER (line_no = 1 AND user_id = 0 AND item_id = 1) > 0 AS stray_header
    FROM {PARSED_LINES} GROUP BY ALL"""

EXPORT_WATCH_LOG = f"SELECT user_id || chr(9) || item_id AS line FROM {FEED}"
