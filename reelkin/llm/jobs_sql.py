"""DuckDB reference queries for the corpus job outputs that can be expressed in plain SQL."""

_FOLDED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SPACED_WORD = r"'[^\x20\x09-\x0D]+'"
_INDEXED_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

NEAR_DUPLICATES = f"""
WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all({_FOLDED}, {_SPACED_WORD}) AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own, lead(word, 3) OVER own) AS shingle
    FROM placed
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 0 OR place + 4 <= n
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.size + b.size - common)
),
reached(doc_id, reach) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = reach
)
SELECT doc_id, size AS n_shingles, min(reach) AS component_id, doc_id = min(reach) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, size
"""

BENCHMARK_OVERLAP = f"""
WITH
worded AS (SELECT doc_id, regexp_extract_all({_FOLDED}, {_INDEXED_WORD}) AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, regexp_extract_all({_FOLDED}, {_INDEXED_WORD}) AS words FROM benchmark),
item_windows AS (
    SELECT item, least(len(words), 10) AS width,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS phrase
    FROM items WHERE len(words) > 0
),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
ahead AS (
    SELECT doc_id, place, list(word) OVER own AS next_words
    FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
),
text_windows AS (
    SELECT doc_id, width, place, list_aggregate(next_words[1:width], 'string_agg', ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(next_words)
),
hit AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS place
    FROM text_windows JOIN item_windows USING (width, phrase)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
"""

# The columns of `rule_verdicts` that do not depend on the learned accuracies.
RULE_SIGNALS = f"""
WITH
worded AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {_SPACED_WORD}) AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, {_SPACED_WORD})] AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
triples AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER own || ' ' || lead(word, 2) OVER own AS triple
    FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (SELECT doc_id, place FROM triples QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_covered FROM repeated, range(3) steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM worded LEFT JOIN covered USING (doc_id)
"""
