"""DuckDB SQL equivalents of queries in :mod:`threadmood.llm.queries` that fit no model."""


def _words(pattern: str) -> str:
    lowercase_sql = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return f"regexp_extract_all({lowercase_sql}, '{pattern}')"


_WHITESPACE_TOKENS_SQL = _words(r"[^\x20\x09-\x0D]+")
_ALPHANUMERIC_TOKENS_SQL = _words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

NEAR_DUPLICATE_GROUPS = f"""WITH RECURSIVE
worded AS (SELECT doc_id, {_WHITESPACE_TOKENS_SQL} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i : i + 4], ' ')
            FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS partner FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT links.doc_id, other FROM links JOIN reachable ON partner = reachable.doc_id)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
    min(other) AS component_id, doc_id = min(other) AS kept
FROM reachable r GROUP BY doc_id"""

BENCHMARK_OVERLAP = f"""WITH
items AS (SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_TOKENS_SQL} AS words FROM benchmark),
item_windows AS (
    SELECT item, least(len(words), 10) AS width,
        unnest([words[i : i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM items WHERE len(words) > 0),
worded AS (SELECT doc_id, {_ALPHANUMERIC_TOKENS_SQL} AS words FROM documents),
places AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width FROM worded)),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + width)) AS word
    FROM places JOIN item_windows USING (phrase)),
found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (doc_id)"""
