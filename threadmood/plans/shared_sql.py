"""Shared CTEs and SQL fragments for the ``*_sql`` modules.

Those modules define a DuckDB reference implementation of each query, over views named after the
dump's tables. They favour readability over performance, and the tests validate the Spark code
against them.
"""

_WORD_CHARS = r"\pL\pN_"
_SPACE_CHARS = r"\s\x0b\x1c-\x1f\x85\pZ"
_PUNCTUATION_TOKENS = "['.', '!', '?', ',', ';', ':']"
_CORE_TOKEN_CHARS = "a-z0-9#$%''"


def tokenize_sql(body: str, url_space: str = _SPACE_CHARS) -> str:
    """Build a SQL expression to tokenize ``body``. ``url_space`` is the whitespace allowed in URLs."""
    link_pattern = rf"\[([{_WORD_CHARS}{_SPACE_CHARS}.]+)\]\(https?://[{_WORD_CHARS}{_SPACE_CHARS}.#=/-]+\)"
    normalized = rf"regexp_replace({body}, '[\n\t]', ' ', 'g')"
    without_links = rf"regexp_replace({normalized}, '{link_pattern}', '\1', 'g')"
    cleaned = f"lower(regexp_replace({without_links}, 'https?://[{_WORD_CHARS}{url_space}./-]+', ' ', 'g'))"
    return rf"""list_filter(
        flatten(list_transform(string_split({cleaned}, ' '), lambda piece:
            CASE WHEN regexp_matches(piece, '[{_CORE_TOKEN_CHARS}].*[{_CORE_TOKEN_CHARS}]')
                THEN string_split(regexp_extract(piece, '^[^{_CORE_TOKEN_CHARS}]*'), '')
                    || [regexp_extract(piece, '[{_CORE_TOKEN_CHARS}].*[{_CORE_TOKEN_CHARS}]')]
                    || string_split(regexp_extract(piece, '[^{_CORE_TOKEN_CHARS}]*$'), '')
                ELSE [piece] END)),
        lambda token: regexp_matches(token, '[\pL\pN.!?,;:]'))"""


def _ngrams_sql(n: int) -> str:
    token_slice = f"tokens[i : i + {n - 1}]"
    return (
        f"[array_to_string({token_slice}, '_') FOR i IN range(1, len(tokens) - {n} + 2) "
        f"IF NOT list_has_any({token_slice}, {_PUNCTUATION_TOKENS})]"
    )


def _blank_if_empty_sql(list_expr: str) -> str:
    return f"CASE WHEN len({list_expr}) = 0 THEN [''] ELSE {list_expr} END"


_NON_NEWLINE_CHAR = r"[^\n\r\x85\x{2028}\x{2029}]"
_ASCII_WHITESPACE = r"[ \t\n\x0b\f\r]"
_END_OF_INPUT = r"(\r\n|[\n\r\x85\x{2028}\x{2029}])?$"
_QUOTE_OR_SARCASM_PATTERN = f"^({_ASCII_WHITESPACE}*&gt|({_NON_NEWLINE_CHAR}*{_ASCII_WHITESPACE})?/s)({_ASCII_WHITESPACE}{_NON_NEWLINE_CHAR}*)?{_END_OF_INPUT}"

IS_QUOTE = f"regexp_matches(body, '^{_ASCII_WHITESPACE}*&gt')"
IS_SARCASM = f"regexp_matches(body, '(^|{_ASCII_WHITESPACE})/s({_ASCII_WHITESPACE}|$)')"
IS_DATED = "day <> DATE '2018-12-31'"
SHARES = "avg(pos) AS positive, avg(neg) AS negative"
FLAGS_BY_POLARITY = "SELECT *, unnest(['pos', 'neg']) AS polarity, unnest([pos, neg]) AS flag FROM scored"


def build_pipeline_ctes(
    comments: str = "forum_comments",
    submissions: str = "submissions",
    url_space: str = _SPACE_CHARS,
) -> str:
    """Return the pipeline's intermediate tables as CTEs for a WITH clause."""
    return f"""
comments AS (
    SELECT *, DATE '1970-01-01' + floor(created_utc / 86400)::INT AS day,
        strftime(day, '%Y-%m') AS month, substr(link_id, 4) AS submission_id
    FROM {comments}),
tokenised AS (
    SELECT *, {tokenize_sql("body", url_space)} AS tokens FROM comments WHERE body IS NOT NULL),
listed AS (
    SELECT *, {_ngrams_sql(1)} AS unigrams, {_ngrams_sql(2)} AS bigrams, {_ngrams_sql(3)} AS trigrams
    FROM tokenised),
texts AS (
    SELECT *, {_blank_if_empty_sql("unigrams")} || {_blank_if_empty_sql("bigrams")} || {_blank_if_empty_sql("trigrams")}
        AS split_ngrams
    FROM listed),
kept AS (SELECT * FROM texts WHERE NOT regexp_matches(body, '{_QUOTE_OR_SARCASM_PATTERN}')),
prepared AS (
    SELECT kept.*, kept.score AS comment_score, s.title, s.score AS submission_score
    FROM kept JOIN {submissions} s ON s.id = kept.submission_id),
body_terms AS (SELECT DISTINCT body, unnest(split_ngrams) AS term FROM texts),
probabilities AS (
    SELECT body, m.target,
        1 / (1 + exp(-pos_intercept - coalesce(sum(pos_weight), 0))) AS pos_probability,
        1 / (1 + exp(-neg_intercept - coalesce(sum(neg_weight), 0))) AS neg_probability,
        (pos_probability > 0.2)::INT AS pos, (neg_probability > 0.25)::INT AS neg
    FROM (SELECT *, unnest((SELECT list(target) FROM saved_models)) AS target FROM body_terms) b
    JOIN saved_models m USING (target)
    LEFT JOIN saved_weights w ON w.target = m.target AND w.term = b.term
    GROUP BY body, m.target, pos_intercept, neg_intercept),
scored_for_all AS (SELECT * FROM prepared JOIN probabilities USING (body)),
scored AS (SELECT * FROM scored_for_all WHERE target = 'djt'),
examples AS (
    SELECT *, coalesce(labeldjt = '1', false)::INT AS positive,
        coalesce(labeldjt = '-1', false)::INT AS negative
    FROM texts JOIN hand_labels ON input_id = id)"""


PIPELINE_CTES = build_pipeline_ctes()
