"""DuckDB SQL equivalents of the queries in :mod:`threadmood.plans.audits`."""

from threadmood.functions.states import STATES_SQL_LIST
from threadmood.plans.shared_sql import (
    IS_QUOTE,
    IS_SARCASM,
    PIPELINE_CTES,
    tokenize_sql,
)

_RATINGS = """
SELECT input_id, unnest(['dem', 'gop', 'djt']) AS target,
    unnest([labeldem, labelgop, labeldjt]) AS label
FROM hand_labels"""

STAGE_ROW_COUNTS = f"""WITH {PIPELINE_CTES}
SELECT 'stored' AS stage, count(*) AS row_count FROM forum_comments
UNION ALL SELECT 'with_body', count(body) FROM forum_comments
UNION ALL SELECT 'kept', count(*) FROM kept
UNION ALL SELECT 'matched', count(*) FROM kept WHERE submission_id IN (SELECT id FROM submissions)
UNION ALL SELECT 'final', count(*) FROM prepared
UNION ALL SELECT 'positive', count(*) FROM scored WHERE pos = 1
UNION ALL SELECT 'negative', count(*) FROM scored WHERE neg = 1"""

MISSED_SARCASM_AND_QUOTES = f"""WITH {PIPELINE_CTES}
SELECT id, {IS_QUOTE} AS is_quote, {IS_SARCASM} AS is_sarcasm
FROM kept WHERE is_quote OR is_sarcasm"""

WORDS_LOST_TO_URLS = f"""WITH {PIPELINE_CTES}
SELECT id, array_to_string(tokens, ' ') AS parsed,
    array_to_string(repaired, ' ') AS parsed_repaired,
    (len(repaired) - len(tokens))::INT AS tokens_lost
FROM (SELECT *, {tokenize_sql("body", url_space="")} AS repaired FROM tokenised)
WHERE tokens <> repaired"""

UNMATCHED_COMMENTS = f"""WITH {PIPELINE_CTES}
SELECT submission_id, count(*) AS comment_rows, count(DISTINCT id) AS comment_ids,
    min(created_utc) AS first_created_utc, max(created_utc) AS last_created_utc
FROM comments WHERE NOT EXISTS (SELECT 1 FROM submissions s WHERE s.id = submission_id)
GROUP BY submission_id"""

FLAIR_AUDIT = f"""
SELECT author_flair_text, count(*) AS comment_rows,
    CASE WHEN state = author_flair_text THEN 'exact' WHEN state IS NULL THEN 'none' ELSE 'near' END
        AS status,
    state
FROM forum_comments LEFT JOIN (SELECT unnest([{STATES_SQL_LIST}]) AS state)
    ON lower(state) = lower(trim(regexp_replace(author_flair_text, ' +', ' ', 'g'), ' '))
    AND regexp_full_match(author_flair_text, '[A-Za-z ]*')
GROUP BY author_flair_text, state"""

LABEL_AUDIT = f"""
SELECT target, label, coalesce(label IN ('1', '0', '-1'), false) AS valid, count(*) AS ratings,
    count(*) / (SELECT count(*) FROM hand_labels) AS share,
    count(*) FILTER (input_id IN (SELECT id FROM forum_comments WHERE body IS NOT NULL))
        AS usable_ratings
FROM ({_RATINGS}) GROUP BY target, label"""

LABEL_AGREEMENT = f"""
WITH votes AS (
    SELECT target, input_id, label, count(*) AS alike,
        sum(count(*)) OVER (PARTITION BY target, input_id) AS given
    FROM ({_RATINGS}) WHERE input_id IS NOT NULL AND label IN ('1', '0', '-1')
    GROUP BY target, input_id, label QUALIFY given >= 2),
label_shares AS (
    SELECT target, sum(alike) / sum(sum(alike)) OVER (PARTITION BY target) AS share
    FROM votes GROUP BY target, label)
SELECT target, count(DISTINCT input_id) AS comments,
    count(DISTINCT input_id) FILTER (alike < given) AS conflicted,
    coalesce(sum(alike * (given - 1)) // 2, 0)::BIGINT AS pairs,
    coalesce(sum(alike * (alike - 1)) // 2, 0)::BIGINT AS agreeing_pairs,
    agreeing_pairs / nullif(pairs, 0) AS agreement,
    (SELECT sum(share * share) FROM label_shares s WHERE s.target = targets.target)
        AS chance_agreement
FROM (SELECT unnest(['dem', 'gop', 'djt']) AS target) targets LEFT JOIN votes USING (target)
GROUP BY target"""

RATER_DISAGREEMENT = """
WITH given AS (
    SELECT rating_id, rater_id, input_id, target, label::INT AS label
    FROM (
        SELECT *, unnest(['dem', 'gop', 'djt']) AS target,
            unnest([labeldem, labelgop, labeldjt]) AS label
        FROM rating_log)
    WHERE rater_id IS NOT NULL AND input_id IS NOT NULL AND label IN ('1', '0', '-1'))
SELECT a.rater_id, a.target, count(DISTINCT a.rating_id) AS ratings, count(b.label) AS pairs,
    count(*) FILTER (a.label <> b.label) AS disagreeing_pairs,
    avg((a.label <> b.label)::INT) AS disagreement, avg(a.label - b.label) AS lean
FROM given a
LEFT JOIN given b ON a.input_id = b.input_id AND a.target = b.target AND a.rater_id <> b.rater_id
GROUP BY a.rater_id, a.target"""
