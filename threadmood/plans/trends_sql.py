"""DuckDB reference SQL for the exact queries in :mod:`threadmood.plans.trends`."""

from threadmood.functions.states import STATES_SQL_LIST
from threadmood.plans.shared_sql import (
    FLAGS_BY_POLARITY,
    IS_DATED,
    SHARES,
    PIPELINE_CTES,
)

SENTIMENT_BY_TARGET_AND_DAY = f"""WITH {PIPELINE_CTES}
SELECT target, day::VARCHAR AS date, count(*) AS comments, {SHARES}
FROM scored_for_all GROUP BY target, day"""

ROLLING_SENTIMENT = f"""WITH {PIPELINE_CTES},
days AS (
    SELECT day AS date, count(*) AS comments, {SHARES} FROM scored WHERE {IS_DATED} GROUP BY day),
weeks AS (
    SELECT date, count(*) AS week_comments, avg(pos) AS week_positive, avg(neg) AS week_negative
    FROM (SELECT day + unnest(range(7))::INT AS date, pos, neg FROM scored WHERE {IS_DATED})
    GROUP BY date)
SELECT * FROM days JOIN weeks USING (date)"""

STATE_MONTH_TOTALS = f"""WITH {PIPELINE_CTES}
SELECT CASE WHEN state IS NULL AND month IS NULL THEN 'all' WHEN state IS NULL THEN 'month'
        WHEN month IS NULL THEN 'state' ELSE 'state_month' END AS level,
    state, month, count(*) AS comments, {SHARES}, (avg(neg) - avg(pos)) * 100 AS gap
FROM (SELECT *, author_flair_text AS state FROM scored)
WHERE state IN ({STATES_SQL_LIST}) AND {IS_DATED}
GROUP BY CUBE (state, month) HAVING count(*) > 0"""

MONTHLY_TOP_SUBMISSIONS = f"""WITH {PIPELINE_CTES}
SELECT month, polarity,
    row_number() OVER (
        PARTITION BY month, polarity ORDER BY avg(flag) DESC, submission_id, title NULLS FIRST
    )::INT AS rank,
    submission_id, title, count(*) AS comments, avg(flag) AS share
FROM ({FLAGS_BY_POLARITY}) WHERE {IS_DATED}
GROUP BY month, polarity, submission_id, title HAVING count(*) > 10 QUALIFY rank <= 10"""

SCORE_SENTIMENT_CORRELATION = f"""WITH {PIPELINE_CTES},
points AS (
    SELECT unnest(['submission', 'comment']) AS score_kind, polarity, flag,
        unnest([submission_score, comment_score]) AS votes
    FROM ({FLAGS_BY_POLARITY})),
ranked AS (
    SELECT *, (rank() OVER by_votes + count(*) OVER by_votes) / 2 AS mean_rank
    FROM points WHERE votes IS NOT NULL
    WINDOW by_votes AS (PARTITION BY score_kind, polarity ORDER BY votes))
SELECT score_kind, polarity, count(votes) AS comments,
    nullif(corr(votes, flag), 'NaN') AS pearson, nullif(corr(mean_rank, flag), 'NaN') AS spearman
FROM (VALUES ('submission', 'pos'), ('submission', 'neg'), ('comment', 'pos'), ('comment', 'neg'))
    AS cases (score_kind, polarity)
LEFT JOIN ranked USING (score_kind, polarity) GROUP BY score_kind, polarity"""

SENTIMENT_BY_REPLY_DEPTH = f"""WITH RECURSIVE {PIPELINE_CTES},
parents AS (SELECT DISTINCT ON (id) id, parent_id FROM forum_comments ORDER BY retrieved_on DESC),
depths AS (
    SELECT id, 0 AS depth FROM parents WHERE starts_with(parent_id, 't3_')
    UNION ALL
    SELECT parents.id, depth + 1 FROM parents JOIN depths ON parent_id = 't1_' || depths.id)
SELECT depth, count(*) AS comments, {SHARES}
FROM scored LEFT JOIN depths USING (id) GROUP BY depth"""
