"""DuckDB SQL equivalents of the queries in :mod:`threadmood.plans.reliability`."""

from threadmood.functions.states import STATES_SQL_LIST
from threadmood.plans.shared_sql import (
    FLAGS_BY_POLARITY,
    IS_DATED,
    IS_QUOTE,
    IS_SARCASM,
    SHARES,
    PIPELINE_CTES,
    build_pipeline_ctes,
)

_LATEST_CTES = build_pipeline_ctes(
    "(SELECT DISTINCT ON (id) * FROM forum_comments ORDER BY retrieved_on DESC)",
    "(SELECT DISTINCT ON (id) * FROM submissions)",
)

STATE_SENTIMENT_INTERVALS = f"""WITH {_LATEST_CTES},
states AS (
    SELECT author_flair_text AS state, polarity, count(*) AS comments, avg(flag) AS share,
        1.959964 ** 2 / count(*) AS t
    FROM ({FLAGS_BY_POLARITY}) WHERE author_flair_text IN ({STATES_SQL_LIST}) GROUP BY state, polarity)
SELECT * EXCLUDE (t),
    (share + t / 2 - sqrt(t * share * (1 - share) + t * t / 4)) / (1 + t) AS low,
    (share + t / 2 + sqrt(t * share * (1 - share) + t * t / 4)) / (1 + t) AS high
FROM states"""

SENTIMENT_SHIFTS_BY_DAY = f"""WITH {_LATEST_CTES},
spread AS (
    SELECT polarity, flag, age, day + age AS date
    FROM (SELECT *, unnest(range(29))::INT AS age FROM ({FLAGS_BY_POLARITY}) WHERE {IS_DATED}))
SELECT date, polarity, count(*) FILTER (age = 0) AS comments, avg(flag) FILTER (age = 0) AS share,
    avg(flag) FILTER (age > 0) AS baseline_share,
    (share - baseline_share) / nullif(
        sqrt(avg(flag) * (1 - avg(flag)) * count(*) / comments / nullif(count(*) - comments, 0)), 0
    ) AS z
FROM spread GROUP BY date, polarity HAVING comments > 0"""

SENTIMENT_BY_AUTHOR_ACTIVITY = f"""WITH {_LATEST_CTES}
SELECT (2 ** floor(log2(written)))::BIGINT AS min_comments, count(DISTINCT author) AS authors,
    count(*) AS comments, {SHARES}
FROM (SELECT *, count(*) OVER (PARTITION BY author) AS written FROM scored)
WHERE author <> '[deleted]' GROUP BY min_comments"""

REPAIRED_SENTIMENT_BY_MONTH = f"""
(WITH {PIPELINE_CTES}
SELECT month, 'standard' AS cleaning, count(*) AS comments, {SHARES} FROM scored GROUP BY month)
UNION ALL
(WITH {build_pipeline_ctes(url_space="")}
SELECT month, 'repaired', count(*), {SHARES} FROM scored
WHERE NOT {IS_QUOTE} AND NOT {IS_SARCASM} GROUP BY month)"""
