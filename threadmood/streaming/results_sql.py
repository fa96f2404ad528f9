"""DuckDB SQL for the expected results of the streaming jobs after processing a full dump."""

from threadmood.functions.states import STATES_SQL_LIST
from threadmood.plans.reports_sql import PIPELINE_AND_REPORT_CTES
from threadmood.plans.shared_sql import IS_DATED, SHARES, PIPELINE_CTES
from threadmood.sources.raw_sql import INGEST_COMMENTS

DISTINCT_COMMENTS = f"""
SELECT DISTINCT * EXCLUDE (bad_line) FROM ({INGEST_COMMENTS}) WHERE bad_line IS NULL"""

LATEST_COMMENTS = (
    "SELECT DISTINCT ON (id) * FROM forum_comments ORDER BY retrieved_on DESC"
)

DAY_REPORT = f"""WITH {PIPELINE_CTES}
SELECT day::VARCHAR AS date, count(*) AS comments, {SHARES} FROM scored GROUP BY day"""

STATE_WINDOWS = f"""WITH {PIPELINE_CTES}
SELECT author_flair_text AS state, window_start, count(*) AS comments, {SHARES}
FROM (SELECT *, day - unnest(range(7))::INT AS window_start FROM scored)
WHERE author_flair_text IN ({STATES_SQL_LIST}) AND {IS_DATED} GROUP BY ALL"""

TOP_SUBMISSIONS = f"""WITH {PIPELINE_AND_REPORT_CTES}
SELECT polarity,
    row_number() OVER (
        PARTITION BY polarity ORDER BY share DESC, submission_id, title NULLS FIRST)::INT AS rank,
    submission_id, title, comments, pos_pct, neg_pct
FROM (
    SELECT *, unnest(['pos', 'neg']) AS polarity, unnest([pos_pct, neg_pct]) AS share
    FROM by_submission)
QUALIFY rank <= 10"""
