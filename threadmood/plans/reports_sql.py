"""DuckDB SQL equivalents of the queries in :mod:`threadmood.plans.reports`."""

from threadmood.functions.states import STATES_SQL_LIST
from threadmood.plans.shared_sql import SHARES, PIPELINE_CTES

REPORT_CTES = f"""
by_submission AS (
    SELECT submission_id, title, count(*) AS comments, avg(pos) AS pos_pct, avg(neg) AS neg_pct
    FROM scored GROUP BY ALL HAVING count(*) > 10),
top_positive AS (
    SELECT * EXCLUDE (comments) FROM by_submission
    ORDER BY pos_pct DESC, submission_id, title NULLS FIRST LIMIT 10),
top_negative AS (
    SELECT * EXCLUDE (comments) FROM by_submission
    ORDER BY neg_pct DESC, submission_id, title NULLS FIRST LIMIT 10),
by_day AS (SELECT day::VARCHAR AS date, {SHARES} FROM scored GROUP BY day),
by_state AS (
    SELECT author_flair_text AS state, {SHARES} FROM scored
    WHERE author_flair_text IN ({STATES_SQL_LIST}) GROUP BY ALL),
by_submission_score AS (SELECT submission_score, {SHARES} FROM scored GROUP BY ALL),
by_comment_score AS (SELECT comment_score, {SHARES} FROM scored GROUP BY ALL)"""
PIPELINE_AND_REPORT_CTES = f"{PIPELINE_CTES},{REPORT_CTES}"

SENTIMENT_BY_SUBMISSION = f"WITH {PIPELINE_AND_REPORT_CTES} SELECT * FROM by_submission"
TOP_POSITIVE_SUBMISSIONS = f"WITH {PIPELINE_AND_REPORT_CTES} SELECT * FROM top_positive"
TOP_NEGATIVE_SUBMISSIONS = f"WITH {PIPELINE_AND_REPORT_CTES} SELECT * FROM top_negative"
SENTIMENT_BY_DAY = f"WITH {PIPELINE_AND_REPORT_CTES} SELECT * FROM by_day"
SENTIMENT_BY_STATE = f"WITH {PIPELINE_AND_REPORT_CTES} SELECT * FROM by_state"
SENTIMENT_BY_SUBMISSION_SCORE = (
    f"WITH {PIPELINE_AND_REPORT_CTES} SELECT * FROM by_submission_score"
)
SENTIMENT_BY_COMMENT_SCORE = (
    f"WITH {PIPELINE_AND_REPORT_CTES} SELECT * FROM by_comment_score"
)
