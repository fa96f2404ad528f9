"""DuckDB SQL equivalents of the queries in :mod:`threadmood.plans.deliveries`."""

from threadmood.plans.job_sql import ALL_REPORTS_UNION
from threadmood.plans.reports_sql import REPORT_CTES
from threadmood.plans.shared_sql import SHARES, build_pipeline_ctes
from threadmood.sources.raw_sql import NUMBERED_COMMENT_LINES, NUMBERED_SUBMISSION_LINES


def _upsert_sql(target_table: str, source_sql: str) -> str:
    return f"""
SELECT * EXCLUDE (line_id, bad_line),
    CASE WHEN line_id IS NULL THEN 'kept' WHEN id IN (SELECT id FROM {target_table}) THEN 'updated'
        ELSE 'inserted' END AS action
FROM (SELECT * FROM {target_table} UNION ALL BY NAME SELECT * FROM ({source_sql}) WHERE bad_line IS NULL)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST, line_id DESC NULLS FIRST) = 1"""


UPSERT_COMMENTS = _upsert_sql("forum_comments", NUMBERED_COMMENT_LINES)

_CURRENT_CTES = f"""
current_comments AS ({UPSERT_COMMENTS}),
current_submissions AS ({_upsert_sql("submissions", NUMBERED_SUBMISSION_LINES)}),
{build_pipeline_ctes("current_comments", "current_submissions")}"""

REFRESH_FINAL_DATA = f"""WITH {_CURRENT_CTES}
SELECT id, created_utc, author_flair_text, comment_score, split_ngrams, submission_id, title,
    submission_score
FROM prepared"""

UPDATE_DAY_REPORT = f"""WITH {_CURRENT_CTES}
SELECT day::VARCHAR AS date, count(*) AS comments, {SHARES} FROM scored GROUP BY day"""

REPORTS_AFTER_DELIVERY = f"WITH {_CURRENT_CTES},{REPORT_CTES} {ALL_REPORTS_UNION}"
