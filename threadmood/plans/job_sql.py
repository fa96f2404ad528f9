"""DuckDB SQL equivalent of the :mod:`threadmood.plans.job` reports, using saved classifiers."""

from threadmood.plans.reports_sql import PIPELINE_AND_REPORT_CTES

ALL_REPORTS_UNION = """
SELECT 'top_pos_subs' AS report, submission_id AS item, title, pos_pct AS positive,
    neg_pct AS negative
FROM top_positive
UNION ALL SELECT 'top_neg_subs', * FROM top_negative
UNION ALL SELECT 'time_data', date, NULL, positive, negative FROM by_day
UNION ALL SELECT 'state_data', state, NULL, positive, negative FROM by_state
UNION ALL SELECT 'submission_score', submission_score::VARCHAR, NULL, positive, negative
    FROM by_submission_score
UNION ALL SELECT 'comment_score', comment_score::VARCHAR, NULL, positive, negative
    FROM by_comment_score"""

SENTIMENT_JOB_RERUN = f"WITH {PIPELINE_AND_REPORT_CTES} {ALL_REPORTS_UNION}"
