"""DuckDB SQL equivalents of the queries in :mod:`threadmood.plans.charts`."""

from threadmood.plans.reports_sql import PIPELINE_AND_REPORT_CTES
from threadmood.plans.shared_sql import IS_DATED, PIPELINE_CTES

_PERCENTAGES = "positive * 100 AS positive_pct, negative * 100 AS negative_pct"

DAY_CHART_DATA = f"""WITH {PIPELINE_AND_REPORT_CTES}
SELECT date::DATE AS date, row_number() OVER (ORDER BY date)::INT AS position, {_PERCENTAGES}
FROM by_day WHERE date <> '2018-12-31'"""

STATE_MAP_DATA = f"""WITH {PIPELINE_AND_REPORT_CTES}
SELECT state_outlines.*, state, {_PERCENTAGES}, (negative - positive) * 100 AS difference
FROM by_state RIGHT JOIN state_outlines ON lower(state) = region"""

SCORE_CHART_DATA = f"""WITH {PIPELINE_AND_REPORT_CTES}
SELECT 'submission' AS score_kind, submission_score AS score, {_PERCENTAGES}
FROM by_submission_score WHERE submission_score IS NOT NULL
UNION ALL
SELECT 'comment', comment_score, {_PERCENTAGES}
FROM by_comment_score WHERE comment_score IS NOT NULL"""

DAY_RANGE = f"""WITH {PIPELINE_CTES},
days AS (SELECT DISTINCT day FROM prepared WHERE {IS_DATED})
SELECT min(day) AS first_day, max(day) AS last_day, count(*) AS days_present,
    coalesce(max(day) - min(day) + 1 - count(*), 0) AS days_missing,
    coalesce(max(next_day - day - 1), 0) AS longest_gap
FROM (SELECT day, lead(day) OVER (ORDER BY day) AS next_day FROM days)"""
