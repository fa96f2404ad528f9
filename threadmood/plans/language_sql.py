"""DuckDB SQL equivalents of the non-approximate queries in :mod:`threadmood.plans.language`."""

from threadmood.functions.states import STATES_SQL_LIST
from threadmood.plans.shared_sql import IS_DATED, PIPELINE_CTES

TOP_NGRAMS = f"""WITH {PIPELINE_CTES},
lists AS (SELECT unnest([1, 2, 3]) AS n, unnest([unigrams, bigrams, trigrams]) AS items FROM texts),
uses AS (SELECT n, unnest(items) AS term FROM lists),
holders AS (SELECT n, unnest(list_distinct(items)) AS term FROM lists)
SELECT n, row_number() OVER (PARTITION BY n ORDER BY occurrences DESC, term)::INT AS rank, term,
    occurrences, comments
FROM (SELECT n, term, count(*) AS occurrences FROM uses GROUP BY ALL)
JOIN (SELECT n, term, count(*) AS comments FROM holders GROUP BY ALL) USING (n, term)
QUALIFY rank <= 100"""

RISING_TERMS_BY_WEEK = f"""WITH {PIPELINE_CTES},
words AS (
    SELECT date_trunc('week', day)::DATE AS week_start, unnest(list_distinct(unigrams)) AS term
    FROM texts WHERE {IS_DATED}),
weekly AS (SELECT week_start, term, count(*) AS comments FROM words GROUP BY ALL),
compared AS (
    SELECT now.*, coalesce(earlier.comments, 0) AS previous, now.comments / (previous + 1) AS growth
    FROM weekly now
    LEFT JOIN weekly earlier ON earlier.term = now.term AND earlier.week_start = now.week_start - 7
    WHERE now.comments >= 10)
SELECT week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, comments DESC, term)::INT
        AS rank,
    term, comments, previous, growth
FROM compared QUALIFY rank <= 10"""

STATE_DISTINCTIVE_TERMS = f"""WITH {PIPELINE_CTES},
words AS (
    SELECT author_flair_text AS state, unnest(list_distinct(unigrams)) AS term
    FROM texts WHERE author_flair_text IN ({STATES_SQL_LIST})),
compared AS (
    SELECT *, state_comments / all_comments AS share
    FROM (SELECT state, term, count(*) AS state_comments FROM words GROUP BY ALL)
    JOIN (SELECT term, count(*) AS all_comments FROM words GROUP BY ALL) USING (term)
    WHERE state_comments >= 10)
SELECT state,
    row_number() OVER (PARTITION BY state ORDER BY share DESC, state_comments DESC, term)::INT
        AS rank,
    term, state_comments, all_comments, share
FROM compared QUALIFY rank <= 10"""

VOCABULARY_COVERAGE_BY_MONTH = f"""WITH {PIPELINE_CTES},
per_body AS (
    SELECT body, count(*) FILTER (term <> '') AS held, count(target) FILTER (term <> '') AS known
    FROM body_terms LEFT JOIN (SELECT * FROM saved_weights WHERE target = 'djt') USING (term)
    GROUP BY body)
SELECT month, count(*) AS comments, sum(held)::BIGINT AS terms, sum(known)::BIGINT AS known_terms,
    sum(known) / nullif(sum(held), 0) AS coverage, count(*) FILTER (known = 0) AS blind_comments
FROM prepared JOIN per_body USING (body) GROUP BY month"""

SENTIMENT_DRIVERS_BY_MONTH = f"""WITH {PIPELINE_CTES},
dated AS (SELECT *, count(*) OVER (PARTITION BY month) AS month_size FROM scored WHERE {IS_DATED}),
weights AS (
    SELECT term, unnest(['pos', 'neg']) AS polarity, unnest([pos_weight, neg_weight]) AS weight
    FROM saved_weights WHERE target = 'djt'),
contributions AS (
    SELECT month, polarity, term, count(*) AS comments,
        weight * count(*) / month_size AS contribution
    FROM dated JOIN body_terms USING (body) JOIN weights USING (term)
    GROUP BY month, polarity, term, weight, month_size)
SELECT month, polarity,
    row_number() OVER (PARTITION BY month, polarity ORDER BY contribution DESC, term)::INT AS rank,
    term, comments, contribution
FROM contributions WHERE contribution > 0 QUALIFY rank <= 20"""
