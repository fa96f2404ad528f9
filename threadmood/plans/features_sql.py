"""DuckDB SQL equivalents of the queries in :mod:`threadmood.plans.features`."""

from threadmood.plans.shared_sql import PIPELINE_CTES

_WITH_VOCABULARY = f"""{PIPELINE_CTES},
vocabulary AS (
    SELECT term, doc_freq, occurrences,
        (row_number() OVER (ORDER BY occurrences DESC, term) - 1)::INT AS term_index
    FROM (
        SELECT term, count(*) AS doc_freq
        FROM examples JOIN body_terms USING (body) GROUP BY term)
    JOIN (
        SELECT term, count(*) AS occurrences
        FROM (SELECT unnest(split_ngrams) AS term FROM examples) GROUP BY term) USING (term)
    WHERE doc_freq >= 10 QUALIFY term_index < 262144)"""

TRAINING_SET = f"""WITH {PIPELINE_CTES}
SELECT id AS comment_id, split_ngrams, labeldjt, positive, negative FROM examples"""

VOCABULARY = f"WITH {_WITH_VOCABULARY} SELECT * FROM vocabulary"

COMMENT_FEATURES = f"""WITH {_WITH_VOCABULARY},
positions AS (
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS position FROM vocabulary),
bags AS (
    SELECT body, list(term ORDER BY term) AS terms, list(position ORDER BY position) AS indices
    FROM body_terms JOIN positions USING (term) GROUP BY body)
SELECT id, submission_id, coalesce(terms, []) AS present_terms,
    len(present_terms)::INT AS feature_count, (SELECT count(*) FROM vocabulary)::INT AS dimension,
    coalesce(indices, []) AS feature_indices
FROM prepared LEFT JOIN bags USING (body)"""

TERM_LABEL_ASSOCIATION = f"""WITH {_WITH_VOCABULARY},
labelled AS (
    SELECT body, unnest(['pos', 'neg']) AS polarity, unnest([positive, negative]) AS label
    FROM examples),
totals AS (SELECT polarity, sum(label) AS ones, sum(1 - label) AS zeros FROM labelled GROUP BY ALL),
cells AS (
    SELECT term, polarity, sum(label)::DOUBLE AS a, sum(1 - label)::DOUBLE AS b
    FROM labelled JOIN body_terms USING (body) JOIN vocabulary USING (term) GROUP BY ALL)
SELECT term, polarity, (a + b)::BIGINT AS doc_freq, a::BIGINT AS label_hits,
    (a + 0.5) * (zeros - b + 0.5) / ((b + 0.5) * (ones - a + 0.5)) AS odds_ratio
FROM cells JOIN totals USING (polarity)"""
