"""DuckDB SQL equivalents of the queries in :mod:`threadmood.plans.cleaning`."""

from threadmood.plans.shared_sql import PIPELINE_CTES

SANITIZE_COMMENTS = f"""WITH {PIPELINE_CTES}
SELECT id, array_to_string(tokens, ' ') AS parsed, array_to_string(unigrams, ' ') AS unigrams,
    array_to_string(bigrams, ' ') AS bigrams, array_to_string(trigrams, ' ') AS trigrams
FROM texts"""

COMMENT_TERMS = f"WITH {PIPELINE_CTES} SELECT id, split_ngrams FROM texts"

RESTORE_CONTRACTIONS = f"""WITH {PIPELINE_CTES}
SELECT id,
    array_to_string([coalesce(spellings[token], token) FOR token IN tokens], ' ') AS restored_text,
    len([token FOR token IN tokens IF spellings[token] IS NOT NULL])::INT AS replaced
FROM (
    SELECT *, (SELECT map(list(plain), list(restored)) FROM contractions) AS spellings
    FROM texts)"""

DROP_SARCASM_AND_QUOTES = f"WITH {PIPELINE_CTES} SELECT id, link_id, body FROM kept"
