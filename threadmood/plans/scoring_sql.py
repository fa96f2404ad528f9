"""DuckDB SQL equivalents of the queries in :mod:`threadmood.plans.scoring`."""

from threadmood.plans.shared_sql import PIPELINE_CTES

FINAL_DATA = f"""WITH {PIPELINE_CTES}
SELECT id, created_utc, author_flair_text, comment_score, split_ngrams, submission_id, title,
    submission_score
FROM prepared"""

SCORE_COMMENTS = f"""WITH {PIPELINE_CTES}
SELECT id, created_utc, author_flair_text, comment_score, submission_id, title, submission_score,
    pos_probability, neg_probability, pos, neg
FROM scored"""
