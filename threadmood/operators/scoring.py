"""Classify comment sentiment and aggregate the resulting flags by group.

Comments are scored in the scan stage, before any join, so their text is never shuffled.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.operators import prepare
from threadmood.operators.classifiers import Classifiers

SCORED_SCHEMA = (
    "id string, created_utc bigint, author_flair_text string, comment_score int, "
    "submission_id string, title string, submission_score int, "
    "pos_probability double, neg_probability double, pos int, neg int"
)
SCORE_COLUMNS = ("pos_probability", "neg_probability", "pos", "neg")
FLAGGED_COLUMNS = (*prepare.COMMENT_COLUMNS, "submission_id", *SCORE_COLUMNS)

# Counts computed for each group. Unlike shares, they can be added and subtracted.
COUNT_EXPRESSIONS = {
    "comments": "count(*)",
    "pos_comments": "sum(pos)",
    "neg_comments": "sum(neg)",
}
COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in COUNT_EXPRESSIONS)


def classify_comments(comments: DataFrame, classifiers: Classifiers) -> DataFrame:
    """Filter comments and add sentiment probabilities and flags, without joining submissions."""
    return classifiers.score(prepare.prepare_for_scoring(comments)).drop("parsed")


def join_submissions(
    classified_df: DataFrame,
    submissions: DataFrame,
    comments: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join each classified comment to every stored fetch of its submission."""
    submission_fields = prepare.select_submission_fields(submissions)
    joined_df = prepare.join_by_submission(
        classified_df.select(*FLAGGED_COLUMNS), submission_fields, comments, tasks
    )
    return joined_df.select(
        *prepare.COMMENT_COLUMNS, *prepare.SUBMISSION_COLUMNS, *SCORE_COLUMNS
    )


def score_rows(
    comments: DataFrame,
    submissions: DataFrame,
    classifiers: Classifiers,
    tasks: int | None = None,
) -> DataFrame:
    """Filter and classify comments, then join each to every stored fetch of its submission."""
    return join_submissions(
        classify_comments(comments, classifiers), submissions, comments, tasks
    )


def flag_count_aggs(count_exprs: Mapping[str, str] = COUNT_EXPRESSIONS) -> list[Column]:
    """Return the aggregate expressions that count classified rows."""
    return [F.expr(f"{aggregate} AS {name}") for name, aggregate in count_exprs.items()]


def merge_count_aggs() -> list[Column]:
    """Return the aggregate expressions that merge pre-aggregated counts."""
    return [F.expr(f"sum({name}) AS {name}") for name in COUNT_EXPRESSIONS]


def share_columns(
    positive_col: str = "positive", negative_col: str = "negative"
) -> list[Column]:
    """Return columns for the fractions of positive and negative comments, with the given names."""
    return [
        F.expr(f"pos_comments / comments AS {positive_col}"),
        F.expr(f"neg_comments / comments AS {negative_col}"),
    ]


def tally(
    df: DataFrame,
    submissions: DataFrame,
    keys: Sequence[str],
    count_exprs: Mapping[str, str] = COUNT_EXPRESSIONS,
) -> DataFrame:
    """Aggregate by ``keys``, counting each row once per stored fetch of its submission.

    Keys are columns of ``df``, or the submission's ``title`` or ``submission_score``.
    ``count_exprs`` maps names to additive SQL aggregates. Both sides are pre-aggregated to avoid
    join skew, so even a thread with a third of all comments is reduced to one row per group.
    """
    comment_keys = [key for key in keys if key not in prepare.SUBMISSION_COLUMNS]
    thread_counts = df.groupBy("submission_id", *comment_keys).agg(
        *flag_count_aggs(count_exprs)
    )
    return aggregate_thread_counts(thread_counts, submissions, keys, count_exprs)


def aggregate_thread_counts(
    thread_counts: DataFrame,
    submissions: DataFrame,
    keys: Sequence[str],
    count_cols: Iterable[str] = COUNT_EXPRESSIONS,
) -> DataFrame:
    """Aggregate like :func:`tally`, starting from counts already grouped by ``submission_id``."""
    submission_keys = [key for key in keys if key in ("title", "submission_score")]
    return (
        thread_counts.join(
            prepare.count_submission_copies(submissions, *submission_keys),
            "submission_id",
        )
        .groupBy(*keys)
        .agg(*(F.expr(f"sum({name} * copies) AS {name}") for name in count_cols))
    )
