"""Prepare stored comments for scoring: filter them, parse them and join them to submissions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.functions import markers, ngrams, text
from threadmood.operators.joins import skew_aware_join, prefilter_by_keys
from threadmood.runtime import ensure_min_parallelism

COMMENT_COLUMNS = ("id", "created_utc", "author_flair_text", "comment_score")
SUBMISSION_COLUMNS = ("submission_id", "title", "submission_score")


def submission_id_from_link() -> Column:
    """Derive ``submission_id`` by stripping the three-character type prefix from ``link_id``."""
    return F.expr("substr(link_id, 4) AS submission_id")


def with_body(comments: DataFrame) -> DataFrame:
    """Return the comments with a non-null body."""
    return comments.where("body IS NOT NULL")


def drop_quotes_and_sarcasm(comments: DataFrame, strict: bool = False) -> DataFrame:
    """Drop comments whose body is null or has a quote or sarcasm marker.

    ``strict`` also catches markers that the standard filter misses.
    """
    body = F.col("body")
    if strict:
        return comments.where(~markers.is_quote(body) & ~markers.is_sarcasm(body))
    return comments.where(~markers.has_sarcasm_or_quote_marker(body))


def parse_bodies(comments: DataFrame) -> DataFrame:
    """Replace ``body`` with its ``parsed`` text."""
    return (
        ensure_min_parallelism(comments)
        .withColumn("parsed", text.parse_body(F.col("body")))
        .drop("body")
    )


def prepare_for_scoring(comments: DataFrame) -> DataFrame:
    """Filter comments and derive ``parsed``, ``submission_id`` and ``comment_score``."""
    parsed_df = parse_bodies(drop_quotes_and_sarcasm(comments))
    return parsed_df.select("*", submission_id_from_link()).withColumnRenamed(
        "score", "comment_score"
    )


def select_submission_fields(submissions: DataFrame) -> DataFrame:
    """Select and rename the submission columns that are joined to comments."""
    return submissions.select("id", "title", "score").toDF(*SUBMISSION_COLUMNS)


def count_submission_copies(submissions: DataFrame, *group_cols: str) -> DataFrame:
    """Count the stored ``copies`` per ``submission_id`` and any additional ``group_cols``.

    Reports count a comment once per stored copy of its submission. Multiplying by this count gives
    the same totals without a join fan-out.
    """
    grouped = select_submission_fields(submissions).groupBy(
        "submission_id", *group_cols
    )
    return grouped.agg(F.count("*").alias("copies"))


def prefilter_submissions(df: DataFrame, submissions: DataFrame) -> DataFrame:
    """Prefilter submissions to those a small batch may reference, to avoid shuffling them all."""
    return prefilter_by_keys(submissions, df.selectExpr("submission_id AS id"))


def join_by_submission(
    df: DataFrame,
    submission_fields: DataFrame,
    comments: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``submission_fields`` on ``submission_id``, salting hot keys.

    If given, the ``comments`` that ``df`` is derived from are sampled for hot keys instead.
    """
    left_keys = None if comments is None else comments.select(submission_id_from_link())
    return skew_aware_join(
        df, submission_fields, "submission_id", left_keys=left_keys, tasks=tasks
    )


def build_final_data(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Return one row per retained comment and fetch of its submission, with the comment's terms."""
    return with_terms(build_matched_comments(comments, submissions))


def build_matched_comments(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Return the same rows as :func:`build_final_data`, with ``parsed`` text instead of terms."""
    prepared_df = prepare_for_scoring(comments).select(
        *COMMENT_COLUMNS, "parsed", "submission_id"
    )
    return join_by_submission(
        prepared_df, select_submission_fields(submissions), comments
    )


def with_terms(matched_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand ``parsed`` into n-gram terms. They are six times larger, so do this after shuffles."""
    terms = ngrams.terms(F.col("parsed")).alias("split_ngrams")
    return matched_df.select(*COMMENT_COLUMNS, terms, *SUBMISSION_COLUMNS, *extra_cols)
