"""Build training examples by joining comments that have a body with their manual ratings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.functions import ngrams
from threadmood.functions.ratings import (
    MAIN_TARGET,
    POLARITIES,
    label,
    label_column_name,
    rating,
)
from threadmood.operators.joins import skew_aware_join
from threadmood.operators.prepare import parse_bodies, with_body
from threadmood.runtime import repartition_evenly

TRAINING_SET_SCHEMA = "comment_id string, split_ngrams array<string>, labeldjt string, positive int, negative int"


def join_comments_with_ratings(comments: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row per example, with ``comment_id`` and the other columns from both inputs."""
    ratings_df = ratings.withColumnRenamed("input_id", "comment_id")
    comments_df = comments.withColumnRenamed("id", "comment_id")
    return skew_aware_join(
        with_body(comments_df), ratings_df, "comment_id", left_keys=comments_df
    )


def build_parsed_examples(comments: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row per example, with its ``parsed`` text.

    The join puts all examples of a heavily rated comment in one task, so rows are repartitioned
    before parsing.
    """
    return parse_bodies(
        repartition_evenly(join_comments_with_ratings(comments, ratings))
    )


def main_label_columns() -> list[Column]:
    """Return the main target's label columns, aliased as ``positive`` and ``negative``."""
    return [
        label(MAIN_TARGET, "pos").alias("positive"),
        label(MAIN_TARGET, "neg").alias("negative"),
    ]


def build_training_set(comments: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return examples with their n-gram terms and the main target's rating and both labels."""
    return build_parsed_examples(comments, ratings).select(
        "comment_id",
        ngrams.terms(F.col("parsed")).alias("split_ngrams"),
        rating(MAIN_TARGET),
        *main_label_columns(),
    )


def build_weighted_examples(
    comments: DataFrame,
    ratings: DataFrame,
    targets: Sequence[str] = (MAIN_TARGET,),
    keep: Sequence[Column] = (),
) -> DataFrame:
    """Return examples with their ``parsed`` text and a binary label per target and polarity.

    ``keep`` lists additional comment columns to include. Duplicate examples are collapsed into one
    row, with their count as ``weight``. A heavily duplicated and rated comment is therefore parsed,
    scored and trained on only once per distinct label combination.
    """
    labels = [
        label(t, polarity).alias(label_column_name(t, polarity))
        for t in targets
        for polarity in POLARITIES
    ]
    label_counts_df = ratings.groupBy("input_id", *labels).agg(
        F.count("*").alias("weight")
    )
    joined_df = join_comments_with_ratings(
        comments.select("id", "body", *keep), label_counts_df
    )
    weighted_df = joined_df.groupBy(joined_df.drop("weight").columns).agg(
        F.sum("weight").alias("weight")
    )
    return parse_bodies(weighted_df)
