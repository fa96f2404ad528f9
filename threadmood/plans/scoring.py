"""Queries that prepare comments and score all or a sample of them with the saved classifiers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.functions.days import utc_month
from threadmood.functions.draws import in_sample
from threadmood.operators.classifiers import Classifiers
from threadmood.operators.prepare import (
    build_final_data,
    drop_quotes_and_sarcasm,
    submission_id_from_link,
)
from threadmood.operators.scoring import score_rows, share_columns, tally
from threadmood.plans.saved import aggregate_sentiment_by
from threadmood.sources.dump import Dump
from threadmood.sources.folders import new_scratch_path, load_or_build_table


def final_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return prepared comments with submission fields and terms, materialized once as Parquet."""
    dump = Dump(spark, data_dir)
    if dump.final_data is not None and not output_dir:
        return dump.final_data
    path = f"{output_dir or new_scratch_path(spark, 'final-data')}/final_data.parquet"
    return load_or_build_table(
        spark, path, lambda: build_final_data(dump.comments, dump.submissions)
    )


def score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all prepared comments with probabilities and independent positive/negative flags."""
    return _score_selected_comments(spark, data_dir, F.lit(True))


def score_comment_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a deterministic 2% sample of the comments. Only sampled comments are parsed."""
    return _score_selected_comments(spark, data_dir, in_sample("id"))


def sampled_sentiment_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly sentiment from the 2% sample, with a conservative margin of error."""
    dump = Dump(spark, data_dir)
    filtered = drop_quotes_and_sarcasm(dump.comments).select(
        submission_id_from_link(), utc_month().alias("month")
    )
    totals = tally(filtered, dump.submissions, ["month"], {"comments": "count(*)"})
    sample = aggregate_sentiment_by(
        spark, data_dir, where=in_sample("id"), sample_month=utc_month()
    ).select("sample_month", F.col("comments").alias("drawn"), *share_columns())
    return totals.join(
        sample, F.col("month").eqNullSafe(F.col("sample_month")), "left"
    ).select(
        "month",
        "comments",
        F.coalesce("drawn", F.lit(0)).alias("sampled"),
        "positive",
        "negative",
        (3 / F.sqrt("drawn")).alias("margin"),
    )


def _score_selected_comments(
    spark: SparkSession, data_dir: str, predicate: Column
) -> DataFrame:
    dump = Dump(spark, data_dir)
    classifiers = Classifiers.load(spark, data_dir)
    if dump.final_data is None:
        return score_rows(dump.comments.where(predicate), dump.submissions, classifiers)
    scored = classifiers.score(dump.final_data.where(predicate), "split_ngrams")
    return scored.drop("split_ngrams", "target")
