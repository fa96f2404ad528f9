"""Standalone queries for the sentiment job's reports. Each report is read back from its CSV."""

from pyspark.sql import DataFrame, SparkSession

from threadmood.operators import reports
from threadmood.operators.classifiers import Classifiers
from threadmood.plans.saved import aggregate_sentiment_by
from threadmood.sources.folders import new_scratch_path


def sentiment_by_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positive and negative shares for submissions with more than ten scored comments."""
    return reports.filter_eligible_submissions(
        aggregate_sentiment_by(spark, data_dir, "submission_id", "title")
    )


def top_positive_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the ten submissions with the highest share of positive comments."""
    return _run_top_list_report(spark, data_dir, output_dir, reports.TOP_POSITIVE)


def top_negative_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the ten submissions with the highest share of negative comments."""
    return _run_top_list_report(spark, data_dir, output_dir, reports.TOP_NEGATIVE)


def sentiment_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return positive and negative comment shares by UTC day."""
    return _run_breakdown_report(spark, data_dir, output_dir, reports.BY_DAY)


def sentiment_by_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return positive and negative comment shares by the state in the author's flair."""
    return _run_breakdown_report(spark, data_dir, output_dir, reports.BY_STATE)


def sentiment_by_submission_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return positive and negative comment shares by submission score."""
    return _run_breakdown_report(
        spark, data_dir, output_dir, reports.BY_SUBMISSION_SCORE
    )


def sentiment_by_comment_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return positive and negative comment shares by comment score."""
    return _run_breakdown_report(spark, data_dir, output_dir, reports.BY_COMMENT_SCORE)


def _run_top_list_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    report: reports.TopListReport,
) -> DataFrame:
    output_dir = output_dir or new_scratch_path(spark, report.name)
    classifiers = Classifiers.load(spark, data_dir)
    aggregates = aggregate_sentiment_by(
        spark, data_dir, "submission_id", "title", classifiers=classifiers
    )
    report.write(aggregates, output_dir, complete=bool(classifiers.targets))
    return report.read(spark, output_dir)


def _run_breakdown_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    report: reports.BreakdownReport,
) -> DataFrame:
    output_dir = output_dir or new_scratch_path(spark, report.name)
    if not report.is_complete(spark, output_dir):
        classifiers = Classifiers.load(spark, data_dir)
        derived_keys = {report.key: report.derive_key()} if report.derive_key else {}
        existing_keys = [] if derived_keys else [report.key]
        predicate = (
            None if report.has_null_group else derived_keys[report.key].isNotNull()
        )
        aggregates = aggregate_sentiment_by(
            spark,
            data_dir,
            *existing_keys,
            where=predicate,
            classifiers=classifiers,
            **derived_keys
        )
        report.write(aggregates, output_dir, complete=bool(classifiers.targets))
    return report.read(spark, output_dir)
