"""Reshape saved reports into chart data for a time series, a map and a scatter plot."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmood.functions.days import INVALID_DATE, has_valid_date, utc_day
from threadmood.operators.prepare import (
    drop_quotes_and_sarcasm,
    submission_id_from_link,
)
from threadmood.operators.reports import BY_COMMENT_SCORE, BY_SUBMISSION_SCORE
from threadmood.operators.scoring import merge_count_aggs, tally
from threadmood.plans import reports
from threadmood.plans.saved import aggregate_sentiment_by
from threadmood.runtime import cached
from threadmood.sources.dump import Dump
from threadmood.sources.folders import new_scratch_path


def day_chart_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return daily sentiment percentages as a numbered series, excluding ``INVALID_DATE``."""
    daily_sentiment = reports.sentiment_by_day(spark, data_dir, output_dir)
    valid_days = daily_sentiment.where(F.col("date") != INVALID_DATE).withColumn(
        "date", F.to_date("date")
    )
    position = F.row_number().over(Window.orderBy("date"))
    return valid_days.select("date", position.alias("position"), *_percentage_columns())


def state_map_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each outline vertex to its state's sentiment and negative-minus-positive difference."""
    state_sentiment = reports.sentiment_by_state(spark, data_dir, output_dir)
    outlines = Dump(spark, data_dir).table("state_outlines")
    return outlines.join(
        state_sentiment, F.lower("state") == F.col("region"), "left"
    ).select(
        *outlines.columns,
        "state",
        *_percentage_columns(),
        ((F.col("negative") - F.col("positive")) * 100).alias("difference"),
    )


def score_chart_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return both score reports as scatter plot percentages, using at most one scoring pass."""
    output_dir = output_dir or new_scratch_path(spark, "score-reports")
    reports_by_kind = {"submission": BY_SUBMISSION_SCORE, "comment": BY_COMMENT_SCORE}
    missing_reports = [
        report
        for report in reports_by_kind.values()
        if not report.is_complete(spark, output_dir)
    ]
    if missing_reports:
        with cached(
            aggregate_sentiment_by(
                spark, data_dir, *(report.key for report in missing_reports)
            )
        ) as counts:
            for report in missing_reports:
                report.write(
                    counts.groupBy(report.key).agg(*merge_count_aggs()), output_dir
                )
    point_dfs = [
        report.read(spark, output_dir).select(
            F.lit(kind).alias("score_kind"),
            F.col(report.key).alias("score"),
            *_percentage_columns(),
        )
        for kind, report in reports_by_kind.items()
    ]
    return reduce(DataFrame.union, point_dfs).dropna(subset="score")


def day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the date range of the daily series and its gaps (days with no comments)."""
    dump = Dump(spark, data_dir)
    dated_comments = dump.comments.where(has_valid_date())
    filtered_comments = drop_quotes_and_sarcasm(dated_comments).select(
        submission_id_from_link(), utc_day().alias("day")
    )
    daily_counts = tally(
        filtered_comments, dump.submissions, ["day"], {"comments": "count(*)"}
    )
    gap_days = F.datediff("day", F.lag("day").over(Window.orderBy("day"))) - 1
    return daily_counts.withColumn("gap", gap_days.cast("bigint")).agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").alias("days_present"),
        F.coalesce(F.sum("gap"), F.lit(0)).alias("days_missing"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap"),
    )


def _percentage_columns() -> list[Column]:
    return [
        (F.col(name) * 100).alias(f"{name}_pct") for name in ("positive", "negative")
    ]
