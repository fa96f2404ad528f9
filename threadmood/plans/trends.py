"""Additional aggregations of scored comments by time, state, vote score and reply depth."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmood.functions.days import has_valid_date, utc_day, utc_day_text, utc_month
from threadmood.functions.ratings import POLARITIES, explode_polarities
from threadmood.functions.sketches import distinct_sketch
from threadmood.functions.states import exact_state
from threadmood.operators import prepare
from threadmood.operators.classifiers import Classifiers
from threadmood.operators.joins import skew_aware_join
from threadmood.operators.ranks import flag_correlations
from threadmood.operators.replies import reply_depths
from threadmood.operators.reports import rank_submissions
from threadmood.operators.scoring import (
    COUNT_EXPRESSIONS,
    merge_count_aggs,
    classify_comments,
    share_columns,
    tally,
)
from threadmood.plans.saved import aggregate_sentiment_by
from threadmood.runtime import create_local_dataframe
from threadmood.sources.dump import DELETED_AUTHOR, Dump

PERCENTILES = (5, 25, 50, 75, 95, 99)


def sentiment_by_target_and_day(
    spark: SparkSession, data_dir: str, classifier_dir: str | None = None
) -> DataFrame:
    """Compute daily sentiment for every saved target, parsing each comment only once.

    Classifiers are loaded from ``classifier_dir`` if given, otherwise from the dump.
    """
    classifiers = Classifiers.load(spark, classifier_dir or data_dir, targets=None)
    daily_counts = aggregate_sentiment_by(
        spark, data_dir, "target", classifiers=classifiers, date=utc_day_text()
    )
    return daily_counts.select("target", "date", "comments", *share_columns())


def rolling_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment shares for each day and its trailing window of seven calendar days."""
    daily_counts = aggregate_sentiment_by(
        spark, data_dir, where=has_valid_date(), date=utc_day()
    )
    week_window = Window.orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    comment_count, positive_count, negative_count = (
        F.sum(column).over(week_window) for column in COUNT_EXPRESSIONS
    )
    return daily_counts.select(
        "date",
        "comments",
        *share_columns(),
        comment_count.alias("week_comments"),
        (positive_count / comment_count).alias("week_positive"),
        (negative_count / comment_count).alias("week_negative"),
    )


def state_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by state and month, with subtotals for each and a grand total."""
    state = exact_state()
    state_month_counts = aggregate_sentiment_by(
        spark,
        data_dir,
        where=has_valid_date() & state.isNotNull(),
        state=state,
        month=utc_month(),
    )
    level = F.lit(["state_month", "state", "month", "all"])[F.grouping_id().cast("int")]
    totals = state_month_counts.cube("state", "month").agg(
        level.alias("level"), *merge_count_aggs()
    )
    return totals.select(
        "level", "state", "month", "comments", *share_columns()
    ).withColumn("gap", (F.col("negative") - F.col("positive")) * 100)


def monthly_top_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten submissions by positive and by negative comment share."""
    submission_counts = aggregate_sentiment_by(
        spark,
        data_dir,
        "submission_id",
        "title",
        where=has_valid_date(),
        month=utc_month(),
    )
    return rank_submissions(submission_counts, ["month"]).drop("pos_pct", "neg_pct")


def score_sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate submission and comment scores with each sentiment flag (Pearson and Spearman)."""
    score_kinds = ("submission", "comment")
    group_keys = ["score_kind", "polarity"]
    counts_by_score = aggregate_sentiment_by(
        spark, data_dir, *(f"{kind}_score" for kind in score_kinds)
    )
    histogram = (
        counts_by_score.toDF(*score_kinds, *COUNT_EXPRESSIONS)
        .unpivot(list(COUNT_EXPRESSIONS), list(score_kinds), "score_kind", "value")
        .dropna(subset="value")
        .select("*", explode_polarities(flagged="{polarity}_comments"))
        .groupBy(*group_keys, "value")
        .agg(
            F.sum("flagged").alias("positives"),
            F.sum(F.col("comments") - F.col("flagged")).alias("negatives"),
        )
    )
    key_combinations = [
        (kind, polarity) for kind in score_kinds for polarity in POLARITIES
    ]
    return (
        create_local_dataframe(
            spark, key_combinations, "score_kind string, polarity string"
        )
        .join(flag_correlations(histogram, group_keys), group_keys, "left")
        .select(
            *group_keys,
            F.coalesce("n", F.lit(0)).alias("comments"),
            "pearson",
            "spearman",
        )
    )


def sentiment_by_reply_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by reply depth. Comments in a broken reply chain have a null depth."""
    dump = Dump(spark, data_dir)
    classified = classify_comments(dump.comments, Classifiers.load(spark, data_dir))
    with_depth = skew_aware_join(
        classified.select("id", "submission_id", *POLARITIES),
        reply_depths(dump.comments),
        "id",
        "left",
        left_keys=dump.comments,
    )
    return tally(with_depth, dump.submissions, ["depth"]).select(
        "depth", "comments", *share_columns()
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vote score percentiles for positive, negative, mixed and unflagged comments.

    The results happen to be exact because they come from a histogram with one row per score.
    """
    histogram = aggregate_sentiment_by(
        spark, data_dir, "pos", "neg", "comment_score"
    ).dropna()
    sentiment_window = Window.partitionBy("pos", "neg")
    cumulative_count = F.sum("comments").over(sentiment_window.orderBy("comment_score"))
    return (
        histogram.withColumns(
            {
                "reached": cumulative_count,
                "total": F.sum("comments").over(sentiment_window),
            }
        )
        .withColumn("percentile", F.explode(F.lit(list(PERCENTILES))))
        .where("100 * reached >= percentile * total")
        .groupBy("pos", "neg", "percentile", F.col("total").alias("comments"))
        .agg(F.min("comment_score").alias("score"))
    )


def approx_authors_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct authors and submissions contribute to each state's sentiment."""
    dump = Dump(spark, data_dir)
    with_state = dump.comments.withColumn("state", exact_state()).dropna(subset="state")
    filtered = prepare.drop_quotes_and_sarcasm(with_state).select(
        "state", "author", prepare.submission_id_from_link()
    )
    joined = prepare.join_by_submission(
        filtered, prepare.count_submission_copies(dump.submissions), with_state
    )

    def estimate_distinct(column: Column) -> Column:
        return F.hll_sketch_estimate(distinct_sketch(column))

    return joined.groupBy("state").agg(
        F.sum("copies").alias("comments"),
        estimate_distinct(F.nullif("author", F.lit(DELETED_AUTHOR))).alias("authors"),
        estimate_distinct(F.col("submission_id")).alias("submissions"),
    )
