"""Report reliability checks: sampling error, highly active authors and known cleaning defects.

Duplicate records of a comment or its submission are not independent observations, so the sampling
error and author queries deduplicate comments and keep only the latest snapshot of each.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmood.functions import markers, text
from threadmood.functions.days import has_valid_date, utc_day, utc_month
from threadmood.functions.ratings import explode_polarities
from threadmood.functions.states import exact_state
from threadmood.operators import prepare
from threadmood.operators.classifiers import Classifiers
from threadmood.operators.fetches import latest_fetches
from threadmood.operators.scoring import (
    COUNT_EXPRESSIONS,
    merge_count_aggs,
    flag_count_aggs,
    classify_comments,
    share_columns,
    tally,
)
from threadmood.runtime import ensure_min_parallelism
from threadmood.sources.dump import DELETED_AUTHOR, Dump

# Standard normal quantile for a two-sided 95% confidence interval.
Z_95 = 1.959964

# Length of the trailing baseline window, in calendar days before the current day.
BASELINE_DAYS = 28


def state_sentiment_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment shares by state with 95% Wilson intervals, to separate signal from noise."""
    dump = Dump(spark, data_dir)
    state_counts = tally(
        _classify_latest_comments(dump, "state", exact_state()),
        _deduplicate_submissions(dump),
        ["state"],
    )
    flagged = explode_polarities(flagged="{polarity}_comments")
    comments = F.col("comments")
    share = F.col("flagged") / F.col("comments")
    centre = F.col("flagged") + Z_95**2 / 2
    margin = Z_95 * F.sqrt(comments * share * (1 - share) + Z_95**2 / 4)
    return state_counts.select("state", "comments", flagged).select(
        "state",
        "polarity",
        comments,
        share.alias("share"),
        ((centre - margin) / (comments + Z_95**2)).alias("low"),
        ((centre + margin) / (comments + Z_95**2)).alias("high"),
    )


def sentiment_shifts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily sentiment shares with a trailing four-week baseline to detect news events.

    ``z`` is the two-proportion z-score. It is null if the baseline window is empty, or if all
    compared comments have the same flag.
    """
    flagged = explode_polarities(flagged="{polarity}_comments")
    dump = Dump(spark, data_dir)
    date = F.when(has_valid_date(), utc_day())
    daily_counts = tally(
        _classify_latest_comments(dump, "date", date),
        _deduplicate_submissions(dump),
        ["date"],
    )
    window = Window.partitionBy("polarity").orderBy(F.unix_date("date"))
    flag_count = F.col("flagged")
    total = F.col("comments")
    baseline_flag_count, baseline_total = (
        F.sum(count).over(window.rangeBetween(-BASELINE_DAYS, -1))
        for count in (flag_count, total)
    )
    share = flag_count / total
    baseline_share = baseline_flag_count / baseline_total
    pooled_share = (flag_count + baseline_flag_count) / (total + baseline_total)
    std_error = F.sqrt(
        pooled_share * (1 - pooled_share) * (1 / total + 1 / baseline_total)
    )
    return daily_counts.select("date", "comments", flagged).select(
        "date",
        "polarity",
        total,
        share.alias("share"),
        baseline_share.alias("baseline_share"),
        F.try_divide(share - baseline_share, std_error).alias("z"),
    )


def sentiment_by_author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment by author activity, to check whether a few authors dominate the shares.

    Authors are bucketed by their number of scored comments, with lower bounds 1, 2, 4 and so on.
    Comments by unknown authors are excluded.
    """
    dump = Dump(spark, data_dir)
    comments_with_author = _classify_latest_comments(
        dump, "author", F.nullif("author", F.lit(DELETED_AUTHOR))
    )
    # Authors per submission are unbounded, so join row by row instead of pre-aggregating.
    submission_copies = prepare.count_submission_copies(dump.submissions)
    matched = prepare.join_by_submission(
        comments_with_author, submission_copies, dump.comments
    )
    author_counts = matched.groupBy("author").agg(*flag_count_aggs())
    activity_bucket = F.expr("shiftleft(1L, length(bin(comments)) - 1)")
    return (
        author_counts.groupBy(activity_bucket.alias("min_comments"))
        .agg(F.count("*").alias("authors"), *merge_count_aggs())
        .select("min_comments", "authors", "comments", *share_columns())
    )


def repaired_sentiment_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly sentiment under ``standard`` and ``repaired`` text cleaning.

    Repaired cleaning fixes the known defects: it drops all quotes and sarcastic comments, and ends
    bare URLs at whitespace. Only comments containing a link are parsed both ways.
    """
    dump = Dump(spark, data_dir)
    body = F.col("body")
    has_link = body.contains("://")
    passes_strict_filter = ~markers.is_quote(body) & ~markers.is_sarcasm(body)

    def build_variant(
        parsed: Column, is_standard: Column, is_repaired: Column
    ) -> Column:
        names = "parsed", "standard", "repaired"
        return F.struct(
            *(
                v.alias(name)
                for v, name in zip((parsed, is_standard, is_repaired), names)
            )
        )

    standard = build_variant(
        text.parse_body(body), F.lit(True), passes_strict_filter & ~has_link
    )
    repaired = build_variant(
        text.parse_body(body, url_ends_at_space=True), F.lit(False), F.lit(True)
    )
    variants = ensure_min_parallelism(
        prepare.drop_quotes_and_sarcasm(dump.comments)
    ).select(
        prepare.submission_id_from_link(),
        utc_month().alias("month"),
        F.inline(
            F.when(
                passes_strict_filter & has_link, F.array(standard, repaired)
            ).otherwise(F.array(standard))
        ),
    )
    scored = Classifiers.load(spark, data_dir).score(variants)
    return (
        tally(scored, dump.submissions, ["month", "standard", "repaired"])
        .unpivot(
            ["month", *COUNT_EXPRESSIONS],
            ["standard", "repaired"],
            "cleaning",
            "applies",
        )
        .where("applies")
        .groupBy("month", "cleaning")
        .agg(*merge_count_aggs())
        .select("month", "cleaning", "comments", *share_columns())
    )


def _classify_latest_comments(dump: Dump, key_name: str, key_expr: Column) -> DataFrame:
    """Return flags for each comment whose latest snapshot passes the filter and has a non-null key.

    Snapshots are classified map-side to avoid shuffling text. The id and timestamp of every
    snapshot also enter deduplication, so a filtered-out latest snapshot supersedes earlier ones.
    """
    keyed = dump.comments.withColumn(key_name, key_expr).dropna(subset=key_name)
    classified = classify_comments(
        keyed, Classifiers.load(dump.spark, dump.folder)
    ).selectExpr(
        "id", "retrieved_on", "true AS flagged", "submission_id", key_name, "pos", "neg"
    )
    snapshot_keys = dump.comments.selectExpr("id", "retrieved_on", "false AS flagged")
    snapshots = classified.unionByName(snapshot_keys, allowMissingColumns=True)
    return latest_fetches(snapshots, tie_breaker="flagged").dropna(subset=key_name)


def _deduplicate_submissions(dump: Dump) -> DataFrame:
    return dump.submissions.dropDuplicates(["id"])
