"""Term analysis: frequent, rising and distinctive terms, vocabulary coverage, sentiment drivers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmood.functions import ngrams
from threadmood.functions.days import has_valid_date, utc_day, utc_month
from threadmood.functions.ratings import explode_polarities
from threadmood.functions.sketches import distinct_sketch
from threadmood.functions.states import exact_state
from threadmood.operators import prepare
from threadmood.operators.classifiers import Classifiers
from threadmood.operators.ranks import top_n_per_group
from threadmood.operators.scoring import tally
from threadmood.operators.term_counts import (
    merge_partial_counts,
    find_top_ngrams,
    compute_partial_counts,
)
from threadmood.operators.term_weights import TermWeights
from threadmood.operators.vocabulary import count_terms
from threadmood.sources.dump import Dump

# Minimum number of comments in a week or state that must contain a word for it to be ranked.
MIN_COMMENTS = 10

# A term is frequent if it occurs in at least FREQUENT_SHARE of all comments. Its count may be
# underestimated by up to COUNTING_ERROR, also a share of all comments.
FREQUENT_SHARE = 0.005
COUNTING_ERROR = 0.0005


def top_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent unigrams, bigrams and trigrams with their comment counts."""
    comments = Dump(spark, data_dir).comments
    return find_top_ngrams(_parse_comments(comments), comments.count(), 100)


def rising_terms_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten words by week-over-week growth, to explain sentiment shifts."""
    week_start = F.date_sub(utc_day(), F.weekday(utc_day()))
    dated = (
        Dump(spark, data_dir)
        .comments.where(has_valid_date())
        .withColumn("week_start", week_start)
    )
    term_window = Window.partitionBy("term").orderBy("week_start")
    was_used_last_week = F.lag("week_start").over(term_window) == F.date_sub(
        "week_start", 7
    )
    previous_count = F.when(
        was_used_last_week, F.lag("comments").over(term_window)
    ).otherwise(0)
    word_counts = (
        _count_comments_per_word(dated, "week_start")
        .withColumn("previous", previous_count)
        .where(F.col("comments") >= MIN_COMMENTS)
        .withColumn("growth", F.col("comments") / (F.col("previous") + 1))
    )
    return top_n_per_group(
        word_counts, ["week_start"], "growth DESC, comments DESC, term", 10
    )


def state_distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top ten words, ranked by its share of the word's use across states."""
    comments = Dump(spark, data_dir).comments
    comments_with_state = comments.withColumn("state", exact_state()).dropna(
        subset="state"
    )
    word_counts = (
        _count_comments_per_word(comments_with_state, "state")
        .withColumnRenamed("comments", "state_comments")
        .withColumn(
            "all_comments", F.sum("state_comments").over(Window.partitionBy("term"))
        )
        .where(F.col("state_comments") >= MIN_COMMENTS)
        .withColumn("share", F.col("state_comments") / F.col("all_comments"))
    )
    return top_n_per_group(
        word_counts, ["state"], "share DESC, state_comments DESC, term", 10
    )


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct n-grams per month and overall, for vocabulary sizing."""
    comments = Dump(spark, data_dir).comments.withColumn("month", utc_month())
    monthly_sketches = (
        compute_partial_counts(_parse_comments(comments), ["month"])
        .groupBy("month", "n")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            distinct_sketch(F.col("term")).alias("sketch"),
        )
    )
    totals = monthly_sketches.groupingSets([["month", "n"], ["n"]], "month", "n").agg(
        (F.grouping("month") == 1).alias("is_overall"),
        F.sum("occurrences").alias("occurrences"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_terms"),
    )
    month = F.when(F.col("is_overall"), "all").otherwise(F.col("month"))
    return totals.select(month.alias("month"), "n", "occurrences", "distinct_terms")


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms that occur in approximately 0.5% or more of all comments.

    Each batch prunes its locally rare terms. This bounds the error of every count and avoids
    shuffling the long tail, which accounts for most n-grams.
    """
    comments = Dump(spark, data_dir).comments
    total_comments = prepare.with_body(comments).count()
    counts = count_terms(_parse_comments(comments), min_share=COUNTING_ERROR)
    may_be_frequent = (
        F.col("comments") >= (FREQUENT_SHARE - COUNTING_ERROR) * total_comments
    )
    return counts.where(may_be_frequent & (F.col("term") != "")).select(
        "term",
        F.col("comments").alias("estimated_comments"),
        F.lit(total_comments).cast("bigint").alias("total_comments"),
    )


def vocabulary_coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved classifiers' monthly vocabulary coverage. A drop calls for retraining."""
    dump = Dump(spark, data_dir)
    saved_weights = Classifiers.load(spark, data_dir).weights.where(F.col("term") != "")
    vocab_lookup = TermWeights(saved_weights.select("term", F.lit(1.0).alias("known")))
    term_counts = vocab_lookup.add_sums(
        prepare.prepare_for_scoring(dump.comments), "parsed"
    ).select(
        "submission_id",
        utc_month().alias("month"),
        ngrams.count_distinct_ngrams(F.col("parsed")).alias("terms"),
        F.col("sums.known").cast("bigint").alias("known"),
    )
    agg_exprs = {
        "comments": "count(*)",
        "terms": "sum(terms)",
        "known_terms": "sum(known)",
        "blind_comments": "count_if(known = 0)",
    }
    coverage = F.try_divide("known_terms", "terms").alias("coverage")
    monthly = tally(term_counts, dump.submissions, ["month"], agg_exprs)
    return monthly.select(
        "month", "comments", "terms", "known_terms", coverage, "blind_comments"
    )


def sentiment_drivers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 20 terms by contribution to each classifier's mean log odds.

    Terms are looked up and counted per submission map-side, so only the counts are joined.
    """
    dump = Dump(spark, data_dir)
    classifiers = Classifiers.load(spark, data_dir)
    saved_weights = classifiers.weights.join(classifiers.models, "target", "left_semi")
    weights = TermWeights(saved_weights.drop("target"))
    prepared = prepare.prepare_for_scoring(
        dump.comments.where(has_valid_date())
    ).withColumn("month", utc_month())
    counts_by_submission = weights.count_holders(prepared, "submission_id", "month")

    # Every comment also counts toward the null key, so its count is the month's comment total.
    key_counts = F.arrays_zip("items", F.array_append("counts", F.col("rows")))
    month_size = F.max("comments").over(Window.partitionBy("month"))
    monthly_counts = (
        counts_by_submission.join(
            prepare.count_submission_copies(dump.submissions), "submission_id"
        )
        .select("month", "copies", F.inline(key_counts).alias("key", "holders"))
        .groupBy("month", "key")
        .agg(F.expr("sum(holders * copies) AS comments"))
        .join(weights.with_keys(), "key", "left")
        .where(F.col("key").isNull() | F.col("term").isNotNull())
        .withColumn("month_size", month_size)
    )
    contribution = explode_polarities(
        contribution="{polarity}_weight * comments / month_size"
    )
    term_contributions = monthly_counts.select(
        "month", "term", "comments", contribution
    )
    contributing_terms = term_contributions.where(F.col("contribution") > 0)
    return top_n_per_group(
        contributing_terms, ["month", "polarity"], "contribution DESC, term", 20
    )


def _parse_comments(comments: DataFrame) -> DataFrame:
    return prepare.parse_bodies(prepare.with_body(comments))


def _count_comments_per_word(comments: DataFrame, group_key: str) -> DataFrame:
    partial_counts = compute_partial_counts(
        _parse_comments(comments), [group_key], lambda tokens: [tokens.unigrams()]
    )
    return merge_partial_counts(partial_counts, group_key).drop("occurrences")
