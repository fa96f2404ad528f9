"""Feature engineering queries: training set, data split, vocabulary and feature vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.functions import draws
from threadmood.functions.ratings import (
    MAIN_TARGET,
    POLARITIES,
    explode_polarities,
    label_column_name,
)
from threadmood.operators import prepare
from threadmood.operators.examples import (
    build_training_set,
    join_comments_with_ratings,
    build_weighted_examples,
)
from threadmood.operators.vocabulary import (
    select_vocabulary_terms,
    count_terms,
    fit_vocabulary,
    add_term_index,
)
from threadmood.sources.dump import Dump


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one example per manual rating and comment snapshot, with terms and both labels."""
    dump = Dump(spark, data_dir)
    return build_training_set(dump.comments, dump.ratings)


def split_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rated comment a split and cross-validation fold, shared by all its examples."""
    dump = Dump(spark, data_dir)
    rated = join_comments_with_ratings(
        dump.comments, dump.ratings.groupBy("input_id").count()
    )
    counts = rated.groupBy("comment_id").agg(F.sum("count").alias("examples"))
    return counts.withColumns(
        {"half": draws.half("comment_id"), "fold": draws.fold("comment_id")}
    )


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms that occur in at least ten examples, indexed by descending frequency."""
    vocab_terms = select_vocabulary_terms(
        count_terms(_load_weighted_examples(spark, data_dir))
    )
    return add_term_index(vocab_terms.select("term", "doc_freq", "occurrences"))


def comment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary terms and feature vector indices of each prepared comment."""
    dump = Dump(spark, data_dir)
    vocab = fit_vocabulary(count_terms(_load_weighted_examples(spark, data_dir)))
    # Indices are much smaller than term strings, so map them back to terms only after the join.
    indices = vocab.positions(F.col("parsed")).alias("feature_indices")
    features = prepare.prepare_for_scoring(dump.comments).select(
        "id", "submission_id", indices
    )
    submission_ids = prepare.select_submission_fields(dump.submissions).select(
        "submission_id"
    )
    return prepare.join_by_submission(features, submission_ids, dump.comments).select(
        "id",
        "submission_id",
        vocab.spell(F.col("feature_indices")).alias("present_terms"),
        F.size("feature_indices").alias("feature_count"),
        F.lit(len(vocab)).alias("dimension"),
        "feature_indices",
    )


def term_label_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed odds ratio between each vocabulary term and each label."""
    labels = {
        p: F.col("weight") * F.col(label_column_name(MAIN_TARGET, p))
        for p in POLARITIES
    }
    examples = _load_weighted_examples(spark, data_dir).withColumns(labels)
    totals = F.struct(*(F.sum(name).alias(name) for name in ("weight", *labels)))
    terms = select_vocabulary_terms(count_terms(examples, sums=list(labels)))
    counts = explode_polarities(
        label_hits="{polarity}", hits_elsewhere="totals.{polarity} - {polarity}"
    )
    contingency = terms.select(
        "*", examples.agg(totals).scalar().alias("totals")
    ).select("*", counts)
    misses_with_term = "doc_freq - label_hits"
    misses_without_term = "totals.weight - doc_freq - hits_elsewhere"
    odds_with_term = f"(label_hits + 0.5D) / ({misses_with_term} + 0.5D)"
    odds_without_term = f"(hits_elsewhere + 0.5D) / ({misses_without_term} + 0.5D)"
    return contingency.selectExpr(
        "term",
        "polarity",
        "doc_freq",
        "label_hits",
        f"{odds_with_term} / ({odds_without_term}) AS odds_ratio",
    )


def _load_weighted_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    dump = Dump(spark, data_dir)
    return build_weighted_examples(dump.comments, dump.ratings)
