"""Training experiments that fit and evaluate classifiers without saving them."""

from collections.abc import Iterator, Mapping
from dataclasses import replace
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmood.functions import draws
from threadmood.functions.days import has_valid_date, utc_month
from threadmood.functions.lexicon import MAX_LEXICON_TERMS, Lexicon
from threadmood.functions.ratings import (
    MAIN_TARGET,
    POLARITIES,
    explode_polarities,
    label_column_name,
)
from threadmood.operators import prepare
from threadmood.operators.examples import (
    main_label_columns,
    build_parsed_examples,
    build_weighted_examples,
)
from threadmood.operators.fetches import latest_fetches
from threadmood.operators.fitting import TrainingData, Trial, run_trials
from threadmood.operators.joins import skew_aware_join
from threadmood.operators.term_counts import merge_partial_counts
from threadmood.operators.training import (
    build_classifiers,
    build_final_trials,
    build_holdout_trial,
)
from threadmood.operators.vocabulary import MIN_EXAMPLES, count_terms, fit_vocabulary
from threadmood.runtime import run_concurrently, create_local_dataframe
from threadmood.sources.dump import Dump
from threadmood.sources.folders import materialize

TRAIN_PERCENTAGES = (25, 50, 100)

# Below this gradient, changes in the loss are lost in floating-point error and line searches fail.
_MIN_TOLERANCE = 1e-7


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict probabilities for all examples with classifiers fitted on the training split only."""
    dump = Dump(spark, data_dir)
    data = TrainingData.of(dump.comments, dump.ratings)
    results = run_trials(data, build_final_trials())
    is_trained = F.lit(results["pos"].train_rows > 0)
    scored = build_classifiers(data, results).score(
        build_parsed_examples(dump.comments, dump.ratings)
    )
    return scored.select(
        "comment_id",
        *main_label_columns(),
        draws.half("comment_id").alias("half"),
        *(
            F.when(is_trained, F.col(f"{polarity}_probability")).alias(
                f"{polarity}_probability"
            )
            for polarity in POLARITIES
        ),
    )


def converged_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's odds ratio from classifiers fitted to convergence on all examples.

    A null term represents the intercept. Polarities with only one class are omitted.
    """
    dump = Dump(spark, data_dir)
    data = replace(TrainingData.of(dump.comments, dump.ratings), teaching="true")
    solver_options = {"max_iterations": 2**31 - 1, "tolerance": _MIN_TOLERANCE}
    label_cols = {
        polarity: label_column_name(MAIN_TARGET, polarity) for polarity in POLARITIES
    }
    trials = {
        polarity: Trial(label, learn_from="true", **solver_options)
        for polarity, label in label_cols.items()
    }
    results = run_trials(data, trials)
    classifiers = build_classifiers(data, results)
    intercepts = classifiers.models.select(F.lit(None).cast("string"), "*")
    odds_ratios = explode_polarities(term="term", odds_ratio="exp({polarity}_weight)")
    valid_polarities = [
        polarity for polarity, result in results.items() if result.saw_both_classes
    ]
    return (
        classifiers.weights.union(intercepts)
        .select(odds_ratios)
        .where(F.col("polarity").isin(valid_polarities))
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test AUC using 25%, 50% and 100% of the training split to see if more labels help."""
    dump = Dump(spark, data_dir)
    data = TrainingData.of(dump.comments, dump.ratings)
    sample_hash_sql = f"100 * {draws.uniform_hash_sql('comment_id', 'learning curve')}"
    trials = {
        (polarity, percent): build_holdout_trial(
            polarity, learn_from=f"half = 'train' AND {sample_hash_sql} < {percent}"
        )
        for polarity in POLARITIES
        for percent in TRAIN_PERCENTAGES
    }
    num_examples, _ = data.count()
    results = run_trials(data, trials)
    rows = [
        (*trial_key, num_examples, result.train_rows, result.auc)
        for trial_key, result in results.items()
    ]
    schema = "polarity string, train_pct int, examples bigint, train_rows bigint, test_auc double"
    return create_local_dataframe(spark, rows, schema)


def score_feature_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the test AUC gain from adding the submission or comment score as a feature.

    Vote scores are heavy-tailed and can be negative, so a signed log transform is applied.
    """
    dump = Dump(spark, data_dir)
    extra_cols = [
        F.col("score").alias("comment_score"),
        prepare.submission_id_from_link(),
    ]
    examples = materialize(
        build_weighted_examples(dump.comments, dump.ratings, keep=extra_cols), "rated"
    )
    submission_scores = latest_fetches(
        dump.submissions.select("id", "score", "retrieved_on")
    )
    submission_scores = submission_scores.select("id", "score").toDF(
        "submission_id", "submission_score"
    )
    score_cols = ("submission_score", "comment_score")
    with_score_features = skew_aware_join(
        examples, submission_scores, "submission_id", "left"
    ).withColumns(
        {
            score_col: _signed_log(F.coalesce(score_col, F.lit(0.0)))
            for score_col in score_cols
        }
    )
    data = TrainingData.store(with_score_features)
    extra_features = {"terms": None} | {
        f"terms_{score_col}": score_col for score_col in score_cols
    }
    trials = {
        (polarity, name): build_holdout_trial(polarity, extra=feature_col)
        for polarity in POLARITIES
        for name, feature_col in extra_features.items()
    }
    num_examples, _ = data.count()
    results = run_trials(data, trials)
    rows = [
        (polarity, name, num_examples, result.auc, results[polarity, "terms"].auc)
        for (polarity, name), result in results.items()
    ]
    schema = "polarity string, features string, examples bigint, test_auc double, plain_auc double"
    auc_gain = F.col("test_auc") - F.col("plain_auc")
    return (
        create_local_dataframe(spark, rows, schema)
        .withColumn("gain", auc_gain)
        .drop("plain_auc")
    )


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each month with classifiers and a vocabulary fitted on earlier months only.

    Examples are vectorized once, and a term mask restricts each month to its own vocabulary.
    """
    dump = Dump(spark, data_dir)
    dated_comments = dump.comments.where(has_valid_date())
    extra_cols = [utc_month().alias("month")]
    examples = materialize(
        build_weighted_examples(dated_comments, dump.ratings, keep=extra_cols),
        "examples",
    )
    monthly_counts = materialize(_count_common_terms_by_month(examples), "term-counts")
    month_sizes = dict(sorted(examples.groupBy("month").agg(F.sum("weight")).collect()))
    train_sizes = dict(zip(list(month_sizes)[1:], accumulate(month_sizes.values())))

    def fit_vocabulary_before(month: str) -> pa.Array:
        return fit_vocabulary(
            merge_partial_counts(monthly_counts.where(F.col("month") < month))
        ).terms

    vocab_by_month = dict(
        zip(train_sizes, run_concurrently(spark, fit_vocabulary_before, train_sizes))
    )
    results = {}
    for months, shared_terms in _iter_shared_vocabularies(vocab_by_month):
        trials = {
            (polarity, month): Trial(
                label_column_name(MAIN_TARGET, polarity),
                learn_from=f"month < '{month}'",
                judge_on=f"month = '{month}'",
                term_mask=pc.is_in(shared_terms, vocab_by_month[month]).to_numpy(
                    zero_copy_only=False
                ),
            )
            for polarity in POLARITIES
            for month in months
        }
        data = TrainingData(
            examples, Lexicon(shared_terms), teaching=f"month < '{months[-1]}'"
        )
        results |= run_trials(data, trials)
    aucs = {
        trial_key: result.auc if result.saw_both_classes else None
        for trial_key, result in results.items()
    }
    rows = [
        (
            polarity,
            month,
            train_sizes[month],
            month_sizes[month],
            len(vocab_by_month[month]),
            auc,
        )
        for (polarity, month), auc in aucs.items()
    ]
    schema = (
        "polarity string, month string, train_rows bigint, test_rows bigint, terms bigint, "
        "auc double"
    )
    return create_local_dataframe(spark, rows, schema)


def _iter_shared_vocabularies(
    vocab_by_month: Mapping[str, pa.Array],
) -> Iterator[tuple[list[str], pa.Array]]:
    """Yield month batches with their merged vocabulary, split only to fit ``MAX_LEXICON_TERMS``."""
    months = []
    shared_terms = pa.array([], pa.string())
    for month, month_terms in vocab_by_month.items():
        merged_terms = pa.concat_arrays([shared_terms, month_terms]).unique()
        if len(merged_terms) > MAX_LEXICON_TERMS:
            yield months, shared_terms
            months, merged_terms = [], month_terms
        months = [*months, month]
        shared_terms = merged_terms
    if months:
        yield months, shared_terms


def _signed_log(value: Column) -> Column:
    return F.signum(value) * F.log1p(F.abs(value))


def _count_common_terms_by_month(examples: DataFrame) -> DataFrame:
    """Count terms per month, dropping those too rare overall to qualify for any vocabulary."""
    total_doc_freq = F.sum("comments").over(Window.partitionBy("term"))
    term_counts = count_terms(examples, ["month"]).withColumn(
        "in_all_months", total_doc_freq
    )
    return term_counts.where(F.col("in_all_months") >= MIN_EXAMPLES)
