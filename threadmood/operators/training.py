"""Train, evaluate and save classifiers from labeled comments."""

from collections.abc import Hashable, Mapping, Sequence
from itertools import product
from statistics import fmean

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from threadmood.functions.draws import NUM_FOLDS
from threadmood.functions.ratings import MAIN_TARGET, POLARITIES, label_column_name
from threadmood.operators.classifiers import Classifiers
from threadmood.operators.fitting import FitResult, TrainingData, Trial, run_trials
from threadmood.runtime import run_concurrently, create_local_dataframe
from threadmood.sources.dump import SCHEMAS
from threadmood.sources.folders import is_complete, materialize_table

SUMMARY_SCHEMA = (
    "polarity string, examples bigint, positives bigint, terms bigint, train_rows bigint, "
    "cv_auc double"
)
TEST_SUMMARY_SCHEMA = (
    "target string, polarity string, examples bigint, positives bigint, terms bigint, "
    "test_auc double"
)


def build_holdout_trial(polarity: str, target: str = MAIN_TARGET, **overrides) -> Trial:
    """Build a trial that by default fits on the training split and evaluates on the test split."""
    split_filters = {"learn_from": "half = 'train'", "judge_on": "half = 'test'"}
    return Trial(label_column_name(target, polarity), **(split_filters | overrides))


def build_final_trials(
    reg_strengths: Mapping[str, float] | None = None, target: str = MAIN_TARGET
) -> dict[str, Trial]:
    """Build one trial per polarity that fits on the full training split without evaluation."""
    reg_strengths = reg_strengths or dict.fromkeys(POLARITIES, Trial.strength)
    return {
        polarity: build_holdout_trial(
            polarity, target, judge_on=None, strength=reg_strengths[polarity]
        )
        for polarity in POLARITIES
    }


def build_cv_trials(
    reg_strengths: Sequence[float] = (Trial.strength,), target: str = MAIN_TARGET
) -> dict[tuple, Trial]:
    """Build training-split cross-validation trials, one per polarity, strength and fold."""
    fold_filters = [(f"fold != {k}", f"fold = {k}") for k in range(NUM_FOLDS)]
    return {
        (polarity, reg_strength, k): Trial(
            label_column_name(target, polarity), *fold_filters[k], reg_strength
        )
        for polarity in POLARITIES
        for reg_strength in reg_strengths
        for k in range(NUM_FOLDS)
    }


def mean_fold_auc(
    results: Mapping[Hashable, FitResult],
    polarity: str,
    reg_strength: float = Trial.strength,
) -> float | None:
    """Return the mean ROC AUC of :func:`build_cv_trials` results over folds with both classes."""
    aucs = [
        auc
        for k in range(NUM_FOLDS)
        if (auc := results[polarity, reg_strength, k].auc) is not None
    ]
    return fmean(aucs) if aucs else None


def build_classifiers(
    data: TrainingData, results: Mapping[Hashable, FitResult], target: str = MAIN_TARGET
) -> Classifiers:
    """Convert per-polarity fit results into ``Classifiers`` for saving and scoring."""
    spark = data.examples.sparkSession
    vocab_size = len(data.vocabulary)
    weights = {"term": data.vocabulary.terms, "target": pa.repeat(target, vocab_size)}
    weights |= {
        f"{polarity}_weight": results[polarity].weights[:vocab_size]
        for polarity in POLARITIES
    }
    intercepts = [(target, *(results[polarity].intercept for polarity in POLARITIES))]
    return Classifiers(
        create_local_dataframe(spark, intercepts, SCHEMAS["saved_models"]),
        spark.createDataFrame(pa.table(weights)).coalesce(1),
    )


def train(comments: DataFrame, ratings: DataFrame) -> Classifiers:
    """Fit the main target's classifiers on the training split without cross-validation."""
    data = TrainingData.of(comments, ratings)
    return build_classifiers(data, run_trials(data, build_final_trials()))


def train_if_missing(
    comments: DataFrame, ratings: DataFrame, model_dir: str, target: str = MAIN_TARGET
) -> DataFrame:
    """Cross-validate, fit and save a target's classifiers unless they exist in ``model_dir``.

    Returns the saved training summary, one row per polarity. The result is empty if the
    existing classifiers were saved without a summary.
    """
    spark = comments.sparkSession
    summary_path = f"{model_dir}/training_summary.parquet"
    if not Classifiers.are_saved(spark, model_dir):
        data = TrainingData.of(comments, ratings, [target])
        num_examples, positive_counts = data.count([target])
        results = run_trials(
            data, build_final_trials(target=target) | build_cv_trials(target=target)
        )
        summary = [
            (
                polarity,
                num_examples,
                positive_counts[target, polarity],
                len(data.vocabulary),
                results[polarity].train_rows,
                mean_fold_auc(results, polarity),
            )
            for polarity in POLARITIES
        ]
        materialize_table(
            create_local_dataframe(spark, summary, SUMMARY_SCHEMA), summary_path
        )
        build_classifiers(data, results, target).save(model_dir)
    if not is_complete(spark, summary_path):
        return create_local_dataframe(spark, [], SUMMARY_SCHEMA)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(summary_path)


def find_unsaved_targets(
    spark: SparkSession, model_dir: str, targets: Sequence[str]
) -> list[str]:
    """Return the targets with missing or incomplete classifiers in ``<model_dir>/<target>``."""
    return [
        target
        for target in targets
        if not Classifiers.are_saved(spark, f"{model_dir}/{target}")
    ]


def train_targets(
    comments: DataFrame, ratings: DataFrame, model_dir: str, targets: Sequence[str]
) -> DataFrame:
    """Fit, evaluate and save classifiers for each unsaved target in ``<model_dir>/<target>``.

    All targets share one example table and one feature table. Returns the saved test summaries.
    """
    spark = comments.sparkSession
    summary_paths = {
        target: f"{model_dir}/{target}/test_summary.parquet" for target in targets
    }

    def save_target(target: str) -> None:
        target_results = {
            polarity: results[target, polarity] for polarity in POLARITIES
        }
        summary = [
            (
                target,
                polarity,
                num_examples,
                positive_counts[target, polarity],
                len(data.vocabulary),
                result.auc,
            )
            for polarity, result in target_results.items()
        ]
        materialize_table(
            create_local_dataframe(spark, summary, TEST_SUMMARY_SCHEMA),
            summary_paths[target],
        )
        build_classifiers(data, target_results, target).save(f"{model_dir}/{target}")

    if unsaved_targets := find_unsaved_targets(spark, model_dir, targets):
        data = TrainingData.of(comments, ratings, unsaved_targets)
        num_examples, positive_counts = data.count(unsaved_targets)
        trials = {
            (t, polarity): build_holdout_trial(polarity, t)
            for t, polarity in product(unsaved_targets, POLARITIES)
        }
        results = run_trials(data, trials)
        run_concurrently(spark, save_target, unsaved_targets)
    return spark.read.schema(TEST_SUMMARY_SCHEMA).parquet(*summary_paths.values())
