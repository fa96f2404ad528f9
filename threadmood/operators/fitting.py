"""Fit multiple logistic regressions on one table of examples and evaluate them in a single pass.

Cross-validation, grid search, learning curves and backtests are all sets of :class:`Trial`.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from threadmood.functions import descent, draws
from threadmood.functions.lexicon import Lexicon, filter_vector_terms
from threadmood.functions.ratings import MAIN_TARGET, POLARITIES, label_column_name
from threadmood.operators.classifiers import probability_sql
from threadmood.operators.examples import build_weighted_examples
from threadmood.operators.joint_fitting import RegressionSpec, fit_jointly
from threadmood.operators.ranks import area_under_roc
from threadmood.operators.vocabulary import MAX_TERMS, count_terms, fit_vocabulary
from threadmood.runtime import run_concurrently
from threadmood.sources.folders import materialize

# Each task returns a full gradient per iteration, so use large tasks to amortize that cost
# and keep the fan-in of the tree aggregation low.
_ROWS_PER_TASK = 50_000
_GRADIENTS_PER_MERGE = 16
# MLlib collects about 128 bytes per weight over ten iterations. Above the weight count of one
# cross-validated classifier pair, trials are fitted jointly, which collects only the result.
_MAX_SEPARATE_WEIGHTS = 12 * MAX_TERMS


@dataclass(frozen=True)
class TrainingData:
    """Weighted examples, which should already be materialized, and the vocabulary to use.

    ``teaching`` is a SQL predicate selecting the examples that any trial may train on.
    """

    examples: DataFrame
    vocabulary: Lexicon
    teaching: str = "half = 'train'"

    @classmethod
    def of(
        cls,
        comments: DataFrame,
        ratings: DataFrame,
        targets: Sequence[str] = (MAIN_TARGET,),
    ) -> TrainingData:
        """Build training data for ``targets``. Comments are read, joined and parsed once."""
        return cls.store(build_weighted_examples(comments, ratings, targets))

    @classmethod
    def store(cls, examples: DataFrame) -> TrainingData:
        """Materialize weighted examples with ``half`` and ``fold``, and fit their vocabulary."""
        split_columns = {
            "half": draws.half("comment_id"),
            "fold": draws.fold("comment_id"),
        }
        materialized_df = materialize(examples.withColumns(split_columns), "examples")
        return cls(materialized_df, fit_vocabulary(count_terms(materialized_df)))

    @cached_property
    def vectors(self) -> DataFrame:
        """The training examples with their ``features``, materialized once for all trials."""
        features = self.vocabulary.presence_vector(F.col("parsed"))
        train_df = self.examples.where(self.teaching).withColumn("features", features)
        return materialize(train_df.drop("parsed"), "features")

    def count(
        self, targets: Sequence[str] = (MAIN_TARGET,)
    ) -> tuple[int, dict[tuple, int]]:
        """Return the total example count, and the count with label 1 per target and polarity."""
        label_keys = [
            (target, polarity) for target in targets for polarity in POLARITIES
        ]
        weight = F.col("weight")
        totals_df = self.examples.agg(
            F.sum(weight),
            *(F.sum(weight * F.col(label_column_name(*key))) for key in label_keys),
        )
        examples, *positives = (total or 0 for total in totals_df.first())
        return examples, dict(zip(label_keys, positives))


@dataclass(frozen=True, eq=False)
class Trial:
    """One classifier to fit: its label column and SQL predicates for training and evaluation rows.

    The objective is the mean log loss plus ``strength / 2`` times the sum of each squared weight
    times its feature's sample variance. The intercept is not regularized. ``extra`` names a numeric
    column appended as a feature after the terms. ``term_mask`` optionally restricts the trial to a
    subset of the vocabulary.
    """

    label: str
    learn_from: str
    judge_on: str | None = None
    strength: float = 1.0
    max_iterations: int = 10
    tolerance: float = 1e-6
    extra: str | None = None
    term_mask: np.ndarray | None = None


@dataclass(frozen=True, eq=False)
class FitResult:
    """A fitted trial. With fewer than two classes, weights are 0 and the intercept is infinite."""

    intercept: float
    weights: np.ndarray
    train_rows: int
    auc: float | None = None

    @property
    def saw_both_classes(self) -> bool:
        return math.isfinite(self.intercept)


def run_trials(
    data: TrainingData, trials: Mapping[Hashable, Trial]
) -> dict[Hashable, FitResult]:
    """Fit the trials concurrently and compute each one's ROC AUC on its evaluation rows."""
    trial_list = list(trials.values())
    vectors = data.vectors
    terms = len(data.vocabulary)
    train_stats = _get_training_stats(vectors, trial_list)
    joint_fits = _fit_trials_jointly(vectors, trial_list, train_stats, terms)
    fits = run_concurrently(
        vectors.sparkSession,
        lambda index: joint_fits.get(index)
        or _fit_trial(vectors, trial_list[index], train_stats.get(index), terms),
        range(len(trial_list)),
    )
    auc_by_trial = _evaluate_trials(data, trial_list, fits)
    return {
        name: replace(fits[index], auc=auc_by_trial.get(index))
        for index, name in enumerate(trials)
    }


def _get_training_stats(examples: DataFrame, trials: list[Trial]) -> dict[int, Row]:
    """Return training set statistics by trial index, omitting trials with no training rows."""
    cases = [
        _trial_case_sql(index, trial, trial.learn_from)
        for index, trial in enumerate(trials)
    ]
    by_trial = _explode_trial_cases(examples, cases).groupBy("trial")
    stats_df = by_trial.agg(
        F.expr("count(*) AS rows"),
        F.expr("sum(weight) AS examples"),
        F.expr("sum(weight * label) AS positives"),
        F.expr("sum(pow(weight, 2)) AS squared_weights"),
    )
    return {row.trial: row for row in stats_df.collect()}


def _fit_trials_jointly(
    vectors: DataFrame, trials: list[Trial], train_stats: Mapping[int, Row], terms: int
) -> dict[int, FitResult]:
    """Jointly fit the low-iteration, term-only trials if they have too many weights for MLlib."""
    specs, n_weights = {}, 0
    for index, size in train_stats.items():
        trial = trials[index]
        has_one_class = size.positives in (0, size.examples)
        if (
            has_one_class
            or trial.extra
            or trial.max_iterations > descent.MAX_ITERATIONS
        ):
            continue
        n_weights += (
            terms if trial.term_mask is None else np.count_nonzero(trial.term_mask)
        )
        specs[index] = RegressionSpec(
            f"if({trial.learn_from}, weight * (2 * {trial.label} - 1), 0)",
            size.examples,
            size.positives,
            *_get_divisor_and_reg_param(trial, size),
            trial.max_iterations,
            trial.tolerance,
            trial.term_mask,
        )
    if n_weights <= _MAX_SEPARATE_WEIGHTS:
        return {}
    fitted_params = fit_jointly(vectors, specs, terms).items()
    return {
        i: FitResult(float(params[-1]), params[:-1], train_stats[i].examples)
        for i, params in fitted_params
    }


def _get_divisor_and_reg_param(trial: Trial, size: Row) -> tuple[float, float]:
    # MLlib computes variances assuming reliability weights. Ours are frequency weights, whose
    # divisor is n - 1. The ratio is the same for all features, so scaling regParam corrects for it.
    divisor = size.examples - size.squared_weights / size.examples
    return divisor, trial.strength * (divisor / (size.examples - 1))


def _fit_trial(
    vectors: DataFrame, trial: Trial, size: Row | None, terms: int
) -> FitResult:
    zero_weights = np.zeros(terms + bool(trial.extra))
    if size is None:
        return FitResult(-math.inf, zero_weights, 0)
    if size.positives in (0, size.examples):
        return FitResult(
            math.inf if size.positives else -math.inf, zero_weights, size.examples
        )

    n_partitions = 2 + size.rows // _ROWS_PER_TASK
    train_df = vectors.where(trial.learn_from).coalesce(n_partitions)
    term_indices = (
        np.arange(terms) if trial.term_mask is None else np.flatnonzero(trial.term_mask)
    )
    if len(term_indices) < terms:
        # Drop masked terms. If only zeroed, they would still be sent to the driver in each gradient.
        train_df = train_df.withColumn(
            "features", filter_vector_terms(F.col("features"), trial.term_mask)
        )
    if trial.extra:
        assembler = VectorAssembler(
            inputCols=["terms", trial.extra], outputCol="features"
        )
        train_df = assembler.transform(train_df.withColumnRenamed("features", "terms"))

    _, reg_param = _get_divisor_and_reg_param(trial, size)
    model = LogisticRegression(
        labelCol=trial.label,
        weightCol="weight",
        regParam=reg_param,
        maxIter=trial.max_iterations,
        tol=trial.tolerance,
        aggregationDepth=max(
            2, math.ceil(math.log(n_partitions, _GRADIENTS_PER_MERGE))
        ),
    ).fit(train_df)
    weights = zero_weights.copy()
    coefficients = model.coefficients.toArray()
    weights[term_indices] = coefficients[: len(term_indices)]
    if trial.extra:
        weights[-1] = coefficients[-1]
    return FitResult(model.intercept, weights, size.examples)


def _evaluate_trials(
    data: TrainingData, trials: list[Trial], fits: list[FitResult]
) -> dict[int, float | None]:
    """Compute the ROC AUC of each trial that has an evaluation predicate."""
    eval_indices = [
        index for index, trial in enumerate(trials) if trial.judge_on is not None
    ]
    if not eval_indices:
        return {}

    def build_prediction_sql(index: int) -> str:
        trial, fit = trials[index], fits[index]
        weight_sum = f"sums.trial_{index}"
        if trial.extra:
            weight_sum += f" + {trial.extra} * double('{fit.weights[-1]}')"
        probability = f"{probability_sql(weight_sum, fit.intercept)} AS probability"
        return _trial_case_sql(index, trial, trial.judge_on, probability)

    weights = {f"trial_{index}": fits[index].weights for index in eval_indices}
    eval_df = data.examples.where(
        _any_of(trials[index].judge_on for index in eval_indices)
    )
    sums_df = eval_df.withColumn(
        "sums", data.vocabulary.weight_sums(F.col("parsed"), weights)
    )
    auc_df = area_under_roc(
        _explode_trial_cases(sums_df, map(build_prediction_sql, eval_indices)),
        ["trial"],
    )
    return dict(auc_df.select("trial", "auc").collect())


def _any_of(conditions: Iterable[str]) -> str:
    return " OR ".join(f"({condition})" for condition in sorted(set(conditions)))


def _trial_case_sql(
    index: int, trial: Trial, condition: str, *extra_fields: str
) -> str:
    """Build SQL for a struct of trial index, label and extra fields, null unless ``condition``."""
    fields = [f"{index} AS trial", f"{trial.label} AS label", *extra_fields]
    return f"if({condition}, struct({', '.join(fields)}), NULL)"


def _explode_trial_cases(examples: DataFrame, cases: Iterable[str]) -> DataFrame:
    """Explode to one row per example and matching trial, so a single pass serves all trials."""
    exploded_df = examples.selectExpr("weight", f"inline(array({', '.join(cases)}))")
    return exploded_df.where("trial IS NOT NULL")
