"""Train classifiers on a dump's manual ratings and save them.

Output folders use the layout that :class:`~threadmood.operators.classifiers.Classifiers` loads.
If ``output_dir`` is omitted, output goes to a new folder under ``spark.checkpoint.dir``.
"""

from collections import defaultdict
from itertools import product

from pyspark.sql import DataFrame, Row, SparkSession

from threadmood.functions.days import utc_month
from threadmood.functions.ratings import (
    MAIN_TARGET,
    POLARITIES,
    TARGETS,
    explode_polarities,
    label_column_name,
)
from threadmood.operators import training
from threadmood.operators.classifiers import Classifiers
from threadmood.operators.examples import build_weighted_examples
from threadmood.operators.fitting import TrainingData, run_trials
from threadmood.operators.prepare import prepare_for_scoring
from threadmood.operators.ranks import area_under_roc
from threadmood.operators.scoring import SCORE_COLUMNS, score_rows, tally
from threadmood.runtime import create_local_dataframe, ensure_min_parallelism
from threadmood.sources import raw
from threadmood.sources.dump import Dump
from threadmood.sources.folders import materialize, new_scratch_path
from threadmood.sources.versions import NO_VERSION

REGULARIZATION_STRENGTHS = (0.01, 0.1, 1.0, 10.0)

_PROMOTION_SCHEMA = (
    "polarity string, examples bigint, test_rows bigint, test_positives bigint, old_auc double, "
    "new_auc double, promoted boolean, live_auc double"
)


def train_sentiment_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate, fit and save the positive and negative classifiers, unless already saved."""
    dump = Dump(spark, data_dir)
    model_dir = output_dir or new_scratch_path(spark, "classifiers")
    return training.train_if_missing(dump.comments, dump.ratings, model_dir)


def train_and_score_comments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save new classifiers, then reload them and score every prepared comment."""
    dump = Dump(spark, data_dir)
    scored = score_rows(
        dump.comments, dump.submissions, _retrain_classifiers(dump, output_dir)
    )
    return scored.select("id", "submission_id", *SCORE_COLUMNS)


def retrained_model_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the predictions per month that differ between retrained and saved classifiers."""
    dump = Dump(spark, data_dir)
    classifiers = Classifiers.side_by_side(
        new=_retrain_classifiers(dump, output_dir),
        old=Classifiers.load(spark, data_dir),
    )
    scored = classifiers.add_scores(prepare_for_scoring(dump.comments)).withColumn(
        "month", utc_month()
    )
    flags = explode_polarities(
        new="get(scores, 0).{polarity}", old="get(scores, 1).{polarity}"
    )
    comparison = scored.select("submission_id", "month", flags).dropna(subset="old")
    agg_exprs = {
        "comments": "count(*)",
        "old_flagged": "sum(old)",
        "new_flagged": "sum(new)",
        "gained": "count_if(new > old)",
        "lost": "count_if(new < old)",
    }
    return tally(comparison, dump.submissions, ["polarity", "month"], agg_exprs)


def tune_regularization(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate a regularization grid, then refit and save the best model per polarity."""
    dump = Dump(spark, data_dir)
    training_data = TrainingData.of(dump.comments, dump.ratings)
    fold_results = run_trials(
        training_data, training.build_cv_trials(REGULARIZATION_STRENGTHS)
    )
    param_grid = product(POLARITIES, REGULARIZATION_STRENGTHS)
    cv_aucs = {
        params: training.mean_fold_auc(fold_results, *params) for params in param_grid
    }
    best_strengths = {
        polarity: max(
            REGULARIZATION_STRENGTHS,
            key=lambda strength: (cv_aucs[polarity, strength] or 0, strength),
        )
        for polarity in POLARITIES
    }
    best_models = training.build_classifiers(
        training_data,
        run_trials(training_data, training.build_final_trials(best_strengths)),
    )
    best_models.save(output_dir or new_scratch_path(spark, "classifiers"))
    num_examples, _ = training_data.count()
    rows = [
        (polarity, strength, num_examples, auc, strength == best_strengths[polarity])
        for (polarity, strength), auc in cv_aucs.items()
    ]
    schema = "polarity string, strength double, examples bigint, cv_auc double, chosen boolean"
    return create_local_dataframe(spark, rows, schema)


def train_all_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and evaluate a classifier pair per rated target, saving each to ``<output>/<target>``.

    Targets that already have saved classifiers are not retrained.
    """
    dump = Dump(spark, data_dir)
    model_dir = output_dir or new_scratch_path(spark, "classifiers")
    return training.train_targets(dump.comments, dump.ratings, model_dir, TARGETS)


def promote_retrained_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the classifiers and promote them only if both improve AUC on newer ratings.

    ``output_dir`` is a model registry that scoring jobs can load from, initialized with the dump's
    saved classifiers. The holdout set is the delivery's rated comments not seen in training.
    """
    dump = Dump(spark, data_dir)
    registry = output_dir or new_scratch_path(spark, "registry")
    if Classifiers.newest_published(spark, registry) == NO_VERSION:
        Classifiers.load(spark, data_dir, targets=None).publish(registry)
    baseline = Classifiers.load(spark, registry)
    if not baseline.targets:
        return create_local_dataframe(spark, [], _PROMOTION_SCHEMA)
    training_data = TrainingData.of(dump.comments, dump.ratings)
    fitted = training.build_classifiers(
        training_data, run_trials(training_data, training.build_final_trials())
    )
    fitted.save(f"{registry}/candidate")
    candidate = Classifiers.load(spark, f"{registry}/candidate")
    holdout = _get_unseen_examples(dump, training_data)

    metrics = _compute_aucs(
        holdout, Classifiers.side_by_side(old=baseline, new=candidate)
    )
    auc_pairs = [
        (metrics["old", polarity].auc, metrics["new", polarity].auc)
        for polarity in POLARITIES
    ]
    promoted = all(
        None not in auc_pair and auc_pair[1] > auc_pair[0] for auc_pair in auc_pairs
    )
    if promoted:
        Classifiers.load(spark, registry, targets=None).updated(candidate).publish(
            registry
        )
    live_metrics, (num_examples, _) = (
        _compute_aucs(holdout, Classifiers.load(spark, registry)),
        training_data.count(),
    )
    rows = [
        (
            polarity,
            num_examples,
            live_row.examples,
            live_row.positives,
            *auc_pair,
            promoted,
            live_row.auc,
        )
        for polarity, auc_pair in zip(POLARITIES, auc_pairs)
        for live_row in [live_metrics[MAIN_TARGET, polarity]]
    ]
    return create_local_dataframe(spark, rows, _PROMOTION_SCHEMA)


def _get_unseen_examples(dump: Dump, training_data: TrainingData) -> DataFrame:
    """Return weighted examples from the dump's delivery, excluding comments used in training."""
    comment_lines, rating_lines = (
        dump.table(name) for name in ("comment_lines", "label_lines")
    )
    comments = raw.select_valid_records(
        raw.parse_json_lines(ensure_min_parallelism(comment_lines), raw.COMMENTS)
    )
    ratings = raw.select_valid_records(raw.parse_csv_lines(rating_lines, raw.RATINGS))
    delivery_examples = build_weighted_examples(
        materialize(comments.select("id", "body"), "delivered"), ratings
    )
    return materialize(
        delivery_examples.join(training_data.examples, "comment_id", "left_anti"),
        "judges",
    )


def _compute_aucs(
    examples: DataFrame, classifiers: Classifiers
) -> dict[tuple[str, str], Row]:
    """Compute ROC AUC per named classifier pair and polarity against the main target's labels."""
    label = label_column_name(MAIN_TARGET, "{polarity}")
    prediction_columns = explode_polarities(
        probability="{polarity}_probability", label=label
    )
    predictions = classifiers.score(examples).select(
        "target", "weight", prediction_columns
    )
    metric_rows = area_under_roc(predictions, ["target", "polarity"]).collect()
    empty_metrics = Row(examples=0, positives=0, auc=None)
    return defaultdict(
        lambda: empty_metrics, {(row.target, row.polarity): row for row in metric_rows}
    )


def _retrain_classifiers(dump: Dump, output_dir: str | None) -> Classifiers:
    model_dir = output_dir or new_scratch_path(dump.spark, "classifiers")
    training.train(dump.comments, dump.ratings).save(model_dir)
    return Classifiers.load(dump.spark, model_dir)
