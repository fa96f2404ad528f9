"""Evaluate the saved classifiers against hand-labeled examples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmood.functions.days import utc_month
from threadmood.functions.ratings import (
    MAIN_TARGET,
    TARGETS,
    explode_polarities,
    label_column_name,
)
from threadmood.operators.classifiers import Classifiers
from threadmood.operators.examples import build_weighted_examples
from threadmood.operators.ranks import area_under_roc
from threadmood.operators.scoring import classify_comments, tally
from threadmood.sources.dump import Dump

CALIBRATION_BINS = 10


def saved_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of every saved classifier for the rated targets."""
    classifiers = Classifiers.load(spark, data_dir, TARGETS)
    keys = ["target", "polarity"]
    aucs = area_under_roc(
        _predict_examples(Dump(spark, data_dir), classifiers, TARGETS), keys
    )
    saved_models = classifiers.models.select("target", explode_polarities())
    return saved_models.join(aucs, keys, "left").fillna(0, ["examples", "positives"])


def labels_versus_model_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly confusion matrices, with actual and predicted positive rates."""
    predictions = _predict_examples(
        Dump(spark, data_dir), Classifiers.load(spark, data_dir)
    )
    return predictions.groupBy("polarity", "month").agg(
        F.expr("sum(weight * flag * label) AS tp"),
        F.expr("sum(weight * flag * (1 - label)) AS fp"),
        F.expr("sum(weight * (1 - flag) * label) AS fn"),
        F.expr("sum(weight * (1 - flag) * (1 - label)) AS tn"),
        F.expr("sum(weight * label) / sum(weight) AS label_share"),
        F.expr("sum(weight * flag) / sum(weight) AS flag_share"),
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean predicted probability, observed label rate and Brier score in ten bins."""
    predictions = _predict_examples(
        Dump(spark, data_dir), Classifiers.load(spark, data_dir)
    )
    bin_sql = (
        f"least(int(probability * {CALIBRATION_BINS}), {CALIBRATION_BINS - 1}) AS bin"
    )
    return predictions.groupBy("polarity", F.expr(bin_sql)).agg(
        F.expr("sum(weight) AS examples"),
        F.expr("sum(weight * probability) / sum(weight) AS mean_probability"),
        F.expr("sum(weight * label) / sum(weight) AS label_rate"),
        F.expr("sum(weight * pow(probability - label, 2)) / sum(weight) AS brier"),
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and the flagged share of all comments at thresholds of 1% to 99%.

    Each row is counted once, at the highest threshold it exceeds. Cumulative sums then give
    the totals for every threshold.
    """
    dump = Dump(spark, data_dir)
    classifiers = Classifiers.load(spark, data_dir)
    keys = ["polarity", "threshold_pct"]
    count_cols = ["positives", "negatives", "comments"]
    threshold_grid = classifiers.models.select(explode_polarities()).selectExpr(
        "polarity", "explode(sequence(1, 99)) AS threshold_pct"
    )
    label_counts = _predict_examples(dump, classifiers).selectExpr(
        "polarity",
        f"{_highest_exceeded_threshold_sql('probability')} AS threshold_pct",
        "weight * label AS positives",
        "weight * (1 - label) AS negatives",
    )
    threshold_bins = explode_polarities(
        threshold_pct=_highest_exceeded_threshold_sql("{polarity}_probability")
    )
    scored = classify_comments(dump.comments, classifiers).select(
        "submission_id", threshold_bins
    )
    corpus_counts = tally(scored, dump.submissions, keys, {"comments": "count(*)"})
    histogram = (
        threshold_grid.unionByName(label_counts, allowMissingColumns=True)
        .unionByName(corpus_counts, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols))
    )

    polarity_window = Window.partitionBy("polarity")
    cumulative_window = polarity_window.orderBy(F.desc("threshold_pct"))
    tp, fp, flagged = (F.sum(name).over(cumulative_window) for name in count_cols)
    positives, negatives, comments = (
        F.sum(name).over(polarity_window) for name in count_cols
    )
    return histogram.select(
        *keys,
        tp.alias("tp"),
        fp.alias("fp"),
        (positives - tp).alias("fn"),
        (negatives - fp).alias("tn"),
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, positives).alias("recall"),
        F.try_divide(flagged, comments).alias("corpus_share"),
    ).where("threshold_pct BETWEEN 1 AND 99")


def _predict_examples(
    dump: Dump, classifiers: Classifiers, targets: Sequence[str] = (MAIN_TARGET,)
) -> DataFrame:
    """Return ``probability``, ``flag`` and ``label`` per weighted example, target and polarity."""
    extra_cols = [utc_month().alias("month")]
    scored = classifiers.score(
        build_weighted_examples(dump.comments, dump.ratings, targets, extra_cols)
    )
    when_clauses = " ".join(
        f"WHEN '{target}' THEN {label_column_name(target, '{polarity}')}"
        for target in targets
    )
    prediction_cols = explode_polarities(
        probability="{polarity}_probability",
        flag="{polarity}",
        label=f"CASE target {when_clauses} END",
    )
    return scored.select("target", "month", "weight", prediction_cols)


def _highest_exceeded_threshold_sql(probability_col: str) -> str:
    """Build a SQL expression for the highest integer percentage strictly below a probability."""
    rounded_pct = f"int(rint({probability_col} * 100))"
    return f"{rounded_pct} - int({probability_col} <= {rounded_pct} / 100)"
