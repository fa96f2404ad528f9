"""Tests for model training against an exact reference solver and held-out ratings."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from tests import forum
from tests.compare import (
    assert_rows_equal,
    get_file_mtimes,
    pairwise_auc,
    fetch_sql_rows,
)
from threadmood.functions import draws
from threadmood.operators import fitting, joint_fitting
from threadmood.operators.classifiers import Classifiers
from threadmood.operators.fitting import TrainingData, run_trials
from threadmood.operators.training import (
    build_final_trials,
    build_cv_trials,
    mean_fold_auc,
)
from threadmood.plans import experiments, features, scoring, training
from threadmood.plans.shared_sql import IS_DATED, PIPELINE_CTES
from threadmood.runtime import create_local_dataframe
from threadmood.sources.dump import Dump

_EXAMPLES_SQL = f"""WITH {PIPELINE_CTES}
SELECT id, split_ngrams, CASE WHEN {IS_DATED} THEN month ELSE 'none' END, positive, negative
FROM examples"""


class ReferenceTrainer:
    """In-memory Newton solver over all examples in a dump, including duplicates."""

    def __init__(self, spark, dump: str):
        self.ids, term_lists, months, *labels = zip(
            *fetch_sql_rows(_EXAMPLES_SQL, dump)
        )
        self.terms = np.array(sorted({term for terms in term_lists for term in terms}))
        self.holds = np.array(
            [np.isin(self.terms, terms) for terms in term_lists], float
        )
        self.months = np.array(months)
        self.labels = dict(zip(["pos", "neg"], map(np.array, labels)))
        split_df = features.split_training_set(spark, dump)
        folds = dict(split_df.select("comment_id", "fold").collect())
        self.folds = np.array(
            [
                -1 if folds[comment_id] is None else folds[comment_id]
                for comment_id in self.ids
            ]
        )
        self.everything = np.ones(len(self.ids), bool)

    def known(self, rows: np.ndarray) -> np.ndarray:
        return self.holds[rows].sum(0) >= 10

    def solve(
        self, polarity, rows, known=None, strength=1.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit on ``rows``; return the weights (intercept first) and probabilities for all rows."""
        known = self.known(self.everything) if known is None else known
        design = np.column_stack([self.everything, self.holds[:, known]])
        x, y = design[rows], self.labels[polarity][rows]
        variance = x[:, 1:].var(0, ddof=1)
        penalty = np.r_[0, strength * np.where(variance > 0, variance, 1)]
        weights = np.zeros(len(penalty))
        for _ in range(12):
            p = 1 / (1 + np.exp(-x @ weights))
            hessian = (x.T * p * (1 - p)) @ x / len(y) + np.diag(penalty)
            weights -= np.linalg.solve(
                hessian, x.T @ (p - y) / len(y) + penalty * weights
            )
        return weights, 1 / (1 + np.exp(-design @ weights))

    def auc(self, polarity, train_mask, eval_mask, **solver_options) -> float:
        _, probabilities = self.solve(polarity, train_mask, **solver_options)
        return pairwise_auc(
            probabilities[eval_mask].round(10), self.labels[polarity][eval_mask]
        )

    def cv_auc(self, polarity: str, strength: float = 1.0) -> float:
        fold_masks = [self.folds == k for k in range(5)]
        train_mask = self.folds >= 0
        return np.mean(
            [
                self.auc(polarity, train_mask & ~mask, mask, strength=strength)
                for mask in fold_masks
            ]
        )


@pytest.fixture(scope="module")
def examples(spark, odd_dump):
    return ReferenceTrainer(spark, odd_dump)


@pytest.fixture
def written(monkeypatch) -> list[str]:
    """Record the purpose of each table that ``fitting`` materializes during the test."""
    purposes, materialize = [], fitting.materialize

    def materialize_spy(rows, purpose: str):
        purposes.append(purpose)
        return materialize(rows, purpose)

    monkeypatch.setattr(fitting, "materialize", materialize_spy)
    return purposes


def test_converged_weights_match_reference_solver(spark, odd_dump, examples):
    rows = experiments.converged_model_weights(spark, odd_dump).collect()
    terms = [None, *examples.terms[examples.known(examples.everything)]]
    for polarity in examples.labels:
        weights, _ = examples.solve(polarity, examples.everything)
        actual = {row.term: row.odds_ratio for row in rows if row.polarity == polarity}
        assert actual == pytest.approx(dict(zip(terms, np.exp(weights))), rel=1e-6)


def test_holdout_models_are_fitted_on_training_split_only(spark, odd_dump, examples):
    rows = experiments.holdout_predictions(spark, odd_dump).collect()
    splits = ["test" if fold < 0 else "train" for fold in examples.folds]
    labels = [values.tolist() for values in examples.labels.values()]
    assert_rows_equal([row[:4] for row in rows], zip(examples.ids, *labels, splits))
    for polarity in examples.labels:
        _, reference_probs = examples.solve(polarity, examples.folds >= 0)
        actual = sorted(
            (row.comment_id, row[f"{polarity}_probability"]) for row in rows
        )
        expected = [
            probability for _, probability in sorted(zip(examples.ids, reference_probs))
        ]
        assert [probability for _, probability in actual] == pytest.approx(
            expected, abs=2e-3
        )


def test_training_cross_validates_and_reuses_saved_models(
    spark, odd_dump, examples, tmp_path
):
    summary = training.train_sentiment_models(spark, odd_dump, str(tmp_path)).collect()
    assert sorted(row.polarity for row in summary) == ["neg", "pos"]
    for row in summary:
        assert row.examples == len(examples.ids)
        assert row.positives == examples.labels[row.polarity].sum()
        assert row.terms == examples.known(examples.everything).sum()
        assert row.train_rows == (examples.folds >= 0).sum()
        assert row.cv_auc == pytest.approx(examples.cv_auc(row.polarity), abs=0.005)
    mtimes = get_file_mtimes(tmp_path)
    assert_rows_equal(
        training.train_sentiment_models(spark, odd_dump, str(tmp_path)), summary
    )
    assert get_file_mtimes(tmp_path) == mtimes


def test_tuning_saves_models_with_best_cv_auc(
    spark, odd_dump, examples, tmp_path, written
):
    rows = training.tune_regularization(spark, odd_dump, str(tmp_path)).collect()
    assert written.count("features") == 1
    saved_weights = (
        Classifiers.load(spark, str(tmp_path)).weights.orderBy("term").toPandas()
    )
    best_strengths = {}
    for polarity in examples.labels:
        grid = [row for row in rows if row.polarity == polarity]
        best_row = max(grid, key=lambda row: (row.cv_auc, row.strength))
        assert len(grid) == 4 and [row for row in grid if row.chosen] == [best_row]
        best_strengths[polarity] = best_row.strength

    # With weak regularization, ten iterations are not enough to converge. Compare the results with
    # a rerun of the same trials, and compare uncapped runs of those trials with the exact solution.
    dump = Dump(spark, odd_dump)
    trials = build_cv_trials([0.01]) | build_final_trials(best_strengths)
    data = TrainingData.of(dump.comments, dump.ratings)
    capped = run_trials(data, trials)
    uncapped = run_trials(
        data, {k: replace(trials[k], max_iterations=1000) for k in trials}
    )
    for row in rows:
        reference_auc = examples.cv_auc(row.polarity, row.strength)
        if row.strength == 0.01:
            assert row.cv_auc == pytest.approx(
                mean_fold_auc(capped, row.polarity, 0.01), abs=1e-3
            )
            assert mean_fold_auc(uncapped, row.polarity, 0.01) == pytest.approx(
                reference_auc, abs=1e-3
            )
        else:
            assert row.cv_auc == pytest.approx(reference_auc, abs=0.02)
    for polarity, strength in best_strengths.items():
        weights, _ = examples.solve(polarity, examples.folds >= 0, strength=strength)
        assert saved_weights[f"{polarity}_weight"].to_numpy() == pytest.approx(
            capped[polarity].weights
        )
        assert uncapped[polarity].weights == pytest.approx(weights[1:], abs=1e-3)


def test_joint_fitting_of_large_grid_matches_separate_fits(
    spark, odd_dump, monkeypatch
):
    dump = Dump(spark, odd_dump)
    data = TrainingData.of(dump.comments, dump.ratings)
    grid = build_cv_trials(training.REGULARIZATION_STRENGTHS)
    trials = {
        key: trial
        for key, trial in grid.items()
        if key[::2] in (("pos", 0), ("neg", 3))
    }
    mask = np.arange(len(data.vocabulary)) % 3 > 0
    trials["masked"] = replace(grid["pos", 0.1, 1], term_mask=mask)
    trials["untaught"] = replace(grid["pos", 0.1, 1], learn_from="false")
    separate_fits = run_trials(data, trials)

    monkeypatch.setattr(fitting, "_MAX_SEPARATE_WEIGHTS", len(data.vocabulary))
    monkeypatch.setattr(fitting, "LogisticRegression", None)
    monkeypatch.setattr(joint_fitting, "_ROWS_PER_TASK", data.vectors.count() - 1)
    monkeypatch.setattr(joint_fitting, "_ROWS_PER_PIECE", 25)
    for key, fit in run_trials(data, trials).items():
        assert fit.weights == pytest.approx(separate_fits[key].weights, abs=1e-9)
        assert fit.intercept == pytest.approx(separate_fits[key].intercept, abs=1e-9)
        assert fit.train_rows == separate_fits[key].train_rows
        assert fit.auc == pytest.approx(separate_fits[key].auc, abs=1e-9)


def test_backtest_trains_only_on_earlier_months(spark, odd_dump, examples, written):
    rows = experiments.monthly_backtest(spark, odd_dump).collect()
    assert written.count("features") == 1
    assert sorted(row.month for row in rows) == sorted(
        ["2016-09", "2016-10", "2016-11"] * 2
    )
    for row in rows:
        train_mask = examples.months < row.month
        test_mask = examples.months == row.month
        term_mask = examples.known(train_mask)
        assert (row.train_rows, row.test_rows) == (train_mask.sum(), test_mask.sum())
        assert row.terms == term_mask.sum()
        reference_auc = examples.auc(
            row.polarity, train_mask, test_mask, known=term_mask
        )
        assert row.auc == pytest.approx(reference_auc, abs=0.005)


def test_backtest_feature_counts_match_monthly_vocabulary_sizes(
    spark, odd_dump, monkeypatch
):
    feature_counts = set()
    fit = fitting.LogisticRegression.fit

    def fit_spy(estimator, rows):
        model = fit(estimator, rows)
        feature_counts.add(model.numFeatures)
        return model

    monkeypatch.setattr(fitting.LogisticRegression, "fit", fit_spy)
    vocab_sizes = {
        row.terms for row in experiments.monthly_backtest(spark, odd_dump).collect()
    }
    assert len(vocab_sizes) > 1 and feature_counts == vocab_sizes


def test_learning_curve_ends_at_full_training_split(spark, odd_dump, examples):
    rows = sorted(experiments.learning_curve(spark, odd_dump).collect())
    train_mask = examples.folds >= 0
    ids_df = create_local_dataframe(
        spark, [(comment_id,) for comment_id in examples.ids], "id string"
    )
    hashes = np.ravel(
        ids_df.selectExpr(draws.uniform_hash_sql("id", "learning curve")).collect()
    )
    for polarity in examples.labels:
        small, medium, full = (row for row in rows if row.polarity == polarity)
        assert (
            0
            < small.train_rows
            < medium.train_rows
            < full.train_rows
            == train_mask.sum()
        )
        for row in small, medium, full:
            subset = train_mask & (100 * hashes < row.train_pct)
            assert row.train_rows == subset.sum()
            assert row.test_auc == pytest.approx(
                examples.auc(polarity, subset, ~train_mask), abs=0.005
            )


@pytest.mark.parametrize("telling", ["comment", "submission"])
def test_predictive_score_feature_improves_auc(spark, tmp_path, telling):
    stances = {str(i): [-1, 1][i % 2] for i in range(80)}
    votes = {kind: 50 * (kind == telling) for kind in ("comment", "submission")}
    # Only the latest snapshot of each submission has the predictive score.
    snapshots = [(sign, timestamp) for sign in (-1, 1) for timestamp in (1, 3, 2)]
    dump = forum.write_dump(
        tmp_path,
        forum_comments=[
            forum.comment(
                comment_id, score=votes["comment"] * sign, link_id=f"t3_{sign}"
            )
            for comment_id, sign in stances.items()
        ],
        submissions=[
            forum.submission(
                str(sign),
                score=votes["submission"] * sign * (timestamp == 3),
                retrieved_on=timestamp,
            )
            for sign, timestamp in snapshots
        ],
        hand_labels=[
            {"input_id": comment_id, "labeldjt": str(sign)}
            for comment_id, sign in stances.items()
        ],
    )
    aucs = {"terms": 0.5} | {
        f"terms_{kind}_score": 1.0 if votes[kind] else 0.5 for kind in votes
    }
    trials = [(name, 80, auc, auc - 0.5) for name, auc in aucs.items()]
    expected = [(polarity, *trial) for polarity in ("pos", "neg") for trial in trials]
    assert_rows_equal(experiments.score_feature_trial(spark, dump), expected)


def test_retrained_scores_correlate_with_labels_and_saved_model_flags(
    spark, sample_dump
):
    scored = training.train_and_score_comments(spark, sample_dump).toPandas()
    labels = features.training_set(spark, sample_dump).drop("split_ngrams").toPandas()
    labeled = scored.merge(labels, left_on="id", right_on="comment_id")
    changes = (
        training.retrained_model_changes(spark, sample_dump).drop("month").toPandas()
    )
    for polarity, label in ("pos", "positive"), ("neg", "negative"):
        probability_col = f"{polarity}_probability"
        assert scored[probability_col].mean() == pytest.approx(
            labels[label].mean(), abs=0.08
        )
        assert (
            pairwise_auc(labeled[probability_col].to_numpy(), labeled[label].to_numpy())
            >= 0.75
        )
        total = changes.groupby("polarity").sum().loc[polarity]
        retention_rate = 1 - total.lost / total.old_flagged
        assert (
            retention_rate >= total.gained / (total.comments - total.old_flagged) + 0.2
        )


@pytest.mark.parametrize("old_is_perfect", [False, True])
def test_promotes_new_classifiers_only_if_both_improve(spark, tmp_path, old_is_perfect):
    stances = [("1", "great"), ("-1", "weak"), ("0", "today")]
    stored = [(f"s{n}", *stances[n % 3]) for n in range(90)]
    delivered = [(f"d{n}", *stances[n % 3]) for n in range(6)] + [("s0", "-1", "great")]
    old_tables = forum.make_classifier_tables() | (
        {} if old_is_perfect else {"saved_weights": []}
    )
    dump = forum.write_dump(
        tmp_path / "dump",
        forum_comments=[
            forum.comment(comment_id, body) for comment_id, _, body in stored
        ],
        hand_labels=[
            {"input_id": comment_id, "labeldjt": label}
            for comment_id, label, _ in stored
        ],
        comment_lines=forum.lines(
            *(forum.comment(comment_id, body) for comment_id, _, body in delivered)
        ),
        label_lines=forum.lines(
            *(f"{comment_id},,,{label}" for comment_id, label, _ in delivered * 2)
        ),
        **old_tables,
    )
    registry = str(tmp_path / "registry")
    old_auc = 1.0 if old_is_perfect else 0.5
    expected = [
        (polarity, 90, 12, 4, old_auc, 1.0, not old_is_perfect, 1.0)
        for polarity in ("pos", "neg")
    ]
    assert_rows_equal(
        training.promote_retrained_models(spark, dump, registry), expected
    )
    assert Classifiers.load(spark, registry, targets=None).targets == [
        "dem",
        "djt",
        "gop",
    ]

    Path(registry, "version=1/saved_models.parquet/_SUCCESS").unlink(
        missing_ok=old_is_perfect
    )
    active, original = (
        Classifiers.load(spark, model_dir) for model_dir in (registry, dump)
    )
    assert active.fingerprint == original.fingerprint


def test_flag_changes_reconcile_with_old_and_new_scores(spark, odd_dump):
    changes = training.retrained_model_changes(spark, odd_dump).collect()
    assert all(
        row.new_flagged == row.old_flagged + row.gained - row.lost for row in changes
    )
    scores_by_count_col = {
        "old_flagged": scoring.score_comments(spark, odd_dump).toPandas(),
        "new_flagged": training.train_and_score_comments(spark, odd_dump).toPandas(),
    }
    for count_col, scored in scores_by_count_col.items():
        for polarity in ("pos", "neg"):
            monthly_rows = [row for row in changes if row.polarity == polarity]
            assert sum(row[count_col] for row in monthly_rows) == scored[polarity].sum()
            assert sum(row.comments for row in monthly_rows) == len(scored)


def test_all_targets_beat_chance_and_restart_trains_only_incomplete_targets(
    spark, sample_dump, tmp_path, written
):
    first_run = training.train_all_targets(spark, sample_dump, str(tmp_path)).collect()
    assert len(first_run) == 6 and written.count("features") == 1
    assert all(
        (0.7 if row.target == "djt" else 0.58) < row.test_auc < 0.92
        for row in first_run
    )
    Path(tmp_path, "dem/saved_models.parquet/_SUCCESS").unlink()
    mtimes = get_file_mtimes(tmp_path / "djt"), get_file_mtimes(tmp_path / "gop")
    assert_rows_equal(
        training.train_all_targets(spark, sample_dump, str(tmp_path)), first_run
    )
    assert Classifiers.are_saved(spark, str(tmp_path / "dem"))
    assert (
        get_file_mtimes(tmp_path / "djt"),
        get_file_mtimes(tmp_path / "gop"),
    ) == mtimes


@pytest.mark.parametrize(
    ("ratings", "probabilities"),
    [(["1"] * 30, (1.0, 0.0)), ([], (0.0, 0.0))],
    ids=["one class", "no ratings"],
)
def test_single_class_or_unlabeled_data_gives_constant_predictions(
    spark, tmp_path, ratings, probabilities
):
    dump = forum.write_dump(
        tmp_path,
        forum_comments=[forum.comment(str(n)) for n in range(30)],
        submissions=[forum.submission()],
        hand_labels=[
            {"input_id": str(n), "labeldjt": rating} for n, rating in enumerate(ratings)
        ],
    )
    scored = training.train_and_score_comments(spark, dump)
    assert_rows_equal(
        scored.select("pos_probability", "neg_probability"), [probabilities] * 30
    )
    assert_rows_equal(
        training.train_sentiment_models(spark, dump).select("cv_auc"), [(None,)] * 2
    )


def test_predicts_base_rate_when_vocabulary_is_empty(spark, tmp_path):
    dump = forum.write_dump(
        tmp_path,
        forum_comments=[forum.comment(str(n), f"a{n} b{n} c{n}") for n in range(40)],
        hand_labels=[
            {"input_id": str(n), "labeldjt": str(n % 3 - 1)} for n in range(40)
        ],
    )
    train_df = (
        experiments.holdout_predictions(spark, dump).where("half = 'train'").toPandas()
    )
    assert train_df["pos_probability"].to_numpy() == pytest.approx(
        train_df["positive"].mean()
    )
