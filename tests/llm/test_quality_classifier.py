"""Tests for the quality classifier's components and its held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from threadmood.llm import network, queries
from threadmood.llm.batches import Words, iter_batch_slices
from threadmood.llm.quality_classifier import fit_quality_classifier, score_quality
from threadmood.llm.word_vectors import HALF_DIMENSIONS, fit_word_vectors


def make_labelled_documents(seed: int, count: int) -> tuple[list[tuple], list[tuple]]:
    """Return synthetic documents and their labels, with every third document low quality."""
    rng = random.Random(seed)
    generators = [corpus.junk, corpus.prose, corpus.prose]
    rows = [
        (n, generators[n % 3](rng, 80, rng.choice([*corpus.SYLLABLES])))
        for n in range(count)
    ]
    return rows, [(n, int(n % 3 > 0)) for n in range(count)]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab \n\x00é", max_size=60) | st.text(), min_size=1))
def test_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [corpus.words(text) for text in texts]
    assert tokenized.per_text.tolist() == [len(words) for words in expected]
    all_words = sum(expected, [])
    hashes = tokenized.hashes().tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


def test_slices_cover_batch_within_size_limits():
    texts = pa.array(["abc", None, "defgh" * 9, "", "", "", "ij"])
    assert [(s.start, s.stop) for s in iter_batch_slices(texts, 10, 3)] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_words_in_similar_contexts_have_similar_vectors(spark):
    rows = list(enumerate(["the cat sleeps", "the dog sleeps", "buy gold now"] * 3))
    vectors = fit_word_vectors(corpus.table(spark, rows).select("text"))
    sums, n_words = vectors.pool(pa.array(["cat", "dog", "gold", "gold cat", None]))
    cat, dog, gold, *_ = sums[:, :HALF_DIMENSIONS]
    assert cat @ dog == pytest.approx(1) and abs(cat @ gold) < 0.5
    assert sums[3] == pytest.approx(sums[0] + sums[2]) and n_words.tolist() == [
        1,
        1,
        1,
        2,
        0,
    ]


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(1500, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    model = network.fit_network(points[:1000], labels[:1000], 16, seed=0)
    assert np.mean((model.log_odds(points[1000:]) > 0) == labels[1000:]) > 0.95


@pytest.mark.parametrize("exaggeration", [0.4, 3])
def test_temperature_scaling_corrects_miscalibration(exaggeration):
    rng = np.random.default_rng(1)
    log_odds = rng.normal(0, 2, 20_000)
    labels = rng.random(len(log_odds)) < network.sigmoid(log_odds)
    temperature = network.fit_temperature(exaggeration * log_odds, labels)
    assert temperature == pytest.approx(exaggeration, rel=0.08)


def test_held_out_accuracy_on_sample_corpus(spark, sample_dump):
    labels = dict(
        corpus.fetch_sql_rows("SELECT doc_id, quality FROM labels", sample_dump)
    )
    rows = queries.quality_scores(spark, sample_dump).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    held_out = [
        (labels[row.doc_id], row)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    for target_class, min_recall in (1, 0.98), (0, 0.85):
        assert (
            np.mean(
                [
                    row.predicted == target_class
                    for label, row in held_out
                    if label == target_class
                ]
            )
            > min_recall
        )
    assert np.mean([(row.score - label) ** 2 for label, row in held_out]) < 0.03


def test_classifier_handles_edge_cases_and_is_independent_of_partitioning(spark):
    rows, labels = make_labelled_documents(1, 150)
    labels += [
        (900, 0),
        (901, 1),
        (905, 1),
        (905, 1),
        (906, None),
        (None, 0),
        (903, 7),
        (999, 0),
    ]
    documents = corpus.with_conflicting_columns(
        corpus.table(spark, rows + corpus.make_edge_case_rows())
    )
    labels_df = corpus.table(spark, labels, "labels")
    classifier = fit_quality_classifier(documents, labels_df, max_examples=120)
    scored_rows = score_quality(documents, classifier).collect()
    assert len(scored_rows) == documents.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not corpus.words(row.text)}) == 1

    test_rows, test_labels = make_labelled_documents(2, 90)
    texts = pa.array([text for _, text in test_rows])
    scores = classifier.probabilities(texts)
    assert np.mean((scores >= 0.7) == [label for _, label in test_labels]) > 0.97
    refitted = fit_quality_classifier(
        documents.repartition(7), labels_df.repartition(3), max_examples=120
    )
    assert refitted.probabilities(texts) == pytest.approx(scores)
    text_with_junk_suffix = (
        f"{test_rows[1][1]} {' '.join(text for _, text in test_rows[::3])}"
    )
    assert classifier.probabilities(pa.array([text_with_junk_suffix]))[0] < 0.3


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1.0), ([(0, 1)], 1.0), ([(0, 0), (1, 0), (2, 0)], 0.25)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, score):
    documents = corpus.table(spark, make_labelled_documents(3, 4)[0])
    classifier = fit_quality_classifier(
        documents, corpus.table(spark, labels, "labels")
    )
    assert [row.score for row in score_quality(documents, classifier).collect()] == [
        score
    ] * 4
    assert score_quality(documents.limit(0), classifier).isEmpty()


def test_larger_vocabulary_gives_rare_words_distinct_vectors(spark):
    common_words = " ".join(f"w{n}" for n in range(2048))
    documents = corpus.table(
        spark, [(1, f"{common_words} {common_words}"), (2, "uno dos"), (3, "sol mar")]
    )
    labels = corpus.table(spark, [(1, 1), (2, 1), (3, 0)], "labels")
    default_vectors = fit_quality_classifier(documents, labels).word_vectors
    large_vocab_vectors = fit_quality_classifier(
        documents, labels, vocabulary_size=3000
    ).word_vectors
    assert (len(default_vectors.vocabulary), len(large_vocab_vectors.vocabulary)) == (
        2048,
        2052,
    )
    same_shape_texts = pa.array(["uno dos", "sol mar"])
    assert np.allclose(*default_vectors.pool(same_shape_texts)[0])
    assert not np.allclose(*large_vocab_vectors.pool(same_shape_texts)[0])


def test_text_with_conflicting_labels_scores_near_half(spark):
    documents = corpus.table(spark, [(1, ""), (2, "")])
    labels = [(1, 0), (2, 1)]
    classifier = fit_quality_classifier(
        documents, corpus.table(spark, labels, "labels")
    )
    assert classifier.probabilities(pa.array([""]))[0] == pytest.approx(0.5, abs=0.1)
