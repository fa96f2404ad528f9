"""Tests for quality rules: metrics and distances against plain Python, filtering against labels."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm import corpus
from threadmood.llm import queries
from threadmood.llm.quality_rules import (
    LanguageProfile,
    apply_rules,
    fit_language_profiles,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_reference_metrics(text: str | None) -> tuple:
    words = corpus.words(text)
    lines = [line for line in (text or "").split("\n") if corpus.words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def reference_js_distance(counts: list[int], probabilities: list[float]) -> float:
    def entropy(distribution: np.ndarray) -> float:
        return -sum(p * math.log2(p) for p in distribution if p)

    p = np.array(counts) / sum(counts)
    q = np.array(probabilities)
    return math.sqrt(entropy((p + q) / 2) - entropy(p) / 2 - entropy(q) / 2)


def test_sample_corpus_matches_reference_metrics_and_labels(spark, sample_dump):
    labels_sql = (
        "SELECT doc_id, text, quality FROM documents LEFT JOIN labels USING (doc_id)"
    )
    documents = corpus.fetch_sql_rows(labels_sql, sample_dump)
    result = queries.rule_verdicts(spark, sample_dump)
    assert not corpus.uses_python_udf(result)
    rows = {row.doc_id: row for row in result.collect()}
    actual = [
        (doc_id, *(row[name] for name in METRIC_COLUMNS))
        for doc_id, row in rows.items()
    ]
    assert_rows_equal(
        actual,
        [(doc_id, *compute_reference_metrics(text)) for doc_id, text, _ in documents],
    )
    assert not any(row.kept and row.base_failed for row in rows.values())
    outcomes = [
        (label, rows[n].kept) for n, _, label in documents if not rows[n].base_failed
    ]
    assert np.mean([is_kept for label, is_kept in outcomes if label == 1]) > 0.98
    assert np.mean([is_kept for label, is_kept in outcomes if label == 0]) < 0.1


def test_metrics_on_edge_case_and_repetitive_texts_without_profiles(spark):
    rng = random.Random(6)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A ",
        "ab",
        "\n",
        "\n",
        "\r\n",
        "<é> ",
        "😀",
        "\t",
        " ",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(150)))) for n in range(200)
    ]
    rows += [(200, "again " * 50_000), *corpus.make_edge_case_rows()]
    result = apply_rules(corpus.with_conflicting_columns(corpus.table(spark, rows)), [])
    expected = [
        (
            row[0],
            *compute_reference_metrics(row[1]),
            not compute_reference_metrics(row[1])[-1],
            "mine",
        )
        for row in rows
    ]
    assert_rows_equal(result.select("doc_id", *METRIC_COLUMNS, "kept", "key"), expected)


def test_distances_use_document_language_or_fall_back_to_nearest_profile(spark):
    near = LanguageProfile(
        "near", [0.7, 0.1, 0.1, 0.1, 0.0], ["the", "of"], [0.4, 0.1, 0.5]
    )
    far = LanguageProfile("far", [0.1, 0.9, 0.0, 0.0, 0.0], ["der"], [0.9, 0.1])
    text = " ".join(f"the É{'x' * (n % 5)}{n}, #" for n in range(10, 40))
    rows = [
        (1, text, "near"),
        (2, text, "far"),
        (3, text, None),
        (4, text, "new"),
        (5, "a b", "far"),
    ]
    result = apply_rules(corpus.table(spark, rows), [far, near])
    char_counts = [150, 30, 60, 30, 30]
    near_distances = reference_js_distance(
        char_counts, near.character_shares
    ), reference_js_distance([30, 0, 60], near.word_shares)
    far_distances = reference_js_distance(
        char_counts, far.character_shares
    ), reference_js_distance([0, 90], far.word_shares)
    expected = [
        (1, *near_distances),
        (2, *far_distances),
        (3, *near_distances),
        (4, *near_distances),
        (5, None, None),
    ]
    assert_rows_equal(
        result.select("doc_id", "character_distance", "word_distance"), expected
    )


def test_duplicated_junk_does_not_dominate_language_profiles(spark):
    rng = random.Random(7)
    rows = [
        (n, corpus.prose(rng, 200, lang), lang)
        for n, lang in enumerate(["aa", "cc"] * 30)
    ]
    keywords = " ".join(
        f"buy{first}{second}" for first in "abcdefghijklmnop" for second in "qrstuvwxyz"
    )
    uppercase_text = corpus.prose(rng, 200).upper()
    rows += [(n, uppercase_text, "aa") for n in range(100, 160)] + [
        (200, f"{keywords} {keywords[::-1]}", "aa")
    ]
    documents = corpus.with_conflicting_columns(
        corpus.table(spark, rows + corpus.make_edge_case_rows())
    )
    profiles = fit_language_profiles(documents)
    assert [profile.lang for profile in profiles] == ["aa", "cc"]
    for profile in profiles:
        assert set(profile.common_words[:4]) == set(
            corpus.COMMON_WORDS[profile.lang].split()
        )
    accepted_df = apply_rules(documents, profiles).where(
        "kept AND doc_id BETWEEN 0 AND 200"
    )
    assert_rows_equal(accepted_df.select("doc_id"), [(n,) for n in range(60)])


def test_rows_in_other_languages_do_not_affect_results(spark):
    rng = random.Random(7)
    rows = [(n, corpus.prose(rng, 200), "aa") for n in range(30)]
    # The all-caps junk text is synthetic test data.
    uppercase_text = corpus.prose(rng, 200).upper()
    rows += [(n, uppercase_text, "aa") for n in range(100, 160)]
    other_language_rows = [(n, f"ein wort {n}", "cc") for n in range(1000, 61_000)]

    def fit_and_apply_rules(training_rows: list[tuple]) -> list:
        profiles = fit_language_profiles(corpus.table(spark, training_rows))
        result = apply_rules(corpus.table(spark, rows), profiles)
        return result.select(
            "doc_id", "character_distance", "word_distance", "kept"
        ).collect()

    baseline = fit_and_apply_rules(rows)
    assert {row.doc_id for row in baseline if row.kept} == set(range(30))
    assert_rows_equal(fit_and_apply_rules(rows + other_language_rows), baseline)


@pytest.mark.parametrize(
    "ids", [(1, 2, 3), (1, 1, 1), (None, None, None), (None, 1, 1)]
)
def test_profiles_deduplicate_texts_regardless_of_doc_id(spark, ids):
    rows = [(doc_id, "the the\téléphant\nétés", "aa") for doc_id in ids]
    rows += [
        (ids[0], "of the 😀😀😀 naïve", "aa"),
        (ids[0], "of the 😀😀😀 naïve", None),
    ]
    unknown, known = fit_language_profiles(corpus.table(spark, rows), min_words=1)
    assert known.common_words == ["the", "naïve", "of", "étés"]
    assert known.word_shares == [3 / 8, 1 / 8, 1 / 8, 1 / 8, 2 / 8]
    assert (unknown.lang, unknown.word_shares) == (None, [1 / 4] * 4)


def test_sampling_noise_tolerance_ignores_other_language_vocabularies(spark):
    matching_profile = LanguageProfile(
        "own", [1.0, 0.0, 0.0, 0.0, 0.0], ["the"], [0.2, 0.8]
    )
    other_profile = LanguageProfile(
        "other",
        matching_profile.character_shares,
        list("abcdefghijklmnop"),
        [1 / 17] * 17,
    )
    text = " ".join(
        f"w{first}{second}" for first in "abcdefgh" for second in "stuvwxyz"
    )
    documents = corpus.table(spark, [(1, text, "own")])
    for profiles in [matching_profile], [matching_profile, other_profile]:
        result = apply_rules(documents, profiles)
        assert_rows_equal(result.select("base_failed", "kept"), [(False, False)])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert queries.rule_verdicts(spark, corpus.write_corpus(tmp_path)).isEmpty()
