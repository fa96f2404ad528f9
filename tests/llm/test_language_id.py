"""Test language profiles against a reference implementation, and predictions on held-out texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from threadmood.llm import queries
from threadmood.llm.batches import generate_random_uint64
from threadmood.llm.language_id import (
    identify_language,
    fit_prototypes,
    compute_profiles,
)

DIMENSIONS = 128


def compute_reference_profile(text: str | None) -> np.ndarray:
    def encode_letter(letter: str, rotation: int) -> np.ndarray:
        bits = np.unpackbits(
            generate_random_uint64(np.array([ord(letter)]), DIMENSIONS // 64).view(
                np.uint8
            )
        )
        return np.roll(1 - 2 * bits.astype(int), 8 * rotation)

    normalized = "".join(
        char.lower()[0] if char.isalpha() else " " for char in text or ""
    )
    trigram_counts = Counter(
        f" {word} "[i : i + 3]
        for word in normalized.split(" ")
        for i in range(len(word))
    )
    trigram_vectors = (
        n.bit_length() * encode_letter(a, 2) * encode_letter(b, 1) * encode_letter(c, 0)
        for (a, b, c), n in trigram_counts.items()
    )
    return sum(trigram_vectors, np.zeros(DIMENSIONS))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.none() | st.text(max_size=40) | st.text("ab É.1"), min_size=1, max_size=5
    )
)
def test_profiles_match_reference_implementation(texts):
    profiles = compute_profiles(pa.array(texts, pa.string()), DIMENSIONS)
    assert np.array_equal(profiles, [compute_reference_profile(text) for text in texts])


def test_profile_with_thousands_of_distinct_trigrams():
    rng = random.Random(4)
    text = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(2500))
    assert np.array_equal(
        compute_profiles(pa.array([text]), DIMENSIONS)[0],
        compute_reference_profile(text),
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dump):
    expected_langs = dict(
        corpus.fetch_sql_rows("SELECT doc_id, lang FROM documents", sample_dump)
    )
    rows = queries.document_languages(spark, sample_dump).collect()
    assert sorted(row.doc_id for row in rows) == sorted(expected_langs)
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [
        row.lang_pred == expected_langs[row.doc_id] for row in rows if row.held_out
    ]
    assert 0.28 < len(is_correct) / len(rows) < 0.38 and np.mean(is_correct) > 0.98


def test_edge_case_rows(spark):
    rng = random.Random(5)
    rows = [
        (n, corpus.prose(rng, 60, lang), lang)
        for n, lang in enumerate([*corpus.SYLLABLES] * 5)
    ]
    rows += [
        (20, "12 + 3", "digits"),
        (21, corpus.prose(rng, 60, "cc"), None),
        *corpus.make_edge_case_rows(),
    ]
    # The language can only be identified from the end of this text.
    rows.append((22, "1 " * 200_000 + corpus.prose(rng, 60, "bb"), None))
    documents_df = corpus.with_conflicting_columns(corpus.table(spark, rows))
    prototypes = fit_prototypes(documents_df)
    assert prototypes.languages == ["aa", "bb", "cc"]

    predictions = identify_language(documents_df, prototypes).collect()
    assert len(predictions) == len(rows) and {row["key"] for row in predictions} == {
        "mine"
    }
    by_id = {row.doc_id: row for row in predictions}
    assert [by_id[n].lang_pred for n in (0, 1, 2, 21, 22)] == [
        "aa",
        "bb",
        "cc",
        "cc",
        "bb",
    ]
    assert {(by_id[n].lang_pred, by_id[n].score) for n in (20, 900, 901, 902)} == {
        ("und", 0.0)
    }
    assert len({row.score for row in predictions if row.doc_id == 905}) == 1


def test_ties_break_alphabetically_and_empty_training_yields_undetermined(spark):
    tied_df = corpus.table(spark, [(1, "abc", "z"), (2, "abc", "y")])
    empty_df = corpus.table(spark, [])
    assert identify_language(tied_df, fit_prototypes(tied_df)).first().lang_pred == "y"
    assert (
        identify_language(tied_df, fit_prototypes(empty_df)).first().lang_pred == "und"
    )
    assert identify_language(empty_df, fit_prototypes(tied_df)).isEmpty()
