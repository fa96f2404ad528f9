"""Test term lookup and counting against pure Python reference implementations."""

import pickle
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from threadmood.functions import batches, ngrams
from threadmood.functions.lexicon import Lexicon
from threadmood.operators import term_counts, vocabulary
from threadmood.operators.term_weights import TermWeights
from threadmood.runtime import create_local_dataframe

_TOKENS = st.sampled_from(["a", "b", "c", "a_b", "b_", "_c", "a__b", ".", "..."])
_TEXTS = st.none() | st.lists(_TOKENS, max_size=6).map(" ".join)
_TERMS = st.lists(_TOKENS, max_size=3).map("_".join)


def build_reference_ngrams(parsed: str, n: int) -> list[str]:
    windows = zip(*(parsed.split()[start:] for start in range(n)))
    return ["_".join(window) for window in windows if "." not in window]


def terms_of(parsed: str) -> list[str]:
    return [
        term for n in (1, 2, 3) for term in build_reference_ngrams(parsed, n) or [""]
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    words = [".", *(f"w{rank}" for rank in range(200))]
    zipf_weights = [1 / rank for rank in range(1, len(words) + 1)]
    return [
        " ".join(rng.choices(words, zipf_weights, k=rng.randrange(20)))
        for _ in range(1500)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(_TEXTS, max_size=5), st.lists(_TERMS, unique=True, max_size=12))
def test_lexicon_lookup_matches_reference(batch, lexicon_terms):
    lexicon = Lexicon(pa.array(lexicon_terms, pa.string()))
    term_lists = [None if parsed is None else terms_of(parsed) for parsed in batch]
    expected = [
        terms and [i for i, term in enumerate(lexicon_terms) if term in terms]
        for terms in term_lists
    ]
    for column in (
        pa.array(batch, pa.string()),
        pa.array(term_lists, pa.list_(pa.string())),
    ):
        assert lexicon.find(column).nest(column).to_pylist() == expected


def test_text_lookup_memory_is_bounded_as_batch_size_grows(texts):
    lexicon = Lexicon(pa.array(["w150"]))
    peak_bytes = []
    for batch in texts * 10, texts * 80:
        tracemalloc.start()
        matches = lexicon.find(pa.array(batch))
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert matches.rows.tolist() == [
            i for i, parsed in enumerate(batch) if "w150" in parsed
        ]
    assert peak_bytes[1] < 2 * peak_bytes[0]


@pytest.mark.parametrize("column", ["parsed", "terms"])
@pytest.mark.parametrize("max_shipped", [10, 2], ids=["shipped", "joined"])
def test_term_weights_count_once_per_document(spark, column, max_shipped):
    weights_df = create_local_dataframe(
        spark, [("a", 1.0), ("a_b", 10.0), ("", 100.0)], "term string, w double"
    )
    expected = [
        ("a a b", 11.0),
        ("a a b", 11.0),
        ("a_b", 110.0),
        ("x y z", 0.0),
        ("", 100.0),
    ]
    df = create_local_dataframe(spark, [row[:1] for row in expected], "parsed string")
    df = df.withColumn("terms", ngrams.terms(F.col("parsed")))
    sums_df = TermWeights(weights_df, max_shipped).add_sums(df, column)
    assert_rows_equal(sums_df.select("parsed", "sums.w"), expected)


@pytest.mark.parametrize("max_shipped", [9, 0], ids=["shipped", "joined"])
def test_counts_document_frequency_per_group(spark, texts, max_shipped):
    terms = ["", "a", "a_b", "unseen"]
    weights = TermWeights(
        create_local_dataframe(spark, zip(terms), "term string"), max_shipped
    )
    rows = [([None, "x"][i % 2], parsed) for i, parsed in enumerate(texts[:300])]
    counts_df = weights.count_holders(
        create_local_dataframe(spark, rows, "kind string, parsed string"), "kind"
    )
    exploded_df = counts_df.select(
        "kind", F.inline(F.arrays_zip("items", "counts")).alias("key", "n")
    )
    actual_df = (
        exploded_df.join(weights.with_keys(), "key").groupBy("kind", "term").sum("n")
    )
    doc_freqs = Counter(
        (kind, term) for kind, text in rows for term in {*terms_of(text)} & {*terms}
    )
    assert_rows_equal(actual_df, [(*key, count) for key, count in doc_freqs.items()])


def test_term_counts_respect_groups_and_weights(spark, texts):
    rows = [
        ([None, "x", "y"][i % 3], parsed, 1 + i % 4)
        for i, parsed in enumerate(texts[:300])
    ]
    occurrences, doc_freqs = Counter(), Counter()
    for group, parsed, weight in rows:
        occurrences.update([(group, term) for term in terms_of(parsed)] * weight)
        doc_freqs.update([(group, term) for term in set(terms_of(parsed))] * weight)
    df = create_local_dataframe(
        spark, rows, "kind string, parsed string, weight bigint"
    )
    expected = [(*key, count, doc_freqs[key]) for key, count in occurrences.items()]
    assert_rows_equal(vocabulary.count_terms(df, ["kind"]), expected)


def test_pruning_rare_terms_has_bounded_error(spark, texts):
    df = create_local_dataframe(spark, [(text,) for text in texts], "parsed string")
    exact_counts = Counter(term for parsed in texts for term in set(terms_of(parsed)))
    counts_df = vocabulary.count_terms(df, min_share=0.02)
    lower_bounds = dict(counts_df.select("term", "comments").collect())
    assert len(lower_bounds) < len(exact_counts) / 10
    assert all(
        0 <= count - lower_bounds.get(term, 0) < 0.02 * len(texts)
        for term, count in exact_counts.items()
    )


@pytest.mark.parametrize(
    ("share", "contenders"),
    [(0.008, 200), (0.008, 5), (0.5, 200)],
    ids=["shortlist proven", "too few contenders", "too coarse"],
)
def test_top_ngrams_are_exact_regardless_of_first_pass_candidates(
    spark, texts, share, contenders
):
    expected = []
    for n in (1, 2, 3):
        occurrences = Counter(
            term for parsed in texts for term in build_reference_ngrams(parsed, n)
        )
        for rank, term in enumerate(
            sorted(occurrences, key=lambda term: (-occurrences[term], term))[:5], 1
        ):
            doc_freq = sum(
                term in build_reference_ngrams(parsed, n) for parsed in texts
            )
            expected.append((n, rank, term, occurrences[term], doc_freq))
    df = create_local_dataframe(spark, [(text,) for text in texts], "parsed string")
    assert_rows_equal(
        term_counts.find_top_ngrams(df, len(texts), 5, share, contenders), expected
    )


def test_capped_vocabulary_keeps_most_frequent_terms_and_breaks_ties_lexicographically(
    spark,
):
    counts = [
        ("rare", 99, 9),
        ("c", 20, 10),
        ("b", 20, 15),
        ("a", 12, 12),
        ("", 30, 10),
    ]
    counts_df = create_local_dataframe(
        spark, counts, "term string, occurrences bigint, comments bigint"
    )
    vocabulary_df = vocabulary.add_term_index(
        vocabulary.select_vocabulary_terms(counts_df, max_terms=2)
    )
    assert_rows_equal(vocabulary_df.select("term", "term_index"), [("", 0), ("b", 1)])


def test_terms_are_generated_in_chunks(spark, texts, monkeypatch):
    monkeypatch.setattr(batches, "PIECE_BYTES", 50)
    parsed = [None, "", "long " * 40, *texts[:300], None]
    assert len(batches.slice_batch(pa.array(parsed))) > 100
    df = create_local_dataframe(spark, zip(parsed), "parsed string")
    expected = [(text, None if text is None else terms_of(text)) for text in parsed]
    assert_rows_equal(df.select("parsed", ngrams.terms(F.col("parsed"))), expected)


def test_vocabulary_is_counted_in_chunks(spark, texts, monkeypatch):
    monkeypatch.setattr(batches, "PIECE_BYTES", 500)
    df = create_local_dataframe(spark, zip(texts), "parsed string")
    partial_counts_df = term_counts.compute_partial_counts(df, in_pieces=True)
    assert partial_counts_df.agg(F.max("comments")).first()[0] < 30
    occurrences = Counter(term for parsed in texts for term in terms_of(parsed))
    doc_freqs = Counter(term for parsed in texts for term in set(terms_of(parsed)))
    assert_rows_equal(
        vocabulary.count_terms(df),
        [(t, n, doc_freqs[t]) for t, n in occurrences.items()],
    )


def test_term_list_lookup_memory_is_bounded_as_batch_size_grows(texts):
    lexicon = Lexicon(pa.array(["w150"]))
    term_lists = [*map(terms_of, texts), [None]]
    peak_bytes = []
    for batch in term_lists * 3, term_lists * 24:
        column = pa.array(batch)
        tracemalloc.start()
        matches = lexicon.find(column)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert matches.rows.tolist() == [
            i for i, terms in enumerate(batch) if "w150" in terms
        ]
    assert peak_bytes[1] < 2 * peak_bytes[0]


def test_lookups_broadcast_one_shared_index_instead_of_terms(spark, monkeypatch):
    broadcast_sizes = []
    original_broadcast = spark.sparkContext.broadcast

    def record_broadcast(value):
        broadcast_sizes.append(len(pickle.dumps(value)))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", record_broadcast)
    terms = pa.array([f"word{a}_and_word{b}" for a in range(300) for b in range(300)])
    lexicon = Lexicon(terms)
    text_col = F.col("parsed")
    result_df = create_local_dataframe(
        spark, [("word0 and word7",)], "parsed string"
    ).select(
        lexicon.positions(text_col),
        lexicon.presence_vector(text_col),
        lexicon.weight_sums(text_col, {"w": np.arange(len(terms), dtype=float)})["w"],
    )
    positions, vector, weight_sum = result_df.first()
    assert (positions, vector.indices.tolist(), weight_sum) == ([7], [7], 7.0)
    assert len(broadcast_sizes) == 2 and sum(broadcast_sizes) < terms.nbytes
