"""Test that winnowing finds the same matches as a brute-force sliding window comparison."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from tests.compare import assert_rows_equal
from tests.llm import corpus
from threadmood.llm import decontamination, queries, queries_sql
from threadmood.llm.decontamination import compute_fingerprints, mark_contamination

RESULT_COLUMNS = [
    "doc_id",
    "n_words",
    "n_hit",
    "n_items",
    "items_sha256",
    "contaminated",
]


def brute_force_contamination(
    documents: list[tuple], items: list[tuple], window: int = 10
) -> list[tuple]:
    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.lower(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        item_words = tokenize(text)
        for start in range(max(len(item_words) - window + 1, bool(item_words))):
            item_ids_by_ngram[item_words[start : start + window]].add(item_id)
    rows = []
    for doc_id, text, *_ in documents:
        doc_words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(doc_words) - length + 1):
                if doc_words[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[
                        doc_words[start : start + length]
                    ] - {None}
        digest = sha256(",".join(sorted(map(str, matched_ids))).encode()).hexdigest()
        rows.append(
            (
                doc_id,
                len(doc_words),
                len(hit_positions),
                len(matched_ids),
                digest,
                bool(hit_positions),
            )
        )
    return rows


def run_mark_contamination(
    spark, documents: list[tuple], items: list[tuple], *winnowing_args: int
):
    documents_df = corpus.with_conflicting_columns(corpus.table(spark, documents))
    result_df = mark_contamination(
        documents_df, corpus.table(spark, items, "benchmark"), *winnowing_args
    )
    assert result_df.columns[
        : len(documents_df.columns)
    ] == documents_df.columns and not corpus.uses_python_udf(result_df)
    return result_df.select(*RESULT_COLUMNS)


def test_sample_corpus_matches_reference_sql(spark, sample_dump):
    expected = corpus.fetch_sql_rows(queries_sql.BENCHMARK_OVERLAP, sample_dump)
    assert 10 < sum(row[-1] for row in expected) < 100
    assert_rows_equal(queries.benchmark_overlap(spark, sample_dump), expected)


@pytest.mark.parametrize(("window", "gram"), [(10, 6), (7, 1), (6, 6)])
def test_handles_hash_ties_from_small_vocabulary(spark, window, gram):
    rng = random.Random(window)

    def generate_text(n_words: int) -> str:
        return "".join(rng.choice("aAbÉé") + rng.choice(" _\n") for _ in range(n_words))

    items = [(n, generate_text(rng.choice([5, 9, 10, 11, 60, 200]))) for n in range(30)]
    documents = [(n, generate_text(rng.randrange(150))) for n in range(120)]
    expected = brute_force_contamination(documents, items, window)
    assert 0 < sum(row[-1] for row in expected) < len(documents)
    assert_rows_equal(
        run_mark_contamination(spark, documents, items, window, gram), expected
    )


@pytest.mark.parametrize("broadcast", [True, False], ids=["broadcast", "shuffled"])
def test_edge_cases_in_documents_and_benchmark(
    spark, no_broadcast, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(
            decontamination, "broadcast_if_small", lambda table, size: table
        )
    documents, passage = (
        corpus.make_edge_case_rows(),
        corpus.prose(random.Random(3), 12).split(),
    )
    documents += [
        (1, " ".join(passage[:9])),
        (2, f"x {'; '.join(passage[2:]).upper()}"),
    ]
    items = [
        (n, (text or "")[-300:]) for n, (_, text, *_) in enumerate(documents[::2])
    ][:-1]
    items += [
        (9, None),
        (10, " ".join(passage)),
        (10, " ".join(passage)),
        (None, "ONE"),
    ]
    items += [(11, documents[11][1][-400:])]
    expected = brute_force_contamination(documents, items)
    assert [row[2] for row in expected[-2:]] == [0, 10]
    assert_rows_equal(run_mark_contamination(spark, documents, items), expected)


@pytest.mark.parametrize(
    ("documents", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])]
)
def test_empty_tables(spark, documents, items):
    assert_rows_equal(
        run_mark_contamination(spark, documents, items),
        brute_force_contamination(documents, items),
    )


def test_winnowing_drops_most_ngrams_but_covers_every_window(spark):
    text_df = spark.range(1).selectExpr(
        "id AS key", "array_join(sequence(1, 3000), ' ') AS text"
    )
    positions = sorted(
        row.position for row in compute_fingerprints(text_df, 10, 6).collect()
    )
    assert (
        len(set(positions)) == pytest.approx(3000 / 3, rel=0.1)
        and len(positions) < 0.45 * 3000
    )
    assert (
        max(curr - prev for prev, curr in zip([-1, *positions], [*positions, 2995]))
        <= 5
    )
