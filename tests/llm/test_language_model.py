"""Test the distributed Katz backoff model against a recursive in-memory reference."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from functools import cache, cached_property
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal, get_query_plan
from tests.llm import corpus
from threadmood.llm import language_model, ngram_counts, ngram_shards, queries
from threadmood.llm.language_model import (
    KatzModel,
    fit_language_model,
    good_turing_discounts,
)
from threadmood.llm.language_scores import score_documents
from threadmood.runtime import create_local_dataframe

START, END, UNSEEN = " start", " end", " unseen"


def tokens(text: str | None) -> tuple[str, ...]:
    return (START, *corpus.words(corpus.lower(text)), END)


class ReferenceKatzModel:
    def __init__(self, texts: list[str | None], order: int, min_count: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for doc_tokens in map(tokens, texts):
            for end in range(1, len(doc_tokens)):
                for start in range(max(end - order + 1, 0), end + 1):
                    self.followers[doc_tokens[start:end]][doc_tokens[end]] += 1
        self.discounts = []
        for length in range(order):
            counters = [
                counts
                for context, counts in self.followers.items()
                if len(context) == length
            ]
            self.discounts.append(
                good_turing_discounts(
                    Counter(n for counts in counters for n in counts.values())
                )
            )
        self.min_count, self.words = min_count, self.followers[()]
        self.listed, self.backoff = cache(self.listed), cache(self.backoff)
        self.unseen_mass = 1 - sum(self.listed(()).values())
        self.unseen_words = math.ceil(
            round(self.unseen_mass * self.total(()) / self.discounts[0][1], 6)
        )

    def masses(self, context: tuple) -> dict[str, float]:
        discounts = self.discounts[len(context)]
        min_count = self.min_count if context else 1
        counts = self.followers.get(context, {})
        return {
            word: n * discounts[min(n, 6)]
            for word, n in counts.items()
            if n >= min_count
        }

    def total(self, context: tuple) -> int:
        total = sum(self.followers.get(context, {}).values())
        return total + (sum(self.masses(context).values()) == total)

    def listed(self, context: tuple) -> dict[str, float]:
        total = self.total(context)
        return {word: mass / total for word, mass in self.masses(context).items()}

    def backoff(self, context: tuple) -> float:
        lower_order_mass = sum(
            self.probability(context[1:], word) for word in self.listed(context)
        )
        return (1 - sum(self.listed(context).values())) / (1 - lower_order_mass)

    def probability(self, context: tuple, word: str) -> float:
        if word in self.listed(context):
            return self.listed(context)[word]
        if not context:
            return self.unseen_mass / self.unseen_words
        return self.backoff(context) * self.probability(context[1:], word)

    def row(self, doc_id: int | None, text: str | None) -> tuple:
        doc_tokens = tokens(text)
        counts = [self.words[word] for word in doc_tokens[1:]]
        add_one_total = self.total_words + len(self.words) + 1
        add_one_score = sum(math.log10((count + 1) / add_one_total) for count in counts)
        contexts = (
            doc_tokens[max(end - self.order + 1, 0) : end]
            for end in range(1, len(doc_tokens))
        )
        score = sum(map(math.log10, map(self.probability, contexts, doc_tokens[1:])))
        return doc_id, len(counts), sum(map(bool, counts)), add_one_score, score

    @cached_property
    def total_words(self) -> int:
        return self.words.total()


def test_total_discount_equals_singleton_mass():
    counts_of_counts = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 52, 6: 36, 40: 7}
    discounts = good_turing_discounts(counts_of_counts)
    assert discounts[1] == pytest.approx((600 / 1000 - 216 / 1000) / (1 - 216 / 1000))
    reserved_mass = sum(
        (1 - discounts[count]) * count * counts_of_counts[count]
        for count in range(1, 7)
    )
    assert reserved_mass == pytest.approx(1000)
    assert good_turing_discounts({}) == good_turing_discounts({1: 2, 6: 9}) == [1.0] * 7


def test_scores_stored_tokens_without_python_udfs(spark, tmp_path):
    rows = [(1, "a b a b c"), (2, "b c"), (2, "c a b"), (None, "new words")]
    model = fit_language_model(corpus.table(spark, rows[:2]), str(tmp_path), 2, 1)
    scored_df = score_documents(corpus.table(spark, rows), model)
    assert not corpus.uses_python_udf(scored_df)
    reference = ReferenceKatzModel([text for _, text in rows[:2]], 2, 1)
    assert_rows_equal(scored_df, [reference.row(*row) for row in rows])


@pytest.mark.parametrize("n", [2, 3, 4])
def test_ngram_lookup_uses_single_sort_key_without_false_matches(
    spark, no_broadcast, n
):
    word_cols = ngram_counts.word_columns(n)
    max_packed_id = 2 ** (63 // n) - 1
    word_ids = 0, 1, max_packed_id, max_packed_id + 1, -1, -(2**63)
    rows = [(*ngram, index) for index, ngram in enumerate(product(word_ids, repeat=n))]
    ngrams_df = create_local_dataframe(
        spark, rows, ", ".join(f"{name} bigint" for name in [*word_cols, "number"])
    )
    lookup_df = ngrams_df.where("number % 5 > 0").withColumnRenamed("number", "found")
    matched_df = language_model.lookup_ngrams(ngrams_df, lookup_df, word_cols)
    assert [
        sort.count(" ASC ")
        for sort in re.findall(r"Sort \[.*", get_query_plan(matched_df))
    ] == [1, 1]
    assert_rows_equal(matched_df, [(*row, row[-1]) for row in rows if row[-1] % 5])


def test_sample_corpus_matches_reference_model(spark, sample_dump):
    texts = dict(
        corpus.fetch_sql_rows("SELECT doc_id, text FROM documents", sample_dump)
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    reference = ReferenceKatzModel(train_texts, order=3, min_count=1)
    rows = queries.language_model_scores(spark, sample_dump).collect()
    actual = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score, row.score)
        for row in rows
    ]
    assert_rows_equal(actual, [reference.row(*item) for item in texts.items()])
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    assert {row.train_tokens for row in rows} == {reference.total_words}
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


@pytest.mark.parametrize(("order", "min_count"), [(2, 1), (3, 2), (4, 1)])
def test_edge_case_rows_across_partitions_with_codebook_overflow(
    spark, tmp_path, monkeypatch, order, min_count
):
    monkeypatch.setattr(language_model, "CODEBOOK_WORDS", 40)
    monkeypatch.setattr(ngram_counts, "CHUNK_TOKENS", 9000)
    rng = random.Random(order)
    rows = [
        (n, corpus.prose(rng, rng.randrange(30))) for n in range(600)
    ] + corpus.make_edge_case_rows()
    train_rows = rows[100:] + [(1, "only ever this")] * 9
    documents_df = corpus.with_conflicting_columns(
        corpus.table(spark, rows + [(0, "only this")])
    )
    fit_language_model(corpus.table(spark, train_rows), str(tmp_path), order, min_count)

    reference = ReferenceKatzModel([row[1] for row in train_rows], order, min_count)
    for context in (
        (),
        (START,),
        ("the",),
        ("only",),
        ("of", "the"),
        (START, "only", "?"),
    ):
        context = context[-(order - 1) :]
        known_mass = sum(
            reference.probability(context, word) for word in reference.words
        )
        assert known_mass + reference.unseen_words * reference.probability(
            context, UNSEEN
        ) == pytest.approx(1)
    scored_df = score_documents(documents_df, KatzModel.load(spark, str(tmp_path)))
    assert_rows_equal(
        scored_df, [reference.row(*row[:2]) for row in documents_df.collect()]
    )


def test_handles_multiple_arrow_batches_per_partition(
    spark, tmp_path, monkeypatch, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    monkeypatch.setattr(language_model, "CODEBOOK_WORDS", 10)
    monkeypatch.setattr(ngram_counts, "CHUNK_TOKENS", 150)
    rng = random.Random(5)
    rows = [(n, f"of the {corpus.prose(rng, 12)}") for n in range(90)]
    model = fit_language_model(
        corpus.table(spark, rows[10:]), str(tmp_path), min_count=1
    )
    reference = ReferenceKatzModel([text for _, text in rows[10:]], 2, 1)
    scored_df = score_documents(corpus.table(spark, rows), model)
    assert_rows_equal(scored_df, [reference.row(*row) for row in rows])


@pytest.mark.parametrize(("order", "min_count"), [(2, 1), (3, 1), (4, 2)])
def test_frequent_words_are_split_across_shards(
    spark, tmp_path, monkeypatch, order, min_count
):
    monkeypatch.setattr(language_model, "CODEBOOK_WORDS", 40)
    monkeypatch.setattr(ngram_counts, "CHUNK_TOKENS", 700)
    monkeypatch.setattr(ngram_shards, "SHARD_WINDOWS", 1000)
    rng = random.Random(order)
    rows = [
        (n, " of the ".join(corpus.prose(rng, 3) for _ in range(n % 7)))
        for n in range(500)
    ]
    fit_language_model(corpus.table(spark, rows[80:]), str(tmp_path), order, min_count)
    model = KatzModel.load(spark, str(tmp_path))
    hot_key_windows_df = model.windows().where(f"array_contains(word{order - 1}, 1)")
    assert hot_key_windows_df.select("shard").distinct().count() > 1

    reference = ReferenceKatzModel([text for _, text in rows[80:]], order, min_count)
    scored_df = score_documents(corpus.table(spark, rows), model)
    assert_rows_equal(scored_df, [reference.row(*row) for row in rows])
    for n in range(2, order + 1):
        counters = [
            counts
            for context, counts in reference.followers.items()
            if len(context) == n - 1
        ]
        expected = [
            (count,)
            for counts in counters
            for count in counts.values()
            if count >= min_count
        ]
        assert_rows_equal(model.table(n).select("count"), expected)


def test_fit_and_score_disk_usage_per_token_is_bounded(spark, tmp_path):
    block_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    folders = [
        tmp_path,
        *map(Path, [spark.conf.get("spark.checkpoint.dir"), *block_dirs]),
    ]

    def list_files() -> set[Path]:
        return {
            path for folder in folders for path in folder.rglob("*") if path.is_file()
        }

    rng = random.Random(1)
    existing_files = list_files()
    rows = [
        (n, " ".join(f"w{rng.randrange(3000)}" for _ in range(499))) for n in range(400)
    ]
    model = fit_language_model(corpus.table(spark, rows), str(tmp_path), 3)
    assert len(score_documents(corpus.table(spark, rows), model).collect()) == len(rows)
    assert (
        sum(path.stat().st_size for path in list_files() - existing_files)
        < 15 * model.n_tokens
    )


def test_stores_fewer_parquet_values_than_tokens(spark, tmp_path):
    folders = tmp_path, Path(spark.conf.get("spark.checkpoint.dir"))

    def list_parquet_files() -> set[Path]:
        return {path for folder in folders for path in folder.rglob("part-*.parquet")}

    rng = random.Random(2)
    existing_files = list_parquet_files()
    rows = [
        (n, " ".join(f"w{rng.randrange(300)}" for _ in range(499))) for n in range(100)
    ]
    model = fit_language_model(corpus.table(spark, rows), str(tmp_path), 3)
    assert len(score_documents(corpus.table(spark, rows), model).collect()) == len(rows)
    footers = [
        pq.read_metadata(path).to_dict()
        for path in list_parquet_files() - existing_files
    ]
    column_chunks = [
        chunk
        for footer in footers
        for group in footer["row_groups"]
        for chunk in group["columns"]
    ]
    assert 0 < sum(chunk["num_values"] for chunk in column_chunks) < model.n_tokens / 2


def test_counts_do_not_overflow_at_16_bits(spark, tmp_path):
    train_rows = [
        (1, "a " * 65_537),
        (2, "b " * 70_000 + "a c"),
        (3, "c a b"),
        (4, "c c d"),
    ]
    rows = [(1, "a a a b b b a c"), (2, "c a a d new"), (3, None)]
    model = fit_language_model(corpus.table(spark, train_rows), str(tmp_path), 3)
    assert_rows_equal(
        model.table(3).where("count > 1").select("count"), [(65_535,), (69_998,)]
    )
    reference = ReferenceKatzModel([text for _, text in train_rows], 3, 1)
    scored_df = score_documents(corpus.table(spark, rows), model)
    assert_rows_equal(scored_df, [reference.row(*row) for row in rows])


@pytest.mark.parametrize("bits", [3, 21, 22, 53, 54, 63])
def test_argsort_runs_is_stable_across_bit_widths(bits):
    keys = np.random.default_rng(bits).choice(
        [0, 5, 2 ** (bits - 1), 2**bits - 1], 1000
    )
    sort_indices, run_starts = ngram_shards.argsort_runs(keys)
    assert sort_indices.tolist() == sorted(range(1000), key=keys.__getitem__)
    assert (
        run_starts.tolist()
        == np.unique(keys[sort_indices], return_index=True)[1].tolist()
    )


def test_empty_tables(spark, tmp_path):
    empty_df = corpus.table(spark, [])
    model = fit_language_model(empty_df, str(tmp_path))
    assert score_documents(empty_df, model).isEmpty()
    assert_rows_equal(
        score_documents(corpus.table(spark, [(1, "a b")]), model), [(1, 3, 0, 0.0, 0.0)]
    )
