"""Tests that token counts match the reference SentencePiece and tiktoken encoders."""

import base64
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.compare import assert_rows_equal
from tests.llm import corpus
from threadmood.llm import queries, token_counts
from threadmood.llm.token_counts import TokenCounter, count_merges, count_tokens

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "\r",
    "\n",
    "\x00",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "the",
    "a",
]
TEXT_FRAGMENTS += [");", "1", "=", "é", "😀", "\U0010ffff", "梦", "ing", "�"]


@pytest.fixture(scope="module")
def model() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"Set TOKENIZER_DIR to the folder that holds {queries.TOKENIZER_FILE}."
        )
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoded_length(model):
    tokenizer = SentencePieceProcessor(model_file=str(model))
    return lambda text: len(tokenizer.encode(text or ""))


@pytest.fixture(scope="module")
def counter(model) -> TokenCounter:
    return TokenCounter(model.read_bytes())


@pytest.mark.parametrize(
    ("segment", "ranks", "merges"),
    [
        ("", {}, 0),
        ("abcd", {"ab": 1, "cd": 1, "bc": 2}, 2),
        ("abcd", {"ab": 1, "cd": 1, "bc": 0}, 1),
        ("aaab", {"aa": 0, "aab": 1}, 1),
        ("abcd", {"bc": 5, "abc": 0, "abcd": 9}, 3),
    ],
)
def test_merges_lowest_rank_first_with_leftmost_tiebreak(segment, ranks, merges):
    assert count_merges(segment, ranks) == merges


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        max_size=6,
    )
)
def test_counts_match_encoder_for_arbitrary_text(counter, encoded_length, texts):
    assert counter.count(pa.array(texts, pa.string())).tolist() == [
        *map(encoded_length, texts)
    ]


def test_full_cache_does_not_affect_counts(model, encoded_length, monkeypatch):
    monkeypatch.setattr(token_counts, "_REMEMBERED_SEGMENTS", 3)
    cache = {}
    texts = ["many different words, many of them twice", " " * 77, "=" * 999]
    counter = TokenCounter(model.read_bytes(), cache)
    for _ in range(2):
        assert counter.count(pa.array(texts)).tolist() == [*map(encoded_length, texts)]
    assert len(cache) <= 3


def test_sample_corpus_counts_match_encoder(spark, sample_dump, encoded_length):
    texts = corpus.fetch_sql_rows("SELECT doc_id, text FROM documents", sample_dump)
    counts = [
        (doc_id, len(text.encode()), encoded_length(text)) for doc_id, text in texts
    ]
    assert_rows_equal(
        queries.token_lengths(spark, sample_dump),
        [(*row, row[2] > 4096) for row in counts],
    )


@pytest.mark.parametrize(
    "rows", [corpus.make_edge_case_rows(), []], ids=["odd", "empty"]
)
def test_edge_case_counts_match_encoder(spark, model, encoded_length, rows):
    counts_df = count_tokens(
        corpus.with_conflicting_columns(corpus.table(spark, rows)), str(model)
    )
    expected = [(row[0], encoded_length(row[1]), "mine") for row in rows]
    assert_rows_equal(counts_df.select("doc_id", "n_tokens", "key"), expected)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_byte_level_bpe_counts_match_tiktoken(spark, sample_dump, model, name):
    path = model.with_name(name)
    rng = random.Random(3)
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encode = tiktoken.Encoding(
        name,
        pat_str=token_counts.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    ).encode_ordinary
    rows = corpus.make_edge_case_rows() + corpus.fetch_sql_rows(
        "SELECT doc_id, text FROM documents", sample_dump
    )
    fragments = [*TEXT_FRAGMENTS, "'s", "\x1c", "\x85", "\xa0", "<|endoftext|>"]
    rows += [(-n, "".join(rng.choices(fragments, k=n % 30))) for n in range(500)]
    counts_df = count_tokens(corpus.table(spark, rows), str(path))
    expected = [(row[0], len(encode(row[1] or ""))) for row in rows]
    assert_rows_equal(counts_df.select("doc_id", "n_tokens"), expected)


def test_rejects_ranks_missing_single_byte_tokens(spark, tmp_path):
    path = tmp_path / "two.tiktoken"
    path.write_text("YQ== 0\nYg== 1\n")
    with pytest.raises(ValueError, match="single bytes"):
        count_tokens(corpus.table(spark, []), str(path))
