"""Tests for source mixing: target word counts, even upsampling and text reconstruction."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm import corpus
from threadmood.llm import mixing, queries


def compute_reference_targets(
    sizes: dict, weights: dict, volume: float = 1.5, max_epochs: float = 2
) -> dict:
    """Allocate the word budget by weight, iteratively redistributing any excess over the epoch cap."""
    capped = {}
    while uncapped := {
        name: weight for name, weight in weights.items() if name not in capped
    }:
        budget = volume * sum(sizes.values()) - sum(capped.values())
        shares = {
            name: budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        over_cap = {
            name: max_epochs * sizes[name]
            for name in uncapped
            if shares[name] > max_epochs * sizes[name]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap
    return capped


def assert_meets_targets(rows: list, documents: list[tuple]) -> None:
    sizes = Counter()
    for _, text, _, source in set(documents):
        sizes[source] += len(corpus.words(text))
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    targets = compute_reference_targets(
        sizes, {name: (5, 2, 1)[n % 3] for n, name in enumerate(sorted_sources)}
    )
    expected = [
        (doc_id, len(corpus.words(text)), sizes[source], float(targets[source]))
        for doc_id, text, _, source in set(documents)
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=0.5)
        full_epochs = round(target) // max(sizes[source], 1)
        assert all(
            full_epochs * row.size <= row.taken <= min(full_epochs + 1, 2) * row.size
            for row in source_rows
        )


@pytest.fixture(scope="module")
def numbered(spark):
    """Return documents made of `doc_id:position` words, and their mix with a small block size."""
    rng = random.Random(2)
    rows = [
        (
            n,
            "\n".join(f"{n}:{i}" for i in range(rng.randrange(90))),
            "aa",
            "abcc"[n % 4],
        )
        for n in range(200)
    ]
    documents = corpus.table(spark, rows)
    weights = mixing.named_weights({"a": 3, "c": 1})
    return documents, mixing.mix_sources(
        documents, weights, 0.6, 3, 8, blocks_per_shard=50
    )


def test_sample_corpus_mix_meets_targets(spark, sample_dump):
    documents = corpus.fetch_sql_rows(
        "SELECT doc_id, text, lang, source FROM documents", sample_dump
    )
    result = queries.source_mix(spark, sample_dump)
    assert not corpus.uses_python_udf(result)
    assert_meets_targets(result.collect(), documents)


def test_edge_case_mix_is_independent_of_partitioning(spark, no_broadcast):
    documents = corpus.with_conflicting_columns(
        corpus.table(spark, corpus.make_edge_case_rows())
    )
    mix = queries.plan_mix(documents)
    rows = mixing.count_sampled_words(mix).collect()
    assert_meets_targets(rows, corpus.make_edge_case_rows())
    assert_rows_equal(queries.plan_mix(documents.repartition(5)).spans, mix.spans)
    mixed_df = mixing.mixed_documents(mix, documents)
    assert mixed_df.columns == documents.columns
    assert sum(len(corpus.words(r.text)) for r in mixed_df.collect()) == sum(
        r.taken for r in rows
    )


def test_empty_table_returns_empty_mix(spark):
    assert mixing.count_sampled_words(
        queries.plan_mix(corpus.table(spark, []))
    ).isEmpty()


def test_shards_are_full_and_follow_source_weights(numbered):
    documents, mix = numbered
    blocks = mixing.block_texts(mix, documents).collect()
    positions = sorted(50 * block.shard + block.slot for block in blocks)
    assert positions == list(range(len(blocks)))
    partial_blocks = [block for block in blocks if len(block.text.split()) != 8]
    assert len(partial_blocks) <= 3 and all(
        len(block.text.split()) < 8 for block in partial_blocks
    )

    assert {block.source for block in blocks} == {"a", "c"}
    counts = Counter(
        b.shard for b in blocks if b.source == "a" and b.shard < len(blocks) // 50
    )
    assert len(set(counts.values())) > 2 and all(
        25 < count < 50 for count in counts.values()
    )


def test_blocks_and_documents_contain_exactly_the_sampled_words(numbered):
    documents, mix = numbered
    block_word_counts, document_word_counts = (
        Counter(
            word
            for row in reconstruct(mix, documents).collect()
            for word in row.text.split()
        )
        for reconstruct in (mixing.block_texts, mixing.mixed_documents)
    )
    assert block_word_counts == document_word_counts
    sampled_counts = Counter()
    repeats_by_source = defaultdict(set)
    for word, count in block_word_counts.items():
        doc_id = int(word.partition(":")[0])
        sampled_counts[doc_id] += count
        repeats_by_source["abcc"[doc_id % 4]].add(count)
    assert repeats_by_source == {"a": {1, 2}, "c": {1}}
    assert sampled_counts == {
        r.doc_id: r.taken for r in mixing.count_sampled_words(mix).collect() if r.taken
    }


def test_permutations_are_bijective_and_differ_by_key(spark):
    cases = spark.range(1, 40).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS index"
    )
    permuted_columns = [
        mixing.permute(F.col("index"), F.col("size"), F.lit(key)) for key in (1, 2)
    ]
    rows = cases.select("size", "index", *permuted_columns).collect()
    for column in (2, 3):
        assert_rows_equal(
            [(row[0], row[column]) for row in rows], [row[:2] for row in rows]
        )
    assert sum(len(set(row[1:])) == 3 for row in rows) > 0.8 * len(rows)
