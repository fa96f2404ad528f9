"""Tests that shard assignment is balanced, stable and preserves every row."""

from collections import Counter
from hashlib import sha256

import pytest

from tests.compare import assert_rows_equal, get_query_plan
from tests.llm import corpus
from threadmood.llm import queries
from threadmood.llm.sharding import assign_shards, build_lookup_table, write_shards


@pytest.mark.parametrize(("shards", "size"), [(1, 2), (7, 7), (7, 101), (64, 65_537)])
def test_lookup_table_balances_slots_across_shards(shards, size):
    slot_counts = Counter(build_lookup_table(range(shards), size))
    assert sorted(slot_counts) == list(range(shards))
    assert max(slot_counts.values()) - min(slot_counts.values()) <= 1


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(range(50))
    after = build_lookup_table([*range(49, 8, -1), *range(8)])
    reassigned = [old for old, new in zip(before, after) if old not in (new, 8)]
    assert 8 not in after and len(reassigned) < 0.01 * len(before)


@pytest.mark.parametrize(("shards", "size"), [(3, 100), (0, 7), (8, 7), (3, 2**31 - 1)])
def test_rejects_invalid_lookup_table_parameters(shards, size):
    with pytest.raises(ValueError, match="table"):
        build_lookup_table(range(shards), size)


def test_duplicate_texts_are_evenly_distributed_without_shuffle(spark, no_broadcast):
    duplicates_df = spark.range(40_000).selectExpr(
        "id * 64 AS doc_id", "'same' AS text"
    )
    sharded_df = assign_shards(duplicates_df, range(8))
    assert "hashpartitioning" not in get_query_plan(sharded_df)
    assert all(
        4700 < size < 5300 for _, size in sharded_df.groupBy("shard").count().collect()
    )


@pytest.mark.parametrize(
    "rows", [corpus.make_edge_case_rows(), []], ids=["odd", "empty"]
)
def test_write_shards_preserves_all_rows(spark, tmp_path, rows):
    documents = corpus.with_conflicting_columns(corpus.table(spark, rows))
    sharded_df = assign_shards(documents, [3, 5, 9], 11)
    written_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert_rows_equal(written_df.drop("shard"), documents.drop("shard"))
    assert_rows_equal(
        written_df.select("doc_id", "text", "shard"),
        sharded_df.select("doc_id", "text", "shard"),
    )
    assert written_df.where("doc_id = 906").select("shard").distinct().count() == bool(
        rows
    )
    partition_dirs = {path.name for path in tmp_path.glob("shards/shard=*")}
    assert partition_dirs <= {"shard=3", "shard=5", "shard=9"}


def test_sample_corpus_round_trips_through_shards(spark, sample_dump):
    texts = corpus.fetch_sql_rows(
        "SELECT doc_id, encode(text) FROM documents", sample_dump
    )
    expected = [(doc_id, len(text), sha256(text).hexdigest()) for doc_id, text in texts]
    assert_rows_equal(
        queries.document_shards(spark, sample_dump).drop("shard"), expected
    )
