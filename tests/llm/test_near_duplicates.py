"""Tests that near-duplicate grouping matches an all-pairs baseline with far fewer comparisons."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, get_query_plan
from tests.llm import corpus
from threadmood.llm import near_duplicates, overlaps, queries, queries_sql
from threadmood.llm.columns import join_aggregates
from threadmood.llm.components import connected_components
from threadmood.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from threadmood.llm.shingles import sketch


def shingles(text: str | None) -> set[tuple]:
    words = corpus.words(corpus.lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def find_reference_components(num_nodes: int, edges) -> list[set[int]]:
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def brute_force_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [shingles(row[1]) for row in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap >= 75 * len(shingle_sets[a] | shingle_sets[b])
    ]
    expected = []
    for row, shingle_set, component in zip(
        rows, shingle_sets, find_reference_components(len(rows), edges)
    ):
        min_doc_id = min(
            {rows[member][0] for member in component} - {None}, default=None
        )
        expected.append((row[0], len(shingle_set), min_doc_id, row[0] == min_doc_id))
    return expected


def make_word_sequence(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def test_sample_corpus_matches_reference_sql(spark, sample_dump):
    expected = corpus.fetch_sql_rows(queries_sql.NEAR_DUPLICATE_GROUPS, sample_dump)
    assert_rows_equal(queries.near_duplicate_groups(spark, sample_dump), expected)


def test_adversarial_groups_are_exact_without_all_pairs_comparison(
    spark, no_broadcast, monkeypatch
):
    rng = random.Random(7)

    def make_edited_text(variant_id: int) -> str:
        words = make_word_sequence("e", 0, 100).split()
        for position in rng.sample(range(100), rng.randint(1, 4)):
            words[position] = f"edit{variant_id}"
        return " ".join(words)

    chain = [make_word_sequence("c", 8 * step, 8 * step + 80) for step in range(40)]
    near_threshold = [
        make_word_sequence(f"t{n}-", 0, stop)
        for n in range(30)
        for stop in (44, 34 - n % 2)
    ]
    template = [
        f"{make_word_sequence('b', 0, 100)} {make_word_sequence(f'u{n}-', 0, 5 + n % 40)}"
        for n in range(300)
    ]
    boilerplate = [
        f"{make_word_sequence('p', 0, 70)} {make_word_sequence(f'v{n}-', 0, 30)}"
        for n in range(300)
    ]
    texts = [
        *chain,
        *near_threshold,
        *template,
        *boilerplate,
        *map(make_edited_text, range(60)),
    ]
    texts += [make_word_sequence("Same", 0, 30)] * 200 + [
        "a B c",
        "A b\nc",
        "a b",
        "é",
        "É",
    ]
    rng.shuffle(texts)

    pair_counts = []
    original_confirm = overlaps.confirm

    def confirm_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(overlaps, "confirm", confirm_spy)
    monkeypatch.setattr(near_duplicates, "broadcast_if_small", lambda df, size: df)
    rows = list(enumerate(texts))
    assert_rows_equal(
        group_near_duplicates(corpus.table(spark, rows)),
        brute_force_duplicate_groups(rows),
    )
    assert sum(pair_counts) < 2 * len(rows)


def test_deduplicates_edge_case_rows(spark):
    rows = corpus.make_edge_case_rows()
    rows += [
        (None, rows[5][1]),
        (7, f"{rows[10][1]} more"),
        (8, f"{rows[11][1]} more"),
        rows[0],
    ]
    documents = corpus.with_conflicting_columns(corpus.table(spark, rows))
    expected_groups = brute_force_duplicate_groups(rows)
    assert_rows_equal(group_near_duplicates(documents), expected_groups)
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    expected_rows = {
        row[:2] for row, (*_, is_kept) in zip(rows, expected_groups) if is_kept
    }
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected_rows)


def test_empty_table_returns_no_rows(spark):
    assert drop_near_duplicates(corpus.table(spark, [])).isEmpty()


def test_half_key_collision_rate_matches_theory(spark):
    rows = [
        (n, make_word_sequence(f"w{n // 2}-", 0, (84, 64)[n % 2])) for n in range(1000)
    ]
    sketches = corpus.table(spark, rows).select(
        "doc_id", sketch(F.col("text"), 5, 40, 3)["halves"]
    )
    half_keys = np.array([keys for _, keys in sorted(sketches.collect())])
    collisions = (half_keys[0::2] == half_keys[1::2]).sum(axis=1)
    collision_prob = 0.75**3
    assert collisions.mean() == pytest.approx(40 * collision_prob, abs=0.5)
    assert collisions.var() == pytest.approx(
        40 * collision_prob * (1 - collision_prob), rel=0.25
    )
    assert SimilarityConfig().miss_probability(0.75) < 4e-5


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(8)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 500)),
        (600, 600),
    ]
    edges += [tuple(rng.sample(range(501, 700), 2)) for _ in range(110)]
    roots = [
        (node, min(component))
        for node, component in enumerate(find_reference_components(700, edges))
    ]
    actual = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert_rows_equal(actual, [(node, root) for node, root in roots if node != root])


def test_join_aggregates_uses_skew_join_for_hot_key(spark, no_broadcast, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 4 > 0, 0, id) AS root", "hash(id) AS h"
    )
    joined_df = join_aggregates(skewed_df, skewed_df.groupBy("root").count(), "root")
    assert len(joined_df.collect()) == 60_000 and "skew=true" in get_query_plan(
        joined_df
    )


def test_hot_key_is_salted_on_either_side_of_pair(spark):
    hot_key = 5000
    pairs = [(hot_key, n) if n % 2 else (n, hot_key) for n in range(2500)] + [
        (6000, 6001)
    ]
    salted_pairs = overlaps.salt_pairs(
        spark.createDataFrame(pairs, ["node", "partner"])
    ).collect()
    assert sorted(sorted(row[:2]) for row in salted_pairs) == sorted(map(sorted, pairs))
    assert hot_key not in {row.node for row in salted_pairs}
    bucket_sizes = Counter((row.partner, row.part) for row in salted_pairs)
    assert len(bucket_sizes) == 50 + 1 and max(bucket_sizes.values()) < 100
