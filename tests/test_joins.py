"""Test correctness and skew handling for joins of tables too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, get_query_plan
from threadmood import runtime
from threadmood.operators.examples import build_parsed_examples, build_weighted_examples
from threadmood.operators.joins import skew_aware_join, find_hot_keys, prefilter_by_keys


def make_skewed_df(spark, num_rows: int, hot_key: str, value_col: str):
    """Build numbered rows where one third have the hot key and some have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, hot_key).when(row_id % 50 != 1, row_id.cast("string"))
    return spark.range(0, num_rows, 1, 16).select(
        key.alias("key"), row_id.alias(value_col)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_plain_join_with_different_hot_keys(spark, no_broadcast, how):
    left = make_skewed_df(spark, 9000, "2", "a")
    right = make_skewed_df(spark, 6000, "4", "b")
    assert set(find_hot_keys(left, "key")) == {"2"} and set(
        find_hot_keys(right, "key")
    ) == {"4"}
    assert_rows_equal(
        skew_aware_join(left, right, "key", how), left.join(right, "key", how)
    )


def test_skew_join_matches_plain_join_with_shared_hot_key(spark, no_broadcast):
    left = make_skewed_df(spark, 4500, "hot", "a")
    right = make_skewed_df(spark, 4500, "hot", "b")
    agg_exprs = F.count("*"), F.sum(F.hash("key", "a", "b"))
    actual_df = skew_aware_join(left, right, "key")
    expected_df = left.join(right, "key")
    assert_rows_equal(actual_df.agg(*agg_exprs), expected_df.agg(*agg_exprs))


@pytest.mark.parametrize(("hot_key", "how"), [("2", "inner"), (None, "left")])
def test_duplicate_rows_are_distributed_across_partitions(
    spark, configure, no_broadcast, hot_key, how
):
    configure("spark.sql.adaptive.enabled", False)
    left = make_skewed_df(spark, 60_000, hot_key, "a").drop("a")
    right = spark.range(60_000).select(F.col("id").cast("string").alias("key"))
    joined_df = skew_aware_join(left, right, "key", how)
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_join_with_small_table_avoids_shuffle(spark):
    joined_df = skew_aware_join(
        make_skewed_df(spark, 10**9, "2", "a"),
        make_skewed_df(spark, 10, "4", "b"),
        "key",
    )
    assert "hashpartitioning" not in get_query_plan(joined_df)


def test_rejects_unsupported_join_type(spark):
    df = make_skewed_df(spark, 10, "2", "a")
    with pytest.raises(ValueError, match="full"):
        skew_aware_join(df, df, "key", "full")


def test_detects_large_number_of_hot_keys(spark, configure):
    configure("spark.sql.shuffle.partitions", 1000)
    df = spark.range(0, 3_000_000, 1, 2).selectExpr("string(id % 1200) AS key")
    assert len(find_hot_keys(df, "key")) == 1200


def test_tables_without_size_estimates_are_treated_as_large(spark, monkeypatch):
    monkeypatch.setattr(runtime, "_estimated_bytes", lambda plan: plan.noSuchMethod())
    left = make_skewed_df(spark, 300, "2", "a")
    right = make_skewed_df(spark, 30, "4", "b")
    assert (
        not runtime.fits_broadcast(right)
        and runtime.ensure_min_parallelism(left) is left
    )
    assert_rows_equal(skew_aware_join(left, right, "key"), left.join(right, "key"))


def test_duplicate_comments_and_ratings_aggregate_to_one_weighted_example(
    spark, no_broadcast
):
    base_df = spark.range(0, 100_000, 1, 4)
    comments_df = base_df.selectExpr("'a' AS id", "'Hello!' AS body")
    ratings_df = base_df.selectExpr("'a' AS input_id", "'1' AS labeldjt")
    examples_df = build_weighted_examples(comments_df, ratings_df).select(
        "parsed", "djt_pos", "weight"
    )
    assert_rows_equal(examples_df, [("hello !", 1, 10**10)])


def test_prefilter_uses_semi_join_only_for_small_key_sets(spark):
    large_df, keys_df = (
        spark.range(size).selectExpr("string(id) AS id") for size in (10**9, 10)
    )
    assert "LeftSemi, BuildRight" in get_query_plan(
        prefilter_by_keys(large_df, keys_df)
    )
    assert prefilter_by_keys(large_df, large_df) is large_df


def test_examples_with_hot_comment_id_are_parsed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    comments_df = spark.range(0, 9000, 1, 8).selectExpr(
        "string(id) AS id", "'Hello!' AS body"
    )
    ratings_df = make_skewed_df(spark, 6000, "2", "a").selectExpr("key AS input_id")
    counts_df = (
        build_parsed_examples(comments_df, ratings_df)
        .groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = [size for _, size in counts_df.collect()]
    assert max(partition_sizes) < sum(partition_sizes) / 6
