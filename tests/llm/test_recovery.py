"""Tests that query results can be recomputed after executor loss."""

import pytest

from tests.compare import assert_rows_equal
from threadmood.llm import queries


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle output and cached blocks, leaving only the data in shared storage."""
    java_context = spark.sparkContext._jsc
    java_context.sc().env().mapOutputTracker().removeOutputsOnHost(
        spark.conf.get("spark.driver.host")
    )
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicate_groups, queries.source_mix, queries.language_model_scores],
)
def test_result_is_unchanged_after_executor_loss(spark, sample_dump, query):
    result = query(spark, sample_dump)
    expected = result.collect()
    simulate_executor_loss(spark)
    assert_rows_equal(result.collect(), expected)
