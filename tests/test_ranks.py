"""Test rank statistics and reply depths against reference calculations."""

import random

import numpy as np
import pandas as pd
import pytest

from tests import forum
from tests.compare import assert_rows_equal, pairwise_auc, get_query_plan
from threadmood.operators.ranks import (
    area_under_roc,
    flag_correlations,
    top_n_per_group,
)
from threadmood.operators.replies import reply_depths
from threadmood.runtime import create_local_dataframe


def test_top_n_applies_group_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).selectExpr("id", "id % 2 AS odd"), ["odd"], "id DESC", 2
    )
    assert "WindowGroupLimit" in get_query_plan(top_df).split("Exchange")[-1]
    assert_rows_equal(top_df, [(0, 1, 98), (0, 2, 96), (1, 1, 99), (1, 2, 97)])


def test_roc_auc_matches_pairwise_auc_with_weights_and_ties(spark):
    rng = random.Random(3)
    probabilities = [
        0.0,
        1.0,
        0.5,
        0.5 + 1e-9,
        *(round(rng.random(), 6) for _ in range(30)),
    ]
    mixed_rows = [
        (rng.choice(probabilities), rng.randrange(2), rng.randint(1, 3))
        for _ in range(300)
    ]
    rows = [("mixed", *row) for row in mixed_rows] + [("one class", 0.3, 1, 2)]
    df = create_local_dataframe(
        spark, rows, "name string, probability double, label int, weight bigint"
    )
    scores, labels, weights = map(np.array, zip(*mixed_rows))
    auc = pairwise_auc(scores.repeat(weights), labels.repeat(weights))
    expected = [
        ("mixed", weights.sum(), weights @ labels, auc),
        ("one class", 2, 2, None),
    ]
    assert_rows_equal(area_under_roc(df, ["name"]), expected)


def test_histogram_correlations_match_row_level_correlations(spark):
    bins = [(-(2**31), 1, 2), (-1, 0, 4), (0, 3, 3), (5, 6, 1), (2**31 - 1, 2, 0)]
    histogram = [("varied", *row) for row in bins]
    histogram += [
        ("same value", 7, 3, 4),
        ("same flag", 1, 2, 0),
        ("same flag", 2, 5, 0),
    ]
    schema = "name string, value int, positives bigint, negatives bigint"
    values = pd.Series(
        [
            value
            for value, positives, negatives in bins
            for _ in range(positives + negatives)
        ]
    )
    flags = pd.Series(
        [
            flag
            for _, positives, negatives in bins
            for flag in [1] * positives + [0] * negatives
        ]
    )
    expected = [
        ("varied", len(values), values.corr(flags), values.rank().corr(flags)),
        ("same value", 7, None, None),
        ("same flag", 7, None, None),
    ]
    assert_rows_equal(
        flag_correlations(create_local_dataframe(spark, histogram, schema), ["name"]),
        expected,
    )


@pytest.mark.parametrize(
    "batch_rows", [3, 10_000], ids=["across batches", "within a batch"]
)
def test_reply_depths_handle_long_chains_high_fanout_and_invalid_parents(
    spark, configure, batch_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    parents = {
        "c0": "t3_s",
        "orphan": "t1_gone",
        "below": "t1_orphan",
        "odd": "c0",
        "none": None,
    }
    parents |= {
        "ring1": "t1_ring2",
        "ring2": "t1_ring3",
        "ring3": "t1_ring1",
        "self": "t1_self",
    }
    parents |= {f"c{n}": f"t1_c{n - 1}" for n in range(1, 300)}
    parents |= {f"fan{n}": "t1_c7" for n in range(200)}
    rows = [
        forum.comment(comment_id, parent_id=parent_id)
        for comment_id, parent_id in parents.items()
    ]
    rows.append(forum.comment("c9", parent_id="t3_s", retrieved_on=0))
    depths_df = reply_depths(
        spark.createDataFrame(forum.make_arrow_table("forum_comments", rows))
    )
    assert_rows_equal(
        depths_df,
        [(f"c{n}", n) for n in range(300)] + [(f"fan{n}", 8) for n in range(200)],
    )


def test_reply_traversal_terminates_when_ancestors_are_missing(spark):
    rows = [forum.comment("top"), forum.comment("orphan", parent_id="t1_gone")]
    depths_df = reply_depths(
        spark.createDataFrame(forum.make_arrow_table("forum_comments", rows))
    )
    assert_rows_equal(depths_df, [("top", 0)])
