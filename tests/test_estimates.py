"""Test sampling, splits and approximate aggregations against exact results."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, fetch_sql_rows
from threadmood.functions import draws
from threadmood.functions.states import STATES_SQL_LIST
from threadmood.plans import features, language, scoring, scoring_sql, trends
from threadmood.plans.shared_sql import PIPELINE_CTES


@pytest.fixture(params=["odd_dump", "sample_dump"])
def dump(request, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)
    return request.getfixturevalue(request.param)


def exact(select_sql: str, dump: str) -> list[tuple]:
    return fetch_sql_rows(f"WITH {PIPELINE_CTES} {select_sql}", dump)


def test_folds_and_samples_are_uniform_independent_and_partition_invariant(spark):
    ids_df = spark.range(100_000).select(F.col("id").cast("string"))
    group_cols = [draws.fold("id"), draws.in_sample("id", 0.2)]
    group_counts = ids_df.groupBy(*group_cols).count().collect()
    assert_rows_equal(ids_df.repartition(7).groupBy(*group_cols).count(), group_counts)
    assert len(group_counts) == 12
    for fold, sampled, count in group_counts:
        expected = 100_000 * (0.5 if fold is None else 0.1) * (0.2 if sampled else 0.8)
        assert abs(count - expected) < 4 * math.sqrt(expected)


def test_train_test_split_groups_examples_by_comment(spark, odd_dump):
    split_rows = features.split_training_set(spark, odd_dump).collect()
    example_counts = exact("SELECT id, count(*) FROM examples GROUP BY id", odd_dump)
    assert_rows_equal([row[:2] for row in split_rows], example_counts)
    assert {row[2:] for row in split_rows} == {
        ("test", None),
        *(("train", k) for k in range(5)),
    }


def test_sample_matches_full_scoring_for_sampled_ids(spark, sample_dump):
    sample = scoring.score_comment_sample(spark, sample_dump).collect()
    scored = fetch_sql_rows(scoring_sql.SCORE_COMMENTS, sample_dump)
    sampled_ids = {row.id for row in sample}
    assert_rows_equal(sample, [row for row in scored if row[0] in sampled_ids])
    assert len(sample) == pytest.approx(0.02 * len(scored), rel=0.3)


def test_sampled_monthly_sentiment_is_within_margin_of_error(spark, dump):
    rows = scoring.sampled_sentiment_by_month(spark, dump).collect()
    months = exact(
        "SELECT month, count(*), avg(pos), avg(neg) FROM scored GROUP BY month", dump
    )
    assert_rows_equal([row[:2] for row in rows], [month[:2] for month in months])
    assert (
        sum(row.sampled for row in rows)
        == scoring.score_comment_sample(spark, dump).count()
    )
    exact_shares = {month[0]: month[2:] for month in months}
    for row in rows:
        if row.sampled:
            assert row.margin == pytest.approx(3 / math.sqrt(row.sampled))
            assert (row.positive, row.negative) == pytest.approx(
                exact_shares[row.month], abs=row.margin
            )
        else:
            assert row[3:] == (None, None, None)


def test_approx_distinct_terms(spark, dump):
    exact_counts = exact(
        """SELECT CASE WHEN grouping(month) = 1 THEN 'all' ELSE month END, n, count(*),
            count(DISTINCT term)
        FROM (SELECT month, n, unnest(items) AS term FROM (
            SELECT month, unnest([1, 2, 3]) AS n, unnest([unigrams, bigrams, trigrams]) AS items
            FROM texts))
        GROUP BY n, ROLLUP (month)""",
        dump,
    )
    estimates = {
        row[:3]: row[3] for row in language.approx_distinct_terms(spark, dump).collect()
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact_counts}, rel=0.05, abs=2
    )


def test_approx_frequent_terms(spark, dump):
    terms_sql = "SELECT unnest(list_distinct(split_ngrams)) AS term FROM texts"
    doc_freqs = dict(
        exact(
            f"SELECT term, count(*) FROM ({terms_sql}) WHERE term <> '' GROUP BY 1",
            dump,
        )
    )
    [(total,)] = exact("SELECT count(*) FROM texts", dump)
    rows = language.approx_frequent_terms(spark, dump).collect()
    frequent_terms = {
        term for term, count in doc_freqs.items() if count >= 0.005 * total
    }
    assert frequent_terms <= {row.term for row in rows}
    for term, estimate, comment_count in rows:
        assert comment_count == total and doc_freqs[term] >= 0.004 * total
        assert abs(estimate - doc_freqs[term]) <= language.COUNTING_ERROR * total


def test_approx_score_quantiles(spark, dump):
    scores_sql = (
        "SELECT pos, neg, list(score) FROM scored WHERE score IS NOT NULL GROUP BY ALL"
    )
    scores_by_group = {
        (pos, neg): np.array(scores) for pos, neg, scores in exact(scores_sql, dump)
    }
    rows = trends.approx_score_quantiles(spark, dump).collect()
    assert Counter(row[:2] for row in rows) == dict.fromkeys(
        scores_by_group, len(trends.PERCENTILES)
    )
    for row in rows:
        scores, quantile = scores_by_group[row.pos, row.neg], row.percentile / 100
        assert row.comments == len(scores) and row.score in scores
        assert (scores < row.score).sum() <= (quantile + 0.002) * len(scores) + 1
        assert (scores <= row.score).sum() >= (quantile - 0.002) * len(scores) - 1


def test_approx_authors_by_state(spark, dump):
    expected_rows = exact(
        f"""SELECT author_flair_text, count(*), count(DISTINCT nullif(author, '[deleted]')),
            count(DISTINCT submission_id)
        FROM prepared WHERE author_flair_text IN ({STATES_SQL_LIST}) GROUP BY ALL""",
        dump,
    )
    rows = trends.approx_authors_by_state(spark, dump).collect()
    for row, expected in zip(sorted(rows), sorted(expected_rows), strict=True):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)
