"""Test reports and reliability metrics against hand-calculated values.

The synthetic classifiers flag "great" as positive, "weak" as negative, and "today" as neither.
"""

import math

import pytest

from tests import forum
from tests.compare import assert_rows_equal
from threadmood.plans import audits, reliability, reports, trends


def comment(name: str, body: str, day: int, author: str, **overrides) -> dict:
    timestamp = forum.AUGUST_FIRST_TIMESTAMP + day * forum.SECONDS_PER_DAY
    defaults = {
        "created_utc": timestamp,
        "author": author,
        "author_flair_text": "Ohio",
        "retrieved_on": 5,
    }
    return forum.comment(name, body, **defaults | overrides)


FOUR_COMMENTS = [
    comment("a", "today", 0, "ann", score=1),
    comment("b", "weak", 0, "ann", score=2),
    comment("c", "today", 0, "ann", score=3),
    comment("d", "great", 1, "bob", score=3),
]
REFETCHED_COMMENTS = [
    *FOUR_COMMENTS[2:] * 3,
    comment("d", "weak", 0, "ann", author_flair_text="Utah", retrieved_on=4),
    comment("e", "great", 0, "eve", retrieved_on=4),
    comment("e", "great /s", 0, "eve"),
]


def write_report_dump(
    dump_dir, comments: list[dict], submission_fetches: int = 1
) -> str:
    submissions = [
        forum.submission(retrieved_on=timestamp)
        for timestamp in range(submission_fetches)
    ]
    tables = {"forum_comments": comments, "submissions": submissions}
    return forum.write_dump(dump_dir, **tables, **forum.make_classifier_tables())


@pytest.mark.parametrize(
    ("more", "submission_fetches"), [([], 1), (REFETCHED_COMMENTS, 8)]
)
def test_reliability_metrics_deduplicate_refetched_records(
    spark, tmp_path, more, submission_fetches
):
    dump = write_report_dump(tmp_path, FOUR_COMMENTS + more, submission_fetches)

    intervals = reliability.state_sentiment_intervals(spark, dump).collect()
    rounded = [(*row[:4], round(row.low, 4), round(row.high, 4)) for row in intervals]
    assert_rows_equal(
        rounded,
        [("Ohio", polarity, 4, 0.25, 0.0456, 0.6994) for polarity in ("pos", "neg")],
    )

    std_error = math.sqrt(1 / 4 * 3 / 4 * (1 / 1 + 1 / 3))
    shifts_df = reliability.sentiment_shifts_by_day(spark, dump).where(
        "date = '2016-08-02'"
    )
    expected = [
        ("pos", 1, 1.0, 0.0, 1 / std_error),
        ("neg", 1, 0.0, 1 / 3, -1 / 3 / std_error),
    ]
    assert_rows_equal(shifts_df.drop("date"), expected)

    expected_buckets = [(1, 1, 1, 1.0, 0.0), (2, 1, 3, 0.0, 1 / 3)]
    assert_rows_equal(
        reliability.sentiment_by_author_activity(spark, dump), expected_buckets
    )


def test_reports_count_all_joined_rows_including_duplicates(spark, tmp_path):
    dump = write_report_dump(
        tmp_path, [*FOUR_COMMENTS, FOUR_COMMENTS[1]], submission_fetches=3
    )
    expected_by_day = [("2016-08-01", 0.0, 0.5), ("2016-08-02", 1.0, 0.0)]
    assert_rows_equal(reports.sentiment_by_day(spark, dump), expected_by_day)
    assert_rows_equal(reports.sentiment_by_state(spark, dump), [("Ohio", 0.2, 0.4)])
    expected_by_score = [(1, 0.0, 0.0), (2, 0.0, 1.0), (3, 0.5, 0.0)]
    assert_rows_equal(
        reports.sentiment_by_comment_score(spark, dump), expected_by_score
    )
    assert_rows_equal(
        reports.sentiment_by_submission(spark, dump), [("s", "a title", 15, 0.2, 0.4)]
    )
    expected_rolling = [(12, 0.0, 0.5, 12, 0.0, 0.5), (3, 1.0, 0.0, 15, 0.2, 0.4)]
    assert_rows_equal(
        trends.rolling_sentiment(spark, dump).drop("date"), expected_rolling
    )
    unflagged_df = trends.approx_score_quantiles(spark, dump).where("pos + neg = 0")
    expected_scores = {5: 1, 25: 1, 50: 1, 75: 3, 95: 3, 99: 3}
    assert_rows_equal(
        unflagged_df,
        [(0, 0, percentile, 6, score) for percentile, score in expected_scores.items()],
    )


def test_rater_disagreement_excludes_self_comparisons(spark, tmp_path):
    ratings = [
        (1, "a", "1"),
        (1, "a", "0"),
        (2, "a", "-1"),
        (3, "a", "0"),
        (4, "b", "1"),
    ]
    ratings += [(None, "a", "1"), (2, None, "1"), (3, "a", "+1")]
    rating_log = [
        {
            "rating_id": rating_id,
            "rater_id": rater_id,
            "input_id": comment_id,
            "labeldjt": label,
        }
        for rating_id, (rater_id, comment_id, label) in enumerate(ratings)
    ]
    expected = [
        (1, "djt", 2, 4, 3, 0.75, (2 + 1 + 1 + 0) / 4),
        (2, "djt", 1, 3, 3, 1.0, (-2 - 1 - 1) / 3),
        (3, "djt", 1, 3, 2, 2 / 3, 0.0),
        (4, "djt", 1, 0, 0, None, None),
    ]
    dump = forum.write_dump(tmp_path, rating_log=rating_log)
    assert_rows_equal(audits.rater_disagreement(spark, dump), expected)
