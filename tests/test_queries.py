"""Compare queries with their reference SQL, where available, and check their query plans."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests import forum
from tests.compare import assert_matches_sql, get_query_plan, find_shuffles
from threadmood.cli import discover_queries
from threadmood.plans import audits

QUERIES = discover_queries()


def get_reference_sql(name: str) -> str | None:
    """Return the query's reference SQL from its sibling `_sql` module, or None if absent."""
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


def check(spark, name: str, dump: str) -> None:
    result_df = QUERIES[name](spark, dump)
    plan = get_query_plan(result_df)
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )
    assert_matches_sql(result_df, get_reference_sql(name), dump)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_matches_sql_on_edge_cases(spark, odd_dump, name):
    check(spark, name, odd_dump)


@pytest.mark.parametrize(
    "name", ["sanitize_comments", "vocabulary", "sentiment_job_rerun"]
)
def test_matches_sql_on_sample_dump(spark, sample_dump, name):
    check(spark, name, sample_dump)


@pytest.mark.parametrize(
    "name",
    [
        "label_audit",
        "training_set",
        "score_comments",
        "sentiment_by_submission",
        "sentiment_by_reply_depth",
        "sentiment_drivers_by_month",
    ],
)
def test_matches_sql_with_broadcast_disabled(spark, no_broadcast, odd_dump, name):
    check(spark, name, odd_dump)


@pytest.mark.parametrize(
    "name",
    [
        "day_range",
        "label_agreement",
        "saved_model_auc",
        "score_sentiment_correlation",
        "sentiment_by_reply_depth",
        "sentiment_job_rerun",
        "stage_row_counts",
        "threshold_sweep",
        "top_ngrams",
    ],
)
def test_matches_sql_without_comments(spark, tmp_path, name):
    check(spark, name, forum.write_dump(tmp_path, **forum.make_classifier_tables()))


@pytest.mark.parametrize(
    "name",
    [
        "score_comments",
        "sentiment_drivers_by_month",
        "stage_row_counts",
        "threshold_sweep",
    ],
)
def test_matches_sql_without_model_intercepts(spark, tmp_path, name):
    check(
        spark,
        name,
        forum.write_dump(
            tmp_path, **forum.make_edge_case_tables() | {"saved_models": []}
        ),
    )


def test_features_without_ratings_are_empty(spark, tmp_path):
    dump = forum.write_dump(
        tmp_path, **forum.make_edge_case_tables() | {"hand_labels": []}
    )
    check(spark, "comment_features", dump)


@pytest.mark.parametrize(
    "name",
    [
        "comment_features",
        "probability_calibration",
        "sanitize_comments",
        "score_comments",
        "sentiment_by_submission",
        "sentiment_by_target_and_day",
        "sentiment_drivers_by_month",
        "stage_row_counts",
    ],
)
def test_parsing_and_term_lookup_run_once_per_comment(spark, odd_dump, name):
    plan = get_query_plan(QUERIES[name](spark, odd_dump))
    assert plan.count("regexp_extract_all") == 1
    assert (
        plan.count("ArrowEvalPython") + plan.count("MapInArrow") - plan.count("[spell(")
        == 1
    )


def test_reports_prune_unused_columns(spark, configure, odd_dump):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_query_plan(QUERIES["rolling_sentiment"](spark, odd_dump))
    assert "ReadSchema: struct<link_id:string,body:string,created_utc:bigint>" in plan
    assert "ReadSchema: struct<id:string>" in plan


def test_sentiment_drivers_do_not_shuffle_text_columns(spark, no_broadcast, odd_dump):
    for columns, _ in find_shuffles(
        QUERIES["sentiment_drivers_by_month"](spark, odd_dump)
    ):
        assert not {"body", "parsed"} & set(columns)


def test_score_quantiles_aggregate_before_shuffle(spark, no_broadcast, odd_dump):
    for _, child_plan in find_shuffles(
        QUERIES["approx_score_quantiles"](spark, odd_dump)
    ):
        assert "Aggregate" in child_plan.partition("Exchange")[0]


def test_unmatched_comments_are_filtered_before_shuffling_ids(
    spark, no_broadcast, odd_dump
):
    shuffles = find_shuffles(QUERIES["unmatched_comments"](spark, odd_dump))
    [child_plan] = [child_plan for columns, child_plan in shuffles if "id" in columns]
    assert "BroadcastHashJoin" in child_plan


def test_unmatched_comments_when_missing_ids_exceed_broadcast_limit(
    spark, no_broadcast, odd_dump, monkeypatch
):
    monkeypatch.setattr(audits, "MAX_SHIPPED_ID_BYTES", 0)
    check(spark, "unmatched_comments", odd_dump)
