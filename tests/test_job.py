"""End-to-end job tests covering initial runs, reruns and restarts."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import forum
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_file_mtimes,
    get_query_plan,
    count_input_rows,
    fetch_sql_rows,
)
from threadmood.operators.reports import BY_DAY
from threadmood.plans import charts, evaluation, job_sql, reports, scoring, trends
from threadmood.plans.job import run_job, sentiment_job_all_targets
from threadmood.plans.shared_sql import build_pipeline_ctes
from threadmood.sources import raw_sql
from threadmood.sources.folders import IncompleteWriteError, files_of


def read_report(report_dir: Path) -> list[list[str]]:
    [path] = report_dir.glob("part-*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_initial_run_trains_from_raw_files_and_rerun_reuses_outputs(
    spark, sample_dump, tmp_path
):
    forum.write_raw_files(tmp_path / "in", sample_dump)
    output_dir = tmp_path / "out"
    groups = run_job(spark, str(tmp_path / "in"), str(output_dir)).groups().collect()

    daily_counts_sql = f"""WITH
        new_comments AS (SELECT * FROM ({raw_sql.INGEST_COMMENTS}) WHERE bad_line IS NULL),
        new_submissions AS ({raw_sql.INGEST_SUBMISSIONS}),
        {build_pipeline_ctes("new_comments", "new_submissions")}
        SELECT day::VARCHAR, count(*) FROM prepared GROUP BY day"""
    daily_rows = [row for row in groups if row.report == "time_data"]
    assert_rows_equal(
        [(row.item, row.comments) for row in daily_rows],
        fetch_sql_rows(daily_counts_sql, sample_dump),
    )
    for share_col in ("positive", "negative"):
        flagged_counts = [
            sum(row[share_col] * row.comments for row in groups if row.report == report)
            for report in ("time_data", "submission_score", "comment_score")
        ]
        assert flagged_counts == pytest.approx([flagged_counts[0]] * 3)
        assert 0.02 < flagged_counts[0] / sum(row.comments for row in daily_rows) < 0.9

    reused_paths = [
        path
        for path in output_dir.iterdir()
        if not path.name.startswith(("top_", "_", "."))
    ]
    mtimes_before = [get_file_mtimes(path) for path in reused_paths]
    assert_rows_equal(
        run_job(spark, str(tmp_path / "gone"), str(output_dir)).groups(), groups
    )

    # Downstream queries need only the output directory and do not sanitize comments again.
    rolling_df = trends.rolling_sentiment(spark, str(output_dir))
    assert "regexp" not in get_query_plan(rolling_df) and "Join" not in get_query_plan(
        rolling_df
    )
    expected = [
        (row.item, *row[3:])
        for row in daily_rows
        if row.item not in (None, "2018-12-31")
    ]
    assert_rows_equal(
        rolling_df.selectExpr("string(date)", "comments", "positive", "negative"),
        expected,
    )
    auc_rows = evaluation.saved_model_auc(spark, str(output_dir)).collect()
    assert len(auc_rows) == 2 and all(row.auc > 0.75 for row in auc_rows)
    assert [get_file_mtimes(path) for path in reused_paths] == mtimes_before

    for table in "hand_labels", "classifiers/djt/saved_models.parquet":
        Path(output_dir, table, "_SUCCESS").unlink()
        with pytest.raises(IncompleteWriteError, match=table):
            evaluation.saved_model_auc(spark, str(output_dir))


@pytest.mark.parametrize("table", ["saved_models", "saved_weights", "forum_comments"])
def test_rejects_partially_written_input(spark, tmp_path, table):
    dump = forum.write_dump(tmp_path / "in", **forum.make_edge_case_tables())
    Path(dump, f"{table}.parquet").unlink()
    Path(dump, f"{table}.parquet/_temporary").mkdir(parents=True)
    with pytest.raises(IncompleteWriteError, match=table):
        run_job(spark, dump, str(tmp_path / "out"))
    assert not list(tmp_path.glob("out/**/_SUCCESS"))


def test_reports_are_rebuilt_once_classifier_is_available(spark, odd_dump, tmp_path):
    dump = forum.write_dump(
        tmp_path / "in", **forum.make_edge_case_tables() | {"saved_models": []}
    )
    assert run_job(spark, dump, str(tmp_path)).reports().isEmpty()
    assert reports.sentiment_by_day(spark, dump, str(tmp_path)).isEmpty()
    assert not list(tmp_path.glob("*.csv/_SUCCESS"))
    rerun = run_job(spark, dump, str(tmp_path), classifier_dir=odd_dump)
    assert_matches_sql(rerun.reports(), job_sql.SENTIMENT_JOB_RERUN, odd_dump)
    assert len(list(tmp_path.glob("*.csv/_SUCCESS"))) == 6


def test_all_targets_end_to_end(spark, sample_dump, tmp_path):
    groups = sentiment_job_all_targets(spark, sample_dump, str(tmp_path)).collect()
    assert len(list(tmp_path.glob("**/*.csv/_SUCCESS"))) == 18
    for target in "djt", "dem", "gop":
        rows_by_rating = {
            row.item: row for row in groups if row[:2] == (target, "rating")
        }
        assert rows_by_rating["1"].positive >= rows_by_rating["0"].positive + 0.2
        assert rows_by_rating["-1"].negative >= rows_by_rating["0"].negative + 0.2
    daily_rows = [
        (row.target, row.item, *row[4:]) for row in groups if row.report == "time_data"
    ]
    assert_rows_equal(
        trends.sentiment_by_target_and_day(spark, str(tmp_path)), daily_rows
    )
    classifier_dir = str(tmp_path / "classifiers")
    assert_rows_equal(
        trends.sentiment_by_target_and_day(spark, sample_dump, classifier_dir),
        daily_rows,
    )


def test_restart_reuses_complete_outputs_and_rewrites_incomplete_ones(
    spark, odd_dump, tmp_path
):
    run_job(spark, odd_dump, str(tmp_path))
    Path(tmp_path, "state_data.csv/_SUCCESS").unlink()
    Path(tmp_path, "state_data.csv/part-9.csv").write_text(
        "state,Positive,Negative\nOhio,0."
    )
    mtimes_before = get_file_mtimes(tmp_path / "time_data.csv"), get_file_mtimes(
        tmp_path / "final_data.parquet"
    )

    run = run_job(spark, odd_dump, str(tmp_path))
    outputs = {row.output: row for row in run.outputs().collect()}
    written = {name for name, row in outputs.items() if row.action == "written"}
    assert (
        written == {"top_pos_subs", "top_neg_subs", "state_data"} and len(outputs) == 7
    )
    assert (
        outputs["state_data"].row_count
        == len(read_report(tmp_path / "state_data.csv")) - 1
    )
    assert (
        get_file_mtimes(tmp_path / "time_data.csv"),
        get_file_mtimes(tmp_path / "final_data.parquet"),
    ) == mtimes_before
    assert_matches_sql(run.reports(), job_sql.SENTIMENT_JOB_RERUN, odd_dump)

    assert read_report(tmp_path / "time_data.csv")[0] == [
        "date",
        "Positive",
        "Negative",
    ]
    header, *top_rows = read_report(tmp_path / "top_neg_subs.csv")
    negative_shares = [float(row[3]) for row in top_rows]
    assert header == ["submission_id", "title", "pos_pct", "neg_pct"]
    assert len(top_rows) == 10 and negative_shares == sorted(
        negative_shares, reverse=True
    )


def test_restart_does_not_rescan_prepared_comments(spark, tmp_path):
    comments = [forum.comment("repeated", "great", author_flair_text="Texas")] * 1000
    comments += [
        forum.comment(None, "weak", score=None, created_utc=None),
        forum.comment("a", ""),
    ]
    comments += [forum.comment("b", None), forum.comment("c", link_id=None)]
    tables = {
        "forum_comments": comments,
        "submissions": [forum.submission(title=None)] * 2,
    }
    dump = forum.write_dump(
        tmp_path / "in 100%+", **tables, **forum.make_classifier_tables()
    )
    output_dir, runs = str(tmp_path / "out"), []
    run_job(spark, dump, output_dir, breakdowns=[])
    mtimes_before = get_file_mtimes(tmp_path / "out/top_pos_subs.csv")

    assert count_input_rows(
        spark, lambda: runs.append(run_job(spark, dump, output_dir))
    ) < len(comments)
    assert_matches_sql(runs[0].reports(), job_sql.SENTIMENT_JOB_RERUN, dump)
    assert get_file_mtimes(tmp_path / "out/top_pos_subs.csv") != mtimes_before


def test_restart_succeeds_without_comments(spark, tmp_path):
    dump = forum.write_dump(tmp_path / "in", **forum.make_classifier_tables())
    run_job(spark, dump, str(tmp_path), breakdowns=[])
    outputs_df = run_job(spark, dump, str(tmp_path)).outputs()
    assert_rows_equal(outputs_df.drop("output", "action"), [(0, None, None)] * 7)


@pytest.mark.parametrize(
    "change", ["saved_models", "saved_weights", "final_data", "lost tallies"]
)
def test_restart_rescores_when_aggregates_are_stale_or_missing(spark, tmp_path, change):
    def overwrite_table(table: str, **overrides) -> None:
        rows = [row | overrides for row in tables[table]]
        pq.write_table(forum.make_arrow_table(table, rows), f"{dump}/{table}.parquet")

    tables = forum.make_classifier_tables() | {"submissions": [forum.submission()]}
    tables["forum_comments"] = [forum.comment("a", "great")] * 11
    dump = forum.write_dump(tmp_path / "in", **tables)
    first_run = run_job(spark, dump, str(tmp_path), breakdowns=[])
    if change == "saved_models":
        overwrite_table(change, pos_intercept=-9.0)
    elif change == "saved_weights":
        overwrite_table(change, pos_weight=-9.0)
    elif change == "final_data":
        overwrite_table("forum_comments", body="weak")
        Path(tmp_path, "final_data.parquet/_SUCCESS").unlink()
    else:
        Path(files_of(first_run.tallies)[0].removeprefix("file:")).unlink()

    daily_df = run_job(spark, dump, str(tmp_path), breakdowns=[BY_DAY]).tally(BY_DAY)
    assert daily_df.first().pos_comments == (11 if change == "lost tallies" else 0)


def test_full_run_does_not_reuse_sampled_results(spark, odd_dump, tmp_path):
    groups = (
        run_job(spark, odd_dump, str(tmp_path), sample_fraction=0.02).groups().collect()
    )
    sampled_count = sum(row.comments for row in groups if row.report == "time_data")
    assert sampled_count == scoring.score_comment_sample(spark, odd_dump).count() > 0
    full_run = run_job(spark, odd_dump, str(tmp_path))
    assert full_run.kept == {"djt": {"final_data"}}
    assert_matches_sql(full_run.reports(), job_sql.SENTIMENT_JOB_RERUN, odd_dump)


def test_chart_reuses_complete_report_without_reading_dump(spark, odd_dump, tmp_path):
    day_count = reports.sentiment_by_day(spark, odd_dump, str(tmp_path)).count()
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        charts.day_chart_data(spark, str(tmp_path / "gone"), str(tmp_path)).count()
        == day_count - 2
    )
    assert get_file_mtimes(tmp_path) == mtimes_before
