"""Tests for the CLI, run against the shared test SparkSession."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import forum
from tests.compare import assert_matches_sql
from threadmood import cli
from threadmood.plans import audits_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda: spark)


def populate_inbox(base_dir: Path, table: str, *rows: dict) -> str:
    (base_dir / table).mkdir()
    pq.write_table(
        forum.make_arrow_table(table, list(rows)), base_dir / table / "1.parquet"
    )
    return str(base_dir / table)


def test_list_prints_all_queries_with_descriptions(capsys):
    cli.main(["list"])
    names = capsys.readouterr().out.splitlines()[::2]
    assert names == list(cli.discover_queries()) and "sentiment_by_day" in names


def test_query_saves_result_as_parquet(spark, odd_dump, tmp_path):
    cli.main(["query", "flair_audit", odd_dump, "--save", str(tmp_path / "result")])
    saved_df = spark.read.parquet(str(tmp_path / "result"))
    assert_matches_sql(saved_df, audits_sql.FLAIR_AUDIT, odd_dump)


def test_job_reports_written_tables_and_output_is_queryable(odd_dump, tmp_path, capsys):
    cli.main(["job", odd_dump, str(tmp_path)])
    assert capsys.readouterr().out.count("written") == 7
    cli.main(["query", "rolling_sentiment", str(tmp_path)])
    assert "2016-08-" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="rolling_sentiment"):
        cli.main(["query", "rolling_sentiment", str(tmp_path), "--output", "elsewhere"])


def test_stream_processes_input_directory(odd_dump, tmp_path, capsys):
    input_dir = populate_inbox(
        tmp_path, "forum_comments", forum.comment("a", link_id="t3_s1")
    )
    args = ["stream", "days", input_dir, str(tmp_path / "days")]
    with pytest.raises(SystemExit, match="--dump"):
        cli.main(args)
    cli.main([*args, "--dump", odd_dump])
    assert "2016-08-01" in capsys.readouterr().out


@pytest.mark.parametrize("name", ["ingest", "latest", "examples", "refreshed-scores"])
def test_each_stream_type_prints_new_records(odd_dump, tmp_path, capsys, name):
    new_comment = forum.comment("newcomer", link_id="t3_s1")
    forum.write_raw_file(tmp_path / "lines/1.json", forum.lines(new_comment))
    comments_dir = populate_inbox(tmp_path, "forum_comments", new_comment)
    label_rows = [
        {"input_id": "newcomer", "labeldjt": "1"},
        *forum.make_edge_case_tables()["hand_labels"],
    ]
    ratings_dir = populate_inbox(tmp_path, "hand_labels", *label_rows)
    options = ["--dump", odd_dump, "--ratings-inbox", ratings_dir]
    if name == "refreshed-scores":
        cli.main(
            ["stream", "retrain", ratings_dir, str(tmp_path / "trainer"), *options]
        )
        options += ["--classifiers", str(tmp_path / "trainer/classifiers")]
    input_dir = str(tmp_path / "lines") if name == "ingest" else comments_dir
    cli.main(["stream", name, input_dir, str(tmp_path / "job"), *options])
    assert "newcomer" in capsys.readouterr().out
