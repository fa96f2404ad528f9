"""Test raw file ingestion, CSV reports and output directories. Malformed lines are synthetic."""

import csv
import io
import json
import random

import pytest

from tests import forum
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_file_mtimes,
    get_query_plan,
)
from threadmood.runtime import create_local_dataframe
from threadmood.sources import folders, raw, raw_sql
from threadmood.sources.csv_reports import read_csv, write_csv
from threadmood.sources.partitioned import (
    FOLDERS_PER_PARTITION,
    PartitionedTable,
    id_range,
    prune_by_id_ranges,
)

_VALID_RATINGS_SQL = (
    f"SELECT *, NULL::VARCHAR AS bad_line FROM ({raw_sql.INGEST_LABELS})"
)


def make_random_string(rng: random.Random, extra_chars: str = "") -> str:
    return "".join(
        rng.choices("a1-,\"'\\# \té😀\u2028" + extra_chars, k=rng.randrange(5))
    )


def parse_comment_fields(spark, line: str, *columns: str) -> tuple:
    lines_df = create_local_dataframe(spark, [(line,)], "line string")
    return tuple(raw.parse_json_lines(lines_df, raw.COMMENTS).select(*columns).first())


@pytest.mark.parametrize(
    ("source", "table", "file_name", "sql"),
    [
        (
            raw.COMMENTS,
            "comment_lines",
            "comments-{}.json.bz2",
            raw_sql.INGEST_COMMENTS,
        ),
        (
            raw.SUBMISSIONS,
            "submission_lines",
            "submissions-{}.jsonl",
            raw_sql.INGEST_SUBMISSIONS,
        ),
        (raw.RATINGS, "label_lines", "ratings-{}.csv", _VALID_RATINGS_SQL),
    ],
    ids=["comments", "submissions", "ratings"],
)
def test_files_are_ingested_once(
    spark, odd_dump, tmp_path, source, table, file_name, sql
):
    lines = forum.make_edge_case_tables()[table]
    output_dir = str(tmp_path / "out")
    for part in range(2):
        forum.write_raw_file(
            tmp_path / "in box" / file_name.format(part), lines[part::2]
        )
    assert_matches_sql(
        raw.ingest(spark, source, str(tmp_path / "in box"), output_dir), sql, odd_dump
    )
    assert_matches_sql(
        raw.ingest(spark, source, str(tmp_path / "gone"), output_dir), sql, odd_dump
    )


def test_random_ratings_round_trip_through_csv(spark, tmp_path):
    rng = random.Random(6)
    rows = [
        [make_random_string(rng) for _ in range(rng.randint(1, 6))] for _ in range(3000)
    ]
    rows = [row for row in rows if len(row) > 1 or row[0].strip(" ")]
    buffer = io.StringIO()
    for row in rows:
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(row)
    (tmp_path / "ratings.csv").write_bytes(buffer.getvalue().encode())
    expected = [[field or None for field in [*row, "", "", ""][:4]] for row in rows]
    assert_rows_equal(
        raw.select_valid_records(raw.read_raw(spark, raw.RATINGS, str(tmp_path))),
        expected,
    )


def test_random_submissions_round_trip_through_json(spark, tmp_path):
    rng = random.Random(7)
    records = [
        {"id": make_random_string(rng), "title": make_random_string(rng, "\r\n{}[]")}
        for _ in range(1000)
    ]
    valid_lines = [
        json.dumps(record, ensure_ascii=rng.random() < 0.5) for record in records
    ]
    truncated_lines = [line[: rng.randrange(1, len(line))] for line in valid_lines]
    forum.write_raw_file(
        tmp_path / "submissions.json.bz2", forum.lines(*valid_lines, *truncated_lines)
    )
    parsed_df = raw.read_raw(spark, raw.SUBMISSIONS, str(tmp_path))
    assert_rows_equal(
        raw.select_valid_records(parsed_df).select("id", "title"),
        [record.values() for record in records],
    )
    assert_rows_equal(
        raw.select_malformed_lines(parsed_df), [(line,) for line in truncated_lines]
    )


def test_malformed_lines_are_quarantined(spark, tmp_path):
    forum.write_raw_file(
        tmp_path / "comments.json", forum.lines({"id": "a"}, ' {"id": "b", \t')
    )
    raw.ingest(spark, raw.COMMENTS, str(tmp_path), str(tmp_path))
    quarantined_df = spark.read.parquet(f"{tmp_path}/forum_comments/status=quarantined")
    assert_rows_equal(
        quarantined_df.select("id", "bad_line"), [(None, ' {"id": "b", \t')]
    )


@pytest.mark.parametrize(
    ("value", "number"),
    [
        ("-7", -7),
        ('"007"', 7),
        ('"+7"', None),
        ('" 7"', None),
        ('"7\\n"', None),
        ('"٧"', None),
        ("7.0", None),
        ("1e2", None),
        ("true", None),
        ("[7]", None),
        ("2147483648", None),
    ],
)
def test_integer_fields_accept_only_plain_integers_in_range(spark, value, number):
    line = f'{{"score": {value}, "id": "a"}}'
    assert parse_comment_fields(spark, line, "id", "score", "bad_line") == (
        "a",
        number,
        None,
    )


def test_string_fields_serialize_other_types_as_compact_json(spark):
    line = '{"id": 12, "body": {"a": [1, "x"]}, "author": false}'
    assert parse_comment_fields(spark, line, "id", "body", "author") == (
        "12",
        '{"a":[1,"x"]}',
        "false",
    )


@pytest.mark.parametrize(
    "line",
    ['{"id": "a"} x', '{"id": "a"},{"id": "b"}', '{"id": "a"}]', "null", '"id"', "\t"],
)
def test_line_is_malformed_unless_single_json_object(spark, line):
    assert parse_comment_fields(spark, line, "id", "bad_line") == (None, line)


def test_rejects_unsupported_formats_and_missing_files(spark, tmp_path):
    forum.write_raw_file(tmp_path / "comments.xml", forum.lines("<comment/>"))
    with pytest.raises(ValueError, match="comments.xml"):
        raw.read_raw(spark, raw.COMMENTS, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        raw.read_raw(spark, raw.RATINGS, str(tmp_path))


def test_edge_case_titles_round_trip_through_csv(spark, tmp_path):
    titles = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        '\\"',
        "end\\",
        "a\nb",
        "a\r\nb",
        "\r",
        "#x",
    ]
    rows = [
        (title, title, 1 / 3)
        for title in [*titles, "null", "title", "é😀", "\t", "a\0b"]
    ]
    schema = "name string, title string, share double"
    write_csv(create_local_dataframe(spark, rows, schema), str(tmp_path / "report"))
    assert_rows_equal(read_csv(spark, str(tmp_path / "report"), schema), rows)


def test_partial_table_is_archived_and_complete_table_is_reused(spark, tmp_path):
    table_dir = tmp_path / "table"
    table_dir.mkdir()
    (table_dir / "part-0.parquet").write_text("cut off")
    assert (
        folders.load_or_build_table(
            spark, str(table_dir), lambda: spark.range(3)
        ).count()
        == 3
    )
    assert [path.read_text() for path in tmp_path.glob("_superseded/*/part-*")] == [
        "cut off"
    ]
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        folders.load_or_build_table(
            spark, str(table_dir), lambda: spark.range(9)
        ).count()
        == 3
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (
        folders.new_scratch_path(spark, "test") for _ in range(2)
    )
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize(
    ("files", "half_written"),
    [
        (["part-0000.parquet", "part-0001.parquet"], False),
        (["part-00000-1f-c000.snappy.parquet", "_SUCCESS"], False),
        (["part-00000-1f-c000.snappy.parquet"], True),
        (["part-0000.parquet", "_temporary"], True),
        ([], True),
    ],
)
def test_distinguishes_partial_writes_from_non_spark_output(
    spark, tmp_path, files, half_written
):
    for name in files:
        (tmp_path / name).touch()
        assert not folders.is_partially_written(spark, str(tmp_path / name))
    assert folders.is_partially_written(spark, str(tmp_path)) == half_written


def test_repeated_appends_keep_directories_per_partition_bounded(spark, tmp_path):
    schema = "id string, batch int"
    table = PartitionedTable(spark, str(tmp_path), schema, id_range())
    rows = []
    for batch_id in range(3 * FOLDERS_PER_PARTITION):
        new_rows = [(f"busy{batch_id:04}", batch_id), (f"{batch_id}0000", batch_id)]
        for _ in range(2):
            table.append(create_local_dataframe(spark, new_rows, schema), batch_id)
        rows += new_rows
        assert max(map(len, table.layout().values())) <= FOLDERS_PER_PARTITION
    assert_rows_equal(table.read(), rows)
    assert_rows_equal(table.read(version=9), rows[:20])

    # An invalid ID selects only its own partition, not every partition between it and the other IDs.
    partitions = table.partitions_of(
        create_local_dataframe(spark, [("50001", 0), ("~junk~", 0)], schema)
    )
    assert len(table.read(partitions).inputFiles()) == 1


def test_id_range_filters_are_pushed_down_to_parquet_scan(spark, tmp_path):
    ids_df = create_local_dataframe(
        spark, zip(["a0001", "b0001", "b0002", "c0001"]), "id string"
    )
    keys_df = create_local_dataframe(
        spark, zip(["b0009", "~junk~", None]), "input_id string"
    )
    pruned_df = prune_by_id_ranges(
        folders.materialize_table(ids_df, str(tmp_path / "ids")), keys_df, "input_id"
    )
    assert "StringStartsWith(id,b)" in get_query_plan(pruned_df)
    assert_rows_equal(pruned_df, zip(["b0001", "b0002"]))
