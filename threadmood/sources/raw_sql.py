"""DuckDB SQL equivalents of the :mod:`threadmood.sources.raw` parsers, over tables of raw lines."""

from threadmood.sources.dump import SCHEMAS


def _parse_json_sql(lines_table: str, target_table: str) -> str:
    columns = []
    for name, data_type in map(str.split, SCHEMAS[target_table].split(",")):
        expr = f"record ->> '{name}'"
        if data_type != "string":
            expr = f"try_cast(regexp_extract({expr}, '^-?[0-9]+$') AS {data_type})"
        columns.append(f"{expr} AS {name}")
    return f"""
SELECT line_id, {", ".join(columns)}, CASE WHEN record IS NULL THEN line END AS bad_line
FROM (
    SELECT *, CASE WHEN (try_cast(line AS JSON) ->> '$.id') IS NOT NULL THEN line END AS record
    FROM {lines_table} WHERE trim(line, ' ') <> '')"""


def _csv_field_sql(position: int) -> str:
    field = f"fields[{position}]"
    unquoted = f"""replace({field}[2:-2], '""', '"')"""
    return f"""nullif(CASE WHEN starts_with({field}, '"') THEN {unquoted} ELSE {field} END, '')"""


NUMBERED_COMMENT_LINES = _parse_json_sql("comment_lines", "forum_comments")
NUMBERED_SUBMISSION_LINES = _parse_json_sql("submission_lines", "submissions")

INGEST_COMMENTS = f"SELECT * EXCLUDE (line_id) FROM ({NUMBERED_COMMENT_LINES})"
INGEST_SUBMISSIONS = f"SELECT * EXCLUDE (line_id) FROM ({NUMBERED_SUBMISSION_LINES})"

INGEST_LABELS = f"""
SELECT {_csv_field_sql(1)} AS input_id, {_csv_field_sql(2)} AS labeldem, {_csv_field_sql(3)} AS labelgop,
    {_csv_field_sql(4)} AS labeldjt
FROM (
    SELECT regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
    FROM label_lines
    WHERE trim(line, ' ') <> '' AND line <> 'Input_id,labeldem,labelgop,labeldjt')"""
