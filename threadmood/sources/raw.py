"""Ingest raw JSON Lines and CSV files into Parquet once, using an explicit schema.

Files are read as text and parsed with ``from_json`` or ``from_csv``. This preserves malformed lines
verbatim for quarantine and lets files, streams and tables of lines share the same parsing logic.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from threadmood.sources.dump import SCHEMAS
from threadmood.sources.folders import find_files, is_complete, write_output

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class Source:
    """A raw data source: its target table, file name pattern and optional CSV header."""

    table: str
    file_pattern: str
    csv_header: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(SCHEMAS[self.table])


COMMENTS = Source("forum_comments", "comments*")
SUBMISSIONS = Source("submissions", "submissions*")
RATINGS = Source(
    "hand_labels", "{ratings,labeled}*", "Input_id,labeldem,labelgop,labeldjt"
)


def parse_json_lines(lines: DataFrame, source: Source) -> DataFrame:
    """Parse ``line`` into the source's columns and ``bad_line``, skipping blank lines.

    A line is valid if it contains exactly one JSON object with an id. Malformed lines are preserved
    in ``bad_line``, with the source's columns set to null.
    """
    schema = source.schema
    line, id_field = F.col("line"), schema.names[0]
    # from_json ignores content after the first value, so wrap the line in an array with its hash as
    # a sentinel. The sentinel is the second element only if the line is exactly one JSON value.
    sentinel = F.xxhash64(line).cast("string")
    wrapped = F.concat(
        F.lit("["), line, F.lit(f',{{"{id_field}":"'), sentinel, F.lit('"}]')
    )
    values = F.from_json(
        wrapped, f"array<struct<{_to_string_schema(schema)}>>", _STRICT_JSON_OPTIONS
    )
    record = F.get("values", 0)
    is_valid = record[id_field].isNotNull() & F.get("values", 1)[id_field].eqNullSafe(
        sentinel
    )
    return (
        lines.where(F.trim(line) != "")
        .select("*", _with_optimizer_barrier(values).alias("values"))
        .select(
            "*",
            *_cast_fields(F.when(is_valid, record), schema),
            F.when(~is_valid, line).alias("bad_line"),
        )
        .drop("line", "values")
    )


def parse_csv_lines(lines: DataFrame, source: Source) -> DataFrame:
    """Parse ``line`` into the source's columns and ``bad_line``, skipping blank lines and headers.

    ``bad_line`` is always null: missing and empty fields become null, and extra fields are ignored.
    """
    schema = source.schema
    line = F.col("line")
    header = source.csv_header or ",".join(schema.names)
    record = F.from_csv(line, _to_string_schema(schema), {"escape": '"'})
    return (
        lines.where((F.trim(line) != "") & (line != header))
        .select("*", _with_optimizer_barrier(record).alias("record"))
        .select(
            "*",
            *_cast_fields(F.col("record"), schema),
            F.lit(None).cast("string").alias("bad_line"),
        )
        .drop("line", "record")
    )


# The first matching suffix takes precedence. Comment dumps often have only a ".bz2" extension.
_PARSER_BY_SUFFIX = {
    (".csv", ".csv.gz", ".csv.bz2"): parse_csv_lines,
    (".json", ".jsonl", ".json.gz", ".jsonl.gz", ".bz2"): parse_json_lines,
}


def get_parser(file_name: str) -> Callable[[DataFrame, Source], DataFrame]:
    """Return the parser for a file based on its suffix."""
    for suffixes, parser in _PARSER_BY_SUFFIX.items():
        if file_name.endswith(suffixes):
            return parser
    supported = ", ".join(
        suffix for suffixes in _PARSER_BY_SUFFIX for suffix in suffixes
    )
    raise ValueError(
        f"Cannot tell the format of {file_name}; known suffixes are {supported}."
    )


def normalize_lines(text_df: DataFrame) -> DataFrame:
    """Return LF-delimited text as a ``line`` column, stripping the CR left by CRLF endings."""
    value = F.col("value")
    line = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    return text_df.select(line.alias("line"))


def list_source_files(spark: SparkSession, source: Source, folder: str) -> list[str]:
    """List the files in a folder that match the source's file pattern."""
    return find_files(spark, folder, source.file_pattern)


def read_raw(spark: SparkSession, source: Source, folder: str) -> DataFrame:
    """Read and parse the source's files in a folder, returning both valid and malformed rows."""
    files_by_parser = {}
    for path in list_source_files(spark, source, folder):
        files_by_parser.setdefault(get_parser(path), []).append(path)
    if not files_by_parser:
        raise FileNotFoundError(f"No file matches {folder}/{source.file_pattern}.")
    parsed_dfs = [
        parser(normalize_lines(spark.read.text(files, lineSep="\n")), source)
        for parser, files in files_by_parser.items()
    ]
    return reduce(DataFrame.unionByName, parsed_dfs)


def ingest(
    spark: SparkSession, source: Source, input_dir: str, output_dir: str
) -> DataFrame:
    """Return a source's parsed lines from Parquet, ingesting them unless the output is complete."""
    output_path = f"{output_dir}/{source.table}"
    if is_complete(spark, output_path):
        return _read_parsed_lines(
            spark, output_path, source.schema.add("bad_line", "string")
        )
    return materialize_parsed_lines(read_raw(spark, source, input_dir), output_path)


def materialize_parsed_lines(parsed_df: DataFrame, folder: str) -> DataFrame:
    """Write parsed lines to Parquet and read them back.

    A single write produces the ``status=good`` and ``status=quarantined`` partitions, so the lines
    are parsed only once and the two partitions stay consistent.
    """
    status = F.when(F.col("bad_line").isNull(), "good").otherwise("quarantined")
    write_output(
        parsed_df.withColumn("status", status), folder, "parquet", partitionBy="status"
    )
    return _read_parsed_lines(parsed_df.sparkSession, folder, parsed_df.schema)


def select_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records that parsed successfully."""
    return parsed_df.where(F.col("bad_line").isNull()).drop("bad_line")


def select_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw text of the malformed lines."""
    return parsed_df.where(F.col("bad_line").isNotNull()).select("bad_line")


def _read_parsed_lines(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(folder).drop("status")


def _to_string_schema(schema: StructType) -> str:
    return ", ".join(f"{name} string" for name in schema.names)


def _with_optimizer_barrier(expr: Column) -> Column:
    """Wrap an expression in a generator so the optimizer cannot inline it in downstream filters."""
    return F.explode_outer(F.array(expr))


def _cast_fields(record: Column, schema: StructType) -> list[Column]:
    """Cast string fields to the schema. Numbers become null unless they are plain, in-range ints."""
    columns = []
    for field in schema:
        value = record[field.name]
        if not isinstance(field.dataType, StringType):
            value = F.when(value.rlike(r"\A-?[0-9]+\z"), value.try_cast(field.dataType))
        columns.append(value.alias(field.name))
    return columns
