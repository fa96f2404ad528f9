"""Builders for small test corpora. All texts, languages and personal data are synthetic."""

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import get_query_plan

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha".split(),
    "bb": "sch ung keit ü ä ver ge be lich tz".split(),
    "cc": "ка ли то ну ви ро за ше ду мы".split(),
}
COMMON_WORDS = {"aa": "the of and to", "bb": "der die und von", "cc": "и в не на"}

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
    }
    | {"n_chars": "int64"},
    "labels": {"doc_id": "int64", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(draw: random.Random, n_words: int, lang: str = "aa") -> str:
    def generate_word() -> str:
        if draw.random() < 0.3:
            return draw.choice(COMMON_WORDS[lang].split())
        word = "".join(draw.choices(SYLLABLES[lang], k=draw.randint(2, 4)))
        return draw.choice([word] * 12 + [f"{word}.", f"{word},", word.capitalize()])

    return " ".join(generate_word() for _ in range(n_words))


def junk(draw: random.Random, n_words: int, lang: str = "aa") -> str:
    clean_words = prose(draw, n_words, lang).split()
    noisy_variants = [
        [f"{word.upper()}!!" for word in clean_words],
        [word + draw.choice("#$%&*") * 3 for word in clean_words],
        [f"{word} |" for word in clean_words],
        clean_words[:1] * n_words,
    ]
    return " ".join(draw.choice(noisy_variants))


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in every column, empty and very long texts, and duplicate rows and IDs."""
    rng = random.Random(1)
    duplicate_row = (905, prose(rng, 70), "aa", "web")
    return [
        (900, None, None, None),
        (901, "", "aa", "web"),
        (902, " \t\n\r\x0b\x0c", None, ""),
        (903, "one", "aa", None),
        (904, "É İ ß 😀 a\x00b   x\r\ny", "bb", "é"),
        duplicate_row,
        duplicate_row,
        (None, prose(rng, 60), "aa", "web"),
        (None, None, "aa", "web"),
        (906, prose(rng, 55), "aa", "web"),
        (906, prose(rng, 65), "aa", "web"),
        (-(2**63), prose(rng, 30_000), "aa", "books"),
        (2**63 - 1, "x" * 100_000, "aa", "books"),
    ]


def make_arrow_table(rows: list[tuple], name: str = "documents") -> pa.Table:
    """Build an Arrow table, filling missing trailing columns with nulls."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )


def table(spark, rows: list[tuple], name: str = "documents") -> DataFrame:
    return spark.createDataFrame(make_arrow_table(list(rows), name))


def with_conflicting_columns(documents_df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate and output columns."""
    column_names = """key node root size count score content start length shard slot kept spans n_words
        n_tokens word stream rest fingerprint language quality epoch"""
    return documents_df.withColumns(
        dict.fromkeys([*column_names.split(), "a.b c"], F.lit("mine"))
    )


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name), folder / f"{name}.parquet"
        )
    return str(folder)


def fetch_sql_rows(sql: str, corpus_dir: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{corpus_dir}/{name}.parquet'"
            )
        return conn.sql(sql).fetchall()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_query_plan(df)))
