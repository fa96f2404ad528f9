"""Test that every corpus query can be run from the command line."""

import inspect

from tests.compare import assert_rows_equal
from tests.llm import corpus
from threadmood.llm import __main__ as command_line
from threadmood.llm import queries


def test_cli_registers_all_queries():
    def get_required_params(func) -> list[str]:
        parameters = inspect.signature(func).parameters.values()
        return [param.name for param in parameters if param.default is param.empty]

    functions = dict(inspect.getmembers(queries, inspect.isfunction)).values()
    assert set(command_line.QUERIES) == {
        f for f in functions if get_required_params(f) == ["spark", "corpus"]
    }


def test_cli_writes_query_result(spark, tmp_path, monkeypatch):
    documents = [(1, "What is two and two? Four."), (2, "Two and three")]
    corpus_dir = corpus.write_corpus(
        tmp_path, documents=documents, benchmark=[(7, "two and two")]
    )
    monkeypatch.setattr(command_line, "start_session", lambda name: spark)
    command_line.main(["benchmark_overlap", corpus_dir, f"{corpus_dir}/result"])
    assert_rows_equal(
        spark.read.parquet(f"{corpus_dir}/result").select("doc_id", "n_hit"),
        [(1, 3), (2, 0)],
    )
