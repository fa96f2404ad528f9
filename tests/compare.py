"""Helpers for comparing results with expected rows or DuckDB output, ignoring row order."""

import io
import math
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from threadmood.sources.dump import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "VARCHAR[]": "array<string>",
    "INTEGER[]": "array<int>",
}


def run_reference_sql(
    sql: str, data_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on a dump and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                conn.sql(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
        result = conn.sql(sql)
        dtypes = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, dtypes)), result.fetchall()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return run_reference_sql(sql, data_dir)[1]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected_dtypes, expected_rows = run_reference_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes
    assert_rows_equal(df, expected_rows)


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match, including duplicates, in any order and within float tolerance."""
    actual_rows = _collect_sorted_rows(actual)
    expected_rows = _collect_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def pairwise_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(margins).mean() + 1) / 2)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def find_shuffles(df: DataFrame) -> list[tuple[list[str], str]]:
    """Return the column names and child plan of each shuffle in the physical plan."""
    shuffles = []
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    while stack:
        node = stack.pop()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            shuffles.append((list(node.schema().fieldNames()), node.child().toString()))
    assert shuffles
    return shuffles


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the input rows Spark tasks read during an action. A cached batch counts as one row."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_input_counts_by_stage() -> dict[int, int]:
        spark_context.listenerBus().waitUntilEmpty()
        store = spark_context.statusStore()
        default_args = [getattr(store, f"stageList$default${n}")() for n in range(2, 6)]
        stage_seq = store.stageList(None, *default_args)
        stages = (stage_seq.apply(index) for index in range(stage_seq.size()))
        return {stage.stageId(): stage.inputRecords() for stage in stages}

    prior_stages = get_input_counts_by_stage()
    action()
    return sum(
        n_rows
        for stage_id, n_rows in get_input_counts_by_stage().items()
        if stage_id not in prior_stages
    )


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under a folder, for detecting rewrites."""
    mtimes = {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
    assert mtimes
    return mtimes


def _values_match(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return value == wanted


def _collect_sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value:.8f}" for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )
