"""Spark runtime helpers for sessions, size estimates, small DataFrames and concurrent actions."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Enough for both classifiers and their five folds each.
MAX_CONCURRENT_ACTIONS = 12

# Spark's minimum file split size, and the minimum input size that justifies a text-processing task.
_SMALLEST_FILE_SPLIT = 4 << 20
_SMALLEST_TEXT_TASK = 256 << 10

# Target rows per sort task (about 35 MB of comments), and the minimum that justifies a task.
ROWS_PER_SORT = 100_000
_FEWEST_SORTED_ROWS = 10_000

# Spark has no public size estimate API. If the private one fails, treat every table as large.
_NO_ESTIMATE = (AttributeError, Py4JError)

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def start_session(name: str = "threadmood") -> SparkSession:
    """Get or create a session for the CLI. Master and resources are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(name)
        .config("spark.sql.session.timeZone", "UTC")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark estimates the frame to be within ``spark.sql.autoBroadcastJoinThreshold``."""
    with suppress(*_NO_ESTIMATE):
        threshold = (
            rows.sparkSession._jsparkSession.sessionState()
            .conf()
            .autoBroadcastJoinThreshold()
        )
        return _estimated_bytes(rows._jdf.queryExecution().optimizedPlan()) <= threshold
    return False


def ensure_min_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition small inputs that would leave most cores idle. Larger inputs are unchanged."""
    if rows.isStreaming:
        return rows
    with suppress(*_NO_ESTIMATE):
        leaf_plans = rows._jdf.queryExecution().analyzed().collectLeaves()
        input_bytes = sum(
            _estimated_bytes(leaf_plans.apply(index))
            for index in range(leaf_plans.size())
        )
        num_partitions = min(
            rows.sparkSession.sparkContext.defaultParallelism,
            input_bytes // _SMALLEST_TEXT_TASK,
        )
        if num_partitions >= 2 * (input_bytes // _SMALLEST_FILE_SPLIT + 1):
            return rows.repartition(num_partitions)
    return rows


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Rebalance rows across partitions, regardless of input size, to mitigate skew."""
    repartitioned = ensure_min_parallelism(rows)
    return rows.hint("rebalance") if repartitioned is rows else repartitioned


def estimate_sort_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the partitions needed to sort the given number of rows in memory.

    Adaptive execution only reduces the session's shuffle partition count, so relying on that count
    lets partitions grow with the table until they spill entirely to disk.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, rows // _FEWEST_SORTED_ROWS
    )
    return max(1, parallelism, math.ceil(rows / ROWS_PER_SORT))


def collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect the DataFrame as an Arrow table, or return None if it exceeds ``max_rows`` rows."""
    head = rows.limit(max_rows + 1).toArrow()
    return head.combine_chunks() if head.num_rows <= max_rows else None


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local relation, whose size the optimizer knows and which needs no Spark job."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each write inside the block finishes.

    Otherwise they remain until the next garbage collection and accumulate across a job's steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Map ``action`` over ``items`` in a thread pool so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def _estimated_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
