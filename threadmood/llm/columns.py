"""Column expressions shared by the corpus operators. All of them run in the JVM."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark re-evaluates an outer expression for each element of a higher-order function that
    references it, which makes processing long texts quadratic.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def positions(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def row_key(*content_cols: str) -> Column:
    """Build a join key that works even when ``doc_id`` is null or shared by different texts."""
    return F.struct(F.col("doc_id"), F.xxhash64(*content_cols, "text").alias("content"))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once regardless of later projections."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, F.explode(F.array(struct_col)))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def left_join_with_defaults(
    df: DataFrame, key: Column, lookup_df: DataFrame, defaults: dict[str, Column]
) -> DataFrame:
    """Left join a lookup table with one row per ``key``, using defaults for missing values."""
    key_col = temp_column_name()
    values_col = temp_column_name()
    lookup_df = lookup_df.select(
        F.col("key").alias(key_col), F.struct(*defaults).alias(values_col)
    )
    values = {
        name: F.coalesce(F.col(values_col)[name], default)
        for name, default in defaults.items()
    }
    joined_df = df.join(lookup_df, key == F.col(key_col), "left")
    return joined_df.withColumns(values).drop(key_col, values_col)


def filter_by_annotations(
    documents: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter documents by a condition on their annotations, returning only the original columns.

    ``annotate`` gets ``doc_id`` and ``text``. Other columns are nested so it cannot overwrite them.
    """
    nested_df = documents.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("rest")
    )
    original_cols = [
        F.col("text") if name == "text" else F.col("rest")[name].alias(name)
        for name in documents.columns
    ]
    return annotate(nested_df).where(condition).select(*original_cols)


def broadcast_if_small(df: DataFrame, size: int, limit: int = 1_000_000) -> DataFrame:
    """Add a broadcast hint if ``size``, measured as a count of small values, is within the limit."""
    return F.broadcast(df) if size <= limit else df


def join_aggregates(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to an aggregate on the same, possibly skewed, key.

    Adaptive query execution splits a skewed key across tasks only if both sides come directly from
    a shuffle. The join would reuse the aggregate's partitioning, so a no-op explode hides it.
    """
    return df.join(agg_df.withColumn(key, F.explode(F.array(key))), key, how)
