"""Equi-join that handles data skew by salting hot keys."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.runtime import fits_broadcast, run_concurrently, create_local_dataframe

# Number of salt buckets per shuffle partition. A key is hot if its rows exceed one bucket.
_SALT_BUCKETS_PER_PARTITION = 4

_SAMPLE_FRACTION = 0.02
_MIN_SAMPLED_ROWS = 10


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    left_keys: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Perform an ``inner`` or ``left`` join on a shared string column, salting hot keys.

    If Spark can broadcast either side, there is no shuffle and skew is harmless. Otherwise each hot
    key is split across salt buckets, and matching rows on the other side are replicated per bucket.
    Hot keys are detected by sampling, which affects partitioning but never the result.

    ``left_keys`` is sampled instead of ``left`` if given. It should have a similar key distribution
    and be cheaper to compute, such as the left table before text filtering. ``tasks`` sets the
    partition count for a shuffle join and defaults to the session's shuffle partition count.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A balanced join is 'inner' or 'left', not {how!r}.")
    if fits_broadcast(right) or (how == "inner" and fits_broadcast(left)):
        return left.join(right, key, how)

    left_to_sample = left if left_keys is None else left_keys
    if how == "left":
        # Left rows must not be replicated, and null keys need salting even if no other key is hot.
        return _salted_join(
            left, right, key, how, find_hot_keys(left_to_sample, key), {}, tasks
        )
    sides = [left_to_sample, right]
    hot_keys = run_concurrently(
        left.sparkSession, lambda side: find_hot_keys(side, key), sides
    )
    if any(hot_keys):
        return _salted_join(left, right, key, how, *hot_keys, tasks)
    return _shuffled_join(left, right, [key], how, tasks)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Shrink a large table with a semi join before a shuffle, if the keys can be broadcast.

    ``keys_df`` must contain only the key column. The filter is best effort, so rows with other keys
    may remain.
    """
    if fits_broadcast(df) or not fits_broadcast(keys_df):
        return df
    return df.join(keys_df, keys_df.columns, "left_semi")


def find_hot_keys(df: DataFrame, key: str) -> dict[str, int]:
    """Return the number of salt buckets needed for each hot key.

    A key is hot if it would fill more than a quarter of a shuffle partition, so the number of hot
    keys is at most four times the partition count.
    """
    num_buckets = _SALT_BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    top_counts = (
        df.select(key)
        .dropna()
        .sample(_SAMPLE_FRACTION, seed=0)
        .rollup(key)
        .agg(F.count("*").alias("rows"))
        .where(F.col("rows") >= _MIN_SAMPLED_ROWS)
        .orderBy(F.desc("rows"))
        .take(num_buckets + 1)
    )
    key_counts = dict(top_counts)
    rows_per_bucket = max(key_counts.pop(None, 0) / num_buckets, _MIN_SAMPLED_ROWS)
    return {
        k: math.ceil(n / rows_per_bucket)
        for k, n in key_counts.items()
        if n > rows_per_bucket
    }


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    left_buckets: dict[str, int],
    right_buckets: dict[str, int],
    tasks: int | None,
) -> DataFrame:
    buckets_df = create_local_dataframe(
        left.sparkSession,
        [
            (k, left_buckets.get(k), right_buckets.get(k))
            for k in left_buckets | right_buckets
        ],
        f"{key} string, left_parts int, right_parts int",
    )
    salt_cols = ["left_part", "right_part"]
    left = _add_salt_columns(left, buckets_df, key, own="left", other="right")
    right = _add_salt_columns(right, buckets_df, key, own="right", other="left")
    return _shuffled_join(left, right, [key, *salt_cols], how, tasks).drop(*salt_cols)


def _shuffled_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, tasks: int | None
) -> DataFrame:
    if tasks:
        left = left.repartition(tasks, *keys)
        right = right.repartition(tasks, *keys)
    return left.join(right, keys, how)


def _add_salt_columns(
    df: DataFrame, buckets_df: DataFrame, key: str, own: str, other: str
) -> DataFrame:
    """Assign each row a salt for its own side and replicate it for every salt of the other side.

    The salt is derived from the input partition ID. This spreads even identical rows and, unlike a
    random salt, is deterministic across task retries. Null keys never match, so they can use any
    number of salt buckets.
    """
    own_buckets, other_buckets = (
        F.coalesce(f"{side}_parts", F.lit(1)) for side in (own, other)
    )
    partition_id = F.spark_partition_id()
    return (
        df.join(F.broadcast(buckets_df), key, "left")
        .withColumn(
            f"{own}_part",
            F.when(F.isnull(key), partition_id).otherwise(partition_id % own_buckets),
        )
        .withColumn(f"{other}_part", F.explode(F.sequence(F.lit(0), other_buckets - 1)))
        .drop("left_parts", "right_parts")
    )
