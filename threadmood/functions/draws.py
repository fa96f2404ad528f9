"""Deterministic hash-based sampling and splitting, keyed by comment id.

Each hash depends only on the id and a per-purpose salt. It is stable across runs, partitionings
and task retries, and gives all rows of a comment the same assignment without a shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_FOLDS = 5
SAMPLE_FRACTION = 0.02

_HASH_BUCKETS = 2**40


def uniform_hash_sql(key: str, salt: str) -> str:
    """Return SQL that hashes the key uniformly to [0, 1), independently for each salt."""
    return f"(pmod(xxhash64('{salt}', {key}), {_HASH_BUCKETS}) / {_HASH_BUCKETS})"


def in_sample(key: str, fraction: float = SAMPLE_FRACTION) -> Column:
    """Return whether the key is in the sample. Smaller samples are subsets of larger ones."""
    return F.expr(uniform_hash_sql(key, "sample")) < fraction


def half(key: str) -> Column:
    """Assign the key to the ``train`` or ``test`` split with equal probability."""
    return F.expr(f"if({_in_training_split_sql(key)}, 'train', 'test')")


def fold(key: str) -> Column:
    """Return the key's cross-validation fold, or null if the key is in the test split."""
    return F.expr(
        f"if({_in_training_split_sql(key)}, int({uniform_hash_sql(key, 'fold')} * {NUM_FOLDS}), NULL)"
    )


def _in_training_split_sql(key: str) -> str:
    return f"{uniform_hash_sql(key, 'half')} < 0.5"
