"""Approximate distinct counts in fixed memory."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^15 registers give a standard error of about 0.5%.
_REGISTER_BITS = 15


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values, including empty strings, into a HyperLogLog sketch."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _REGISTER_BITS
    )
