"""Assign documents to shards using Maglev consistent hashing.

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim
their next free slot in round-robin order (Eisenbud et al., "Maglev", 2016). Slot counts therefore
differ by at most one, and few documents are reassigned when a shard is added or removed.
"""

import hashlib
import itertools
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.llm.columns import left_join_with_defaults
from threadmood.runtime import create_local_dataframe
from threadmood.sources.folders import write_output

TABLE_SIZE = 65_537
# The lookup table is built in memory and broadcast, at eight bytes per slot.
MAX_TABLE_SIZE = 1 << 22


def build_lookup_table(shards: Sequence[int], size: int = TABLE_SIZE) -> list[int]:
    """Build the slot-to-shard lookup table. The result is independent of the shard order."""
    shards = sorted(set(shards))
    if size > MAX_TABLE_SIZE or not _is_prime(size):
        raise ValueError(
            f"The table size must be a prime up to {MAX_TABLE_SIZE}, not {size}."
        )
    if not 0 < len(shards) <= size:
        raise ValueError(f"A table of {size} slots cannot serve {len(shards)} shards.")
    lookup_table = [None] * size
    round_robin = itertools.cycle(
        [(shard, _iter_preferred_slots(shard, size)) for shard in shards]
    )
    for shard, preferred_slots in itertools.islice(round_robin, size):
        lookup_table[
            next(slot for slot in preferred_slots if lookup_table[slot] is None)
        ] = shard
    return lookup_table


def assign_shards(
    documents: DataFrame, shards: Sequence[int], table_size: int = TABLE_SIZE
) -> DataFrame:
    """Add a ``shard`` column using a broadcast lookup, without a shuffle.

    The slot is a hash of ``doc_id``, so hot sources and duplicate texts do not skew the shards, and
    a document keeps its shard when its text changes. Duplicate rows are retained in the same shard.
    Rows with a null id are hashed by text, even if empty or null. Empty input gives empty output.
    """
    slots = enumerate(build_lookup_table(shards, table_size))
    lookup_table = create_local_dataframe(
        documents.sparkSession, slots, "key int, shard int"
    )
    doc_hash = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    slot = F.pmod(doc_hash, F.lit(table_size)).cast("int")
    return left_join_with_defaults(
        documents, slot, F.broadcast(lookup_table), {"shard": F.lit(None)}
    )


def rebalance_by_shard(sharded: DataFrame) -> DataFrame:
    """Repartition rows by shard. Spark splits any shard that is too large for one task."""
    return sharded.hint("rebalance", "shard")


def write_shards(sharded: DataFrame, output_dir: str) -> DataFrame:
    """Write one Parquet partition ``shard=N`` per non-empty shard, and read the result back."""
    write_output(
        rebalance_by_shard(sharded),
        output_dir,
        "parquet",
        partitionBy="shard",
        compression="zstd",
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )


def _iter_preferred_slots(shard: int, size: int) -> Iterator[int]:
    """Iterate over all slots, using an offset and stride derived only from the shard id."""
    seed = int.from_bytes(hashlib.sha256(str(shard).encode()).digest())
    offset = seed % size
    stride = seed // size % (size - 1) + 1
    return ((offset + rank * stride) % size for rank in range(size))
