"""Count the n-grams in a corpus.

Text is split on ASCII whitespace, with A-Z lowercased. A single *boundary* token terminates each
text and also serves as the context of its first word. A word is encoded as a negative 64-bit hash,
or as a small positive id if it is in the *codebook* of frequent words. The codebook only improves
compression and lookup locality: words outside it are counted the same way.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.llm.batches import (
    Words,
    to_list_array,
    lengths_to_offsets,
    iter_batch_slices,
)
from threadmood.llm.ngram_shards import (
    COUNT,
    NO_WORD,
    WORD,
    ShardPartitioner,
    to_matrix,
    to_record_batch,
    iter_shard_batches,
    integer_columns_ddl,
    run_starts,
    append_bigram_windows,
)

BOUNDARY = 0
# Approximate number of tokens a task processes at a time.
CHUNK_TOKENS = 500_000
# Number of hash ranges. Partial word counts are shuffled as one row per range.
_HASH_RANGES = 4096


class TokenChunk(NamedTuple):
    """The concatenated tokens of one or more complete texts."""

    tokens: np.ndarray

    def lengths(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(np.flatnonzero(self.tokens == BOUNDARY), prepend=-1)

    def windows(self, n: int, indices: np.ndarray | None = None) -> np.ndarray:
        """Return one column per window: a token and up to n - 1 preceding tokens from its text."""
        indices = np.arange(len(self.tokens)) if indices is None else indices
        windows = np.empty((n, len(indices)), np.int64)
        for lag, row in enumerate(windows[::-1]):
            # The chunk's final boundary token wraps around to precede its first text.
            self.tokens.take(indices - lag, out=row, mode="wrap")
        for position in reversed(range(n - 2)):
            next_tokens = windows[position + 1]
            windows[position, (next_tokens == BOUNDARY) | (next_tokens == NO_WORD)] = (
                NO_WORD
            )
        return windows


def word_columns(n: int) -> list[str]:
    return [f"word{position}" for position in range(1, n + 1)]


def ngram_key(word_cols: list[str]) -> dict[str, Column]:
    """Return two columns that identify an n-gram: a sort ``key`` and a ``check`` for collisions.

    Small word ids are bit-packed into the key and need no check. Other n-grams get two hashes,
    which together are far less likely to collide than the hashes of two words.
    """
    bits_per_word = 63 // len(word_cols)
    is_packable = (F.least(*word_cols) >= 0) & (
        F.greatest(*word_cols) < 1 << bits_per_word
    )
    packed_key = reduce(
        lambda acc, word: F.shiftleft(acc, bits_per_word).bitwiseOR(word),
        map(F.col, word_cols),
    )
    return {
        "key": F.when(is_packable, packed_key).otherwise(F.xxhash64(*word_cols)),
        "check": F.when(is_packable, 0).otherwise(
            F.xxhash64(F.lit("check"), *word_cols)
        ),
    }


def encode(hashes: np.ndarray, codebook: pd.Index) -> np.ndarray:
    """Replace hashes found in the codebook with their 1-based ids."""
    indices = codebook.get_indexer(hashes)
    return np.where(indices < 0, hashes, indices + 1)


def iter_token_chunks(
    texts: pa.Array, codebook: pd.Index | None = None
) -> Iterator[tuple[slice, TokenChunk]]:
    """Tokenize a batch of texts and yield (row slice, token chunk) pairs."""
    buffer, start = [], 0
    for row_slice in iter_batch_slices(texts):
        words = Words.of(pc.ascii_lower(texts[row_slice]))
        hashes = (words.hashes() | np.uint64(1 << 63)).view(np.int64)
        token_ids = hashes if codebook is None else encode(hashes, codebook)
        buffer.append(np.insert(token_ids, np.cumsum(words.per_text), BOUNDARY))
        if sum(map(len, buffer)) >= CHUNK_TOKENS or row_slice.stop == len(texts):
            yield slice(start, row_slice.stop), TokenChunk(np.concatenate(buffer))
            buffer, start = [], row_slice.stop


def count_words(texts: DataFrame) -> DataFrame:
    """Return the ``hash`` and ``count`` of each distinct token, including the boundary token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, chunk in iter_token_chunks(batch["text"]):
                hashes, counts = np.unique(chunk.tokens, return_counts=True)
                ranges, lengths = np.unique(
                    hashes // (2**63 // _HASH_RANGES), return_counts=True
                )
                arrays = {
                    "hash": to_list_array(hashes, lengths),
                    "n": to_list_array(counts, lengths),
                }
                yield pa.record_batch({"range": ranges} | arrays)

    partial_counts = texts.mapInArrow(
        count_partition, "range bigint, hash array<bigint>, n array<bigint>"
    )
    word_counts = partial_counts.repartition("range").select(
        "range", F.inline(F.arrays_zip("hash", "n"))
    )
    return (
        word_counts.groupBy("range", "hash")
        .agg(F.sum("n").alias("count"))
        .drop("range")
    )


def encode_rare_words(windows: np.ndarray) -> np.ndarray:
    """Replace rare-word hashes in place with ids above ``NO_WORD``; return the distinct hashes."""
    rare_indices = np.flatnonzero(windows < BOUNDARY)
    codes, hashes = pd.factorize(windows.take(rare_indices))
    windows.put(rare_indices, codes + NO_WORD + 1)
    return hashes


def decode_rare_words(windows: np.ndarray, hashes: np.ndarray) -> None:
    """Restore the hashes replaced by :func:`encode_rare_words`, in place."""
    rare_indices = np.flatnonzero(windows > NO_WORD)
    windows.put(rare_indices, hashes[windows.take(rare_indices) - NO_WORD - 1])


def count_ngrams(
    texts: DataFrame,
    order: int,
    codebook: Broadcast,
    partitioner: ShardPartitioner,
    max_count: int,
) -> DataFrame:
    """Count distinct windows, which contain the n-grams of all orders, and shard them by context.

    Besides the word columns, the result has ``count``, ``pair_count`` (count of the final bigram)
    and ``owns_pair`` (true for one window per bigram). Rows without windows hold ``types``, the
    counts of counts: for each order from 2, how many n-grams have each count up to ``max_count``.

    Chunks are pre-aggregated before the shuffle and shards are merged incrementally, so a task
    holds little more than one shard's distinct windows in memory, regardless of their frequency.
    """
    word_cols = word_columns(order)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, chunk in iter_token_chunks(batch["text"], codebook.value):
                windows, counts = _merge_window_counts(
                    [(chunk.windows(order), np.ones_like(chunk.tokens))]
                )
                yield to_record_batch(
                    partitioner.by_pair(windows),
                    dict(zip(word_cols, windows)),
                    {"count": counts},
                )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_batches in iter_shard_batches(batches):
            buffer, buffer_limit = [], 2 * CHUNK_TOKENS
            for batch in shard_batches:
                (counts,) = to_matrix([batch], ["count"], COUNT)
                buffer.append((to_matrix([batch], word_cols, WORD), counts))
                if sum(len(counts) for _, counts in buffer) > buffer_limit:
                    buffer = [_merge_window_counts(buffer)]
                    buffer_limit = max(buffer_limit, 2 * len(buffer[0][1]))
            count_batch, counts_of_counts = _build_count_batch(
                *_merge_window_counts(buffer), partitioner, max_count
            )
            tables = [
                pa.table(count_batch),
                pa.table(
                    {"shard": count_batch["shard"][:1], "types": [counts_of_counts]}
                ),
            ]
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    schema = "shard bigint, " + integer_columns_ddl([*word_cols, "count"])
    extra_fields = (
        integer_columns_ddl(["pair_count"])
        + ", owns_pair binary, types array<array<bigint>>"
    )
    partial_counts = texts.mapInArrow(count_partition, schema).repartition(
        partitioner.tasks, "shard"
    )
    return partial_counts.sortWithinPartitions("shard").mapInArrow(
        merge_partition, f"{schema}, {extra_fields}"
    )


def _merge_window_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts per distinct window, sorted by pivot, last word, then the rest right to left."""
    windows, counts = map(np.hstack, zip(*partial_counts))
    hashes = encode_rare_words(windows)
    base = NO_WORD + 1 + len(hashes)
    positions = [-1, *reversed(range(len(windows) - 2))]
    # Pack each window into an integer, one digit per word. Re-encode prefixes to avoid overflow.
    keys, prefixes = windows[-2], {}
    for position in positions:
        if (int(keys.max()) + 1) * base >= 1 << 63:
            prefixes[position], keys = np.unique(keys, return_inverse=True)
        keys *= base
        keys += windows[position]
    unique_keys, totals = np.unique(keys, return_counts=True)
    repeated_indices = np.flatnonzero(counts > 1)
    np.add.at(
        totals,
        np.searchsorted(unique_keys, keys[repeated_indices]),
        counts[repeated_indices] - 1,
    )

    windows = np.empty((len(windows), len(unique_keys)), np.int64)
    for position in reversed(positions):
        prefix_keys = unique_keys // base
        np.subtract(unique_keys, prefix_keys * base, out=windows[position])
        unique_keys = (
            prefixes[position][prefix_keys] if position in prefixes else prefix_keys
        )
    windows[-2] = unique_keys
    decode_rare_words(windows, hashes)
    return windows, totals


def _build_count_batch(
    windows: np.ndarray,
    counts: np.ndarray,
    partitioner: ShardPartitioner,
    max_count: int,
) -> tuple[pa.RecordBatch, list[list[int]]]:
    """Build the output rows and ``types`` for :func:`count_ngrams`.

    ``windows`` must be sorted and include every window for each final bigram it contains.
    """
    cumulative_counts = lengths_to_offsets(counts)
    counts_of_counts = []
    for n in range(2, len(windows) + 1):
        starts = run_starts(*windows[-n:])
        ngram_counts = np.diff(cumulative_counts[starts], append=cumulative_counts[-1])
        clipped_counts = np.minimum(ngram_counts, max_count + 1) * (
            windows[-n, starts] != NO_WORD
        )
        counts_of_counts.append(
            [0, *np.bincount(clipped_counts, minlength=max_count + 2)[1:-1].tolist()]
        )
        if n == 2:
            pair_starts = starts
            pair_counts = np.repeat(ngram_counts, np.diff(starts, append=len(counts)))

    cross_shard_starts = pair_starts[partitioner.lies_apart(windows)[pair_starts]]
    owns_pair = np.repeat([False, True], [len(counts), len(cross_shard_starts)])
    owns_pair[pair_starts], owns_pair[cross_shard_starts] = True, False
    windows = append_bigram_windows(windows, cross_shard_starts)
    word_arrays = dict(zip(word_columns(len(windows)), windows))
    count_arrays = {
        "count": np.append(counts, pair_counts[cross_shard_starts]),
        "pair_count": np.append(pair_counts, pair_counts[cross_shard_starts]),
    }
    return (
        to_record_batch(
            partitioner.by_context(windows),
            word_arrays,
            count_arrays,
            owns_pair=owns_pair,
        ),
        counts_of_counts,
    )
