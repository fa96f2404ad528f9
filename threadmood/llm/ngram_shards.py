"""Partition a corpus's n-gram windows into shards that can be counted and scored independently.

A *window* is a token and its preceding words. All of its contexts end in the same word, the
*pivot*, so the windows sharing a pivot contain everything needed for backoff. Each row has a
``shard`` id and packs a few hundred windows, which Spark moves much faster than one row per window.
Columns store raw NumPy bytes because Spark converts array columns element by element at every step.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadmood.llm.batches import to_list_array, lengths_to_offsets, positions_in_runs

# Target number of windows per shard. A pivot is salted if it exceeds a quarter of a shard.
SHARD_WINDOWS = 400_000
_SHARDS_PER_TASK = 2
# Number of shard groups, stored and scored separately to limit peak shuffle data on disk.
PORTIONS = 4
# Maximum rows a task processes at a time, and maximum windows per row.
ROWS_PER_PIECE = 2048
_WINDOWS_PER_ROW = 256

# Padding token for positions before the start of a text. Greater than every codebook id.
NO_WORD = (1 << 20) + 1

# Integers packed in a narrow dtype. Out-of-range values get a sentinel and are stored in ``wide``.
INTEGERS = "struct<narrow: binary, wide: array<bigint>>"
# Narrow dtypes for word ids and for other integers.
WORD, COUNT = np.uint32, np.uint16


class ShardPartitioner:
    """Assign windows to shards, given the counts of the boundary token and the codebook words.

    Each window is a matrix column. Frequent pivots are salted with an adjacent word to reduce skew.
    """

    def __init__(self, counts: np.ndarray, n_tokens: int, size: int):
        self.count = max(1, math.ceil(n_tokens / size))
        self.tasks = math.ceil(self.count / _SHARDS_PER_TASK)
        n_splits = np.maximum(1, -(-4 * counts // size))
        self.parts = np.append(
            n_splits[: np.count_nonzero(n_splits[1:] > 1) + 1], 1
        ).astype(WORD)
        # Count back from the last shard, since the first ones get the most frequent unsalted words.
        self.first_parts = -1 - lengths_to_offsets(self.parts)

    def is_split(self, pivots: np.ndarray) -> np.ndarray:
        return (pivots >= int(self.parts[0] == 1)) & (pivots < len(self.parts) - 1)

    def by_pair(self, windows: np.ndarray) -> np.ndarray:
        """Return shard ids that co-locate windows with the same final bigram."""
        return self._of(windows[-2], windows[-1])

    def by_context(self, windows: np.ndarray) -> np.ndarray:
        """Return shard ids that co-locate windows sharing a context of two or more words."""
        if len(windows) == 2:
            return self.by_pair(windows)
        return self._of(
            windows[-2], np.where(windows[-3] == NO_WORD, windows[-1], windows[-3])
        )

    def lies_apart(self, windows: np.ndarray) -> np.ndarray:
        """Return a mask of windows whose context and final bigram may be in different shards."""
        if len(windows) == 2:
            return np.zeros(windows.shape[1], bool)
        return self.is_split(windows[-2]) & (windows[-3] != NO_WORD)

    def portions(self, windows: np.ndarray) -> np.ndarray:
        """Pack each window's shard group into a byte, with its final bigram's if it may differ."""
        pair_groups = np.full(windows.shape[1], PORTIONS)
        cross_shard_indices = np.flatnonzero(self.lies_apart(windows))
        pair_groups[cross_shard_indices] = _modulo(
            self.by_pair(windows[-2:].take(cross_shard_indices, 1)), PORTIONS
        )
        return (
            pair_groups * PORTIONS + _modulo(self.by_context(windows), PORTIONS)
        ).astype(np.uint8)

    def _of(self, pivots: np.ndarray, adjacent_words: np.ndarray) -> np.ndarray:
        shard_keys = pivots.copy()
        skewed_indices = np.flatnonzero(self.is_split(pivots))
        skewed_pivots = pivots[skewed_indices]
        salt = adjacent_words[skewed_indices].astype(WORD) % self.parts[skewed_pivots]
        shard_keys[skewed_indices] = self.first_parts[skewed_pivots] - salt
        return _modulo(shard_keys, self.count)


def select_shard_group_windows(
    portions: np.ndarray, shard_group: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard group's window indices and the positions of bigram-only entries among them.

    ``portions`` is the output of :meth:`ShardPartitioner.portions`.
    """
    group_masks = [
        _modulo(portions, PORTIONS) == shard_group,
        portions // PORTIONS == shard_group,
    ]
    flat_indices = np.flatnonzero(np.stack(group_masks, axis=1))
    return flat_indices >> 1, np.flatnonzero(flat_indices & 1 == 1)


def append_bigram_windows(windows: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Append the final bigram of each selected window as a separate, padded window."""
    bigrams = windows.take(indices, 1)
    bigrams[:-2] = NO_WORD
    return np.concatenate([windows, bigrams], axis=1)


def run_starts(*arrays: np.ndarray) -> np.ndarray:
    """Return the start index of each run over which all arrays are constant."""
    is_start = np.zeros(len(arrays[0]), bool)
    is_start[:1] = True
    for array in arrays:
        is_start[1:] |= array[1:] != array[:-1]
    return np.flatnonzero(is_start)


def run_lengths(values: np.ndarray) -> np.ndarray:
    """Return the length of each run of equal values."""
    return np.diff(run_starts(values), append=len(values))


def compute_run_ids(starts: np.ndarray, size: int) -> np.ndarray:
    """Return the run id for each of ``size`` positions."""
    increments = np.zeros(size, np.int64)
    increments[starts[1:]] = 1
    return np.cumsum(increments, out=increments)


def argsort_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of non-negative keys and the start of each run in sorted order."""
    index_bits = len(keys).bit_length()
    total_bits = index_bits + int(keys.max(initial=0)).bit_length()
    if total_bits > 63:
        order = np.argsort(keys, kind="stable")
        return order, run_starts(keys[order])
    # Sorting keys with their index packed into the low bits is several times faster than argsort.
    packed = keys.astype(np.int32 if total_bits < 32 else np.int64)
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=packed.dtype)
    packed.sort()
    starts = run_starts(packed >> index_bits)
    packed &= (1 << index_bits) - 1
    return packed.astype(np.int64, copy=False), starts


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack values into an Arrow binary array, with ``lengths[i]`` values in row i."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_bytes(column: pa.Array, kind: type) -> np.ndarray:
    """Decode a column created by :func:`to_binary_array` into a flat array of dtype ``kind``."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    start, stop = np.frombuffer(offsets, np.int64)[
        [column.offset, column.offset + len(column)]
    ]
    return np.frombuffer(data[start:stop], kind)


def pack_integers(values: np.ndarray, lengths: np.ndarray, kind: type) -> pa.Array:
    """Pack 64-bit integers into an ``INTEGERS`` column, with ``lengths[i]`` values in row i."""
    sentinel = np.iinfo(kind).max
    narrow = values.astype(kind)
    overflow_indices = np.flatnonzero(values.view(np.uint64) >= sentinel)
    narrow[overflow_indices] = sentinel
    overflow_counts = np.diff(
        np.searchsorted(overflow_indices, lengths_to_offsets(lengths))
    )
    fields = to_binary_array(narrow, lengths), to_list_array(
        values[overflow_indices], overflow_counts
    )
    return pa.StructArray.from_arrays(fields, ["narrow", "wide"])


def windows_per_row(rows: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(rows["word1"].field("narrow")).to_numpy() // WORD().itemsize


def integer_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} {INTEGERS}" for name in names)


def to_record_batch(
    shard_ids: np.ndarray,
    words: Mapping[str, np.ndarray],
    counts: Mapping[str, np.ndarray],
    **binary_columns: np.ndarray,
) -> pa.RecordBatch:
    """Pack per-window arrays into rows grouped by ``shard``, as ``INTEGERS`` and binary columns."""
    order, shard_starts = argsort_runs(shard_ids)
    n_rows = -(-np.diff(shard_starts, append=len(shard_ids)) // _WINDOWS_PER_ROW)
    row_starts = (
        np.repeat(shard_starts, n_rows) + positions_in_runs(n_rows) * _WINDOWS_PER_ROW
    )
    lengths = np.diff(row_starts, append=len(shard_ids))
    columns = {"shard": shard_ids[order[row_starts]]}
    for arrays, dtype in (words, WORD), (counts, COUNT):
        columns |= {
            name: pack_integers(array[order], lengths, dtype)
            for name, array in arrays.items()
        }
    columns |= {
        name: to_binary_array(array[order], lengths)
        for name, array in binary_columns.items()
    }
    return pa.record_batch(columns)


def to_matrix(rows: list[pa.RecordBatch], names: list[str], kind: type) -> np.ndarray:
    """Unpack the named ``INTEGERS`` columns into a matrix with one row per column."""
    columns = [batch[name] for name in names for batch in rows if len(batch)]
    if not columns:
        return np.empty((len(names), 0), np.int64)
    narrow = np.concatenate(
        [from_bytes(column.field("narrow"), kind) for column in columns]
    )
    wide = np.concatenate(
        [column.field("wide").flatten().to_numpy() for column in columns]
    )
    values = narrow.astype(np.int64)
    values[np.flatnonzero(narrow == np.iinfo(kind).max)] = wide
    return values.reshape(len(names), -1)


def rebatch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``ROWS_PER_PIECE`` rows."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_PIECE):
            yield batch.slice(start, ROWS_PER_PIECE)


def iter_shard_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield an iterator of batches for each shard. The partition must be sorted by shard."""
    shard_batches = rebatch_rows(
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(
            lengths_to_offsets(run_lengths(batch["shard"].to_numpy()))
        )
    )
    return (
        group
        for _, group in groupby(
            shard_batches, lambda shard_batch: shard_batch["shard"][0].as_py()
        )
    )


def _modulo(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``values % divisor`` via scalar division, which is several times faster in NumPy."""
    multiples = values // divisor
    multiples *= divisor
    return np.subtract(values, multiples, out=multiples)
