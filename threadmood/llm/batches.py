"""Vectorised helpers for Arrow text batches, shared by operators that run NumPy on executors."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bounds memory use: intermediate arrays are tens of times the slice size, regardless of batch size.
SLICE_BYTES = 1 << 20
# Number of integers per block, small enough to stay in the CPU cache across several passes.
_CACHED_VALUES = 1 << 14

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = values.astype(np.uint64, order="C")
    for start in range(0, values.size, _CACHED_VALUES):
        block = values.reshape(-1)[start : start + _CACHED_VALUES]
        for shift, multiplier in zip((30, 27), _MULTIPLIERS):
            block ^= block >> np.uint64(shift)
            block *= multiplier
        block ^= block >> np.uint64(31)
    return values


def generate_random_uint64(keys: np.ndarray, count: int) -> np.ndarray:
    """Generate ``count`` pseudorandom 64-bit integers per key, reproducible across machines."""
    return mix64(
        mix64(keys)[:, None] + GOLDEN_GAMMA * np.arange(1, count + 1, dtype=np.uint64)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each element within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each run of values. Empty runs sum to zero."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty]
    )
    return sums


def iter_batch_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 4096
) -> Iterator[slice]:
    """Yield row slices within the byte and row limits. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        stop = int(np.clip(byte_limit_stop, start + 1, start + max_rows))
        yield slice(start, stop)
        start = stop


def encode_utf8(texts: pa.Array, separator: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Append the separator to each text and return the concatenated bytes and text offsets."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", separator
    )
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    return np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(
        data.tobytes().decode(errors="replace").encode("utf-32-le"), "<u4"
    )


class Words(NamedTuple):
    """The words in a batch of texts, stored as byte ranges. Null texts have no words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, offsets = encode_utf8(texts, " ")
        in_word = (data != 32) & ((data < 9) | (data > 13))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining_bytes = ends - starts
            content = (
                uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(
                mix64(content) + GOLDEN_GAMMA * remaining_bytes.astype(np.uint64)
            )

        hashes = hash_blocks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        extra_blocks = (self.ends[long_words] - self.starts[long_words] - 1) // 8
        starts = np.repeat(self.starts[long_words], extra_blocks) + 8 * (
            positions_in_runs(extra_blocks) + 1
        )
        hashes[long_words] += sum_runs(
            hash_blocks(starts, np.repeat(self.ends[long_words], extra_blocks)),
            extra_blocks,
        )
        return hashes

    def rows(self) -> np.ndarray:
        """Return the row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)


def to_list_array(
    values: np.ndarray, lengths: np.ndarray | None = None
) -> pa.ListArray:
    """Convert runs of values or matrix rows to a list array, reinterpreting uint64 as int64."""
    if lengths is None:
        lengths = np.full(len(values), values.shape[1])
    flat = values.ravel()
    flat = flat.view(np.int64) if flat.dtype == np.uint64 else flat
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths).astype(np.int32), flat)
