"""Vectorized n-gram extraction from Arrow batches of parsed text. Runs inside Spark tasks.

Spark can build n-grams with higher-order functions, but it interprets those element by element,
which makes scoring several times slower.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadmood.functions.text import BOUNDARY_PUNCTUATION

# Separator between the tokens of a bigram or trigram.
JOINER = "_"

# N-grams use tens of times the memory of their source text, and a Python worker retains its peak
# allocation. Batches are therefore processed in chunks of roughly this many bytes of text.
PIECE_BYTES = 1 << 18
# Looking up one term from a list uses roughly as much memory as this many bytes of text.
_TERM_BYTES = 4


class FlattenedLists(NamedTuple):
    """The flattened list elements of a batch, each paired with its parent row index."""

    rows: np.ndarray
    values: pa.Array

    @staticmethod
    def of(lists: pa.Array) -> FlattenedLists:
        return FlattenedLists(pc.list_parent_indices(lists).to_numpy(), lists.flatten())

    @staticmethod
    def concatenate(parts: Iterable[FlattenedLists]) -> FlattenedLists:
        rows, values = zip(*parts)
        return FlattenedLists(np.concatenate(rows), pa.concat_arrays(values))

    def where(self, keep: np.ndarray | pa.Array) -> FlattenedLists:
        indices = np.flatnonzero(keep)
        return FlattenedLists(self.rows[indices], self.values.take(indices))

    def encoded(self) -> tuple[FlattenedLists, pa.Array]:
        """Dictionary-encode the values and return the encoded elements and the dictionary."""
        encoded = self.values.dictionary_encode()
        return FlattenedLists(self.rows, encoded.indices), encoded.dictionary

    def distinct(self) -> FlattenedLists:
        """Deduplicate within each row and sort by row and value. Values must be integer codes."""
        pairs = np.sort(self.rows << 32 | self.values.to_numpy())
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        return FlattenedLists(pairs >> 32, pa.array(pairs.astype(np.int32)))

    def totals(self, row_weights: pa.Array) -> np.ndarray:
        """Sum the integer weight of each element's parent row, grouped by code."""
        return np.bincount(self.values, row_weights.to_numpy()[self.rows]).astype(
            np.int64
        )

    def nest(self, batch: pa.Array) -> pa.Array:
        """Rebuild one list per batch row, preserving null rows. Elements must be in row order."""
        offsets = np.zeros(len(batch) + 1, np.int32)
        np.cumsum(np.bincount(self.rows, minlength=len(batch)), out=offsets[1:])
        return pa.ListArray.from_arrays(offsets, self.values, mask=batch.is_null())


class TokenBatch:
    """The tokens of a batch of parsed texts, with masks for n-gram start positions."""

    def __init__(self, parsed: pa.Array):
        self._rows, self.values = FlattenedLists.of(
            pc.split_pattern(parsed.cast(pa.string()), " ")
        )
        self._has_text = np.asarray(parsed.is_valid())
        is_word = ~np.asarray(
            pc.is_in(self.values, pa.array(["", *BOUNDARY_PUNCTUATION]))
        )
        starts_bigram = is_word[:-1] & is_word[1:] & (self._rows[:-1] == self._rows[1:])
        self._opens = is_word, starts_bigram, starts_bigram[:-1] & starts_bigram[1:]

    def unigrams(self) -> FlattenedLists:
        """Return the non-empty tokens in text order, excluding boundary punctuation."""
        return FlattenedLists(self._rows, self.values).where(self._opens[0])

    def ngrams(self) -> list[FlattenedLists]:
        """Return the unigrams, bigrams and trigrams, each in text order."""
        return self.combine(
            self.values, lambda a, b: pc.binary_join_element_wise(a, b, JOINER)
        )

    def terms(self) -> FlattenedLists:
        """Return all terms. Order is preserved within each row, but rows are interleaved."""
        return self.as_terms(self.ngrams(), pa.scalar(""))

    def combine(self, values: pa.Array, join: Callable) -> list[FlattenedLists]:
        """Build n-grams from one value per token by applying ``join`` to adjacent values."""
        bigrams = join(values[:-1], values[1:])
        trigrams = join(bigrams[:-1], values[2:])
        return [
            FlattenedLists(
                self._rows[np.flatnonzero(start_mask)], joined.filter(start_mask)
            )
            for joined, start_mask in zip((values, bigrams, trigrams), self._opens)
        ]

    def as_terms(
        self, ngrams: list[FlattenedLists], fill_value: pa.Scalar
    ) -> FlattenedLists:
        """Concatenate the three n-gram lists, using ``fill_value`` where a text's list is empty."""
        parts = []
        for items in ngrams:
            is_missing = self._has_text.copy()
            is_missing[items.rows] = False
            parts += [
                items,
                FlattenedLists(
                    np.flatnonzero(is_missing), pa.repeat(fill_value, is_missing.sum())
                ),
            ]
        return FlattenedLists.concatenate(parts)


def slice_batch(batch: pa.Array) -> list[slice]:
    """Return row slices that chunk a batch of texts or term lists. An empty batch has one slice."""
    if pa.types.is_nested(batch.type):
        sizes = pc.multiply(pc.list_value_length(batch), _TERM_BYTES)
    else:
        sizes = pc.binary_length(batch)
    cumulative_bytes = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(cumulative_bytes // PIECE_BYTES)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(batch)])
    ]


def split_by_keys(batch: pa.RecordBatch, keys: Sequence[str]) -> list[pa.RecordBatch]:
    """Group rows by the key columns and return one batch per group."""
    if not keys:
        return [batch]
    indexed = pa.table(
        {"row": np.arange(len(batch))} | {key: batch[key] for key in keys}
    )
    groups = indexed.group_by(keys, use_threads=False).aggregate([("row", "list")])
    return [batch.take(row_indices.values) for row_indices in groups["row_list"]]
