"""Word shingle sets and their MinHash sketches.

Text is split on ASCII whitespace, with A-Z lowercased. A shingle is a sequence of consecutive
words, stored as a 64-bit hash. A text with fewer words than the shingle width yields one shingle.
Null texts and texts without words yield none.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from threadmood.llm.batches import (
    GOLDEN_GAMMA,
    Words,
    to_list_array,
    lengths_to_offsets,
    generate_random_uint64,
    positions_in_runs,
    mix64,
    iter_batch_slices,
    sum_runs,
)

_SKETCH_SCHEMA = (
    "struct<n_shingles bigint, set_high bigint, set_low bigint, halves array<bigint>>"
)


def shingle_set(text: Column, width: int) -> Column:
    """Return the distinct shingle hashes of each text."""

    @F.arrow_udf("array<bigint>")
    def shingle_set(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_list_array(*_compute_shingle_sets(texts[chunk], width))
                for chunk in iter_batch_slices(texts)
            ]
        )

    return shingle_set(text)


def sketch(
    text: Column, width: int, n_half_bands: int, minhashes_per_half_band: int
) -> Column:
    """Return a struct of ``n_shingles``, a 128-bit set hash in two fields, and ``halves``.

    Each element of ``halves`` hashes one half-band of MinHash values. Two sets match on a half-band
    with probability equal to their Jaccard similarity to the power ``minhashes_per_half_band``.
    """
    seeds = generate_random_uint64(np.arange(n_half_bands), minhashes_per_half_band)

    def sketch_slice(texts: pa.Array) -> pa.Array:
        shingles, sizes = _compute_shingle_sets(texts, width)
        set_hashes = [
            sum_runs(hashes, sizes).view(np.int64)
            for hashes in (shingles, mix64(shingles))
        ]
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        shingles32 = shingles.astype(np.uint32)
        half_bands = np.zeros((len(texts), n_half_bands), np.uint64)
        permuted = np.empty_like(shingles32)
        for half_band, half_band_seeds in enumerate(seeds):
            key = np.zeros(len(starts), np.uint64)
            for seed in half_band_seeds:
                np.multiply(shingles32, seed.astype(np.uint32) | 1, out=permuted)
                permuted ^= np.uint32(seed >> np.uint64(32))
                key = mix64(key + seed + np.minimum.reduceat(permuted, starts))
            half_bands[sizes > 0, half_band] = key
        field_names = ["n_shingles", "set_high", "set_low", "halves"]
        return pa.StructArray.from_arrays(
            [sizes, *set_hashes, to_list_array(half_bands)], field_names
        )

    @F.arrow_udf(_SKETCH_SCHEMA)
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [sketch_slice(texts[chunk]) for chunk in iter_batch_slices(texts, 1 << 19)]
        )

    return sketch(text)


def _compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingles, and the shingle count per text."""
    words = Words.of(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text's only shingle includes no words from the next.
    word_rows = words.rows()
    padded = np.zeros(len(word_rows) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(word_rows)) + width * word_rows] = words.hashes()
    window_hashes = padded[:-width].copy()
    for offset in range(1, width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[offset : offset - width]

    counts = np.where(words.per_text > 0, np.maximum(words.per_text - width + 1, 1), 0)
    shingle_rows = np.repeat(np.arange(len(texts)), counts)
    shingles = mix64(
        window_hashes[
            lengths_to_offsets(words.per_text + width)[shingle_rows]
            + positions_in_runs(counts)
        ]
    )
    is_first = ~pd.Index(shingles + shingle_rows.astype(np.uint64)).duplicated()
    return shingles[is_first], np.bincount(shingle_rows[is_first], minlength=len(texts))
