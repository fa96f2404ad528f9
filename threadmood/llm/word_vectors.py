"""Word vectors by random indexing (Kanerva, Kristofersson and Holst, 2000), pooled per text.

Every word type and word shape feature has a sparse random *index vector*. A word vector has two
halves. The first is the context vector: the sum of the index vectors of adjacent words, over all
occurrences in the training texts. The second is the sum of the index vectors of the word's shape
features: the classes of its first, second and last byte, its length, and whether it repeats earlier
words. Out-of-vocabulary words share one type per shape (combination of feature values).
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.llm.batches import (
    GOLDEN_GAMMA,
    Words,
    to_list_array,
    generate_random_uint64,
    positions_in_runs,
    iter_batch_slices,
)

HALF_DIMENSIONS = 64
VOCABULARY_SIZE = 2048
_NONZERO_ENTRIES = 8

# Lowercase, uppercase, digits, prose punctuation and non-ASCII bytes. All other bytes are class 0.
_CLASS_MEMBERS = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b""".,;:?'"()-""",
    bytes(range(128, 256)),
)
_BYTE_CLASS = np.array(
    [
        sum(i for i, members in enumerate(_CLASS_MEMBERS, 1) if byte in members)
        for byte in range(256)
    ]
)
# Cardinality of each shape feature: three byte classes, the log2 length bucket and the repeat type.
_SHAPE_FEATURE_CARDINALITIES = (6, 6, 6, 6, 3)
_NUM_SHAPES = math.prod(_SHAPE_FEATURE_CARDINALITIES)


@dataclass(frozen=True)
class WordVectors:
    """Vocabulary hashes and context vectors, with rows for shapes first, then vocabulary words."""

    vocabulary: np.ndarray
    contexts: np.ndarray

    def pool(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sum of the word vectors and the word count for each text."""
        vocabulary = pd.Index(self.vocabulary)
        shape_vectors = _build_shape_vectors()
        sums = np.zeros((len(texts), 2 * HALF_DIMENSIONS))
        n_words = np.zeros(len(texts), np.int64)
        for chunk in iter_batch_slices(texts, max_rows=256):
            words = Words.of(texts[chunk])
            type_ids, shape_ids = _get_type_and_shape_ids(words, vocabulary)
            halves = _sum_pool_vectors(
                self.contexts, type_ids, words
            ), _sum_pool_vectors(shape_vectors, shape_ids, words)
            sums[chunk], n_words[chunk] = np.hstack(halves), words.per_text
        return sums, n_words


def fit_word_vectors(
    texts: DataFrame, vocabulary_size: int = VOCABULARY_SIZE
) -> WordVectors:
    """Build a vocabulary of the most frequent words in ``text``, and a context vector per type."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_batch_slices(batch["text"], 4 << 20):
                hashes = Words.of(batch["text"][chunk]).hashes()
                unique_hashes, counts = np.unique(hashes, return_counts=True)
                yield pa.record_batch(
                    {"word": unique_hashes.view(np.int64), "n": counts}
                )

    by_word = texts.mapInArrow(count_words, "word bigint, n bigint").groupBy("word")
    top_words_df = (
        by_word.agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "word")
        .limit(vocabulary_size)
    )
    vocabulary = top_words_df.toArrow()["word"].to_numpy().view(np.uint64)
    n_types = _NUM_SHAPES + len(vocabulary)

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary_index, (dims, signs) = pd.Index(vocabulary), _sparse_index_entries(
            np.arange(n_types)
        )
        sums = np.zeros(n_types * HALF_DIMENSIONS)
        for batch in batches:
            for chunk in iter_batch_slices(batch["text"], 4 << 20):
                words = Words.of(batch["text"][chunk])
                type_ids, _ = _get_type_and_shape_ids(words, vocabulary_index)
                bigrams = (type_ids[:-1] * n_types + type_ids[1:])[
                    np.diff(words.rows()) == 0
                ]
                unique_bigrams, counts = np.unique(bigrams, return_counts=True)
                left, right = np.divmod(unique_bigrams, n_types)
                # Rotate the neighbour's index vector to encode whether it is on the left or right.
                for word, neighbour, rotation in (left, right, 1), (right, left, -1):
                    rotated = (dims[neighbour] + rotation) % HALF_DIMENSIONS
                    flat_indices = word[:, None] * HALF_DIMENSIONS + rotated
                    increments = signs[neighbour]
                    sums += np.bincount(
                        flat_indices.ravel(),
                        (increments * counts[:, None]).ravel(),
                        len(sums),
                    )
        sums = sums.reshape(n_types, -1).astype(np.int64)
        nonzero_types = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            {"type": nonzero_types, "vector": to_list_array(sums[nonzero_types])}
        )

    vector_sum = F.array(
        *(F.sum(F.col("vector")[dim]) for dim in range(HALF_DIMENSIONS))
    )
    partial_sums_df = texts.mapInArrow(
        sum_contexts, "type bigint, vector array<bigint>"
    )
    context_sums = (
        partial_sums_df.groupBy("type").agg(vector_sum.alias("vector")).toArrow()
    )
    contexts = np.zeros((n_types, HALF_DIMENSIONS))
    vectors = context_sums["vector"].combine_chunks().flatten().to_numpy()
    contexts[context_sums["type"].to_numpy()] = vectors.reshape(-1, HALF_DIMENSIONS)
    norms = np.linalg.norm(contexts, axis=1, keepdims=True)
    return WordVectors(vocabulary, contexts / np.maximum(norms, 1))


def _get_type_and_shape_ids(
    words: Words, vocabulary: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's type ID (its row in the context matrix) and shape ID."""
    hashes = words.hashes()
    position = positions_in_runs(words.per_text)
    prev_hashes = np.roll(hashes, 1)
    trigram_hashes = (
        np.roll(hashes, 2) * GOLDEN_GAMMA + prev_hashes
    ) * GOLDEN_GAMMA + hashes
    repeats_trigram = position > 1
    trigram_keys = trigram_hashes + words.rows().astype(np.uint64)
    repeats_trigram[position > 1] = pd.Index(trigram_keys[position > 1]).duplicated()
    repeats_word = (hashes == prev_hashes) & (position > 0)
    shape_features = (
        _BYTE_CLASS[words.data[words.starts]],
        _BYTE_CLASS[words.data[np.minimum(words.starts + 1, words.ends - 1)]],
        _BYTE_CLASS[words.data[words.ends - 1]],
        np.frexp(np.minimum(words.ends - words.starts, 32))[1] - 1,
        np.where(repeats_word, 2, repeats_trigram),
    )
    shape_ids = np.ravel_multi_index(shape_features, _SHAPE_FEATURE_CARDINALITIES)
    word_ids = vocabulary.get_indexer(hashes)
    return np.where(word_ids < 0, shape_ids, _NUM_SHAPES + word_ids), shape_ids


def _sparse_index_entries(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the dimensions and signs of the nonzero entries in each key's index vector."""
    random_ints = (
        generate_random_uint64(keys, _NONZERO_ENTRIES) >> np.uint64(32)
    ).astype(np.int64)
    return random_ints // 2 % HALF_DIMENSIONS, random_ints % 2 * 2 - 1


def _build_shape_vectors() -> np.ndarray:
    """Build each shape's vector as the scaled sum of its features' index vectors."""
    vectors = np.zeros((_NUM_SHAPES, HALF_DIMENSIONS))
    shape_ids = np.arange(_NUM_SHAPES)
    for feature_index, values in enumerate(
        np.unravel_index(shape_ids, _SHAPE_FEATURE_CARDINALITIES)
    ):
        dims, signs = _sparse_index_entries(
            feature_index * max(_SHAPE_FEATURE_CARDINALITIES) + values
        )
        np.add.at(vectors, (shape_ids[:, None], dims), signs)
    return vectors / math.sqrt(len(_SHAPE_FEATURE_CARDINALITIES) * _NONZERO_ENTRIES)


def _sum_pool_vectors(
    embeddings: np.ndarray, ids: np.ndarray, words: Words
) -> np.ndarray:
    """Look up each word's embedding by ID and sum the embeddings per text."""
    size = len(words.per_text) * len(embeddings)
    counts = np.bincount(words.rows() * len(embeddings) + ids, minlength=size)
    return counts.reshape(-1, len(embeddings)).astype(float) @ embeddings
