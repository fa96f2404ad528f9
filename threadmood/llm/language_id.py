"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. An n-gram is encoded by binding its letters: each
vector is rotated by the letter's position, and the results are multiplied elementwise. A text's
profile is the sum (bundle) of its n-gram vectors, and a language's prototype is the sum of its
training profiles. The prediction is the language whose prototype has the highest cosine similarity
to the text's profile.

Texts are lower-cased, and each run of non-letters is treated as one space. An n-gram that occurs c
times in a text has weight 1 + floor(log2 c), so heavily repeated words do not dominate the profile.
Vectors derive from code points alone, so any script is supported and no vocabulary is stored.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.llm.batches import (
    to_list_array,
    decode_code_points,
    generate_random_uint64,
    iter_batch_slices,
    encode_utf8,
)
from threadmood.llm.columns import with_struct_fields
from threadmood.runtime import collect_if_small, ensure_min_parallelism

UNDETERMINED = "und"
# Prototypes are broadcast, at four bytes per language and dimension.
MAX_LANGUAGES = 4096

_NGRAM_SIZE = 3
# Maximum number of texts and n-grams per matrix multiplication.
_TEXTS_AT_ONCE, _GRAMS_AT_ONCE = 128, 1024


@dataclass(frozen=True)
class LanguagePrototypes:
    """The learned languages in code point order, and a unit vector for each."""

    languages: list[str]
    vectors: np.ndarray


def fit_prototypes(documents: DataFrame, dimensions: int = 2048) -> LanguagePrototypes:
    """Fit one prototype per ``lang`` by summing the profiles of its texts.

    Each task emits one integer vector per language, so the sums are exact. Rows with a null
    language or no letters are ignored. Duplicate rows are counted each time.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("The dimensions must be a positive multiple of 64.")

    def sum_profiles_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"]):
                languages = batch["lang"][row_slice].dictionary_encode()
                profiles = compute_profiles(
                    batch["text"][row_slice], dimensions, languages.indices.to_numpy()
                )
                for language, vector in zip(languages.dictionary.to_pylist(), profiles):
                    sums[language] = sums.get(language, 0) + vector.astype(np.int64)
        if sums:
            vectors = to_list_array(np.stack(list(sums.values())))
            yield pa.record_batch({"lang": list(sums), "vector": vectors})

    labelled_df = ensure_min_parallelism(
        documents.where(F.col("lang").isNotNull()).select("lang", "text")
    )
    totals_df = (
        labelled_df.mapInArrow(
            sum_profiles_by_language, "lang string, vector array<bigint>"
        )
        .select("lang", F.posexplode("vector").alias("axis", "value"))
        .groupBy("lang", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
                "vector"
            )
        )
        .where(F.exists("vector", lambda value: value != 0))
    )
    totals = collect_if_small(totals_df, MAX_LANGUAGES)
    if totals is None:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    totals = totals.sort_by("lang")
    vectors = (
        totals["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
    )
    return LanguagePrototypes(
        totals["lang"].to_pylist(), _l2_normalise(vectors).astype(np.float32)
    )


def identify_language(
    documents: DataFrame, prototypes: LanguagePrototypes
) -> DataFrame:
    """Add ``lang_pred`` and its cosine similarity ``score`` (0 to 1), without a shuffle.

    Predictions depend only on the text, so duplicate rows get identical results. The result is
    ``und`` with score 0 if the text is null or has no letters, or if there are no prototypes. Ties
    resolve to the first language by name.
    """
    broadcast_vectors = documents.sparkSession.sparkContext.broadcast(
        prototypes.vectors
    )
    labels = [*prototypes.languages, UNDETERMINED]

    @F.arrow_udf("struct<lang_pred string, score double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        vectors = broadcast_vectors.value
        label_ids = np.full(len(texts), len(vectors))
        scores = np.zeros(len(texts))
        for row_slice in (
            iter_batch_slices(texts, max_rows=_TEXTS_AT_ONCE) if len(vectors) else ()
        ):
            profiles = _l2_normalise(
                compute_profiles(texts[row_slice], vectors.shape[1])
            )
            # Round for determinism: the last digits of a matrix product depend on the other rows.
            cosines = (profiles @ vectors.T).round(9)
            label_ids[row_slice] = np.where(
                profiles.any(axis=1), cosines.argmax(axis=1), len(vectors)
            )
            scores[row_slice] = cosines.max(axis=1).clip(0, 1)
        columns = [pa.array(labels).take(label_ids), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return with_struct_fields(
        ensure_min_parallelism(documents), predict_language("text")
    )


def compute_profiles(
    texts: pa.Array, dimensions: int, group_ids: np.ndarray | None = None
) -> np.ndarray:
    """Sum the weighted n-gram vectors per text, or per group if ``group_ids`` is given."""
    row_ids, ngram_ids, weights, ngram_letters = _extract_weighted_ngrams(texts)
    n_profiles = len(texts) if group_ids is None else group_ids.max() + 1
    row_ids = row_ids if group_ids is None else group_ids[row_ids]
    letters, ngram_letters = np.unique(ngram_letters, return_inverse=True)
    # A set bit represents -1, so binding is XOR. Vectors are rotated by whole bytes.
    letter_bits = (
        generate_random_uint64(letters, dimensions // 64).astype("<u8").view(np.uint8)
    )
    rotated = [
        np.roll(letter_bits, _NGRAM_SIZE - 1 - pos, axis=1)
        for pos in range(_NGRAM_SIZE)
    ]

    profiles = np.zeros((n_profiles, dimensions))
    for start in range(0, len(ngram_letters), _GRAMS_AT_ONCE):
        block = ngram_letters[start : start + _GRAMS_AT_ONCE]
        ngram_bits = np.bitwise_xor.reduce(
            [rotated[pos][block[:, pos]] for pos in range(_NGRAM_SIZE)]
        )
        block_slice = slice(*np.searchsorted(ngram_ids, [start, start + len(block)]))
        flat_indices = (
            row_ids[block_slice] * len(block) + ngram_ids[block_slice] - start
        )
        counts = np.bincount(
            flat_indices, weights[block_slice], n_profiles * len(block)
        ).reshape(n_profiles, -1)
        negative_counts = counts.astype(np.float32) @ np.unpackbits(
            ngram_bits, axis=1
        ).astype(np.float32)
        profiles += counts.sum(axis=1, keepdims=True) - 2 * negative_counts
    return profiles


def _extract_weighted_ngrams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return row ids, n-gram ids and weights, sorted by n-gram id, plus each n-gram's letters."""
    data, offsets = encode_utf8(texts, " ")
    decoded_texts = [
        decode_code_points(data[start:end]) for start, end in zip(offsets, offsets[1:])
    ]
    code_points = np.concatenate(decoded_texts)
    row_ids = np.repeat(np.arange(len(texts)), [len(text) for text in decoded_texts])

    # Assign batch-local letter ids. Every text ends in a space, so the space always gets id 0.
    distinct_codes = np.flatnonzero(np.bincount(code_points))
    normalised_codes = [
        ord(chr(code).lower()[0]) if chr(code).isalpha() else 32
        for code in distinct_codes
    ]
    alphabet, letter_ids = np.unique(normalised_codes, return_inverse=True)
    letter_id_by_code = np.zeros(distinct_codes[-1] + 1, np.int64)
    letter_id_by_code[distinct_codes] = letter_ids
    letters = np.concatenate([[0], letter_id_by_code[code_points], [0]])

    # One n-gram is centred on each letter, so no n-gram spans two words or texts.
    centres = np.flatnonzero(letters)
    ngram_keys = (letters[centres - 1] * len(alphabet) + letters[centres]) * len(
        alphabet
    )
    flat_indices = (ngram_keys + letters[centres + 1]) * len(texts) + row_ids[
        centres - 1
    ]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    ngram_keys, row_ids = np.divmod(flat_indices, len(texts))
    is_new = np.diff(ngram_keys, prepend=-1) > 0
    ngram_letters = np.stack(
        np.unravel_index(ngram_keys[is_new], (len(alphabet),) * _NGRAM_SIZE), axis=1
    )
    return row_ids, np.cumsum(is_new) - 1, np.frexp(counts)[1], alphabet[ngram_letters]


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
