"""Vocabulary lookups that map comments to term indices, weight sums or ML vectors."""

from collections.abc import Iterator, Mapping
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from threadmood.functions.batches import JOINER, FlattenedLists, TokenBatch, slice_batch

# Large enough for three full, disjoint vocabularies while term keys still fit in 64 bits.
MAX_LEXICON_TERMS = 3 * 2**18


class Lexicon:
    """A size-limited vocabulary of distinct terms, backed by a broadcast :class:`TermIndex`.

    The lookup methods accept a column of parsed text or of precomputed term arrays.
    """

    def __init__(self, terms: pa.Array):
        if len(terms) > MAX_LEXICON_TERMS:
            raise ValueError(f"A lexicon holds at most {MAX_LEXICON_TERMS} terms.")
        self.terms = terms.cast(pa.string())
        self._index = TermIndex(self.terms)
        # Bind to the index so that serializing this method for a task does not include the terms.
        self.find = self._index.find

    def __len__(self) -> int:
        return len(self.terms)

    def positions(self, text: Column) -> Column:
        """Return the sorted vocabulary indices of the distinct terms in a text."""
        index = self._shared_index

        @F.arrow_udf("array<int>")
        def positions_udf(batch: pa.Array) -> pa.Array:
            return index.value.find(batch).nest(batch)

        return positions_udf(text)

    def spell(self, positions: Column) -> Column:
        """Map an array of vocabulary indices back to terms."""
        terms = _broadcast_value(self.terms)

        @F.arrow_udf("array<string>")
        def lookup_terms_udf(batch: pa.Array) -> pa.Array:
            rows, indices = FlattenedLists.of(batch)
            return FlattenedLists(rows, terms.value.take(indices)).nest(batch)

        return lookup_terms_udf(positions)

    def weight_sums(self, text: Column, weights: Mapping[str, np.ndarray]) -> Column:
        """Return a struct with the sum of each named weight vector over a text's distinct terms."""
        index = self._shared_index
        names = list(weights)
        vectors = _broadcast_value(list(weights.values()))

        @F.arrow_udf(f"struct<{', '.join(f'{name} double' for name in names)}>")
        def weight_sums_udf(batch: pa.Array) -> pa.Array:
            sums = np.zeros((len(names), len(batch)))
            for rows, positions in index.value.find_in_pieces(batch):
                for total, vector in zip(sums, vectors.value):
                    total += np.bincount(rows, vector[positions], len(batch))
            return pa.StructArray.from_arrays(list(sums), names)

        return weight_sums_udf(text)

    def presence_vector(self, text: Column) -> Column:
        """Return a sparse binary ML vector with 1 for each term present in a text."""
        index, size = self._shared_index, len(self)

        @F.arrow_udf(VectorUDT())
        def presence_vector_udf(batch: pa.Array) -> pa.Array:
            return _to_presence_vectors(index.value.find(batch), batch, size)

        return presence_vector_udf(text)

    @cached_property
    def _shared_index(self) -> Broadcast:
        return _broadcast_value(self._index)


class TermIndex:
    """An index that lets tasks look up distinct terms without storing the full term strings.

    Each word gets an integer ID, and a term's key uses the IDs of its words as digits.
    The keys of a comment's n-grams can then be computed arithmetically from its tokens,
    without building the n-gram strings.
    """

    def __init__(self, terms: pa.Array):
        self._words = _split_terms(terms).flatten().unique()
        self._base = np.uint64(len(self._words) + 2)
        self._keys = pd.Index(self._keys_of(terms))
        self._blank_key = self._keys_of(pa.array([""]))[0]

    def find(self, batch: pa.Array) -> FlattenedLists:
        """Return the sorted, distinct vocabulary indices of the terms in each row of a batch."""
        return FlattenedLists.concatenate(self.find_in_pieces(batch))

    def find_in_pieces(self, batch: pa.Array) -> Iterator[FlattenedLists]:
        """Yield the results of :meth:`find` in chunks of whole rows."""
        extract_keys = (
            self._keys_in_lists if pa.types.is_nested(batch.type) else self._keys_in
        )
        for row_slice in slice_batch(batch):
            # Copy the slice because Arrow's if_else corrupts the strings of a sliced array.
            rows, keys = extract_keys(pa.concat_arrays([batch[row_slice]]))
            yield _distinct_term_matches(
                row_slice.start + rows, self._keys.get_indexer(keys.to_numpy())
            )

    def _keys_in_lists(self, term_lists: pa.Array) -> FlattenedLists:
        flattened = FlattenedLists.of(term_lists)
        rows, terms = (
            flattened.where(flattened.values.is_valid())
            if flattened.values.null_count
            else flattened
        )
        return FlattenedLists(rows, self._keys_of(terms.cast(pa.string())))

    def _keys_in(self, parsed: pa.Array) -> FlattenedLists:
        # The token "a_b" is the same term as the bigram of "a b". For the few texts with such
        # tokens, build the n-gram strings and encode them the same way as the lexicon's terms.
        is_ambiguous = pc.match_substring(parsed, JOINER)
        plain_tokens = TokenBatch(pc.if_else(is_ambiguous, None, parsed))
        ngram_keys = plain_tokens.combine(
            self._digits(plain_tokens.values),
            lambda a, b: pc.add(pc.multiply(a, self._base), b),
        )
        ambiguous_terms = TokenBatch(pc.if_else(is_ambiguous, parsed, None)).terms()
        ambiguous_keys = FlattenedLists(
            ambiguous_terms.rows, self._keys_of(ambiguous_terms.values)
        )
        return FlattenedLists.concatenate(
            [plain_tokens.as_terms(ngram_keys, self._blank_key), ambiguous_keys]
        )

    def _keys_of(self, terms: pa.Array) -> pa.Array:
        words = _split_terms(terms)
        offsets = words.offsets.to_numpy()
        digits = self._digits(words.flatten()).to_numpy()
        exponents = np.repeat(offsets[1:] - 1, np.diff(offsets)) - np.arange(
            len(digits)
        )
        return pa.array(
            np.add.reduceat(digits * self._base ** np.uint64(exponents), offsets[:-1])
        )

    def _digits(self, words: pa.Array) -> pa.Array:
        """Map words to 1-based IDs. Unknown words share the highest ID, which no term uses."""
        word_ids = pc.index_in(words, self._words).fill_null(len(self._words))
        return pc.add(word_ids, 1).cast(pa.uint64())


def filter_vector_terms(vector: Column, mask: np.ndarray) -> Column:
    """Reduce a presence vector to the terms selected by a mask, preserving their order."""

    @F.arrow_udf(VectorUDT())
    def filter_terms_udf(batch: pa.Array) -> pa.Array:
        indices = FlattenedLists.of(batch)
        rows, selected_indices = indices.where(mask[indices.values.to_numpy()])
        new_indices = np.cumsum(mask, dtype=np.int32)[selected_indices.to_numpy()] - 1
        return _to_presence_vectors(
            FlattenedLists(rows, pa.array(new_indices)), batch, mask.sum()
        )

    return filter_terms_udf(F.unwrap_udt(vector)["indices"])


def _broadcast_value(value) -> Broadcast:
    """Broadcast a value so each worker stores it once. A closure would also keep a pickled copy."""
    return SparkSession.active().sparkContext.broadcast(value)


def _to_presence_vectors(
    matches: FlattenedLists, batch: pa.Array, terms: int
) -> pa.Array:
    fields = {
        "type": np.zeros(len(batch), np.int8),
        # MLlib requires at least one feature, so an empty lexicon gets an all-zero placeholder.
        "size": np.full(len(batch), max(terms, 1), np.int32),
        "indices": matches.nest(batch),
        "values": FlattenedLists(matches.rows, pa.repeat(1.0, len(matches.rows))).nest(
            batch
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _distinct_term_matches(rows: np.ndarray, positions: np.ndarray) -> FlattenedLists:
    return FlattenedLists(rows, pa.array(positions)).where(positions >= 0).distinct()


def _split_terms(terms: pa.Array) -> pa.Array:
    return pc.split_pattern(terms, JOINER, max_splits=2)
