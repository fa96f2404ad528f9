"""N-gram extraction from parsed text.

A comment's *terms* are its unigrams, bigrams and trigrams, in that order. Each empty n-gram list
contributes an empty string, which classifiers learn as an indicator of a short comment.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from threadmood.functions.batches import FlattenedLists, TokenBatch, slice_batch


def ngram_texts(parsed: Column) -> Column:
    """Return a struct of ``unigrams``, ``bigrams`` and ``trigrams`` as space-separated strings."""

    @F.arrow_udf("struct<unigrams string, bigrams string, trigrams string>")
    def ngram_texts_udf(batch: pa.Array) -> pa.Array:
        texts = [
            pc.binary_join(ngrams.nest(batch), " ")
            for ngrams in TokenBatch(batch).ngrams()
        ]
        return pa.StructArray.from_arrays(texts, ["unigrams", "bigrams", "trigrams"])

    return ngram_texts_udf(parsed)


def terms(parsed: Column) -> Column:
    """Return the terms of a parsed text in order, including duplicates."""

    def extract_terms(chunk: pa.Array) -> pa.Array:
        rows, values = TokenBatch(chunk).terms()
        order = np.argsort(rows, kind="stable")
        return FlattenedLists(rows[order], values.take(order)).nest(chunk)

    @F.arrow_udf("array<string>")
    def terms_udf(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [extract_terms(batch[row_slice]) for row_slice in slice_batch(batch)]
        )

    return terms_udf(parsed)


def count_distinct_ngrams(parsed: Column) -> Column:
    """Count the distinct terms in a parsed text, excluding the empty term."""

    @F.arrow_udf("bigint")
    def count_distinct_ngrams_udf(batch: pa.Array) -> pa.Array:
        codes, _ = FlattenedLists.concatenate(TokenBatch(batch).ngrams()).encoded()
        return pa.array(np.bincount(codes.distinct().rows, minlength=len(batch)))

    return count_distinct_ngrams_udf(parsed)
