"""Vocabulary selection for the classifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmood.functions.lexicon import Lexicon
from threadmood.operators.term_counts import (
    merge_partial_counts,
    compute_partial_counts,
)

MIN_EXAMPLES = 10
MAX_TERMS = 2**18

# Maximum number of tasks that each compute their local top-k terms before the global merge.
_CANDIDATE_TASKS = 32


def count_terms(
    examples: DataFrame,
    keys: Sequence[str] = (),
    sums: Sequence[str] = (),
    min_share: float = 0.0,
) -> DataFrame:
    """Count term ``occurrences`` and document frequency (``comments``) per group of parsed rows."""
    # min_share needs a whole batch to distinguish rare terms from frequent ones.
    partial_counts = compute_partial_counts(
        examples,
        keys,
        lambda tokens: [tokens.terms()],
        min_share,
        sums,
        in_pieces=not min_share,
    )
    return merge_partial_counts(partial_counts, *keys, sums=sums)


def select_vocabulary_terms(
    term_counts: DataFrame, min_doc_freq: int = MIN_EXAMPLES, max_terms: int = MAX_TERMS
) -> DataFrame:
    """Filter terms by minimum document frequency and keep the top ``max_terms`` by occurrences."""
    num_partitions = min(
        _CANDIDATE_TASKS, term_counts.sparkSession.sparkContext.defaultParallelism
    )
    candidates = term_counts.where(F.col("comments") >= min_doc_freq).repartition(
        num_partitions, "term"
    )
    top_terms = candidates.orderBy(F.desc("occurrences"), "term").limit(max_terms)
    return top_terms.withColumnRenamed("comments", "doc_freq")


def add_term_index(vocabulary: DataFrame) -> DataFrame:
    """Add a zero-based ``term_index``, by descending occurrences, to a size-bounded vocabulary."""
    frequency_window = Window.orderBy(F.desc("occurrences"), "term")
    return vocabulary.withColumn(
        "term_index", F.row_number().over(frequency_window) - 1
    )


def fit_vocabulary(term_counts: DataFrame) -> Lexicon:
    """Build a lexicon of at most ``MAX_TERMS`` selected terms, sorted by code point."""
    return Lexicon(
        select_vocabulary_terms(term_counts)
        .select("term")
        .toArrow()["term"]
        .combine_chunks()
        .sort()
    )
