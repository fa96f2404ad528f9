"""A Katz backoff language model (Katz, 1987), stored as Parquet tables of unigrams and windows.

The probability of an n-gram in the model is its Good-Turing discounted count divided by its context
count. Any other n-gram backs off to the probability of its suffix, times the context's backoff
weight. That weight redistributes exactly the leftover mass, so each context's probabilities sum
to 1. If a context has no leftover mass, its count is incremented by one.

The mass discounted from unigrams is split evenly among unseen words, assuming just enough of them
that none is more probable than a word seen once.

Weights are stored only for unigrams. Higher-order weights are derived from the counts in their
shard, because storing them would take several times the space of those counts.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.llm import ngram_shards
from threadmood.llm.batches import to_list_array
from threadmood.llm.ngram_counts import (
    BOUNDARY,
    count_ngrams,
    count_words,
    encode,
    ngram_key,
    word_columns,
)
from threadmood.llm.ngram_shards import (
    COUNT,
    NO_WORD,
    PORTIONS,
    WORD,
    ShardPartitioner,
    to_matrix,
    from_bytes,
    rebatch_rows,
    run_starts,
    windows_per_row,
)
from threadmood.runtime import (
    short_lived_shuffles,
    create_local_dataframe,
    ensure_min_parallelism,
)
from threadmood.sources.folders import (
    archive_output,
    new_scratch_path,
    write_output,
    materialize_table,
)

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
# The codebook is broadcast, so its size is capped.
CODEBOOK_WORDS = NO_WORD - 1

_PARQUET_EXTRAS = (
    "parquet.enable.dictionary",
    "parquet.column.statistics.enabled",
    "parquet.size.statistics.enabled",
)
_FAST_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}
_SUMMARY = (
    "n_tokens bigint, n_types bigint, word_total bigint, unseen_probability double, "
    "discounts array<array<double>>, min_count bigint, shard_windows bigint"
)


@dataclass(frozen=True)
class KatzModel:
    """A stored Katz backoff model.

    ``discounts[n - 1][c]`` is the discount factor for count c at order n. Larger counts use the
    last entry.
    """

    spark: SparkSession
    folder: str
    n_tokens: int
    n_types: int
    word_total: int
    unseen_probability: float
    discounts: list[list[float]]
    min_count: int
    shard_windows: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        return cls(
            spark,
            folder,
            *spark.read.schema(_SUMMARY).parquet(f"{folder}/summary").first(),
        )

    @property
    def order(self) -> int:
        return len(self.discounts)

    def table(self, n: int) -> DataFrame:
        """Return one row per retained n-gram, with words and ``count``, for :func:`lookup_ngrams`.

        Unigrams also have ``log_gain``, the log ratio of their probability to that of an unseen
        word, and the context statistics ``extra_count`` and ``log_backoff``.
        """
        if n == 1:
            return self.spark.read.parquet(f"{self.folder}/order=1")
        word_cols = word_columns(self.order)[-n:]
        windows_df = self.windows().select(
            F.inline(F.arrays_zip(*word_cols, "count", "pair_count"))
        )
        count = F.max("pair_count") if n == 2 else F.sum("count")
        ngrams_df = (
            windows_df.where(F.col(word_cols[0]) != NO_WORD)
            .groupBy(*word_cols)
            .agg(count)
        )
        return ngrams_df.toDF(*word_columns(n), "count").where(
            F.col("count") >= self.min_count
        )

    def windows(self) -> DataFrame:
        """Return each ``shard``'s windows and counts as array columns, for use in Spark SQL."""
        word_cols = word_columns(self.order)
        count_cols = ["count", "pair_count"]
        names = [*word_cols, *count_cols, "owns_pair"]

        def unpack_windows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_rows(batches):
                columns = [
                    *to_matrix([batch], word_cols, WORD),
                    *to_matrix([batch], count_cols, COUNT),
                ]
                columns.append(from_bytes(batch["owns_pair"], np.int8))
                arrays = [
                    to_list_array(column, windows_per_row(batch)) for column in columns
                ]
                yield pa.record_batch([batch["shard"], *arrays], ["shard", *names])

        columns_ddl = ", ".join(
            f"{name} array<bigint>" for name in word_cols + count_cols
        )
        schema = f"shard bigint, {columns_ddl}, owns_pair array<tinyint>"
        return (
            self.stored_windows()
            .select("shard", *names)
            .mapInArrow(unpack_windows, schema)
        )

    def stored_windows(self) -> DataFrame:
        """Read the windows from :func:`count_ngrams`, partitioned by shard group (``portion``)."""
        return self.spark.read.parquet(f"{self.folder}/windows").where(
            F.col("types").isNull()
        )


def fit_language_model(
    documents: DataFrame, folder: str, order: int = 2, min_count: int = 1
) -> KatzModel:
    """Fit a Katz model on all tokens in the documents and write it to ``folder``.

    All unigrams are retained, as are all longer n-grams by default. Longer n-grams below
    ``min_count`` only affect the discounts, and their mass goes to the backoff. Null texts are
    treated as empty, and duplicate rows are counted each time. A model fitted on empty input
    assigns probability 1 to every token.
    """
    if order < 2 or min_count < 1:
        raise ValueError(
            "The order must be at least 2, and the least count at least 1."
        )
    spark = documents.sparkSession
    texts_df = ensure_min_parallelism(documents.select("text"))
    # The summary is written last, so a partially overwritten model cannot be loaded.
    archive_output(spark, f"{folder}/summary")

    unigrams_df = store(count_words(texts_df), new_scratch_path(spark, "word-counts"))
    # Safe to collect: there are fewer than sqrt(2 * n_tokens) distinct counts.
    types_by_count = dict(unigrams_df.groupBy("count").agg(F.count("*")).collect())
    n_tokens = sum(count * n_types for count, n_types in types_by_count.items())
    discounts = [good_turing_discounts(types_by_count)]
    leftover_mass = sum(
        (1 - d) * c * types_by_count.get(c, 0) for c, d in enumerate(discounts[0])
    )
    word_total, unseen_mass = (
        (n_tokens, leftover_mass) if leftover_mass > 0 else (n_tokens + 1, 1)
    )
    unseen_probability = (
        unseen_mass / math.ceil(unseen_mass / discounts[0][1]) / word_total
    )

    hashes, counts = _build_codebook(unigrams_df, types_by_count)
    codebook = spark.sparkContext.broadcast(pd.Index(hashes))
    shard_windows = ngram_shards.SHARD_WINDOWS
    shards = ShardPartitioner(counts, n_tokens, shard_windows)
    windows_df = count_ngrams(
        texts_df, order, codebook, shards, MAX_DISCOUNTED_COUNT + 1
    )
    windows_df = windows_df.withColumn("portion", F.col("shard") % PORTIONS)
    # An empty partitioned table would have no file to infer the schema from.
    windows_df = store(
        windows_df, f"{folder}/windows", partitionBy="portion" if n_tokens else None
    )
    # Coalesce the small files, since task startup would otherwise cost more than processing them.
    windows_df = windows_df.coalesce(
        max(spark.sparkContext.defaultParallelism, shards.tasks // PORTIONS)
    )
    discounts += map(
        good_turing_discounts, _compute_counts_of_counts(windows_df, order)
    )

    probability = (_discounted_count(discounts[0]) / word_total).alias("probability")
    unigrams_df = unigrams_df.select(
        _encode_word_hashes("hash", codebook).alias("word1"),
        "hash",
        "count",
        probability,
    )
    unigrams_df = unigrams_df.withColumn(
        "hash", F.when(F.col("word1") > 0, F.col("hash"))
    )
    # Materialise before joining, or Spark would encode the words twice and start a second Python
    # worker per task.
    unigrams_df = store(unigrams_df, new_scratch_path(spark, "words"))
    codebook_probs = spark.sparkContext.broadcast(
        apply_discounts(counts, discounts[0]) / word_total
    )
    bigram_mass_df = _aggregate_bigram_mass(
        windows_df, order, discounts[1], min_count, codebook_probs
    )
    unigrams_df = unigrams_df.withColumn(
        "log_gain", F.log10(F.col("probability") / unseen_probability)
    )
    store(_with_backoff_weights(unigrams_df, bigram_mass_df), f"{folder}/order=1")

    summary = (
        n_tokens,
        sum(types_by_count.values()),
        word_total,
        unseen_probability,
        discounts,
    )
    summary += min_count, shard_windows
    materialize_table(
        create_local_dataframe(spark, [summary], _SUMMARY), f"{folder}/summary"
    )
    return KatzModel(spark, folder, *summary)


def store(rows: DataFrame, folder: str, **options) -> DataFrame:
    """Write numeric rows as compact Parquet, release their shuffle files and read them back."""
    # Word columns have too high a cardinality to benefit from Parquet dictionaries and statistics.
    options |= dict.fromkeys(_PARQUET_EXTRAS, False) | _FAST_COMPRESSION
    with short_lived_shuffles(rows.sparkSession):
        write_output(rows, folder, "parquet", **options)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def apply_discounts(
    counts: np.ndarray, discounts: Sequence[float], min_count: int = 1
) -> np.ndarray:
    """Return the discounted counts, with 0 for counts below ``min_count``."""
    return np.take(discounts, counts, mode="clip") * counts * (counts >= min_count)


def good_turing_discounts(types_by_count: Mapping[int, int]) -> list[float]:
    """Return the Katz discount factor for each count from 0 to ``MAX_DISCOUNTED_COUNT + 1``.

    A factor defaults to 1 if the counts of counts are too irregular to put it between 0 and 1.
    """
    cutoff = MAX_DISCOUNTED_COUNT + 1
    mass = [count * types_by_count.get(count, 0) for count in range(cutoff + 1)]
    factors = [1.0] * (cutoff + 1)
    if mass[1] > mass[cutoff]:
        cutoff_ratio = mass[cutoff] / mass[1]
        for count in filter(mass.__getitem__, range(1, cutoff)):
            factor = (mass[count + 1] / mass[count] - cutoff_ratio) / (1 - cutoff_ratio)
            factors[count] = factor if 0 < factor < 1 else 1.0
    return factors


def lookup_ngrams(
    ngrams_df: DataFrame, lookup_df: DataFrame, word_cols: list[str]
) -> DataFrame:
    """Inner join on ``word_cols``, broadcasting the codebook unigrams because they are hot keys."""
    if len(word_cols) > 1:
        return _join_on_ngram_key(ngrams_df, lookup_df, word_cols)
    is_frequent = F.col(word_cols[0]) >= BOUNDARY
    frequent_df = ngrams_df.where(is_frequent).join(
        F.broadcast(lookup_df.where(is_frequent)), word_cols
    )
    return frequent_df.union(
        ngrams_df.where(~is_frequent).join(lookup_df.where(~is_frequent), word_cols)
    )


def _join_on_ngram_key(
    ngrams_df: DataFrame, lookup_df: DataFrame, word_cols: list[str], how: str = "inner"
) -> DataFrame:
    """Join on multiple word columns. ``ngrams_df`` may hold their :func:`ngram_key` instead.

    Spark sorts on a single numeric key without comparing rows, which is much faster than a
    multi-column sort. The check values are compared with XOR to keep them out of the join key.
    """
    keys = ngram_key(word_cols)
    key, check = map(F.col, keys) if "key" in ngrams_df.columns else keys.values()
    lookup_keys = {f"listed_{name}": value for name, value in keys.items()}
    join_condition = (key == F.col("listed_key")) & (
        check.bitwiseXOR(F.col("listed_check")) == 0
    )
    return ngrams_df.join(
        lookup_df.withColumns(lookup_keys).drop(*word_cols), join_condition, how
    ).drop(*lookup_keys)


def _build_codebook(
    unigrams_df: DataFrame, types_by_count: Mapping[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the most frequent words that fit, and counts indexed by codebook id."""
    counts = sorted(types_by_count, reverse=True)
    within_limit = (
        np.cumsum([types_by_count[count] for count in counts]) <= CODEBOOK_WORDS
    )
    count_cutoff = max(
        (count for count, fits in zip(counts, within_limit) if not fits), default=0
    )
    frequent_words = unigrams_df.where(
        (F.col("count") > count_cutoff) | (F.col("hash") == BOUNDARY)
    ).toArrow()
    frequent_words = frequent_words.sort_by(
        [("count", "descending"), ("hash", "ascending")]
    )
    hashes, counts = (
        frequent_words["hash"].to_numpy(),
        frequent_words["count"].to_numpy(),
    )
    is_word = hashes != BOUNDARY
    return hashes[is_word], np.append(counts[~is_word].sum(), counts[is_word])


def _encode_word_hashes(hash_col: str, codebook: Broadcast) -> Column:
    @F.arrow_udf("bigint")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (pa.array(encode(batch.to_numpy(), codebook.value)) for batch in batches)

    return encode_batches(hash_col)


def _discounted_count(discounts: Sequence[float]) -> Column:
    factor = F.lit(discounts)[F.least("count", F.lit(len(discounts) - 1)).cast("int")]
    return factor * F.col("count")


def _compute_counts_of_counts(
    windows_df: DataFrame, order: int
) -> list[dict[int, int]]:
    """Return the number of distinct n-grams with each small count, for each order from 2."""
    by_order_df = windows_df.select(F.posexplode("types").alias("place", "types"))
    by_count_df = by_order_df.select(
        "place", F.posexplode("types").alias("count", "types")
    )
    sums = by_count_df.groupBy("place", "count").agg(F.sum("types")).collect()
    return [
        {count: n_types for pos, count, n_types in sums if pos == n}
        for n in range(order - 1)
    ]


def _aggregate_bigram_mass(
    windows_df: DataFrame,
    order: int,
    discounts: Sequence[float],
    min_count: int,
    codebook_probs: Broadcast,
) -> DataFrame:
    """Compute partial sums of ``mass`` and ``covered`` over each ``word1``'s retained bigrams.

    ``mass`` is the discounted count. ``covered`` is the second word's unigram probability if it is
    in ``codebook_probs``. Otherwise that word is returned in ``rare`` for a later join.
    """
    bigram_cols = word_columns(order)[-2:]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_rows(batches):
            (counts,) = to_matrix([batch], ["pair_count"], COUNT)
            retained = np.flatnonzero(
                from_bytes(batch["owns_pair"], np.bool_) & (counts >= min_count)
            )
            first, second = to_matrix([batch], bigram_cols, WORD).take(retained, 1)
            covered_prob = codebook_probs.value.take(second, mode="clip") * (
                second >= BOUNDARY
            )
            rare_words = np.minimum(second, BOUNDARY)
            # Bigrams with the same first word are contiguous, with rare second words last.
            starts = run_starts(first, rare_words)
            columns = {
                "word1": first[starts],
                "rare": rare_words[starts],
                "mass": np.add.reduceat(
                    apply_discounts(counts[retained], discounts), starts
                ),
                "covered": np.add.reduceat(covered_prob, starts),
            }
            yield pa.record_batch(columns)

    schema = "word1 bigint, rare bigint, mass double, covered double"
    bigrams_df = windows_df.where(F.col("types").isNull()).select(
        *bigram_cols, "pair_count", "owns_pair"
    )
    return bigrams_df.mapInArrow(compute_partial_sums, schema)


def _with_backoff_weights(
    unigrams_df: DataFrame, bigram_mass_df: DataFrame
) -> DataFrame:
    """Add ``extra_count`` and ``log_backoff`` for each unigram as a bigram context."""
    rare_df = unigrams_df.where(F.col("word1") < BOUNDARY).select(
        F.col("word1").alias("key"), "probability"
    )
    # Key rows without a rare word by their first word to avoid skewing them into one task.
    has_rare = F.col("rare") < BOUNDARY
    keyed_df = bigram_mass_df.withColumn(
        "key", F.when(has_rare, F.col("rare")).otherwise(F.col("word1"))
    )
    covered_prob = F.when(has_rare, F.col("probability")).otherwise(F.col("covered"))
    by_word = keyed_df.join(rare_df, "key", "left").groupBy("word1")
    totals_df = by_word.agg(
        F.sum("mass").alias("mass"), F.sum(covered_prob).alias("covered")
    )
    leftover_mass = F.col("count") - F.col("mass")
    extra_count = (leftover_mass <= 0).cast("long")
    log_backoff = F.log10(
        (leftover_mass + extra_count)
        / (F.col("count") + extra_count)
        / (1 - F.col("covered"))
    )
    return (
        unigrams_df.join(totals_df, "word1", "left")
        .withColumns({"extra_count": extra_count, "log_backoff": log_backoff})
        .fillna({"extra_count": 0, "log_backoff": 0.0})
        .drop("mass", "covered", "probability")
    )
