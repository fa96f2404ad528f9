"""Score texts with a Katz model whose tables are too large to broadcast.

In log space the backoff recursion unrolls into a sum. A token's score starts from its bigram
probability. Each longer context then adds the n-gram's gain if it is in the model, or the context's
backoff weight otherwise. Query windows from the texts are co-partitioned with the model's windows
by shard, so one pass scores all orders. Unigrams in the codebook are broadcast; the rest are
joined.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.llm import ngram_counts
from threadmood.llm.batches import lengths_to_offsets, sum_runs
from threadmood.llm.language_model import (
    KatzModel,
    apply_discounts,
    lookup_ngrams,
    store,
)
from threadmood.llm.ngram_counts import (
    BOUNDARY,
    TokenChunk,
    iter_token_chunks,
    encode_rare_words,
    decode_rare_words,
    word_columns,
)
from threadmood.llm.ngram_shards import (
    COUNT,
    INTEGERS,
    NO_WORD,
    PORTIONS,
    WORD,
    ShardPartitioner,
    to_binary_array,
    pack_integers,
    to_matrix,
    to_record_batch,
    iter_shard_batches,
    from_bytes,
    select_shard_group_windows,
    integer_columns_ddl,
    run_lengths,
    compute_run_ids,
    run_starts,
    argsort_runs,
    windows_per_row,
)
from threadmood.runtime import ensure_min_parallelism
from threadmood.sources.folders import new_scratch_path

# Approximate maximum number of partial scores aggregated per task.
_PARTS_PER_TASK = 1_500_000
_PARTIAL_SCORE_DTYPES = {
    "row": np.int64,
    "word1": np.int64,
    "as_context": np.bool_,
    "weight": np.float64,
}


class _FrequentWordStats(NamedTuple):
    """Unigram statistics indexed by codebook id, with a trailing 0 for all other words."""

    count: np.ndarray
    extra_count: np.ndarray
    log_gain: np.ndarray
    log_backoff: np.ndarray


def score_documents(documents: DataFrame, model: KatzModel) -> DataFrame:
    """Score the documents, returning one row per input row with these columns.

    - ``doc_id``: the input id, with nulls and duplicates preserved;
    - ``n_tokens``: the word count plus one end token, so 1 for a null or empty text;
    - ``n_known``: the number of in-vocabulary tokens;
    - ``add_one_score``: the log10 probability under an add-one smoothed unigram baseline;
    - ``score``: the log10 probability under the model, which is always finite.
    """
    spark = documents.sparkSession
    unigrams_df = model.table(1)
    frequent_words = (
        unigrams_df.where(F.col("word1") >= BOUNDARY).toArrow().sort_by("word1")
    )
    word_stats = _FrequentWordStats(
        *(np.append(frequent_words[name], 0) for name in _FrequentWordStats._fields)
    )
    hashes = pd.Index(frequent_words["hash"][1:].to_numpy())
    codebook, frequent = map(spark.sparkContext.broadcast, (hashes, word_stats))
    shards = ShardPartitioner(word_stats.count, model.n_tokens, model.shard_windows)
    texts = _tokenise_documents(documents, codebook, frequent, model.order, shards)
    texts = store(texts, new_scratch_path(spark, "tokens"))

    n_windows = texts.agg(F.sum("n_tokens")).first()[0] or 1
    row_shards = math.ceil(n_windows / PORTIONS / _PARTS_PER_TASK)
    score_group = partial(
        _score_shard_group, texts, model, shards, row_shards, frequent
    )
    group_dfs = map(score_group, range(min(PORTIONS, shards.count)))
    stored_dfs = [
        store(group_df, new_scratch_path(spark, "scores")) for group_df in group_dfs
    ]
    scores_df = reduce(DataFrame.union, stored_dfs)
    partial_dfs = [
        texts.select("row", "n_known", "log_counts"),
        scores_df.where(F.col("word1") == BOUNDARY).select("row", "weight"),
        _score_rare_words(texts, scores_df, unigrams_df),
    ]
    combined_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), partial_dfs
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_known", "log_counts", "weight")
    ]
    totals_df = combined_df.groupBy("row").agg(*sum_exprs)
    n_tokens = F.col("n_tokens")
    add_one_total = model.n_tokens + model.n_types + 1
    joined_df = texts.select("row", "doc_id", "n_tokens").join(totals_df, "row")
    return joined_df.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (F.col("log_counts") - n_tokens * math.log10(add_one_total)).alias(
            "add_one_score"
        ),
        F.col("weight").alias("score"),
    )


def _tokenise_documents(
    documents: DataFrame,
    codebook: Broadcast,
    frequent: Broadcast,
    order: int,
    shards: ShardPartitioner,
) -> DataFrame:
    """Tokenise each text and add a surrogate key, ``row``, since ids may be null or duplicated.

    ``n_known`` and ``log_counts`` are summed over codebook tokens only. ``portions`` records which
    shard groups score each token, so each group extracts only its own windows.
    """

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, chunk in iter_token_chunks(batch["text"], codebook.value):
                lengths = chunk.lengths()
                counts = frequent.value.count[np.maximum(chunk.tokens, -1)]
                columns = {
                    "doc_id": batch["doc_id"][row_slice],
                    "n_tokens": lengths,
                    "tokens": pack_integers(chunk.tokens, lengths, WORD),
                    "portions": to_binary_array(
                        shards.portions(chunk.windows(order)), lengths
                    ),
                    "n_known": sum_runs(np.sign(counts), lengths),
                    "log_counts": sum_runs(np.log10(counts + 1), lengths),
                }
                yield pa.record_batch(columns)

    input_df = ensure_min_parallelism(
        documents.select(F.col("doc_id").cast("long"), "text")
    )
    schema = f"doc_id bigint, n_tokens bigint, tokens {INTEGERS}, portions binary"
    tokenised_df = input_df.mapInArrow(
        tokenise_batches, f"{schema}, n_known bigint, log_counts double"
    )
    return tokenised_df.withColumn("row", F.monotonically_increasing_id())


def _score_rare_words(
    texts: DataFrame, scores_df: DataFrame, unigrams_df: DataFrame
) -> DataFrame:
    """Compute the contributions of words outside the codebook to each ``row``'s totals."""
    hashes = F.explode("tokens.wide").alias("word1")
    tokens_df = texts.select("row", hashes, F.lit(1).alias("n_known"))
    occurrences_df = tokens_df.unionByName(scores_df, allowMissingColumns=True)
    is_rare = F.col("word1") < BOUNDARY
    return lookup_ngrams(
        occurrences_df.where(is_rare), unigrams_df.where(is_rare), ["word1"]
    ).select(
        "row",
        "n_known",
        F.expr("n_known * log10(count + 1) AS log_counts"),
        F.expr("weight * if(as_context, log_backoff, log_gain) AS weight"),
    )


def _extract_windows(
    texts: DataFrame, order: int, shards: ShardPartitioner, portion: int
) -> DataFrame:
    """Extract the query windows that belong to one shard group.

    The row id of a window's source text is ``row`` plus the window's ``offset``.
    """
    word_cols = word_columns(order)
    chunk_tokens = ngram_counts.CHUNK_TOKENS

    def build_window_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = run_lengths(np.cumsum(batch["n_tokens"].to_numpy()) // chunk_tokens)
            for chunk in map(batch.slice, lengths_to_offsets(sizes), sizes):
                positions, bigram_only = select_shard_group_windows(
                    from_bytes(chunk["portions"], np.uint8), portion
                )
                windows = TokenChunk(*to_matrix([chunk], ["tokens"], WORD)).windows(
                    order, positions
                )
                windows[:-2, bigram_only] = NO_WORD
                row_ids = chunk["row"].to_numpy()
                windows_per_text = np.diff(
                    np.searchsorted(
                        positions, lengths_to_offsets(chunk["n_tokens"].to_numpy())
                    )
                )
                offsets = {"offset": np.repeat(row_ids - row_ids[0], windows_per_text)}
                window_batch = to_record_batch(
                    shards.by_context(windows), dict(zip(word_cols, windows)), offsets
                )
                yield window_batch.append_column(
                    "row", pa.repeat(row_ids[0], len(window_batch))
                )

    schema = f"shard bigint, {integer_columns_ddl([*word_cols, 'offset'])}, row bigint"
    return texts.select("row", "n_tokens", "tokens", "portions").mapInArrow(
        build_window_batches, schema
    )


def _score_shard_group(
    texts: DataFrame,
    model: KatzModel,
    shards: ShardPartitioner,
    row_shards: int,
    frequent: Broadcast,
    portion: int,
) -> DataFrame:
    """Compute one shard group's partial scores for each ``row``.

    Where ``word1`` is ``BOUNDARY``, ``weight`` is the partial score. Otherwise ``word1`` is a word
    outside the codebook, and ``weight`` is the number of times to add its gain, or its backoff
    weight if ``as_context`` is true.
    """
    word_cols = word_columns(model.order)
    chunk_tokens = ngram_counts.CHUNK_TOKENS
    model_params = (
        model.discounts,
        model.min_count,
        math.log10(model.unseen_probability),
    )
    n_partitions = math.ceil(shards.tasks / PORTIONS)

    def score_batches(
        model_batches: list[pa.RecordBatch], query_batches: list[pa.RecordBatch]
    ) -> pa.RecordBatch:
        windows = to_matrix(model_batches + query_batches, word_cols, WORD)
        model_counts = to_matrix(model_batches, ["count", "pair_count"], COUNT)
        (row_ids,) = to_matrix(query_batches, ["offset"], COUNT)
        row_ids += np.concatenate(
            [np.repeat(batch["row"], windows_per_row(batch)) for batch in query_batches]
        )
        partial_scores = _score(
            windows, model_counts, row_ids, shards, frequent.value, *model_params
        )
        return to_record_batch(
            partial_scores["row"] % row_shards, {}, {}, **partial_scores
        )

    def score_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Model rows sort first, so any number of query rows can be streamed in chunks.
        for shard in iter_shard_batches(batches):
            model_batches = []
            query_batches = []
            n_buffered = 0
            for batch in shard:
                if n_model_rows := batch["row"].null_count:
                    model_batches.append(batch[:n_model_rows])
                query_batches.append(batch[n_model_rows:])
                n_buffered += windows_per_row(query_batches[-1]).sum()
                if n_buffered >= 2 * chunk_tokens:
                    yield score_batches(model_batches, query_batches)
                    query_batches, n_buffered = [], 0
            if n_buffered:
                yield score_batches(model_batches, query_batches)

    model_df = model.stored_windows().where(F.col("portion") == portion)
    combined_df = model_df.select(
        "shard", *word_cols, "count", "pair_count"
    ).unionByName(
        _extract_windows(texts, model.order, shards, portion), allowMissingColumns=True
    )
    partitioned_df = combined_df.repartition(
        n_partitions, "shard"
    ).sortWithinPartitions("shard", F.col("row").isNotNull())
    # A text spans nearly as many shards as it has tokens, so partial scores are also packed many
    # to a row.
    columns_ddl = ", ".join(f"{name} binary" for name in _PARTIAL_SCORE_DTYPES)
    partial_scores_df = partitioned_df.mapInArrow(
        score_shards, f"shard bigint, {columns_ddl}"
    )
    schema = "row bigint, word1 bigint, as_context boolean, weight double"
    return partial_scores_df.repartition(row_shards, "shard").mapInArrow(
        _sum_partial_scores, schema
    )


def _sum_partial_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = list(_PARTIAL_SCORE_DTYPES)
    for batch in batches:
        partial_scores = pa.table(
            [from_bytes(batch[name], _PARTIAL_SCORE_DTYPES[name]) for name in names],
            names,
        )
        groups = partial_scores.group_by(names[:-1], use_threads=False)
        sums = groups.aggregate([("weight", "sum")]).select([*names[:-1], "weight_sum"])
        yield from sums.rename_columns(names).to_batches()


def _score(
    windows: np.ndarray,
    model_counts: np.ndarray,
    row_ids: np.ndarray,
    shards: ShardPartitioner,
    frequent: _FrequentWordStats,
    discounts: Sequence[Sequence[float]],
    min_count: int,
    log_unseen: float,
) -> dict[str, np.ndarray]:
    """Score one shard's query windows with Katz backoff across all orders.

    ``windows`` holds the model's windows, aligned with ``model_counts``, followed by the query
    windows, aligned with ``row_ids``.
    """
    n_model_windows = model_counts.shape[1]
    query_windows = windows[:, model_counts.shape[1] :]
    hashes = encode_rare_words(windows)
    base = NO_WORD + 1 + len(hashes)
    # Pad with a trailing 0 so that clipped lookups give every query window a count of 0.
    window_counts, bigram_counts = np.pad(model_counts, [(0, 0), (0, 1)])

    # ``sort_idx`` groups the windows by distinct n-gram, with model windows first in each group.
    sort_idx, starts = argsort_runs(windows[-2] * base + windows[-1])
    first_idx = sort_idx[starts]
    pivots = windows[-2][first_idx]
    counts = bigram_counts.take(first_idx, mode="clip")
    pivot_starts = run_starts(pivots)
    pivots = pivots[pivot_starts]
    context_ids = compute_run_ids(pivot_starts, len(starts))
    mass = apply_discounts(counts, discounts[1], min_count)
    _, context_counts = _backoff_mass_and_count(context_ids, counts, mass)
    # A shard holds only some of a split pivot's bigrams, so use the pivot's global count.
    split_idx = np.flatnonzero(shards.is_split(pivots))
    context_counts[split_idx] = (
        frequent.count[pivots[split_idx]] + frequent.extra_count[pivots[split_idx]]
    )
    bigram_prob = ngram_prob = mass / context_counts[context_ids]
    log_gains = np.zeros(len(starts))

    for leading_words, factors in zip(windows[:-2][::-1], discounts[2:]):
        ngram_ids = compute_run_ids(starts, len(sort_idx))
        leading_words = leading_words[sort_idx]
        permutation, starts = argsort_runs(ngram_ids * base + leading_words)
        sort_idx = sort_idx[permutation]
        first_idx = permutation[starts]
        suffix_ids = ngram_ids[first_idx]
        leading_words = leading_words[first_idx]
        cumulative_counts = lengths_to_offsets(
            window_counts.take(sort_idx, mode="clip")
        )
        counts = np.diff(cumulative_counts[starts], append=cumulative_counts[-1]) * (
            leading_words != NO_WORD
        )
        context_ids = _factorise_keys(context_ids[suffix_ids] * base + leading_words)
        mass = apply_discounts(counts, factors, min_count)
        leftover_mass, context_counts = _backoff_mass_and_count(
            context_ids, counts, mass
        )
        suffix_prob = ngram_prob[suffix_ids]
        ngram_prob = mass / context_counts[context_ids]
        covered_prob = np.bincount(context_ids, suffix_prob * (mass > 0))
        gain = (leftover_mass / context_counts / (1 - covered_prob))[context_ids]
        np.divide(ngram_prob, suffix_prob, gain, where=ngram_prob > 0)
        log_gains = log_gains[suffix_ids] + np.log10(gain)
        bigram_prob = bigram_prob[suffix_ids]

    ngram_ids = np.empty_like(sort_idx)
    ngram_ids[sort_idx] = compute_run_ids(starts, len(sort_idx))
    bigram_prob = np.where(
        shards.lies_apart(query_windows), 1, bigram_prob[ngram_ids[n_model_windows:]]
    )
    unmatched_idx = np.flatnonzero(bigram_prob == 0)
    bigram_prob[unmatched_idx] = 1
    weights = np.log10(bigram_prob) + log_gains[ngram_ids[n_model_windows:]]

    unmatched_bigrams = query_windows[-2:, unmatched_idx]
    decode_rare_words(unmatched_bigrams, hashes)
    first, second = np.maximum(unmatched_bigrams, -1)
    weights[unmatched_idx] += (
        frequent.log_backoff[first] + frequent.log_gain[second] + log_unseen
    )
    return _aggregate_weights_by_row(
        row_ids, weights, row_ids[unmatched_idx], unmatched_bigrams
    )


def _backoff_mass_and_count(
    context_ids: np.ndarray, counts: np.ndarray, mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's leftover mass and count, adding 1 to both if no mass is left."""
    context_counts = np.bincount(context_ids, counts)
    leftover_mass = context_counts - np.bincount(context_ids, mass)
    return leftover_mass + (leftover_mass <= 0), context_counts + (leftover_mass <= 0)


def _factorise_keys(keys: np.ndarray) -> np.ndarray:
    """Encode the keys as dense integer ids starting at 0."""
    sort_idx, starts = argsort_runs(keys)
    key_ids = np.empty_like(sort_idx)
    key_ids[sort_idx] = compute_run_ids(starts, len(sort_idx))
    return key_ids


def _aggregate_weights_by_row(
    row_ids: np.ndarray,
    weights: np.ndarray,
    unmatched_row_ids: np.ndarray,
    unmatched_bigrams: np.ndarray,
) -> dict[str, np.ndarray]:
    """Sum weights per run of row ids, then append an entry per rare word in unmatched bigrams."""
    starts = run_starts(row_ids)
    word_pos, bigram_idx = np.nonzero(unmatched_bigrams < BOUNDARY)
    return {
        "row": np.append(row_ids[starts], unmatched_row_ids[bigram_idx]),
        "word1": np.append(
            np.full_like(starts, BOUNDARY), unmatched_bigrams[word_pos, bigram_idx]
        ),
        "as_context": np.append(np.zeros(len(starts), bool), word_pos == 0),
        "weight": np.append(np.add.reduceat(weights, starts), np.ones(len(bigram_idx))),
    }
