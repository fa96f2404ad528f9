"""Count n-grams across comments.

A comment has about seventy n-grams, most of them rare, so each Arrow batch is pre-aggregated
map-side. When only frequent n-grams are needed, rare ones are pruned before the shuffle.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.functions.batches import (
    FlattenedLists,
    TokenBatch,
    slice_batch,
    split_by_keys,
)
from threadmood.operators.ranks import top_n_per_group

NGRAM_LENGTHS = (1, 2, 3)

# The top n-gram search first prunes n-grams below this frequency per comment in a batch, then
# computes exact counts for this many candidates per n-gram length.
_NEGLIGIBLE_SHARE = 0.00025
_NUM_CANDIDATES = 1000


def compute_partial_counts(
    df: DataFrame,
    keys: Sequence[str] = (),
    lists: Callable[[TokenBatch], list[FlattenedLists]] = TokenBatch.ngrams,
    min_share: float = 0.0,
    sums: Sequence[str] = (),
    in_pieces: bool = False,
) -> DataFrame:
    """Count the n-grams in ``parsed`` per batch. A group, ``n`` and ``term`` may have many rows.

    ``occurrences`` is the term frequency and ``comments`` the document frequency, both weighted by
    the ``weight`` column if present. The columns in ``sums`` are summed over the rows containing
    the term. ``lists`` extracts the term lists to count, and ``n`` is each list's 1-based index.

    Each batch prunes terms with fewer than ``min_share`` occurrences per row. Over N rows, each
    total is then undercounted by less than ``min_share * N``.

    ``in_pieces`` processes each batch in chunks, using much less memory but emitting somewhat more
    rows.
    """
    if "weight" not in df.columns:
        df = df.withColumn("weight", F.lit(1))

    def count_group(
        group: pa.RecordBatch, n: int, items: FlattenedLists
    ) -> pa.RecordBatch:
        term_ids, terms = items.encoded()
        distinct_ids = term_ids.distinct()
        columns = {key: pa.repeat(group[key][0], len(terms)) for key in keys}
        columns |= {"n": np.full(len(terms), n, np.int32), "term": terms}
        columns["occurrences"] = term_ids.totals(group["weight"])
        columns["comments"] = distinct_ids.totals(group["weight"])
        columns |= {name: distinct_ids.totals(group[name]) for name in sums}
        return pa.record_batch(columns).filter(
            columns["occurrences"] >= min_share * len(group)
        )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in split_by_keys(batch, keys):
                for chunk in (
                    slice_batch(group["parsed"]) if in_pieces else [slice(None)]
                ):
                    for n, items in enumerate(
                        lists(TokenBatch(group["parsed"][chunk])), 1
                    ):
                        yield count_group(group[chunk], n, items)

    schema = [f"{key} {dict(df.dtypes)[key]}" for key in keys] + [
        "n int",
        "term string",
    ]
    schema += [f"{name} bigint" for name in ("occurrences", "comments", *sums)]
    input_df = df.select(*keys, "parsed", "weight", *sums)
    return input_df.mapInArrow(count_batches, ", ".join(schema))


def count_as_arrays(
    df: DataFrame,
    keys: Sequence[str],
    extract_items: Callable[[pa.Array], FlattenedLists],
    item_type: str,
) -> DataFrame:
    """Return the ``items`` in ``parsed``, their ``counts`` and total ``rows`` per group and batch.

    Packing the counts into arrays lets a group be joined as one compact row and exploded later.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(
                {"row": np.arange(len(batch))} | {key: batch[key] for key in keys}
            )
            groups = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "list")]
            )
            group_rows = groups["row_list"].combine_chunks()
            group_ids = np.empty(len(batch), np.int64)
            group_ids[group_rows.flatten().to_numpy()] = FlattenedLists.of(
                group_rows
            ).rows

            item_ids, values = extract_items(batch["parsed"]).encoded()
            packed_ids = group_ids[item_ids.rows] << 32 | item_ids.values.to_numpy()
            packed_ids, counts = np.unique(packed_ids, return_counts=True)
            columns = {key: groups[key].combine_chunks() for key in keys}
            columns["items"] = FlattenedLists(
                packed_ids >> 32, values.take(packed_ids.astype(np.int32))
            ).nest(group_rows)
            columns["counts"] = FlattenedLists(
                packed_ids >> 32, pa.array(counts, pa.int32())
            ).nest(group_rows)
            yield pa.record_batch(columns | {"rows": group_rows.value_lengths()})

    schema = [*map(" ".join, df.select(*keys).dtypes), f"items array<{item_type}>"]
    schema += ["counts array<int>", "rows int"]
    return df.select(*keys, "parsed").mapInArrow(count_batches, ", ".join(schema))


def merge_partial_counts(
    counts_df: DataFrame, *keys: str, sums: Sequence[str] = ()
) -> DataFrame:
    """Merge partial counts into one row per group and ``term``."""
    sum_aggs = [F.sum(name).alias(name) for name in ("occurrences", "comments", *sums)]
    return counts_df.groupBy(*keys, "term").agg(*sum_aggs)


def find_top_ngrams(
    df: DataFrame,
    row_count: int,
    limit: int,
    min_share: float = _NEGLIGIBLE_SHARE,
    num_candidates: int = _NUM_CANDIDATES,
) -> DataFrame:
    """Return the exact top ``limit`` n-grams by occurrences for each ``n``, with their ``rank``.

    The first pass computes lower bounds on the counts with a known maximum error. If these prove
    that the top n-grams are all among the candidates, the second pass counts only the candidates.
    Otherwise it counts every n-gram of that length. ``row_count`` must be at least the number of
    rows in ``df``.
    """
    order_by = "occurrences DESC, term"
    lower_bounds_df = merge_partial_counts(
        compute_partial_counts(df, min_share=min_share), "n"
    )
    candidates = (
        top_n_per_group(lower_bounds_df, ["n"], order_by, num_candidates)
        .toArrow()
        .sort_by("rank")
    )

    candidate_terms = {}
    for n in NGRAM_LENGTHS:
        candidates_for_n = candidates.filter(pc.field("n") == n)
        counts = candidates_for_n["occurrences"].to_pylist()
        max_excluded_count = counts[-1] if len(counts) == num_candidates else 0
        if (
            len(counts) >= limit
            and counts[limit - 1] > max_excluded_count + min_share * row_count
        ):
            candidate_terms[n] = pa.array(candidates_for_n["term"].to_pylist())

    def extract_candidates(tokens: TokenBatch) -> list[FlattenedLists]:
        return [
            (
                items.where(pc.is_in(items.values, candidate_terms[n]))
                if n in candidate_terms
                else items
            )
            for n, items in zip(NGRAM_LENGTHS, tokens.ngrams())
        ]

    return top_n_per_group(
        merge_partial_counts(compute_partial_counts(df, lists=extract_candidates), "n"),
        ["n"],
        order_by,
        limit,
    )
