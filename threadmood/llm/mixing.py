"""Mix sources by target weight into shards of fixed-length word blocks.

1. Compute each source's target word count from its weight, capped at a maximum number of epochs.
2. Concatenate each source's documents and split them into blocks.
3. Sample the number of blocks each output shard takes from each source. Sampling is multinomial,
   conditioned on the per-source totals, so sampling variance cannot make a source miss its target.
4. Map a source's n-th draw to a block using a different pseudorandom permutation per epoch.
   No word is repeated until every word in its source has been sampled.
5. Join shard slots to blocks by index.

Only sizes and indices are shuffled. Text is joined in last, by ``block_texts`` or
``mixed_documents``. All randomness comes from hashing the data and seed, so runs are deterministic.

A null source is treated as a regular source. Null and empty texts have size 0 and are never
sampled. Rows are deduplicated on ``doc_id``, ``source`` and ``text``; a null id is a valid id.
Empty input produces an empty mix.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from threadmood.llm.columns import (
    bind_once,
    row_key,
    temp_column_name,
    text_or_empty,
    words,
)
from threadmood.sources.folders import materialize

_SHUFFLE_ROUNDS = 48


@dataclass(frozen=True)
class MixPlan:
    """Mapping of document spans to blocks. ``key`` identifies a document; ``key.doc_id`` is its id.

    ``documents`` has columns key, source, size, source_size and target. ``spans`` has one row per
    document span in a sampled block: shard, slot (block position in the shard), offset (span
    position in the block), the document's key, source and size, epoch, start (index of the span's
    first word in the document) and length.
    """

    documents: DataFrame
    spans: DataFrame


def named_weights(weights: Mapping[str | None, float]) -> Callable[[Column], Column]:
    """Return a function that weights sources by name. Unlisted sources get 0 and are excluded."""

    def get_weight(source: Column) -> Column:
        matches = [
            F.when(source.eqNullSafe(name), float(w)) for name, w in weights.items()
        ]
        return F.coalesce(*matches, F.lit(0.0))

    return get_weight


def cyclic_weights(weights: Sequence[float]) -> Callable[[Column], Column]:
    """Return a function that weights sources round-robin, in code point order with nulls last."""

    def get_weight(source: Column) -> Column:
        rank = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.lit([float(weight) for weight in weights])[rank % len(weights)]

    return get_weight


def mix_sources(
    documents: DataFrame,
    weight_fn: Callable[[Column], Column],
    volume: float = 1.0,
    max_epochs: float = 2,
    block_length: int = 2048,
    blocks_per_shard: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``volume`` times the corpus word count. Each source meets its rounded target.

    ``weight_fn`` maps the source column to a weight, on a DataFrame with one row per source.
    """
    if volume < 0 or max_epochs <= 0 or block_length < 1 or blocks_per_shard < 1:
        raise ValueError(
            "Epochs and lengths must be positive, and the volume not negative."
        )
    # Wrap the source in a struct to get a null-safe join key.
    doc_sizes = documents.select(
        row_key("source").alias("key"),
        F.struct("source").alias("stream"),
        F.size(words(text_or_empty())).cast("long").alias("size"),
    )
    doc_sizes = materialize(doc_sizes.distinct(), "sizes")
    sources = doc_sizes.groupBy("stream").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_documents")
    )
    sources = sources.withColumn("weight", weight_fn(F.col("stream.source")))
    sources = _with_block_quotas(
        _with_targets(sources, volume, max_epochs), block_length
    )
    sources = materialize(sources, "targets")

    blocks = _pack_blocks(doc_sizes, sources, block_length, seed)
    block_counts = _allocate_blocks_to_shards(sources, blocks_per_shard, seed)
    # Force a sort-merge join: slots are exploded from a small table, so Spark would broadcast them.
    slots = _assign_blocks_to_slots(block_counts, sources, block_length, seed).hint(
        "merge"
    )
    source = F.col("stream.source").alias("source")
    length = F.least("length", F.col("block_words") - F.col("offset")).alias("length")
    spans = slots.join(blocks, ["stream", "block"]).where(
        F.col("offset") < F.col("block_words")
    )
    return MixPlan(
        doc_sizes.join(sources, "stream").select(
            "key", source, "size", "source_size", "target"
        ),
        spans.select(
            "shard", "slot", "offset", "key", source, "size", "epoch", "start", length
        ),
    )


def count_sampled_words(mix: MixPlan) -> DataFrame:
    """Count the words sampled from each document, including repeats.

    Returns doc_id, size, source_size, target, taken (the sampled word count) and source.
    """
    sampled_counts = mix.spans.groupBy("key").agg(F.sum("length").alias("taken"))
    doc_counts = mix.documents.join(sampled_counts, "key", "left").fillna(0, "taken")
    return doc_counts.select(
        "key.doc_id", "size", "source_size", "target", "taken", "source"
    )


def block_texts(mix: MixPlan, documents: DataFrame) -> DataFrame:
    """Return the mix as training blocks: shard, slot, source and text (space-separated words)."""
    spans = mix.spans.groupBy("key").agg(
        F.collect_list(F.struct("shard", "slot", "offset", "start", "length")).alias(
            "spans"
        )
    )
    texts = documents.select(row_key("source").alias("key"), "source", "text")

    def extract_spans(doc_words: Column) -> Column:
        def add_span_text(span: Column) -> Column:
            return span.withField(
                "text", F.array_join(_slice_span_words(span, doc_words), " ")
            )

        return F.transform("spans", add_span_text)

    span_texts = texts.dropDuplicates(["key"]).join(spans, "key")
    span_texts = span_texts.select(
        "source", F.inline(bind_once(words(F.col("text")), extract_spans))
    )
    sorted_texts = F.sort_array(F.collect_list(F.struct("offset", "text")))["text"]
    return span_texts.groupBy("shard", "slot", "source").agg(
        F.array_join(sorted_texts, " ").alias("text")
    )


def mixed_documents(mix: MixPlan, documents: DataFrame) -> DataFrame:
    """Return the mix as documents, with one row for each epoch in which a document is sampled.

    Fully sampled documents are unchanged. Partially sampled documents keep only the sampled words,
    each with its trailing whitespace.
    """
    key_col = temp_column_name()
    epochs_col = temp_column_name()
    spans_col = temp_column_name()
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "length")))
    sampled_spans = (
        mix.spans.groupBy(F.col("key").alias(key_col), "epoch")
        .agg(F.when(F.sum("length") < F.max("size"), sorted_spans).alias("parts"))
        .groupBy(key_col)
        .agg(F.collect_list(F.struct("parts")).alias(epochs_col))
    )
    words_with_whitespace = F.regexp_extract_all("text", F.lit(r"\s*+\S+\s*"), 0)
    sampled_words = bind_once(
        words_with_whitespace,
        lambda tokens: F.transform(
            spans_col, lambda span: _slice_span_words(span, tokens)
        ),
    )
    sampled_text = F.when(
        F.col(spans_col).isNotNull(), F.array_join(F.flatten(sampled_words), "")
    )
    return (
        documents.withColumn(key_col, row_key("source"))
        .dropDuplicates([key_col])
        .join(sampled_spans, key_col)
        .withColumn(spans_col, F.explode(F.col(epochs_col)["parts"]))
        .withColumn("text", F.coalesce(sampled_text, "text"))
        .drop(key_col, epochs_col, spans_col)
    )


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. size - 1`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any domain size.
    """

    def swap_or_not(position: Column, round_idx: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_idx), size) - position, size)
        return F.when(
            F.xxhash64(key, round_idx, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.lit(list(range(_SHUFFLE_ROUNDS))), index.cast("long"), swap_or_not
    )


def _with_targets(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Add weighted target word counts, redistributing the excess of capped sources by weight."""
    weight = F.col("weight")
    has_weight = F.col("weight") > 0
    cap = F.when(has_weight, F.col("source_size") * float(max_epochs)).otherwise(0.0)
    global_window = Window.partitionBy()
    # Sources reach their caps in this order. Capping the correct prefix maximizes the rate.
    cap_window = Window.orderBy(F.try_divide(cap, weight), "stream")
    total_target = F.sum("source_size").over(global_window) * float(volume)
    positive_weight = F.when(has_weight, weight)
    uncapped_weight = F.sum(positive_weight).over(
        global_window
    ) - _exclusive_prefix_sum(positive_weight, cap_window)
    rate = F.try_divide(
        total_target - _exclusive_prefix_sum(cap, cap_window), uncapped_weight
    )
    target = F.when(
        has_weight, F.least(cap, weight * F.max("rate").over(global_window))
    ).otherwise(0.0)
    return sources.withColumn("rate", rate).withColumn("target", target).drop("rate")


def _with_block_quotas(sources: DataFrame, block_length: int) -> DataFrame:
    """Convert targets to block counts and give each source a contiguous range of draw indices."""
    size = F.greatest("source_size", F.lit(1))
    quota = F.round("target").cast("long")
    epoch_blocks = _ceil_div(size, block_length)
    draws = _int_div(quota, size) * epoch_blocks + _ceil_div(quota % size, block_length)
    sources = sources.withColumns(
        {"quota": quota, "epoch_blocks": epoch_blocks, "draws": draws}
    )
    return sources.withColumn(
        "first_ticket", _exclusive_prefix_sum(F.col("draws"), Window.orderBy("stream"))
    )


def _pack_blocks(
    doc_sizes: DataFrame, sources: DataFrame, block_length: int, seed: int
) -> DataFrame:
    """Pack documents into blocks, one row per span: stream, block, offset, key, size, start, length.

    A source with n documents is hashed into sqrt(n) buckets (``stripe``), so each running sum
    covers only about sqrt(n) rows.
    """
    doc_hash = F.xxhash64("key", F.lit(seed))
    bucketed_docs = doc_sizes.where(F.col("size") > 0).join(sources, "stream")
    bucketed_docs = bucketed_docs.select(
        "stream",
        "key",
        "size",
        F.pmod(doc_hash, F.ceil(F.sqrt("source_documents"))).alias("stripe"),
    )
    buckets = bucketed_docs.groupBy("stream", "stripe").agg(
        F.sum("size").alias("words")
    )
    bucket_start = _exclusive_prefix_sum(
        F.col("words"), Window.partitionBy("stream").orderBy("stripe")
    )
    buckets = buckets.select("stream", "stripe", bucket_start.alias("stripe_start"))
    bucket_window = Window.partitionBy("stream", "stripe").orderBy(doc_hash, "key")
    doc_offsets = bucketed_docs.join(buckets, ["stream", "stripe"]).withColumn(
        "first",
        F.col("stripe_start") + _exclusive_prefix_sum(F.col("size"), bucket_window),
    )
    doc_start = F.col("first")
    doc_end = F.col("first") + F.col("size")
    block_ids = F.sequence(
        _int_div(doc_start, block_length), _int_div(doc_end - 1, block_length)
    )
    block_start = F.col("block") * block_length
    span_start = F.greatest(doc_start, block_start)
    return doc_offsets.withColumn("block", F.explode(block_ids)).select(
        "stream",
        "block",
        (span_start - block_start).alias("offset"),
        "key",
        "size",
        (span_start - doc_start).alias("start"),
        (F.least(doc_end, block_start + block_length) - span_start).alias("length"),
    )


def _allocate_blocks_to_shards(
    sources: DataFrame, blocks_per_shard: int, seed: int
) -> DataFrame:
    """Permute all draw indices, split them into shards, and count blocks per shard and source."""
    total_draws = sources.agg(F.sum("draws")).first()[0] or 1
    draws = F.col("draws")
    batch_start = F.col("batch")
    batches = sources.where(draws > 0).withColumn(
        "batch", F.explode(F.sequence(F.lit(0), draws - 1, F.lit(blocks_per_shard)))
    )
    draw_indices = _repartition_for_explode(batches, "stream", "batch").withColumn(
        "ticket",
        F.explode(
            F.sequence(batch_start, F.least(batch_start + blocks_per_shard, draws) - 1)
        ),
    )
    position = permute(
        F.col("first_ticket") + F.col("ticket"), F.lit(total_draws), F.lit(seed)
    )
    return draw_indices.groupBy(
        _int_div(position, blocks_per_shard).alias("shard"), "stream"
    ).count()


def _assign_blocks_to_slots(
    block_counts: DataFrame, sources: DataFrame, block_length: int, seed: int
) -> DataFrame:
    """Return one row per slot: shard, slot, stream, epoch, block and block_words (words sampled)."""
    count = F.col("count")
    shard_window = Window.partitionBy("shard")
    ranges = (
        block_counts.join(sources, "stream")
        .withColumn(
            "first_draw",
            _exclusive_prefix_sum(count, Window.partitionBy("stream").orderBy("shard")),
        )
        .withColumn(
            "first_slot", _exclusive_prefix_sum(count, shard_window.orderBy("stream"))
        )
        .withColumn("shard_size", F.sum(count).over(shard_window))
    )
    slots = _repartition_for_explode(ranges, "shard", "stream").withColumn(
        "nth", F.explode(F.sequence(F.lit(0), count - 1))
    )
    draw_idx = F.col("first_draw") + F.col("nth")
    source_size = F.col("source_size")
    epoch = _int_div(draw_idx, F.col("epoch_blocks"))
    epoch_offset = draw_idx % F.col("epoch_blocks")
    # A source's partial block comes last in each epoch; its final draw is truncated to the quota.
    full_blocks = _int_div(source_size, block_length)
    block_seed = F.xxhash64("stream", epoch, F.lit(seed))
    block = F.when(
        epoch_offset < full_blocks, permute(epoch_offset, full_blocks, block_seed)
    ).otherwise(epoch_offset)
    remaining_words = F.col("quota") - epoch * source_size - epoch_offset * block_length
    slot_seed = F.xxhash64("shard", F.lit(seed))
    slot = permute(F.col("first_slot") + F.col("nth"), F.col("shard_size"), slot_seed)
    return slots.select(
        "shard",
        slot.alias("slot"),
        "stream",
        epoch.alias("epoch"),
        block.alias("block"),
        F.least(remaining_words, F.lit(block_length)).alias("block_words"),
    )


def _repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before an explode, since Spark would size partitions by the small input."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _slice_span_words(span: Column, doc_words: Column) -> Column:
    return F.slice(doc_words, span["start"].cast("int") + 1, span["length"].cast("int"))


def _exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
    return F.nvl(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return _int_div(dividend + (divisor - 1), divisor)
