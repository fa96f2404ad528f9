"""Detect benchmark contamination in training documents using winnowing.

On both sides, each sliding window of words is fingerprinted by its minimum-hash k-gram (Schleimer,
Wilkerson and Aiken, 2003). The fingerprint depends only on the window's words, so a document that
shares a full window with a benchmark item also shares a fingerprint. Matching fingerprints are
expanded to their windows and compared word for word, so there are no false negatives and hash
collisions cannot cause false positives.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An item shorter
than a window is treated as a single window and fingerprinted by its longest word.
"""

import hashlib
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.llm.columns import (
    broadcast_if_small,
    bind_once,
    positions,
    row_key,
    text_or_empty,
    left_join_with_defaults,
)
from threadmood.runtime import ensure_min_parallelism
from threadmood.sources.folders import materialize

# ASCII controls, space and punctuation. Java matches a character list much faster than ranges.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
# A k-gram is packed into one integer: hash in the high bits, block offset in these low bits.
_PLACE_BITS = 0xFF
# Spark interprets higher-order array functions but generates code for column expressions, so
# documents are split into rows of this many windows, with one column per word and k-gram.
_WINDOWS_PER_BLOCK = 8
MAX_WINDOW = 64


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    kgram_size: int = 6,
) -> DataFrame:
    """Add each document's overlap with the benchmark, a table of ``item_id`` and ``text``.

    The new columns are ``n_words``; ``n_hit``, the number of words covered by matching windows;
    ``n_items``, the number of matched benchmark items; ``items_sha256``, the digest of their IDs,
    sorted as strings and joined by commas; and ``contaminated``.

    Null texts on either side are treated as empty. Duplicate rows get the same result, and rows
    with a null or duplicate ``doc_id`` are evaluated on their own text. Items with the same ID
    count once. An item with a null ID contributes to ``n_hit`` but not to ``n_items``. If the
    benchmark is empty, no document is contaminated.
    """
    if not 1 <= kgram_size <= window_size <= MAX_WINDOW:
        raise ValueError(
            f"A k-gram must fit into the window, and that into {MAX_WINDOW} words."
        )
    item_windows = materialize(
        _build_benchmark_windows(benchmark, window_size, kgram_size), "item-windows"
    )
    texts = ensure_min_parallelism(documents.select(row_key().alias("key"), "text"))
    candidates = materialize(
        _find_candidate_windows(texts, item_windows, window_size, kgram_size),
        "candidates",
    )
    hits = materialize(_verify_candidates(texts, candidates, item_windows), "hits")
    defaults = {
        "n_hit": F.lit(0),
        "n_items": F.lit(0),
        "items_sha256": F.lit(hashlib.sha256().hexdigest()),
    }
    n_words = F.regexp_count(text_or_empty(), F.lit(_WORD)).cast("long")
    with_word_counts = documents.withColumn("n_words", n_words)
    annotated = left_join_with_defaults(
        with_word_counts,
        row_key(),
        broadcast_if_small(hits, 4 * hits.count()),
        defaults,
    )
    return annotated.withColumn("contaminated", F.col("n_hit") > 0)


def compute_fingerprints(
    texts: DataFrame, window_size: int, kgram_size: int, single_words: bool = False
) -> DataFrame:
    """Return the ``key``, ``position`` and ``fingerprint`` of each window's minimum-hash k-gram.

    If ``single_words`` is set, also emit a fingerprint for every word.
    """
    stride = _WINDOWS_PER_BLOCK
    width = _WINDOWS_PER_BLOCK + window_size - 1

    def split_into_blocks(words: Column) -> Column:
        block_indices = positions(F.ceil(F.size(words) / stride).cast("int"))
        return F.transform(
            block_indices, lambda i: F.slice(words, i * stride + 1, width)
        )

    blocks = texts.select(
        "key",
        F.posexplode(bind_once(_words(), split_into_blocks)).alias("block", "words"),
    )
    packed_hashes = [
        _min_hash_kgram(start, window_size, kgram_size) for start in range(stride)
    ]
    packed_hashes += [
        _pack_hash_position(F.col(f"word{offset}"), offset)
        for offset in range(stride)
        if single_words
    ]
    block_hashes = _with_kgrams(blocks, width, kgram_size).select(
        "key",
        "block",
        F.explode(F.array_distinct(F.array(*packed_hashes))).alias("mark"),
    )
    fingerprint, offset = _unpack_hash_position(F.col("mark"))
    return block_hashes.select(
        "key", (F.col("block") * stride + offset).alias("position"), fingerprint
    )


def _with_kgrams(blocks: DataFrame, width: int, kgram_size: int) -> DataFrame:
    """Add ``word<n>`` and ``gram<n>`` hash columns for the first ``width`` words of each row."""
    word_hashes = {
        f"word{offset}": F.xxhash64(F.get("words", offset)) for offset in range(width)
    }
    kgrams = {
        f"gram{offset}": _pack_hash_position(
            F.xxhash64(*list(word_hashes)[offset : offset + kgram_size]), offset
        )
        for offset in range(width - kgram_size + 1)
    }
    return blocks.withColumns(word_hashes).withColumns(kgrams)


def _min_hash_kgram(start: int, window_size: int, kgram_size: int) -> Column:
    """Return the minimum-hash k-gram in a window, choosing the leftmost on ties."""
    kgrams = [
        F.col(f"gram{offset}")
        for offset in range(start, start + window_size - kgram_size + 1)
    ]
    return F.least(*kgrams) if len(kgrams) > 1 else kgrams[0]


def _pack_hash_position(digest: Column, offset: Column | int) -> Column:
    return digest.bitwiseAND(~_PLACE_BITS).bitwiseOR(offset)


def _unpack_hash_position(packed_hash: Column) -> tuple[Column, Column]:
    """Split a packed hash into its fingerprint and offset."""
    offset = packed_hash.bitwiseAND(_PLACE_BITS).cast("int")
    return packed_hash.bitwiseAND(~_PLACE_BITS).alias("fingerprint"), offset.alias(
        "offset"
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_size: int, kgram_size: int
) -> DataFrame:
    """Return one row per item window: item_id, phrase, length, fingerprint and its offset."""

    def split_into_windows(words: Column) -> Column:
        starts = positions(
            F.greatest(
                F.size(words) - window_size + 1, F.least(F.size(words), F.lit(1))
            )
        )
        return F.transform(starts, lambda start: F.slice(words, start + 1, window_size))

    item_id = F.col("item_id").cast("string")
    length = F.size("words")
    windows = benchmark.select(
        item_id, F.explode(bind_once(_words(), split_into_windows)).alias("words")
    )
    word_lengths = F.transform(
        "words", lambda word, i: F.struct(F.length(word), i.alias("at"))
    )
    longest_index = F.array_max(word_lengths)["at"]
    longest_word_hash = _pack_hash_position(
        F.xxhash64(F.col("words")[longest_index]), longest_index
    )
    packed_hash = F.when(length < window_size, longest_word_hash).otherwise(
        _min_hash_kgram(0, window_size, kgram_size)
    )
    return _with_kgrams(windows, window_size, kgram_size).select(
        "item_id",
        F.array_join("words", " ").alias("phrase"),
        length.alias("length"),
        *_unpack_hash_position(packed_hash),
    )


def _find_candidate_windows(
    texts: DataFrame, item_windows: DataFrame, window_size: int, kgram_size: int
) -> DataFrame:
    """Collect candidate spans for each document that shares a fingerprint with the benchmark."""
    n_windows, has_short_items = item_windows.agg(
        F.count("*"), F.bool_or(F.col("length") < window_size)
    ).first()
    # Deduplicate without item IDs to limit join fan-out when many items share a fingerprint.
    item_fingerprints = item_windows.select(
        "fingerprint", "offset", "length"
    ).distinct()
    start = (F.col("position") - F.col("offset")).alias("start")
    return (
        compute_fingerprints(
            texts, window_size, kgram_size, single_words=has_short_items
        )
        .join(broadcast_if_small(item_fingerprints, n_windows), "fingerprint")
        .where(F.col("position") >= F.col("offset"))
        .groupBy("key")
        .agg(F.collect_set(F.struct(start, "length")).alias("places"))
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Match candidate spans exactly against benchmark phrases and aggregate hits per document."""

    def extract_phrases(words: Column) -> Column:
        def with_phrase(span: Column) -> Column:
            span_words = F.slice(words, span["start"] + 1, span["length"])
            return span.withField("phrase", F.array_join(span_words, " "))

        return F.transform("places", with_phrase)

    n_spans = candidates.agg(F.sum(F.size("places"))).first()[0] or 0
    phrases = item_windows.select("phrase", "length", "item_id").distinct()
    phrases = broadcast_if_small(phrases, _estimate_size_units(item_windows))
    matches = (
        texts.join(broadcast_if_small(candidates, n_spans), "key")
        .select("key", F.inline(bind_once(_words(), extract_phrases)))
        .join(phrases, ["phrase", "length"])
    )
    matched_positions = F.collect_set(
        F.sequence("start", F.col("start") + F.col("length") - 1)
    )
    item_ids = F.sort_array(F.collect_set("item_id"))
    return matches.groupBy("key").agg(
        F.size(F.array_distinct(F.flatten(matched_positions)))
        .cast("long")
        .alias("n_hit"),
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
    )


def _estimate_size_units(item_windows: DataFrame) -> int:
    row_bytes = F.octet_length(F.concat_ws("", "phrase", "item_id"))
    return item_windows.agg(F.sum(F.ceil(row_bytes / 16))).first()[0] or 0


def _words() -> Column:
    lowered = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowered, F.lit(_WORD), 0)
