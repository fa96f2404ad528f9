"""Count byte-pair encoding (BPE) tokens without materializing them.

A text starts as a linked list of symbols: characters for a SentencePiece model, bytes for a
byte-level rank file. A heap holds the adjacent pairs that form a vocabulary piece. The pair with
the lowest rank (leftmost on ties) is merged until none remain. The token count is the number of
initial symbols minus the number of merges.

Texts are first split into segments that no merge can cross, and each distinct segment is merged
only once. Byte-level models use their pre-tokenization regex for this. For SentencePiece, texts are
split between characters that are never adjacent in any piece, which does not affect the count.
"""

import base64
import heapq
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from typing import AnyStr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from threadmood.llm.batches import (
    decode_code_points,
    iter_batch_slices,
    sum_runs,
    encode_utf8,
)
from threadmood.runtime import ensure_min_parallelism

# Token count cache limits per Python worker: maximum entries and maximum characters per segment.
_REMEMBERED_SEGMENTS = 1_000_000
_REMEMBERED_LENGTH = 32

# Pre-tokenization regex used by byte-level models in the GPT-2 family.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def count_tokens(
    documents: DataFrame, model_path: str, split_pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``n_tokens``, matching the model's encoder without BOS/EOS tokens. Does not shuffle.

    The model is a SentencePiece file, or a ``.tiktoken`` rank file with its ``split_pattern``, and
    is read on the driver. Null and empty texts have zero tokens, special tokens such as ``<s>`` are
    treated as plain text, and nothing is truncated. Rows are counted independently, including
    duplicates, and empty input produces empty output.
    """
    model = Path(model_path).read_bytes()
    if model_path.endswith(".tiktoken"):
        counter_factory = partial(ByteTokenCounter, split_pattern=split_pattern)
    else:
        counter_factory = TokenCounter
    counter_factory(model).check()
    # Workers reuse broadcast values across tasks, so the count cache persists with the model.
    model_broadcast = documents.sparkSession.sparkContext.broadcast((model, {}))

    @F.arrow_udf("bigint")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = counter_factory(*model_broadcast.value)
        for texts in batches:
            yield pa.array(counter.count(texts))

    return ensure_min_parallelism(documents).withColumn("n_tokens", n_tokens("text"))


def count_merges(segment: AnyStr, ranks: dict[AnyStr, int]) -> int:
    """Return the number of BPE merges applied to a segment."""
    size, get_rank = len(segment), ranks.get
    # Symbols are identified by start offset. A symbol removed by a merge has no next pointer.
    next_index = list(range(1, size + 2))
    prev_index = list(range(-1, size))
    heap = [
        (rank, left, left + 1, left + 2)
        for left in range(size - 1)
        if (rank := get_rank(segment[left : left + 2])) is not None
    ]
    heapq.heapify(heap)
    n_merges = 0
    while heap:
        _, left, right, end = heapq.heappop(heap)
        if next_index[left] != right or next_index[right] != end:
            continue
        n_merges += 1
        next_index[left], next_index[right], prev_index[end] = end, None, left
        prev_start = prev_index[left]
        next_end = next_index[end]
        if prev_start >= 0 and (rank := get_rank(segment[prev_start:end])) is not None:
            heapq.heappush(heap, (rank, prev_start, left, end))
        if end < size and (rank := get_rank(segment[left:next_end])) is not None:
            heapq.heappush(heap, (rank, left, end, next_end))
    return n_merges


class TokenCounter:
    """Batch token counter for a serialized SentencePiece model."""

    def __init__(self, model: bytes, cache: dict[str, int] | None = None):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        self._remembered = {} if cache is None else cache
        special_checks = processor.is_control, processor.is_unknown, processor.is_byte
        scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in range(len(processor))
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        rank_by_score = {
            score: rank for rank, score in enumerate(sorted({*scores.values()})[::-1])
        }
        self._ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)

        # Characters in multi-character pieces get IDs from 1; all others get 0 and never merge.
        pairs = {
            pair
            for piece in scores
            for pair in zip(map(ord, piece), map(ord, piece[1:]))
        }
        mergeable_chars, pairs = np.unique(
            np.array([*pairs], int).reshape(-1, 2), return_inverse=True
        )
        self._numbers = np.zeros(0x110000, np.int32)
        self._numbers[mergeable_chars] = np.arange(1, len(mergeable_chars) + 1)
        self._can_join = np.zeros((len(mergeable_chars) + 1,) * 2, bool)
        self._can_join[pairs[:, 0] + 1, pairs[:, 1] + 1] = True

    def count(self, texts: pa.Array) -> np.ndarray:
        counts = np.zeros(len(texts), np.int64)
        for chunk in iter_batch_slices(texts, max_bytes=2 << 20):
            raw_texts = texts[chunk].cast(pa.binary()).fill_null(b"").to_pylist()
            normalized = pa.array(
                [self._library.normalize(text) for text in raw_texts], pa.string()
            )
            segments, segments_per_text = self._segments(normalized)
            encoded = pc.dictionary_encode(segments)
            get_cached = self._remembered.get
            tokens_per_segment = [
                get_cached(segment) or self._merge(segment)
                for segment in encoded.dictionary.tolist()
            ]
            counts[chunk] = sum_runs(
                np.array(tokens_per_segment, int)[encoded.indices.to_numpy()],
                segments_per_text,
            )
        return counts

    def check(self) -> None:
        """Raise ``ValueError`` unless the model is plain BPE with byte fallback."""
        pieces = [*self._ranks, "\U0010fffe"]
        sample_texts = ["".join(pieces[start::997]) for start in range(997)]
        expected = [
            len(tokens) for tokens in self._library.encode(sample_texts, num_threads=1)
        ]
        if self.count(pa.array(sample_texts)).tolist() != expected:
            raise ValueError("The model is not a byte-pair model with byte fallback.")

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at boundaries no piece can span. Return the segments and counts per text."""
        data, offsets = encode_utf8(texts)
        char_ids = self._numbers[decode_code_points(data)]
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[char_starts[1:][~self._can_join[char_ids[:-1], char_ids[1:]]]] = (
            True
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(boundaries) - 1, *map(pa.py_buffer, (boundaries, data))
        )
        return segments, np.diff(np.searchsorted(boundaries, offsets))

    def _merge(self, segment: str) -> int:
        # An out-of-vocabulary character is its own segment and falls back to one symbol per byte.
        n_symbols = (
            len(segment) if segment[0] in self._characters else len(segment.encode())
        )
        return _cache_count(
            self._remembered, segment, n_symbols - count_merges(segment, self._ranks)
        )


class ByteTokenCounter:
    """Batch token counter for a byte-level model with one Base64 piece and its rank per line."""

    def __init__(
        self,
        model: bytes,
        cache: dict[str, int] | None = None,
        split_pattern: str = SPLIT_PATTERN,
    ):
        fields = model.split()
        pieces = map(base64.b64decode, fields[0::2])
        ranks = map(int, fields[1::2])
        self._ranks = dict(zip(pieces, ranks, strict=True))
        self._remembered = {} if cache is None else cache
        self._pattern = regex.compile(split_pattern)

    def count(self, texts: pa.Array) -> np.ndarray:
        return np.array(
            [self._count_text(text.as_py() or "") for text in texts], np.int64
        )

    def check(self) -> None:
        """Raise ``ValueError`` unless all 256 bytes have a rank, as needed to encode any text."""
        if not all(bytes([byte]) in self._ranks for byte in range(256)):
            raise ValueError("The ranks lack some of the 256 single bytes.")

    def _count_text(self, text: str) -> int:
        get_cached = self._remembered.get
        matches = self._pattern.finditer(text)
        return sum(get_cached(match[0]) or self._merge(match[0]) for match in matches)

    def _merge(self, segment: str) -> int:
        symbols = segment.encode()
        count = (
            1
            if symbols in self._ranks
            else len(symbols) - count_merges(symbols, self._ranks)
        )
        return _cache_count(self._remembered, segment, count)


def _cache_count(cache: dict[str, int], segment: str, count: int) -> int:
    if len(cache) >= _REMEMBERED_SEGMENTS:
        cache.clear()
    if len(segment) <= _REMEMBERED_LENGTH:
        cache[segment] = count
    return count
