"""Regex matching and redaction, with text spans stored in array columns.

Offsets are in code points, and end offsets are exclusive. All operations are linear in text length.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadmood.llm.columns import bind_once, positions

CONTEXT_CHARACTERS = 40
_SCAN_BLOCK_SIZE = 256


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches with their offsets, value and context.

    The pattern must not match the empty string. Context is truncated at the adjacent match.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            return F.struct(
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                matches[index].alias("value"),
                F.right(gaps[index], F.lit(CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[index + 1], F.lit(CONTEXT_CHARACTERS)).alias("after"),
            )

        offset_deltas = F.transform(
            matches, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(prefix_scan(offset_deltas, lambda a, b: a + b), build_span)

    def build_spans_or_empty(matches: Column) -> Column:
        spans = bind_once(
            F.split(text, pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind_once(
        F.regexp_extract_all(text, F.lit(pattern), 0), build_spans_or_empty
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Spans must be sorted by start offset and may overlap."""

    def build_redacted_text(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def redact_span(span: Column, index: Column) -> Column:
            tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            segment = F.concat(slice_text(max_ends[index], span["start"]), tag)
            return F.when(span["start"] >= max_ends[index], segment)

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, redact_span), ""), suffix)

    max_ends = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
    redacted = bind_once(
        F.split(text, ""),
        lambda chars: bind_once(
            max_ends, lambda ends: build_redacted_text(chars, ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def spell(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an integer array, with an initial value of 0.

    Appending to an array copies it, so long arrays are scanned within blocks, then across blocks.
    """

    def scan(items: Column) -> Column:
        def append(acc: Column, item: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), item))

        return F.aggregate(items, F.array(F.lit(0)), append)

    def scan_blocks(array: Column) -> Column:
        block_indices = positions(F.ceil(F.size(array) / _SCAN_BLOCK_SIZE).cast("int"))
        return F.transform(
            block_indices,
            lambda index: scan(
                F.slice(array, index * _SCAN_BLOCK_SIZE + 1, _SCAN_BLOCK_SIZE)
            ),
        )

    def merge_blocks(blocks: Column) -> Column:
        def apply_prefix(block: Column, prefix: Column) -> Column:
            return F.transform(
                F.slice(block, 2, _SCAN_BLOCK_SIZE),
                lambda value: combine(prefix, value),
            )

        prefixes = scan(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return F.flatten(
            F.zip_with(blocks, F.slice(prefixes, 1, F.size(blocks)), apply_prefix)
        )

    return bind_once(bind_once(values, scan_blocks), merge_blocks)
