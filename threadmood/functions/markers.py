"""Detect quote markers and sarcasm tags, which suggest a comment is not its author's opinion."""

from pyspark.sql import Column

# Standard filter: a standalone "&gt" at the start, or a standalone "/s" in the first two lines.
_SARCASM_OR_QUOTE_PATTERN = r"^\s*&gt(\s.*)?$|^(.*\s)?/s(\s.*)?$"


def has_sarcasm_or_quote_marker(body: Column) -> Column:
    """Check whether the standard filter drops the body. Misses ``&gt;`` and most longer texts."""
    return (body.contains("/s") | body.contains("&gt")) & body.rlike(
        _SARCASM_OR_QUOTE_PATTERN
    )


def is_quote(body: Column) -> Column:
    """Check whether the body starts with an escaped ``>``, regardless of what follows."""
    return body.rlike(r"^\s*&gt")


def is_sarcasm(body: Column) -> Column:
    """Check whether the body contains a standalone ``/s`` anywhere."""
    return body.contains("/s") & body.rlike(r"(?<!\S)/s(?!\S)")
