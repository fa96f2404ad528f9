"""Tokenize a Markdown comment into *parsed text*: lowercase tokens joined by single spaces.

The rules are applied in order:

1. Replace ``[label](http://...)`` with its label, and each bare URL with a space.
2. Lowercase the text and split it into chunks on spaces, tabs and line feeds.
3. If a chunk has at least two core characters (``_TOKEN_CHARS``), split off everything before the
   first and after the last of them as single-character tokens. Leave other chunks intact.
4. Drop tokens that contain no letter, number or boundary punctuation.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phrase-ending punctuation. N-grams never span one of these when it is a standalone token.
BOUNDARY_PUNCTUATION = ".!?,;:"

# Regex character class contents. Java's \w and \s match ASCII only. Java checks a list of single
# characters with one table lookup, which is much faster than a union of ranges.
_WORD_CHARS = r"\p{L}\p{N}_"
_WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"
_SEPARATOR_CHARS = r" \n\t"
_ALPHANUMERIC_CHARS = string.ascii_lowercase + string.digits
_SYMBOL_CHARS = "#$%'"
_TOKEN_CHARS = _ALPHANUMERIC_CHARS + _SYMBOL_CHARS
_CONTENT_CHARS = rf"{BOUNDARY_PUNCTUATION}\p{{L}}\p{{N}}"

# Link patterns removed during cleaning.
_MARKDOWN_LINK = rf"\[([{_WORD_CHARS}{_WHITESPACE_CHARS}.]+)\]\(https?://[{_WORD_CHARS}{_WHITESPACE_CHARS}.#=/-]+\)"
_URL_AND_FOLLOWING_WORDS = rf"https?://[{_WORD_CHARS}{_WHITESPACE_CHARS}./-]+"
_URL = rf"https?://[{_WORD_CHARS}./-]+"

# Applies rules 2-4 in one pass. Group 1 captures the tokens to keep; all other text is dropped.
_TOKEN_PATTERN = (
    rf"((?:[{_ALPHANUMERIC_CHARS}][{_ALPHANUMERIC_CHARS} ]* )?"  # fast path: consume a run of plain words in one match
    rf"(?:[{_ALPHANUMERIC_CHARS}][^{_SEPARATOR_CHARS}]*[{_TOKEN_CHARS}]"  # a core starting with a letter or digit
    rf"|(?<![^{_SEPARATOR_CHARS}])(?=[^{_SEPARATOR_CHARS}{_CONTENT_CHARS}]*+[{_CONTENT_CHARS}])"  # a chunk with content ...
    rf"[^{_SEPARATOR_CHARS}{_TOKEN_CHARS}]*+[{_TOKEN_CHARS}]?+[^{_SEPARATOR_CHARS}{_TOKEN_CHARS}]*+(?![^{_SEPARATOR_CHARS}])"  # ... but at most one core character
    rf"|[{_SYMBOL_CHARS}][^{_SEPARATOR_CHARS}{_CONTENT_CHARS}]*+[^{_SEPARATOR_CHARS}]*[{_TOKEN_CHARS}]"  # a core starting with a symbol
    rf"|[{_CONTENT_CHARS}])) ?"  # a single leading or trailing character
    rf"|[{_SYMBOL_CHARS}][^{_SEPARATOR_CHARS}{_CONTENT_CHARS}]*+"  # symbols only: skip in one match to keep the scan linear
)


def strip_links(body: Column, url_ends_at_space: bool = False) -> Column:
    """Replace Markdown links with their labels and bare URLs with a space.

    By default, the words after a bare URL are also removed, up to the next punctuation that cannot
    be part of a path. Saved classifiers were trained on text cleaned this way.
    """
    unwrapped = F.regexp_replace(body, _MARKDOWN_LINK, "$1")
    return F.regexp_replace(
        unwrapped, _URL if url_ends_at_space else _URL_AND_FOLLOWING_WORDS, " "
    )


def parse_body(body: Column, url_ends_at_space: bool = False) -> Column:
    """Return a comment body's parsed text: empty if it has no tokens, null if the body is null."""
    # Links and double spaces are rare, so substring checks save three regex scans on most rows.
    cleaned = (
        F.when(
            body.contains("://"), _collapse_spaces(strip_links(body, url_ends_at_space))
        )
        .when(body.contains("  "), _collapse_spaces(body))
        .otherwise(body)
    )
    matches = F.regexp_extract_all(F.lower(cleaned), F.lit(_TOKEN_PATTERN), 1)
    return F.array_join(F.array_remove(matches, ""), " ")


def tokens(parsed: Column) -> Column:
    """Split parsed text into tokens, including boundary punctuation."""
    return F.array_remove(F.split(parsed, " "), "")


def _collapse_spaces(text: Column) -> Column:
    return F.regexp_replace(text, "  +", " ")
