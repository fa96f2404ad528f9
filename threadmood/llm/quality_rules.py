"""Heuristic quality rules: word, symbol and repetition counts, and distance to a language profile.

A language *profile* is two histograms over the language's distinct texts: character classes, and
its most common words versus all others. A document is kept if its histograms are within a
Jensen-Shannon distance threshold of the profile. Short samples are noisy, so each check requires a
minimum length and allows for the divergence expected from sampling at the document's length.

Words are case-sensitive runs of characters other than ASCII whitespace.
"""

import math
from collections.abc import Callable
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from threadmood.llm.columns import (
    bind_once,
    positions,
    text_or_empty,
    with_struct_fields,
    words,
)
from threadmood.runtime import ensure_min_parallelism
from threadmood.sources.folders import materialize

# Profiles are embedded in the query plan as literals, so their number is capped.
MAX_LANGUAGES = 512
# Function words are short. Frequent long words reflect the corpus's topics, not its language.
MAX_COMMON_WORD_LENGTH = 5

SYMBOLS = r"[#*$%&|<>]"
# Lowercase and caseless letters, uppercase, digits and punctuation, plus an implicit "other" class.
CHARACTER_CLASSES = (
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    r"\p{L}",
    r"\p{N}",
    r"""[.,;:?'"()\-\p{Pi}\p{Pf}、。，]""",
)

_LANGUAGE_PROFILE_SCHEMA = (
    "struct<lang string, character_shares array<double>, common_words array<string>, "
    "word_shares array<double>>"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Rule thresholds. Distances are square roots of divergences in bits, ranging from 0 to 1."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.18
    min_characters_to_compare: int = 100
    max_word_distance: float = 0.25
    min_words_to_compare: int = 50
    # Tolerance for sampling noise, as a multiple of the divergence it causes on average.
    chance_allowance: float = 3.0


@dataclass(frozen=True)
class LanguageProfile:
    """Reference distributions for a language. The last word share covers all unlisted words."""

    lang: str | None
    character_shares: list[float]
    common_words: list[str]
    word_shares: list[float]


def fit_language_profiles(
    documents: DataFrame, n_common_words: int = 16, min_words: int = 1000
) -> list[LanguageProfile]:
    """Fit a profile for each ``lang``, including null, that has at least ``min_words`` words.

    Character shares are medians over the language's distinct texts, so they are robust to outliers.
    Common words are short and alphabetic. Texts are deduplicated within each language, regardless
    of id, so duplicates cannot dominate a profile.
    """
    # Wrap lang in a struct to get a null-safe join key.
    language_key = F.struct("lang").alias("language")
    content_hash = F.xxhash64("lang", "text")
    keyed = ensure_min_parallelism(
        documents.select(language_key, "text", content_hash.alias("content"))
    )
    texts = materialize(_deduplicate_texts(keyed), "distinct-texts")

    word_histograms = _word_histograms(texts, n_common_words).where(
        F.col("n_words") >= min_words
    )
    language_stats = word_histograms.join(_median_character_shares(texts), "language")
    profile_rows = language_stats.orderBy("language").limit(MAX_LANGUAGES + 1).collect()
    if len(profile_rows) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    return [_row_to_profile(row) for row in profile_rows]


def apply_rules(
    documents: DataFrame,
    profiles: list[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and pass/fail flags to each document, without a shuffle.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by trigrams that occur more than once;
    - ``base_failed``: the text has too few words or too many repeated words;
    - ``character_distance`` and ``word_distance``: null if the text is too short to compare;
    - ``kept``: the base rules pass and neither distance exceeds its threshold.

    Null text is treated as empty and fails. A document whose ``lang`` is null or has no profile is
    compared with the nearest profile. If there are no profiles, only the base rules apply. Rows are
    evaluated independently, including duplicates.
    """

    def compute_metrics(tokens: Column) -> Column:
        return bind_once(
            _count_character_classes(text_or_empty()),
            lambda char_counts: F.struct(
                F.size(tokens).cast("long").alias("n_words"),
                _array_sum(char_counts).alias("word_chars"),
                F.regexp_count(text_or_empty(), F.lit(SYMBOLS))
                .cast("long")
                .alias("n_symbols"),
                _count_duplicate_lines(text_or_empty())
                .cast("long")
                .alias("n_dup_lines"),
                _count_repeated_words(tokens).cast("long").alias("n_repeat_words"),
                *_compute_profile_distances(tokens, char_counts, profiles, thresholds),
            ),
        )

    def exceeds_threshold(
        distance_col: str, threshold: float, dof: Column, sample_size: Column
    ) -> Column:
        expected_divergence = F.try_divide(dof / (8 * math.log(2)), sample_size)
        exceeds = (
            F.col(distance_col) ** 2
            > threshold**2 + thresholds.chance_allowance * expected_divergence
        )
        return F.coalesce(exceeds, F.lit(False))

    vocabulary_sizes = F.transform(
        _select_language_profiles(profiles),
        lambda profile: F.size(profile["common_words"]),
    )
    n_words = F.col("n_words")
    word_dof = F.array_max(vocabulary_sizes)
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    char_dof = F.lit(len(CHARACTER_CLASSES))
    n_chars = F.col("word_chars")
    is_char_outlier = exceeds_threshold(
        "character_distance", thresholds.max_character_distance, char_dof, n_chars
    )
    is_word_outlier = exceeds_threshold(
        "word_distance", thresholds.max_word_distance, word_dof, n_words
    )
    with_metrics = with_struct_fields(
        ensure_min_parallelism(documents),
        bind_once(words(text_or_empty()), compute_metrics),
    )
    return with_metrics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~(base_failed | is_char_outlier | is_word_outlier),
        }
    )


def jensen_shannon_distance(counts: Column, shares: Column) -> Column:
    """Return the distance between a non-empty histogram and a distribution over the same bins."""

    def half_kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0) / 2

    def compute_divergence(bins: Column) -> Column:
        observed = bind_once(
            _array_sum(bins), lambda total: F.transform(bins, lambda n: n / total)
        )
        terms = F.zip_with(
            observed, shares, lambda p, q: half_kl_term(p, q) + half_kl_term(q, p)
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)

    return F.sqrt(F.greatest(bind_once(counts, compute_divergence), F.lit(0.0)))


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate texts, replacing long words with a dash to reduce shuffle size.

    Long words only contribute to the total word count, and a dash is never a common word.
    """
    char_counts = _count_character_classes(text_or_empty()).alias("characters")
    long_word_pattern = rf"\S{{{MAX_COMMON_WORD_LENGTH + 1},}}"
    masked_text = F.regexp_replace(text_or_empty(), long_word_pattern, "-").alias(
        "abridged"
    )
    return (
        texts.select("content", "language", char_counts, masked_text)
        .distinct()
        .drop("content")
    )


def _median_character_shares(texts: DataFrame) -> DataFrame:
    """Compute the median share of each character class per language.

    Shares are rounded first so that the exact median only needs a small histogram.
    """
    counts = F.col("characters")
    shares = [
        F.round(counts[i] / _array_sum(counts), 4)
        for i in range(len(CHARACTER_CLASSES) + 1)
    ]
    medians = F.array(*map(F.median, shares)).alias("characters")
    return texts.where(_array_sum(counts) > 0).groupBy("language").agg(medians)


def _word_histograms(texts: DataFrame, n_common_words: int) -> DataFrame:
    occurrences = texts.select(
        "language.lang", F.explode(words(F.col("abridged"))).alias("word")
    )
    counts = materialize(occurrences.groupBy("lang", "word").count(), "word-counts")
    language_key = F.struct("lang").alias("language")
    # Spark applies the top-k limit per task before the shuffle, so a hot language causes no skew.
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    common_words = (
        counts.where(F.col("word").rlike(r"\A[\p{L}\p{M}]+\z"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= n_common_words)
        .groupBy(language_key)
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias(
                "common"
            )
        )
    )
    totals = counts.groupBy(language_key).agg(F.sum("count").alias("n_words"))
    return totals.join(common_words, "language", "left")


def _row_to_profile(row: Row) -> LanguageProfile:
    common_words = row.common or []
    counts = [entry["count"] for entry in common_words]
    return LanguageProfile(
        row.language.lang,
        [share / (sum(row.characters) or 1) for share in row.characters],
        [entry.word for entry in common_words],
        [count / row.n_words for count in [*counts, row.n_words - sum(counts)]],
    )


def _select_language_profiles(profiles: list[LanguageProfile]) -> Column:
    """Select the profile matching a row's language, falling back to all profiles."""
    literals = [
        F.struct(*map(F.lit, astuple(profile))).cast(_LANGUAGE_PROFILE_SCHEMA)
        for profile in profiles
    ]
    all_profiles = F.array(*literals).cast(f"array<{_LANGUAGE_PROFILE_SCHEMA}>")
    matching = F.filter(all_profiles, lambda profile: profile["lang"] == F.col("lang"))
    return F.when(F.size(matching) > 0, matching).otherwise(all_profiles)


def _compute_profile_distances(
    tokens: Column,
    char_counts: Column,
    profiles: list[LanguageProfile],
    thresholds: QualityThresholds,
) -> list[Column]:
    selected_profiles = _select_language_profiles(profiles)

    def char_distance(profile: Column) -> Column:
        return jensen_shannon_distance(char_counts, profile["character_shares"])

    def word_distance(profile: Column) -> Column:
        def build_histogram(common_tokens: Column) -> Column:
            word_counts = F.transform(
                profile["common_words"],
                lambda word: F.size(common_tokens)
                - F.size(F.array_remove(common_tokens, word)),
            )
            return bind_once(
                word_counts,
                lambda bins: F.concat(bins, F.array(F.size(tokens) - _array_sum(bins))),
            )

        all_common_words = sorted({word for p in profiles for word in p.common_words})
        histogram = bind_once(
            F.filter(tokens, lambda word: word.isin(all_common_words)), build_histogram
        )
        return jensen_shannon_distance(histogram, profile["word_shares"])

    has_min_chars = _array_sum(char_counts) >= max(
        thresholds.min_characters_to_compare, 1
    )
    has_min_words = F.size(tokens) >= max(thresholds.min_words_to_compare, 1)
    return [
        F.when(
            has_min_chars, F.array_min(F.transform(selected_profiles, char_distance))
        ).alias("character_distance"),
        F.when(
            has_min_words, F.array_min(F.transform(selected_profiles, word_distance))
        ).alias("word_distance"),
    ]


def _count_character_classes(text: Column) -> Column:
    """Count the characters in each class, excluding whitespace.

    Each class is stripped before the next is counted. Spaces and lowercase letters are stripped
    first, so the remaining patterns scan much less text.
    """

    def count_classes(remaining: Column, classes: tuple[str, ...]) -> Column:
        if not classes:
            return F.array(F.length(remaining))

        def count_and_recurse(stripped: Column) -> Column:
            tail_counts = bind_once(
                F.regexp_replace(stripped, r"\s+", ""),
                lambda rest: count_classes(rest, classes[1:]),
            )
            return F.concat(
                F.array(F.length(remaining) - F.length(stripped)), tail_counts
            )

        return bind_once(
            F.regexp_replace(remaining, f"{classes[0]}+", ""), count_and_recurse
        )

    return bind_once(
        F.replace(text, F.lit(" ")),
        lambda no_spaces: count_classes(no_spaces, CHARACTER_CLASSES),
    )


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return bind_once(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Trigrams are sorted by a 32-bit hash to find candidates, which are then verified by their text.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [tokens[start], tokens[start + 1], tokens[start + 2]]

    def encode_trigram(start: Column) -> Column:
        return F.shiftleft(F.hash(*get_trigram(start)).cast("long"), 32).bitwiseOR(
            start
        )

    def decode_trigram(entry: Column) -> Column:
        start = entry.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    encoded = F.transform(positions(F.size(tokens) - 2), encode_trigram)
    candidates = _find_duplicate_entries(encoded, lambda entry: F.shiftright(entry, 32))
    duplicates = _find_duplicate_entries(
        F.transform(F.array_distinct(candidates), decode_trigram), lambda e: e["words"]
    )
    covered_positions = F.transform(
        duplicates["start"], lambda start: F.array(start, start + 1, start + 2)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return entries with a duplicate key; some may appear twice. Entries must sort by key."""

    def compare_adjacent(sorted_entries: Column) -> Column:
        def pair_if_equal(left: Column, right: Column) -> Column:
            return F.when(key(left) == key(right), F.array(left, right)).otherwise(
                F.array()
            )

        return F.zip_with(
            sorted_entries,
            F.slice(sorted_entries, 2, F.size(sorted_entries)),
            pair_if_equal,
        )

    return F.flatten(bind_once(F.sort_array(entries), compare_adjacent))


def _array_sum(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, count: acc + count)
