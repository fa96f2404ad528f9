"""Tests for text cleaning, n-grams and quote and sarcasm markers. All texts are synthetic."""

import random
import time

import pytest
from pyspark.sql import functions as F

from tests import forum
from tests.compare import assert_matches_sql, assert_rows_equal
from threadmood.functions import ngrams, text
from threadmood.operators import contractions, prepare
from threadmood.plans import audits, audits_sql, cleaning, cleaning_sql
from threadmood.runtime import create_local_dataframe

# Maps each body to its expected parsed text, bigrams and trigrams.
CASES = {
    "I'm SURE I can't.": (
        "i'm sure i can't .",
        "i'm_sure sure_i i_can't",
        "i'm_sure_i sure_i_can't",
    ),
    "??XY#$z!": ("? ? xy#$z !", "", ""),
    "/r/town rocks": ("r/town rocks", "r/town_rocks", ""),
    "I, a. OK?": ("i, a. ok ?", "i,_a. a._ok", "i,_a._ok"),
    "wait... what ... ?!": ("wait . . . what ... ?!", "what_... ..._?!", "what_..._?!"),
    "foo * bar -- baz": ("foo bar baz", "foo_bar bar_baz", "foo_bar_baz"),
    "see [it](https://a.b/c#d=e) now": ("see it now", "see_it it_now", "see_it_now"),
    "go http://a.com/x and more words, ok": ("go , ok", "", ""),
    "q http://a.com/x?id=3 z": ("q ? id=3 z", "id=3_z", ""),
    "HTTP://A.com x": ("http://a.com x", "http://a.com_x", ""),
    "École été": ("é cole été", "é_cole cole_été", "é_cole_été"),
    "# $5 'hi' %% _": ("$5 'hi'", "$5_'hi'", ""),
    "  a\tb\n\nc   ": ("a b c", "a_b b_c", "a_b_c"),
    "one\rtwo three": ("one\rtwo three", "", ""),
    "..a..": ("..a..", "", ""),
    "***": ("", "", ""),
    "": ("", "", ""),
}

# Each case is (body, dropped by the standard filter, dropped by the strict filter).
MARKER_CASES = [
    ("hi /s", True, True),
    ("/s hi", True, True),
    ("a\n/s", True, True),
    ("hi /s\n", True, True),
    ("  &gt x", True, True),
    ("&gt; x", False, True),
    ("a\nb\n/s", False, True),
    ("hi /s\nmore\nx", False, True),
    ("hi /s.", False, False),
    ("hi /S", False, False),
    ("hi/s", False, False),
    ("x &gt y", False, False),
    ("", False, False),
    (None, True, True),
]

_FRAGMENTS = [*"abZ09#$%'.!?,;:_-*()[]/=é²中😀\t\n\r  ́", *[" "] * 8, "word", "ab "]
_FRAGMENTS += ["http://", "](https://x.y)", "/s", " /s", "&gt"]


def make_bodies_df(spark, bodies):
    return create_local_dataframe(spark, [(body,) for body in bodies], "body string")


@pytest.fixture(scope="module")
def scrambled_dump(tmp_path_factory):
    rng = random.Random(1)
    bodies = [
        "".join(rng.choices(_FRAGMENTS, k=rng.randrange(16))) for _ in range(6000)
    ]
    comments = [forum.comment(str(i), body) for i, body in enumerate(bodies)]
    return forum.write_dump(
        tmp_path_factory.mktemp("scrambled"), forum_comments=comments
    )


def test_parses_bodies_into_expected_text_and_ngrams(spark):
    df = make_bodies_df(spark, CASES).withColumn(
        "parsed", text.parse_body(F.col("body"))
    )
    ngram_cols = ngrams.ngram_texts(F.col("parsed"))
    result = df.select("body", "parsed", ngram_cols["bigrams"], ngram_cols["trigrams"])
    assert_rows_equal(result, [(body, *expected) for body, expected in CASES.items()])


def test_each_missing_ngram_order_yields_one_empty_term(spark):
    expected = [
        ("x", ["x", "", ""]),
        ("Go on!", ["go", "on", "go_on", ""]),
        ("***", ["", "", ""]),
        ("a a a", ["a", "a", "a", "a_a", "a_a", "a_a_a"]),
        (None, None),
    ]
    df = make_bodies_df(spark, [body for body, _ in expected])
    assert_rows_equal(
        df.select("body", ngrams.terms(text.parse_body(F.col("body")))), expected
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (cleaning.sanitize_comments, cleaning_sql.SANITIZE_COMMENTS),
        (cleaning.drop_sarcasm_and_quotes, cleaning_sql.DROP_SARCASM_AND_QUOTES),
        (audits.missed_sarcasm_and_quotes, audits_sql.MISSED_SARCASM_AND_QUOTES),
        (audits.words_lost_to_urls, audits_sql.WORDS_LOST_TO_URLS),
    ],
    ids=["tokens", "filter", "missed marks", "repaired links"],
)
def test_queries_match_reference_sql_on_random_text(spark, scrambled_dump, query, sql):
    assert_matches_sql(query(spark, scrambled_dump), sql, scrambled_dump)


def test_long_pathological_bodies_parse_quickly_without_truncation(spark):
    size = 200_000
    token_counts = {
        "word " * size: size,
        "#" * size: 0,
        "#-" * size + "é": 1,
        "(" * size + "ab": 1,
        "ab" + "!" * size: size + 1,
        " " * size + "x /s.": 2,
        "[" + "a " * size + "://": size + 1,
    }
    df = prepare.drop_quotes_and_sarcasm(make_bodies_df(spark, token_counts))
    start = time.monotonic()
    count_rows = df.select(
        F.size(text.tokens(text.parse_body(F.col("body"))))
    ).collect()
    assert [count for (count,) in count_rows] == list(token_counts.values())
    assert time.monotonic() - start < 60


@pytest.mark.parametrize("strict", [False, True])
def test_drops_quotes_and_sarcasm(spark, strict):
    filtered_df = prepare.drop_quotes_and_sarcasm(
        make_bodies_df(spark, [body for body, *_ in MARKER_CASES]), strict
    )
    assert_rows_equal(
        filtered_df, [(body,) for body, *dropped in MARKER_CASES if not dropped[strict]]
    )


@pytest.mark.parametrize("max_shipped", [10, 1], ids=["shipped", "joined"])
def test_contractions_replace_whole_tokens_once(spark, max_shipped):
    entries = [("dont", "don't"), ("don't", "do not"), ("well", "we'll")]
    dictionary = create_local_dataframe(spark, entries, "plain string, restored string")
    expected = [
        ("well , dont dont", "we'll , don't don't", 3),
        ("wells", "wells", 0),
        ("", "", 0),
    ]
    df = create_local_dataframe(
        spark, [row[:1] for row in expected * 2], "parsed string"
    )
    assert_rows_equal(contractions.restore(df, dictionary, max_shipped), expected * 2)


def test_empty_dictionary_leaves_text_unchanged(spark):
    dictionary = create_local_dataframe(spark, [], "plain string, restored string")
    df = create_local_dataframe(spark, [("dont",)], "parsed string")
    assert_rows_equal(contractions.restore(df, dictionary), [("dont", "dont", 0)])
