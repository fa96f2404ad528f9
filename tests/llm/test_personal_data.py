"""Tests for PII detection: strict rules against Python's `re`, and the weakly supervised classifier.

All names, addresses and numbers here are synthetic test data.
"""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm import corpus
from threadmood.llm import queries, spans
from threadmood.llm.personal_data import (
    estimate_reliabilities,
    find_personal_data,
    fit_span_classifier,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Python's regex engine takes quadratic time to reject a long run that lacks these characters.
REQUIRED_CHARACTERS = {"email": "@", "ip": "."}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(char) for char in re.findall("[0-9]", value)]
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(digits[::-1])
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def strict_spans(text: str | None) -> list[tuple]:
    matches = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if REQUIRED_CHARACTERS.get(kind, "") in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(matches, key=lambda span: span[1])


def run_pii_detection(spark, rows: list[tuple]):
    documents = corpus.with_conflicting_columns(corpus.table(spark, rows))
    return find_personal_data(documents, fit_span_classifier(documents))


def test_sample_corpus_spans_match_reference(spark, sample_dump):
    texts = dict(
        corpus.fetch_sql_rows("SELECT doc_id, text FROM documents", sample_dump)
    )
    result = queries.personal_data_spans(spark, sample_dump)
    assert not corpus.uses_python_udf(result)
    rows = result.collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = strict_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in expected]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in expected) for kind in PATTERNS
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9]", texts[row.doc_id])


def test_strict_rules_on_fuzzed_and_very_long_texts(spark):
    rng = random.Random(9)
    fragments = [
        "4111111111111111",
        "255",
        "256",
        "0",
        "007",
        ".",
        ".",
        ".1.2.",
        " ",
        "-",
    ]
    fragments += [
        "+",
        "+1 (",
        "@",
        "a",
        "_",
        "x.y",
        "😀",
        "é",
        "\n",
        ")",
        "a@b.c",
        "5550100",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(40)))) for n in range(500)
    ]
    rows += [
        (500, "1" * 100_000),
        (501, "1 " * 50_000),
        (502, "a@" + "b." * 50_000 + "c"),
    ]
    rows += [(503, "é 10.0.0.1," * 3000), (504, f"{'0' * 30}1.2.3.4 +{'(' * 9000}")]
    rows += corpus.make_edge_case_rows()
    actual = (
        run_pii_detection(spark, rows).select("text", "strict_spans", "spans").collect()
    )
    assert len(actual) == len(rows)
    assert {span.kind for row in actual for span in row.strict_spans} == set(PATTERNS)
    for text, rule_spans, all_spans in actual:
        assert [tuple(span) for span in rule_spans] == strict_spans(text)
        assert set(rule_spans) <= set(all_spans) and len(set(all_spans)) == len(
            all_spans
        )
        assert all_spans == sorted(all_spans, key=lambda span: span.start)


def test_classifier_detects_pii_missed_by_strict_rules_without_false_positives(spark):
    templates = {
        "Please call (212) 555-01{n} today.": "Please call [PHONE] today.",
        "Write to pat{n} [at] example [dot] org 😀": "Write to [EMAIL] 😀",
        "Their SSN is 078-05-11{n}.": "Their SSN is [SSN].",
        "Dear Maria Zzyzx, page {n} is late.": "Dear [NAME], page {n} is late.",
        "Ship to {n} Maple Street, please.": "Ship to [ADDRESS], please.",
        "IBAN: DE89 3704 0044 0532 0130 00, item {n}": "IBAN: [IBAN], item {n}",
        "From +1 (212) 555-01{n} or 8.8.4.{n}": "From [PHONE] or [IP]",
        "Order 90071234567890{n} has shipped.": None,
        "The clock read 14700096{n} then.": None,
        "See the Apache License, part {n}.": None,
        "It is build 300.1.2.{n} now.": None,
    }
    cases = [
        (text.format(n=n), (redacted or text).format(n=n))
        for text, redacted in templates.items()
        for n in range(10, 30)
        if redacted or not strict_spans(text.format(n=n))
    ]
    detected_df = run_pii_detection(
        spark, [(n, text) for n, (text, _) in enumerate(cases)]
    )
    assert_rows_equal(
        detected_df.select("text", spans.redact(F.col("text"), F.col("spans"))), cases
    )


def test_overlapping_spans_are_fully_redacted(spark):
    rows = [
        ("0é23456789", [("a", 1, 6), ("b", 2, 3), ("c", 5, 8), ("d", 8, 9)]),
        (None, []),
        ("x", []),
    ]
    annotated_df = spark.createDataFrame(
        rows, "text string, spans array<struct<kind string, start int, end int>>"
    )
    redacted_df = annotated_df.select(spans.redact(F.col("text"), F.col("spans")))
    assert_rows_equal(redacted_df, [("0[A][D]9",), (None,), ("x",)])


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    labels = np.where(rng.random(30_000) < 0.4, 1, -1)
    shape = len(labels), len(true_reliabilities)
    votes = labels[:, None] * np.where(rng.random(shape) < true_reliabilities, 1, -1)
    votes *= rng.random(shape) < 0.7
    patterns, pattern_indices, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    estimates, probabilities = estimate_reliabilities(
        np.zeros(len(counts), int), patterns, counts
    )
    assert estimates == pytest.approx(true_reliabilities, abs=0.025)
    model_preds = probabilities[pattern_indices] > 0.5
    majority_preds = votes.sum(axis=1) > 0
    assert (
        np.mean(model_preds == (labels > 0))
        > np.mean(majority_preds == (labels > 0)) + 0.03
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert queries.personal_data_spans(spark, corpus.write_corpus(tmp_path)).isEmpty()
