"""PII detection using weak supervision, with no hand-labelled data (Ratner et al., 2016).

Regex, gazetteer and context labelers vote on every candidate span in the corpus. Spark counts each
combination of kind, votes and features; the number of combinations is bounded by the labelers, not
by the data size. Expectation-maximisation on these counts estimates each labeler's reliability and
each combination's probability of being PII. A logistic span classifier is trained on those soft
labels and applied as a column expression.

Strict rules for emails, IP addresses, cards and phone numbers apply regardless of the classifier.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.llm import labelers
from threadmood.llm.columns import bind_once, text_or_empty, with_struct_fields
from threadmood.llm.network import sigmoid
from threadmood.llm.spans import find_matches
from threadmood.runtime import ensure_min_parallelism

# Patterns for the strict rules. The lookbehinds and possessive quantifiers do not affect matches.
# They prevent the regex engine from rescanning long runs and from recursing once per digit.
STRICT_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PII_KINDS = list(STRICT_PATTERNS | labelers.CANDIDATE_PATTERNS)

# Prior on labeler reliability, as pseudo-counts of correct votes and total votes.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
# Clip estimates so no labeler is worse than chance or perfect, and no kind is always or never PII.
_RELIABILITY_RANGE = (0.5, 0.99)
_PREVALENCE_RANGE = (0.2, 0.8)


@dataclass(frozen=True)
class SpanClassifier:
    """Log-odds weights per kind, vote and feature, plus each labeler's estimated accuracy."""

    kind_weights: list[float]
    evidence_weights: list[float]
    reliabilities: dict[str, float]

    def log_odds(self, candidate: Column) -> Column:
        terms = F.zip_with(
            _build_feature_vector(candidate),
            F.lit(self.evidence_weights),
            lambda x, w: x * w,
        )
        intercept = F.lit(self.kind_weights)[_kind_index(candidate["kind"])]
        return F.aggregate(terms, intercept, lambda acc, term: acc + term)


def fit_span_classifier(documents: DataFrame) -> SpanClassifier:
    """Fit the classifier on all candidate spans, deduplicated by candidate and context."""
    candidate = F.col("candidate")
    texts = ensure_min_parallelism(documents.select("text"))
    candidates = texts.select(
        F.explode(labelers.candidates(text_or_empty())).alias("candidate")
    )
    combination = F.array_prepend(
        _build_feature_vector(candidate), _kind_index(candidate["kind"])
    )
    dedup_key = F.xxhash64(candidate.dropFields("start", "end"))
    featurized = candidates.select(combination.cast("array<tinyint>"), dedup_key).toDF(
        "seen", "identity"
    )
    count_rows = sorted(featurized.distinct().groupBy("seen").count().collect())

    labeler_names = list(labelers.apply_labelers(candidate))
    n_features = len(labelers.extract_features(candidate))
    combinations = np.array([row.seen for row in count_rows], int).reshape(
        -1, 1 + len(labeler_names) + n_features
    )
    kinds = combinations[:, 0]
    evidence = combinations[:, 1:]
    counts = np.array([row["count"] for row in count_rows])
    reliabilities, soft_labels = estimate_reliabilities(
        kinds, evidence[:, : len(labeler_names)], counts
    )
    # Without evidence from the corpus, a vote's weight defaults to the log odds of its reliability.
    vote_log_odds = np.log(reliabilities / (1 - reliabilities))
    prior_weights = np.concatenate(
        [np.zeros(len(PII_KINDS)), vote_log_odds, np.zeros(n_features)]
    )
    design_matrix = np.hstack([np.eye(len(PII_KINDS))[kinds], evidence])
    weights = _fit_logistic(design_matrix, soft_labels, counts, prior_weights).tolist()
    reliability_by_labeler = dict(zip(labeler_names, reliabilities.tolist()))
    return SpanClassifier(
        weights[: len(PII_KINDS)], weights[len(PII_KINDS) :], reliability_by_labeler
    )


def find_personal_data(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add ``strict_spans`` (strict rule matches) and ``spans`` (those plus classifier matches).

    Both are arrays of (kind, start, end), sorted by start and then in ``PII_KINDS`` order. Spans
    may overlap; use ``spans.redact`` to mask them. Null and empty texts have no spans. Rows are
    processed independently, including duplicates, without a shuffle.
    """
    accepted = F.filter(
        labelers.candidates(text_or_empty()), lambda c: classifier.log_odds(c) > 0
    )
    predicted_spans = F.transform(
        accepted, lambda candidate: _make_sortable_span(candidate["kind"], candidate)
    )

    def build_span_fields(strict_spans: Column) -> Column:
        all_spans = _sort_spans(F.array_union(strict_spans, predicted_spans))
        return F.struct(
            _sort_spans(strict_spans).alias("strict_spans"), all_spans.alias("spans")
        )

    return with_struct_fields(
        ensure_min_parallelism(documents),
        bind_once(_find_strict_spans(text_or_empty()), build_span_fields),
    )


def estimate_reliabilities(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, iterations: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each row's probability of being PII.

    Each row holds a kind and one vote per labeler, and is weighted by ``counts``. Labeler errors
    are assumed to be independent (Dawid and Skene, 1979).
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    prevalence = np.full(len(PII_KINDS), 0.5)
    for _ in range(iterations):
        log_odds = [np.log(p / (1 - p)) for p in (prevalence, reliabilities)]
        posteriors = sigmoid(log_odds[0][kinds] + votes @ log_odds[1])

        correct_votes = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        reliabilities = (correct_votes + _PRIOR_RIGHT) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        reliabilities = reliabilities.clip(*_RELIABILITY_RANGE)
        pii_counts, totals = (
            np.bincount(kinds, n, len(PII_KINDS)) for n in (counts * posteriors, counts)
        )
        prevalence = ((pii_counts + 1) / (totals + 2)).clip(*_PREVALENCE_RANGE)
    return reliabilities, posteriors


def _fit_logistic(
    features: np.ndarray,
    soft_labels: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression by Newton's method, with a unit L2 penalty towards the prior."""
    weights = np.zeros(len(prior_weights))
    for _ in range(50):
        predicted = sigmoid(features @ weights)
        gradient = (
            (counts * (predicted - soft_labels)) @ features + weights - prior_weights
        )
        hessian = features.T * (counts * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + np.eye(len(weights)), gradient)
        weights -= step / max(1, np.abs(step).max())
    return weights


def _find_strict_spans(text: Column) -> Column:
    def count_digits(value: Column) -> Column:
        return F.length(labelers.extract_digits(value))

    validators = {
        "email": lambda value: F.lit(True),
        "ip": labelers.has_byte_parts,
        "card": lambda value: count_digits(value).between(12, 19)
        & labelers.passes_luhn(value),
        "phone": lambda value: count_digits(value).between(9, 15),
    }

    def find_spans(kind: str) -> Column:
        valid_matches = F.filter(
            find_matches(text, STRICT_PATTERNS[kind]),
            lambda m: validators[kind](m["value"]),
        )
        return F.transform(
            valid_matches, lambda match: _make_sortable_span(F.lit(kind), match)
        )

    spans = F.concat(*map(find_spans, STRICT_PATTERNS))
    return F.when(text.rlike("[0-9@]"), spans).otherwise(F.array())


def _build_feature_vector(candidate: Column) -> Column:
    return F.array(
        *labelers.apply_labelers(candidate).values(),
        *labelers.extract_features(candidate)
    )


def _make_sortable_span(kind: Column, match: Column) -> Column:
    """Build a span struct with its fields in sort-key order."""
    start = match["start"].alias("start")
    end = match["end"].alias("end")
    return F.struct(start, _kind_index(kind).alias("number"), end, kind.alias("kind"))


def _sort_spans(spans: Column) -> Column:
    def to_output_span(span: Column) -> Column:
        return F.struct(*(span[name].alias(name) for name in ("kind", "start", "end")))

    return F.transform(F.sort_array(spans), to_output_span)


def _kind_index(kind: Column) -> Column:
    return (F.array_position(F.lit(PII_KINDS), kind) - 1).cast("int")
