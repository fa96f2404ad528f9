"""Quality classifier: a calibrated two-layer network over pooled word vectors.

Spark fits the word vectors on the labelled examples and pools them. The network is trained on the
driver, on at most ``max_examples`` pooled vectors. Every document is scored on its full text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.llm.batches import to_list_array
from threadmood.llm.columns import broadcast_if_small
from threadmood.llm.network import Network, fit_network, fit_temperature, sigmoid
from threadmood.llm.word_vectors import (
    HALF_DIMENSIONS,
    VOCABULARY_SIZE,
    WordVectors,
    fit_word_vectors,
)
from threadmood.runtime import ensure_min_parallelism
from threadmood.sources.folders import materialize

# Smoothing pseudo-count: pool each text with this many mean vectors to shrink short texts' signal.
_AVERAGE_WORDS = 10
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class FeatureScaler:
    """Centres, smooths and scales pooled word vectors into network inputs."""

    average_word: np.ndarray
    spread: float = 1.0

    def inputs(self, vector_sums: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        n_words = n_words[:, None]
        return (
            (vector_sums - n_words * self.average_word)
            / (n_words + _AVERAGE_WORDS)
            / self.spread
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Predicts the probability that a text has quality label 1."""

    word_vectors: WordVectors
    scaling: FeatureScaler
    network: Network
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        features = self.scaling.inputs(*self.word_vectors.pool(texts))
        # Round for determinism: floating-point error in a matrix product depends on the batch.
        return sigmoid(self.network.log_odds(features) / self.temperature).round(9)


@dataclass(frozen=True)
class ConstantClassifier:
    """Fallback that predicts a constant when either class is missing from the training data."""

    probability: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return np.full(len(texts), self.probability)


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    hidden_units: int = 32,
    seed: int = 0,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> QualityClassifier | ConstantClassifier:
    """Fit a classifier on ``labels``, a DataFrame of ``doc_id`` and ``quality`` (0 or 1).

    At most ``max_examples`` labels are sampled, by a hash of the id. Null ids and other quality
    values are ignored. Examples are deduplicated, and null text is treated as empty. If no example
    is labelled 0, every text scores 1; if all n are, every text scores 1 / (n + 1).

    The ``vocabulary_size`` most frequent words in the examples, across all languages, get their own
    vectors. Out-of-vocabulary words fall back to the vector of their word shape, so increase the
    size if rare languages matter. Pooling time and memory grow linearly with it.
    """
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    sample_order = F.xxhash64("doc_id", F.lit(seed)), "doc_id", "quality"
    sampled_labels = (
        valid_labels.select("doc_id", "quality")
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast_if_small(sampled_labels, max_examples), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.max("text").alias("text"))
    )
    examples = ensure_min_parallelism(
        materialize(examples.select("text", "quality").distinct(), "examples")
    )
    word_vectors = fit_word_vectors(examples.select("text"), vocabulary_size)
    vector_sums, n_words, targets = _collect_pooled_features(examples, word_vectors)
    if targets.sum() in (0, len(targets)):
        return ConstantClassifier(float(targets.sum() + 1) / (len(targets) + 1))

    mean_vector = vector_sums.sum(axis=0) / max(n_words.sum(), 1)
    scaler = FeatureScaler(
        mean_vector,
        FeatureScaler(mean_vector).inputs(vector_sums, n_words).std() or 1.0,
    )
    features = scaler.inputs(vector_sums, n_words)
    # Fit the temperature on out-of-fold log odds, so no network scores its own training examples.
    folds = np.argsort(np.argsort(targets, kind="stable")) % _CALIBRATION_FOLDS
    oof_log_odds = np.zeros(len(targets))
    for fold in np.unique(folds):
        fold_network = fit_network(
            features[folds != fold], targets[folds != fold], hidden_units, seed
        )
        oof_log_odds[folds == fold] = fold_network.log_odds(features[folds == fold])
    network = fit_network(features, targets, hidden_units, seed)
    return QualityClassifier(
        word_vectors, scaler, network, fit_temperature(oof_log_odds, targets)
    )


def score_quality(
    documents: DataFrame, classifier: QualityClassifier | ConstantClassifier
) -> DataFrame:
    """Add a ``score`` column between 0 and 1, without a shuffle.

    The score depends only on the text, so duplicate rows get equal scores. Null and empty texts
    carry no signal and get the score of the mean word vector.
    """
    broadcast_classifier = documents.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(classifier)
    )

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        return pa.array(
            cloudpickle.loads(broadcast_classifier.value).probabilities(texts)
        )

    return ensure_min_parallelism(documents).withColumn(
        "score", predict_quality("text")
    )


def _collect_pooled_features(
    examples: DataFrame, word_vectors: WordVectors
) -> tuple[np.ndarray, ...]:
    """Collect word vector sums, word counts and labels, sorted by text hash for determinism."""

    @F.arrow_udf("array<double>")
    def pool(texts: pa.Array) -> pa.Array:
        return to_list_array(np.column_stack(word_vectors.pool(texts)).round(6))

    featurized = examples.select(
        F.xxhash64("text").alias("draw"), "quality", pool("text").alias("pooled")
    )
    table = featurized.toArrow().sort_by(
        [("draw", "ascending"), ("quality", "ascending")]
    )
    pooled = table["pooled"].combine_chunks().flatten().to_numpy()
    pooled = pooled.reshape(-1, 2 * HALF_DIMENSIONS + 1)
    return pooled[:, :-1], pooled[:, -1], table["quality"].to_numpy()
