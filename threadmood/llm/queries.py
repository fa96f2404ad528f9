"""Queries that run each operator on a full corpus, with the same settings as the pipeline.

A *corpus* is a directory of Parquet tables: ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality) and ``benchmark`` (item_id, text). Where a model is trained, a subset
of the documents is held out to show how well it generalises.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.llm import mixing, personal_data, quality_rules, sharding, spans
from threadmood.llm.columns import text_or_empty
from threadmood.llm.decontamination import mark_contamination
from threadmood.llm.language_id import identify_language, fit_prototypes
from threadmood.llm.language_model import fit_language_model
from threadmood.llm.language_scores import score_documents
from threadmood.llm.near_duplicates import group_near_duplicates
from threadmood.llm.quality_classifier import fit_quality_classifier, score_quality
from threadmood.llm.token_counts import count_tokens
from threadmood.sources.folders import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
SHARDS = range(64)
MIN_QUALITY = 0.7
MODEL_ORDER = 3
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's sampled word count, with its source's size and target."""
    return mixing.count_sampled_words(plan_mix(read_table(spark, corpus, "documents")))


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language using prototypes fitted on two thirds of the documents."""
    documents = read_table(spark, corpus, "documents")
    held_out = _is_held_out(1, of=3)
    predictions = identify_language(
        documents, fit_prototypes(documents.where(~held_out))
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return group_near_duplicates(read_table(spark, corpus, "documents"))


def document_shards(spark: SparkSession, corpus: str) -> DataFrame:
    """Write the documents to shards, read them back and return each document's shard."""
    sharded = sharding.assign_shards(read_table(spark, corpus, "documents"), SHARDS)
    written = sharding.write_shards(sharded, new_scratch_path(spark, "shards"))
    return written.select(
        "doc_id", "shard", _n_bytes(), F.sha2("text", 256).alias("text_sha256")
    )


def benchmark_overlap(spark: SparkSession, corpus: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and the items matched."""
    documents, benchmark = (
        read_table(spark, corpus, name) for name in ("documents", "benchmark")
    )
    marked = mark_contamination(documents, benchmark)
    return marked.select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    )


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score document quality using a classifier fitted on three quarters of the labels."""
    scored = classify_quality(spark, corpus, read_table(spark, corpus, "documents"))
    return scored.select("doc_id", _is_held_out(2, of=4), "score", "predicted")


def rule_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's quality metrics, language profile distances and ``kept`` flag."""
    documents = read_table(spark, corpus, "documents").select("doc_id", "lang", "text")
    evaluated = quality_rules.apply_rules(
        documents, quality_rules.fit_language_profiles(documents)
    )
    return evaluated.drop("lang", "text")


def personal_data_spans(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the strict rule matches."""
    documents = read_table(spark, corpus, "documents")
    classifier = personal_data.fit_span_classifier(documents)
    with_spans = personal_data.find_personal_data(documents, classifier)

    def count_strict_spans(kind: str) -> Column:
        matching_spans = F.filter("strict_spans", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    return with_spans.select(
        "doc_id",
        *map(count_strict_spans, personal_data.STRICT_PATTERNS),
        F.sha2(spans.spell(F.col("strict_spans")), 256).alias("base_sha256"),
        spans.spell(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return log10 probabilities under a Katz model fitted on six sevenths of the documents."""
    documents = read_table(spark, corpus, "documents")
    held_out = _is_held_out(2, of=7)
    model_dir = new_scratch_path(spark, "language-model")
    model = fit_language_model(documents.where(~held_out), model_dir, MODEL_ORDER)
    return score_documents(documents, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("add_one_score").alias("base_score"),
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def token_lengths(
    spark: SparkSession, corpus: str, tokenizers: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. ``tokenizers`` defaults to ``$TOKENIZER_DIR``."""
    model_path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with_counts = count_tokens(read_table(spark, corpus, "documents"), model_path)
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return with_counts.select("doc_id", _n_bytes(), "n_tokens", over_limit)


def plan_mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan the default mix: 1.5 times the corpus size, with at most two epochs per source."""
    weights = mixing.cyclic_weights(SOURCE_WEIGHTS)
    return mixing.mix_sources(documents, weights, MIX_VOLUME, MAX_EPOCHS)


def classify_quality(
    spark: SparkSession, corpus: str, documents: DataFrame
) -> DataFrame:
    """Add ``score`` and ``predicted`` using a classifier fitted on the corpus's labels."""
    train_labels = read_table(spark, corpus, "labels").where(~_is_held_out(2, of=4))
    classifier = fit_quality_classifier(
        read_table(spark, corpus, "documents"), train_labels
    )
    scored = score_quality(documents, classifier)
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def _is_held_out(remainder: int, of: int) -> Column:
    checksum = F.crc32(F.col("doc_id").cast("string"))
    return (checksum % of).eqNullSafe(remainder).alias("held_out")


def _n_bytes() -> Column:
    return F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
