"""Queries that return comment text at each preprocessing step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.functions import ngrams
from threadmood.operators import contractions
from threadmood.operators.prepare import (
    drop_quotes_and_sarcasm,
    parse_bodies,
    with_body,
)
from threadmood.sources.dump import Dump


def sanitize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's parsed text, unigrams, bigrams and trigrams as space-separated text."""
    with_ngrams = _load_parsed_comments(spark, data_dir).withColumn(
        "lists", ngrams.ngram_texts(F.col("parsed"))
    )
    return with_ngrams.select("id", "parsed", "lists.*")


def comment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's n-grams as the single array used as classifier input."""
    terms = ngrams.terms(F.col("parsed"))
    return _load_parsed_comments(spark, data_dir).select(
        "id", terms.alias("split_ngrams")
    )


def restore_contractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore missing apostrophes in each comment's parsed text and count the replacements."""
    contraction_lookup = Dump(spark, data_dir).table("contractions")
    return contractions.restore(
        _load_parsed_comments(spark, data_dir), contraction_lookup
    ).drop("parsed")


def drop_sarcasm_and_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comments eligible for scoring: those without a sarcasm or quote marker."""
    return drop_quotes_and_sarcasm(Dump(spark, data_dir).comments).select(
        "id", "link_id", "body"
    )


def _load_parsed_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_bodies(with_body(Dump(spark, data_dir).comments)).select(
        "id", "parsed"
    )
