"""Shared first step of most queries: aggregate a dump's sentiment using its saved classifiers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.operators.classifiers import Classifiers
from threadmood.operators.scoring import flag_count_aggs, classify_comments, tally
from threadmood.sources.dump import Dump


def aggregate_sentiment_by(
    spark: SparkSession,
    data_dir: str,
    *keys: str,
    where: Column | None = None,
    classifiers: Classifiers | None = None,
    **derived_keys: Column,
) -> DataFrame:
    """Count scored and flagged comments, grouped by existing ``keys`` and by ``derived_keys``.

    ``where`` filters comments before any text is processed. Both it and the derived keys may use
    the comment's id, timestamp and flair. If ``data_dir`` contains prepared comments from a job
    run, those are scored directly, skipping text cleaning and the join.
    """
    dump = Dump(spark, data_dir)
    predicate = F.lit(True) if where is None else where
    classifiers = classifiers or Classifiers.load(spark, data_dir)
    if dump.final_data is not None:
        scored = classifiers.score(dump.final_data.where(predicate), "split_ngrams")
        return (
            scored.withColumns(derived_keys)
            .groupBy(*keys, *derived_keys)
            .agg(*flag_count_aggs())
        )
    classified = classify_comments(dump.comments.where(predicate), classifiers)
    return tally(
        classified.withColumns(derived_keys), dump.submissions, [*keys, *derived_keys]
    )
