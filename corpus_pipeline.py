"""Build sharded training data from a raw corpus: ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.

Each stage takes the session, the previous stage's output, and the corpus directory, which contains
the labels and benchmark tables. Every stage except the last preserves its input columns.
Intermediate results are materialized to shared storage to limit recomputation after executor loss.
With ``--stages FOLDER`` they are persisted in that folder, so a restarted job resumes from there.

Null and empty texts pass the filters unless the classifier rejects them, and are then dropped
during mixing. The second stage deduplicates identical rows. Other columns may be null, extra
columns pass through regardless of their names, and empty input produces empty output.
"""

import argparse
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.llm import queries, sharding
from threadmood.llm.columns import filter_by_annotations, text_or_empty
from threadmood.llm.decontamination import mark_contamination
from threadmood.llm.mixing import mixed_documents
from threadmood.llm.near_duplicates import drop_near_duplicates
from threadmood.runtime import start_session
from threadmood.sources.folders import (
    qualify_path,
    read_text_file,
    new_scratch_path,
    write_text_atomically,
    load_or_build_table,
    materialize_table,
)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    is_accepted = F.col("predicted") == 1
    return filter_by_annotations(
        docs, lambda df: queries.classify_quality(spark, sf_dir, df), is_accepted
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    benchmark_df = queries.read_table(spark, sf_dir, "benchmark")
    is_clean = ~F.col("contaminated")
    return filter_by_annotations(
        docs, lambda df: mark_contamination(df, benchmark_df), is_clean
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source meets its target word count."""
    mixed_df = mixed_documents(queries.plan_mix(docs), docs)
    if "n_chars" in docs.columns:
        mixed_df = mixed_df.withColumn(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return mixed_df


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add a ``shard`` column, replacing any existing one, and repartition by it."""
    return sharding.rebalance_by_shard(sharding.assign_shards(docs, queries.SHARDS))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, stage_folder: str | None = None) -> DataFrame:
    """Run all stages and return the filtered, mixed and sharded documents.

    Stages with complete output in ``stage_folder`` are skipped. The folder is tied to the corpus
    that first used it; use a new one when that corpus changes.
    """
    if stage_folder:
        corpus_path = qualify_path(spark, sf_dir)
        marker_path = f"{stage_folder}/_corpus"
        if read_text_file(spark, marker_path) not in (None, corpus_path):
            raise ValueError(f"{stage_folder} holds the stages of another corpus.")
        write_text_atomically(spark, marker_path, corpus_path)

    checkpoint_dir = stage_folder or new_scratch_path(spark, "stages")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = load_or_build_table(
            spark, f"{checkpoint_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return STAGES[-1][1](spark, docs, sf_dir)


def stage_yields(spark: SparkSession, sf_dir: str, stage_folder: str) -> DataFrame:
    """Return document and byte counts per source and stage for a completed run."""
    stage_dfs = {"input": queries.read_table(spark, sf_dir, "documents")}
    stage_dfs |= {
        name: spark.read.parquet(f"{stage_folder}/{name}") for name, _ in STAGES[:-1]
    }
    size_dfs = [
        docs.select(F.lit(step), F.lit(name), "source", F.octet_length(text_or_empty()))
        for step, (name, docs) in enumerate(stage_dfs.items())
    ]
    return (
        reduce(DataFrame.union, size_dfs)
        .toDF("step", "stage", "source", "bytes")
        .groupBy("source", "step", "stage")
        .agg(F.count("*").alias("documents"), F.sum("bytes").alias("bytes"))
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into sharded training data."
    )
    parser.add_argument(
        "corpus", help="folder of documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="folder for the shards")
    parser.add_argument(
        "--stages", help="folder that keeps each stage's result for a restart"
    )
    parser.add_argument(
        "--yields", help="folder for a table of what each stage left per source"
    )
    args = parser.parse_args(argv)
    spark = start_session("corpus")
    stage_folder = args.stages or new_scratch_path(spark, "stages")
    sharding.write_shards(run(spark, args.corpus, stage_folder), args.output)
    if args.yields:
        materialize_table(stage_yields(spark, args.corpus, stage_folder), args.yields)


if __name__ == "__main__":
    main()
