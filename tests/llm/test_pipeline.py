"""Tests that the pipeline drops injected bad documents and passes the rest downstream intact."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import assert_rows_equal, get_file_mtimes
from tests.llm import corpus
from threadmood.sources.folders import materialize

CLEAN = range(120)
JUNK = range(200, 260)
COPIES = range(300, 320)
LEAKS = range(400, 405)


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> str:
    rng = random.Random(11)
    benchmark_items = [(n, corpus.prose(rng, 25)) for n in LEAKS]
    texts = {n: corpus.prose(rng, 150) for n in CLEAN} | {
        n: corpus.junk(rng, 90) for n in JUNK
    }
    texts |= {n: texts[n % 7] + " and more" * (n % 2) for n in COPIES}
    texts |= {n: f"{corpus.prose(rng, 90)}\n{item}" for n, item in benchmark_items}
    return corpus.write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (n, text, "aa", f"s{n % 3}", len(text)) for n, text in texts.items()
        ],
        labels=[(n, int(n in CLEAN)) for n in [*CLEAN[:80], *JUNK[:45]]],
        benchmark=benchmark_items,
    )


def run_all_stages(spark, documents, corpus_dir: str) -> dict[str, list]:
    input_dtypes, results = documents.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert documents.dtypes == input_dtypes
        documents = materialize(stage(spark, documents, corpus_dir), name)
        results[name] = documents.collect()
    return results


def test_each_stage_produces_expected_output(spark, planted, tmp_path, monkeypatch):
    results = run_all_stages(
        spark, spark.read.parquet(f"{planted}/documents.parquet"), planted
    )
    ids_by_stage = {
        name: sorted(row.doc_id for row in rows) for name, rows in results.items()
    }
    assert ids_by_stage["quality_classifier"] == [*CLEAN, *COPIES, *LEAKS]
    assert ids_by_stage["near_duplicates"] == [*CLEAN, *LEAKS]
    assert ids_by_stage["decontamination"] == [*CLEAN]

    words_per_source = Counter()
    for row in results["mixing"]:
        words_per_source[row.source] += len(corpus.words(row.text))
        assert row.n_chars == len(row.text)
    assert words_per_source == {"s0": 12_000, "s1": 10_000, "s2": 5000}
    expected_upsampled = [
        row for row in results["decontamination"] if row.source == "s0"
    ] * 2
    assert_rows_equal(
        [row for row in results["mixing"] if row.source == "s0"], expected_upsampled
    )
    assert_rows_equal([row[:-1] for row in results["sharding"]], results["mixing"])

    monkeypatch.setattr(corpus_pipeline, "start_session", lambda name: spark)
    corpus_pipeline.main([planted, str(tmp_path / "shards")])
    assert_rows_equal(spark.read.parquet(str(tmp_path / "shards")), results["sharding"])


def test_failed_job_resumes_and_reports_stage_yields(
    spark, planted, tmp_path, monkeypatch
):
    def fail_during_write(spark, docs, sf_dir):
        return docs.withColumn("text", F.raise_error(F.lit("stopped")).cast("string"))

    stages_dir, shards_dir, yields_dir = (
        tmp_path / name for name in ("stages", "shards", "yields")
    )
    args = [
        planted,
        str(shards_dir),
        "--stages",
        str(stages_dir),
        "--yields",
        str(yields_dir),
    ]
    monkeypatch.setattr(corpus_pipeline, "start_session", lambda name: spark)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patched_stages = dict(corpus_pipeline.STAGES) | {
            "decontamination": fail_during_write
        }
        patch.setattr(corpus_pipeline, "STAGES", list(patched_stages.items()))
        corpus_pipeline.main(args)
    mtimes_before = get_file_mtimes(stages_dir / "near_duplicates")
    corpus_pipeline.main(args)

    assert (
        mtimes_before
        and get_file_mtimes(stages_dir / "near_duplicates") == mtimes_before
    )
    counts_by_stage = dict(
        spark.read.parquet(str(yields_dir)).groupBy("stage").sum("documents").collect()
    )
    assert counts_by_stage == {
        "input": 205,
        "quality_classifier": 145,
        "near_duplicates": 125,
        "decontamination": 120,
        "mixing": spark.read.parquet(str(shards_dir)).count(),
    }
    with pytest.raises(ValueError, match="another corpus"):
        corpus_pipeline.run(
            spark, corpus.write_corpus(tmp_path / "other"), str(stages_dir)
        )


def test_handles_edge_case_rows_and_preserves_conflicting_columns(spark, planted):
    documents = corpus.with_conflicting_columns(
        corpus.table(spark, corpus.make_edge_case_rows())
    )
    results = run_all_stages(spark, documents, planted)
    duplicate_counts = [
        sum(row.doc_id == 905 for row in rows) for rows in results.values()
    ]
    assert duplicate_counts[:3] == [2, 1, 1]
    assert all(
        row.score == row.rest == row.key == "mine" for row in results["sharding"]
    )


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    result = corpus_pipeline.run(spark, corpus.write_corpus(tmp_path))
    assert result.columns[-1] == "shard" and result.isEmpty()
