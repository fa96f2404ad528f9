"""End-to-end sentiment job: load the sources, train, prepare, score and write six reports.

Each stage persists its result in the output directory and is skipped if that result is already
complete, so the same entry point handles initial runs, reruns and restarts after an interruption::

    forum_comments/, submissions/, hand_labels/     Parquet copies of raw files
    classifiers/<target>/                           trained classifier pair and its vocabulary
    final_data.parquet                              the prepared comments
    _tallies/                                       manifests of the report aggregate files
    top_pos_subs.csv, top_neg_subs.csv              written on every run
    time_data.csv, state_data.csv, submission_score.csv, comment_score.csv
    reports-<target>/                               the six reports for each additional target

Every query accepts the output directory in place of a dump.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.functions.draws import in_sample
from threadmood.functions.ratings import MAIN_TARGET, TARGETS, VALID_RATINGS, rating
from threadmood.operators import reports, training
from threadmood.operators.classifiers import THRESHOLDS, CLASSIFIERS_TABLE, Classifiers
from threadmood.operators.joins import skew_aware_join
from threadmood.operators.prepare import build_final_data
from threadmood.operators.reports import (
    BREAKDOWNS,
    TOP_LISTS,
    BreakdownReport,
    Report,
    union_with_label,
    select_report_aggregates,
)
from threadmood.operators.scoring import share_columns
from threadmood.runtime import run_concurrently, create_local_dataframe
from threadmood.sources import folders, raw
from threadmood.sources.dump import SCHEMAS, Dump
from threadmood.sources.folders import materialize, new_scratch_path, materialize_table


@dataclass(frozen=True)
class JobRun:
    """Result of a job run. ``kept`` maps each target to the outputs that were already complete."""

    report_dirs: dict[str, str]
    kept: dict[str, set[str]]
    final_data: DataFrame
    classifiers: Classifiers
    tallies: DataFrame

    def tally(self, report: Report, target: str = MAIN_TARGET) -> DataFrame:
        return select_report_aggregates(
            self.tallies.where(F.col("target") == target), report
        )

    def groups(self, target: str = MAIN_TARGET) -> DataFrame:
        """Return every report group and its size, including eligible submissions not in a top ten."""
        submissions = reports.filter_eligible_submissions(
            self.tally(reports.TOP_POSITIVE, target)
        )
        report_dfs = {
            "submission": submissions.toDF(
                "item", "title", "comments", "positive", "negative"
            )
        }
        for report in BREAKDOWNS:
            item = F.expr(f"string({report.key}) AS item")
            aggregates = report.covered(self.tally(report, target))
            report_dfs[report.name] = aggregates.select(
                item, "comments", *share_columns()
            )
        return union_with_label("report", report_dfs)

    def reports(self, target: str = MAIN_TARGET) -> DataFrame:
        """Read the rows of all six reports from their output files."""
        return reports.read_reports(
            self.final_data.sparkSession, self.report_dirs[target]
        )

    def outputs(self, target: str = MAIN_TARGET) -> DataFrame:
        """Return each output's action (``kept`` or ``written``), row count and column sums."""
        report_rows = self.reports(target).withColumnRenamed("report", "output")
        prepared_rows = self.final_data.select(F.lit("final_data").alias("output"))
        output_stats = (
            report_rows.unionByName(prepared_rows, allowMissingColumns=True)
            .groupBy("output")
            .agg(
                F.count("*").alias("row_count"),
                F.sum("positive").alias("positive_sum"),
                F.sum("negative").alias("negative_sum"),
            )
        )
        names = ["final_data", *(report.name for report in reports.REPORTS)]
        actions = [
            (name, "kept" if name in self.kept[target] else "written") for name in names
        ]
        actions_df = create_local_dataframe(
            report_rows.sparkSession, actions, "output string, action string"
        )
        return actions_df.join(output_stats, "output", "left").fillna(0, "row_count")


def run_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    sample_fraction: float | None = None,
    breakdowns: Sequence[BreakdownReport] = BREAKDOWNS,
    targets: Sequence[str] = (MAIN_TARGET,),
    classifier_dir: str | None = None,
    train: bool = False,
) -> JobRun:
    """Run all incomplete stages. Partially written input is rejected.

    ``input_dir`` contains each source as a stored table or as raw files. Saved classifiers are
    loaded from ``classifier_dir`` or, unless ``train`` is set, from the input. If neither applies,
    the job trains its own. A target missing from the saved classifiers gets empty reports, which
    are not marked complete.

    If ``sample_fraction`` is set, reports are computed on that fraction of the comments and written
    to ``sample-<fraction>``, so a full run never reuses them. ``breakdowns`` lists the reports to
    write in addition to the two top lists.
    """
    input_dump = Dump(spark, input_dir)
    output_dump = Dump(spark, output_dir)
    if not classifier_dir and not train and input_dump.holds("saved_models"):
        classifier_dir = input_dir
    pretrained = (
        Classifiers.load(spark, classifier_dir, targets) if classifier_dir else None
    )
    trained_dir = f"{output_dir}/{CLASSIFIERS_TABLE}"
    untrained = (
        [] if pretrained else training.find_unsaved_targets(spark, trained_dir, targets)
    )
    final_data = _prepare_and_train(
        input_dump, output_dump, untrained, cross_validate=len(targets) == 1
    )
    classifiers = pretrained or Classifiers.load(spark, trained_dir, targets)
    tables_dir = input_dir if any(map(input_dump.holds, SCHEMAS)) else None
    output_dump.record_inputs(
        tables=tables_dir, classifiers=classifier_dir or trained_dir
    )

    aggregates = _load_or_compute_aggregates(
        output_dump, final_data, classifiers, sample_fraction
    )

    base_dir = (
        output_dir
        if sample_fraction is None
        else f"{output_dir}/sample-{sample_fraction}"
    )
    report_dirs = {
        t: base_dir if t == MAIN_TARGET else f"{base_dir}/reports-{t}" for t in targets
    }
    reused_outputs = {
        target: {
            report.name
            for report in breakdowns
            if report.is_complete(spark, report_dir)
        }
        | ({"final_data"} if final_data is output_dump.final_data else set())
        for target, report_dir in report_dirs.items()
    }
    run = JobRun(report_dirs, reused_outputs, final_data, classifiers, aggregates)
    write_tasks = [
        partial(
            report.write,
            run.tally(report, target),
            report_dir,
            target in classifiers.targets,
        )
        for target, report_dir in report_dirs.items()
        for report in (*TOP_LISTS, *breakdowns)
        if report.name not in reused_outputs[target]
    ]
    run_concurrently(spark, lambda task: task(), write_tasks)
    return run


def sentiment_job_rerun(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the job on a stored dump with saved classifiers, and return all six reports."""
    return run_job(
        spark, data_dir, output_dir or new_scratch_path(spark, "job")
    ).reports()


def sentiment_job_all_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train classifiers for all rated targets, write their reports and return the report groups.

    An additional ``rating`` report gives the share of flagged comments for each manual rating.
    """
    output_dir = output_dir or new_scratch_path(spark, "job")
    run = run_job(spark, data_dir, output_dir, targets=TARGETS, train=True)
    groups = union_with_label(
        "target", {target: run.groups(target) for target in TARGETS}
    )
    by_rating = _shares_by_rating(run, Dump(spark, data_dir).ratings)
    return groups.unionByName(
        union_with_label("report", {"rating": by_rating}), allowMissingColumns=True
    )


def _prepare_and_train(
    input_dump: Dump, output_dump: Dump, untrained: Sequence[str], cross_validate: bool
) -> DataFrame:
    """Load the sources, run preparation and training concurrently, and return prepared comments."""
    spark = input_dump.spark
    trained_dir = f"{output_dump.folder}/{CLASSIFIERS_TABLE}"

    def load_source(source: raw.Source) -> DataFrame:
        if input_dump.holds(source.table):
            return input_dump.table(source.table)
        return raw.select_valid_records(
            raw.ingest(spark, source, input_dump.folder, output_dump.folder)
        )

    def prepare_comments() -> DataFrame:
        if output_dump.final_data is not None:
            return output_dump.final_data
        return materialize_table(
            build_final_data(comments, submissions), output_dump.path("final_data")
        )

    def train_classifiers() -> None:
        if cross_validate:
            training.train_if_missing(
                comments, *ratings, f"{trained_dir}/{untrained[0]}", untrained[0]
            )
        else:
            training.train_targets(comments, *ratings, trained_dir, untrained)

    sources = [raw.COMMENTS, raw.SUBMISSIONS, *([raw.RATINGS] if untrained else [])]
    comments, submissions, *ratings = run_concurrently(spark, load_source, sources)
    stages = [prepare_comments, train_classifiers] if untrained else [prepare_comments]
    return run_concurrently(spark, lambda stage: stage(), stages)[0]


def _load_or_compute_aggregates(
    output_dump: Dump,
    final_data: DataFrame,
    classifiers: Classifiers,
    sample_fraction: float | None,
) -> DataFrame:
    """Return the report aggregates, cached in the shared directory and tracked in a job manifest.

    A restart reuses them if they still exist and were computed from the same files and sample.
    """
    spark = output_dump.spark
    tables = final_data, classifiers.models, classifiers.weights
    prepared_files, model_files, weight_files = map(folders.files_of, tables)
    # Prepared comments get new file names on each write. Classifiers may not, so fingerprint them.
    fingerprints = [
        folders.get_file_fingerprint(spark, path) for path in model_files + weight_files
    ]
    cache_key = repr(
        (prepared_files, fingerprints, classifiers.targets, THRESHOLDS, sample_fraction)
    )
    manifest_path = f"{output_dump.folder}/_tallies/{hashlib.sha256(cache_key.encode()).hexdigest()}"

    cached_files = json.loads(folders.read_text_file(spark, manifest_path) or "[]")
    has_cache_entry = all([prepared_files, model_files, weight_files, cached_files])
    if has_cache_entry and all(folders.exists(spark, path) for path in cached_files):
        return spark.read.schema(f"target string, {reports.AGGREGATES_SCHEMA}").parquet(
            *cached_files
        )

    sample_filter = (
        F.lit(True) if sample_fraction is None else in_sample("id", sample_fraction)
    )
    scored = classifiers.score(final_data.where(sample_filter), "split_ngrams")
    aggregates = materialize(
        reports.aggregate_for_all_reports(scored, "target"), "tallies"
    )
    folders.write_text_atomically(
        spark, manifest_path, json.dumps(folders.files_of(aggregates))
    )
    return aggregates


def _shares_by_rating(run: JobRun, ratings: DataFrame) -> DataFrame:
    rating_counts = ratings.groupBy(
        F.col("input_id").alias("id"), *map(rating, TARGETS)
    ).count()
    scores = run.classifiers.add_scores(run.final_data, "split_ngrams").select(
        "id", "scores"
    )
    rated_scores = skew_aware_join(
        scores, rating_counts, "id", left_keys=run.final_data
    )
    target_rating = F.coalesce(
        *(F.when(F.col("target") == t, F.col(rating(t))) for t in TARGETS)
    )
    return (
        rated_scores.select("*", F.inline_outer("scores"))
        .where(target_rating.isin(*VALID_RATINGS))
        .groupBy("target", target_rating.alias("item"))
        .agg(
            F.expr("sum(count) AS comments"),
            F.expr("sum(count * pos) / sum(count) AS positive"),
            F.expr("sum(count * neg) / sum(count) AS negative"),
        )
    )
