"""Streaming jobs that retrain on incoming manual ratings and score with the latest model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.functions.ratings import MAIN_TARGET, POLARITIES, label_column_name
from threadmood.operators.classifiers import Classifiers
from threadmood.operators.examples import (
    TRAINING_SET_SCHEMA,
    build_training_set,
    build_weighted_examples,
)
from threadmood.operators.fitting import TrainingData, run_trials
from threadmood.operators.prepare import submission_id_from_link, prefilter_submissions
from threadmood.operators.scoring import SCORED_SCHEMA, score_rows
from threadmood.operators.training import build_classifiers, build_final_trials
from threadmood.runtime import cached, create_local_dataframe
from threadmood.sources.dump import SCHEMAS
from threadmood.sources.folders import make_folder, materialize, write_text_atomically
from threadmood.sources.partitioned import (
    PartitionedTable,
    id_range,
    prune_by_id_ranges,
)
from threadmood.sources.versions import NO_VERSION, VersionedTable, version_path
from threadmood.streaming.base import StreamJob, read_text_stream

# Registry subfolder with one file per published version. New files trigger the scoring streams.
_NOTIFICATIONS = "announcements"


class TrainingExamplesJob(StreamJob):
    """Join comment and rating streams, appending each training example once both sides arrive.

    Either stream can lag arbitrarily. A stream-stream join would keep every comment in executor
    state and send all fetches of an id to one task, so both sides are persisted to tables instead.
    Each batch reads only the affected id-range partitions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.comments = _table_partitioned_by_first_column(
            spark, f"{folder}/comments", "id string, body string"
        )
        ratings_schema = "input_id string, labeldjt string"
        self.ratings = _table_partitioned_by_first_column(
            spark, f"{folder}/ratings", ratings_schema
        )
        self.examples = _table_partitioned_by_first_column(
            spark, f"{folder}/examples", TRAINING_SET_SCHEMA
        )

    def plan(self, comments: DataFrame, ratings: DataFrame) -> DataFrame:
        return comments.select("id", "body").unionByName(
            ratings.select("input_id", "labeldjt"), allowMissingColumns=True
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            comments = batch_df.select("id", "body").dropna()
            ratings = batch_df.select("input_id", "labeldjt").dropna(subset="input_id")
            self.comments.append(comments, batch_id)
            self.ratings.append(ratings, batch_id)
            all_ratings = self.ratings.read(
                self.comments.partitions_of(comments), batch_id
            )
            prior_comments = self.comments.read(
                self.ratings.partitions_of(ratings), batch_id - 1
            )
            example_dfs = build_training_set(comments, all_ratings), build_training_set(
                prior_comments, ratings
            )
            self.examples.append(DataFrame.union(*example_dfs), batch_id)

    def result(self) -> DataFrame:
        return self.examples.read()


class RetrainingJob(StreamJob):
    """Retrain and publish classifiers after each batch of ratings for stored comments.

    Version N in ``<folder>/classifiers`` is trained on all ratings through batch N. Each batch
    parses only its own examples and appends them to a table. No version is published until both
    classifiers have training examples of both classes.
    """

    def __init__(self, folder: str, comments: DataFrame):
        super().__init__(comments.sparkSession, folder)
        self.comments = comments
        self.registry = f"{folder}/classifiers"
        labels_ddl = ", ".join(
            f"{label_column_name(MAIN_TARGET, polarity)} int" for polarity in POLARITIES
        )
        schema = f"comment_id string, parsed string, {labels_ddl}, weight bigint"
        self.examples = _table_partitioned_by_first_column(
            self.spark, f"{folder}/examples", schema
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        ratings = materialize(batch_df, "ratings")
        pruned_comments = prune_by_id_ranges(self.comments, ratings, "input_id")
        self.examples.append(
            build_weighted_examples(pruned_comments, ratings), batch_id
        )
        folder = version_path(self.registry, batch_id)
        if not Classifiers.are_saved(self.spark, folder):
            examples = self.examples.read(version=batch_id)
            grouped_examples = examples.groupBy(examples.drop("weight").columns)
            training_data = TrainingData.store(
                grouped_examples.agg(F.sum("weight").alias("weight"))
            )
            fits = run_trials(training_data, build_final_trials())
            if not all(fit.saw_both_classes for fit in fits.values()):
                return
            build_classifiers(training_data, fits).save(folder)
        write_text_atomically(
            self.spark, f"{self.registry}/{_NOTIFICATIONS}/{batch_id}", str(batch_id)
        )

    def result(self) -> DataFrame:
        """Return the latest classifier weights, or an empty DataFrame if none are published."""
        if Classifiers.newest_published(self.spark, self.registry) == NO_VERSION:
            return create_local_dataframe(self.spark, [], SCHEMAS["saved_weights"])
        return Classifiers.load(self.spark, self.registry).weights


class LatestModelScoringJob(StreamJob):
    """Score each batch of comments with the latest published classifiers and append the results.

    Each row records its ``model_version``. Training runs as a separate, non-blocking query.
    Comments that arrive before the first model are buffered in a table and scored as soon as its
    notification arrives, even if there are no new comments.
    """

    def __init__(self, folder: str, submissions: DataFrame, registry: str):
        super().__init__(submissions.sparkSession, folder)
        self.submissions = submissions
        self.registry = registry
        schema = f"{SCORED_SCHEMA}, model_version int"
        self.table = _table_partitioned_by_first_column(
            self.spark, f"{folder}/table", schema
        )
        self.waiting = VersionedTable(
            self.spark, f"{folder}/waiting", SCHEMAS["forum_comments"]
        )
        self._loaded: dict[int, Classifiers] = {}

    def plan(self, stream: DataFrame) -> DataFrame:
        make_folder(self.spark, f"{self.registry}/{_NOTIFICATIONS}")
        notifications = read_text_stream(
            self.spark, f"{self.registry}/{_NOTIFICATIONS}"
        )
        return stream.unionByName(notifications, allowMissingColumns=True)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        comments = batch_df.where("line IS NULL").drop("line")
        model_version = Classifiers.newest_published(self.spark, self.registry)
        if model_version == NO_VERSION or self.waiting.has(batch_id):
            self.waiting.write(comments, batch_id)
            return
        if self.waiting.has(batch_id - 1):
            comments = comments.unionByName(self.waiting.read_all())
        if model_version not in self._loaded:
            folder = version_path(self.registry, model_version)
            self._loaded = {model_version: Classifiers.load(self.spark, folder)}
        submissions = prefilter_submissions(
            comments.select(submission_id_from_link()), self.submissions
        )
        scored_df = score_rows(comments, submissions, self._loaded[model_version])
        self.table.append(
            scored_df.withColumn("model_version", F.lit(model_version)), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read()


def _table_partitioned_by_first_column(
    spark: SparkSession, folder: str, schema: str
) -> PartitionedTable:
    """Return a table range-partitioned by its first column, which holds the comment id."""
    return PartitionedTable(spark, folder, schema, id_range(schema.split()[0]))
