"""Score streaming comments, join them to stored submissions and update reports incrementally.

The streaming plans filter, parse and classify. The submissions join runs per micro-batch, where rows
can be pre-aggregated or salted. A stream-static join would skew a popular thread into one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.functions.days import has_valid_date, utc_day, utc_day_text
from threadmood.functions.states import exact_state
from threadmood.operators import scoring
from threadmood.operators.classifiers import Classifiers
from threadmood.operators.prepare import prefilter_submissions
from threadmood.operators.reports import rank_submissions, rank_by_share
from threadmood.runtime import cached
from threadmood.sources.partitioned import PartitionedTable, id_range
from threadmood.sources.versions import VersionedTable
from threadmood.streaming.base import StreamJob

WINDOW_DAYS = 7


class _ScoringJob(StreamJob):
    """Base class for jobs that score comments with fixed classifiers into ``<folder>/table``."""

    schema: str

    def __init__(self, folder: str, submissions: DataFrame, classifiers: Classifiers):
        super().__init__(submissions.sparkSession, folder)
        self.submissions = submissions
        self.classifiers = classifiers

    @property
    def table(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/table", self.schema)

    def flag(self, comments: DataFrame) -> DataFrame:
        return scoring.classify_comments(comments, self.classifiers)


class ScoredComments(_ScoringJob):
    """Append every comment that passes the filter, with its submission, scores and flags."""

    schema = scoring.SCORED_SCHEMA

    @property
    def table(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.folder}/table", self.schema, id_range()
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        return self.flag(stream).select(*scoring.FLAGGED_COLUMNS)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            submissions = prefilter_submissions(batch_df, self.submissions)
            self.table.append(scoring.join_submissions(batch_df, submissions), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class _RunningAggregateJob(_ScoringJob):
    """Base class for reports that merge each batch's counts into running totals."""

    keys: tuple[str, ...]

    def tally(self, classified_df: DataFrame, submissions: DataFrame) -> DataFrame:
        """Compute partial counts for a batch. A group may have multiple rows."""
        return scoring.tally(classified_df, submissions, self.keys)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_counts = self.tally(
                batch_df, prefilter_submissions(batch_df, self.submissions)
            )
            counts = batch_counts.unionByName(self.table.read_latest(batch_id - 1))
            totals = counts.groupBy(*self.keys).agg(*scoring.merge_count_aggs())
            self.table.write(totals.select("*", *scoring.share_columns()), batch_id)

    def result(self) -> DataFrame:
        return self.table.read_latest().select(
            *self.keys, "comments", *scoring.share_columns()
        )


class DayReport(_RunningAggregateJob):
    """Aggregate sentiment by UTC day. Late-arriving comments count toward their event date."""

    keys = ("date",)
    schema = f"date string, {scoring.COUNTS_SCHEMA}"

    def plan(self, stream: DataFrame) -> DataFrame:
        return self.flag(stream).select(
            "submission_id", utc_day_text().alias("date"), "pos", "neg"
        )


class StateWindows(_RunningAggregateJob):
    """Aggregate sentiment by state over seven-day sliding windows starting at each UTC midnight."""

    keys = ("state", "window_start")
    schema = f"state string, window_start date, {scoring.COUNTS_SCHEMA}"

    def plan(self, stream: DataFrame) -> DataFrame:
        enriched_df = stream.where(has_valid_date()).withColumns(
            {"state": exact_state(), "day": utc_day()}
        )
        classified_df = self.flag(enriched_df.dropna(subset="state"))
        return classified_df.select("submission_id", "state", "day", "pos", "neg")

    def tally(self, classified_df: DataFrame, submissions: DataFrame) -> DataFrame:
        daily_counts = scoring.tally(classified_df, submissions, ["state", "day"])
        window_starts = F.sequence(F.date_sub("day", WINDOW_DAYS - 1), "day")
        return daily_counts.withColumn("window_start", F.explode(window_starts)).drop(
            "day"
        )


class TopSubmissions(_ScoringJob):
    """Maintain the top ten submissions by positive and by negative share.

    Any submission can enter the top ten when another's share drops, so counts are stored for all
    submissions, partitioned by id range. Each batch updates and re-ranks only the affected
    partitions, then computes the global rankings from each partition's top entries.
    """

    schema = (
        "polarity string, rank int, submission_id string, title string, comments bigint, "
        "pos_pct double, neg_pct double"
    )

    def __init__(self, folder: str, submissions: DataFrame, classifiers: Classifiers):
        super().__init__(folder, submissions, classifiers)
        totals_schema = f"submission_id string, title string, {scoring.COUNTS_SCHEMA}"
        rankings_schema = f"id_range int, {self.schema}, share double"
        partition_expr = id_range("submission_id")
        self.totals = PartitionedTable(
            self.spark, f"{folder}/totals", totals_schema, partition_expr
        )
        self.leaders = VersionedTable(self.spark, f"{folder}/leaders", rankings_schema)

    def plan(self, stream: DataFrame) -> DataFrame:
        return self.flag(stream).select("submission_id", "pos", "neg")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = ["submission_id", "title"]
        with cached(batch_df):
            affected_partitions = self.totals.partitions_of(batch_df)
            batch_counts = scoring.tally(
                batch_df, prefilter_submissions(batch_df, self.submissions), keys
            )
            counts = batch_counts.unionByName(
                self.totals.read(affected_partitions, batch_id - 1)
            )
            self.totals.replace(
                affected_partitions,
                counts.groupBy(*keys).agg(*scoring.merge_count_aggs()),
                batch_id,
            )
        updated_totals = self.totals.read(affected_partitions, batch_id).withColumn(
            "id_range", self.totals.partition
        )
        unchanged_rankings = self.leaders.read_latest(batch_id - 1).where(
            ~F.col("id_range").isin(affected_partitions)
        )
        updated_rankings = rank_submissions(updated_totals, ["id_range"])
        partition_rankings = self.leaders.write(
            unchanged_rankings.unionByName(updated_rankings), batch_id
        )
        self.table.write(
            rank_by_share(partition_rankings.drop("id_range", "rank")).drop("share"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.table.read_latest()
