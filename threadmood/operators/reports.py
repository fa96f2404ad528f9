"""The six reports: two submission rankings, and sentiment by day, state and both scores."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.functions.days import utc_day_text
from threadmood.functions.ratings import explode_polarities
from threadmood.functions.states import exact_state
from threadmood.operators.ranks import top_n_per_group
from threadmood.operators.scoring import COUNTS_SCHEMA, flag_count_aggs, share_columns
from threadmood.sources.csv_reports import read_csv, write_csv
from threadmood.sources.folders import is_complete

# A submission is ranked only if it has more scored comments than this.
COMMENT_COUNT_THRESHOLD = 10
TOP_LIST_SIZE = 10

_BY_SUBMISSION = "submission"


def filter_eligible_submissions(
    counts_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute sentiment shares for the submission and title groups above the comment threshold."""
    return counts_df.where(f"comments > {COMMENT_COUNT_THRESHOLD}").select(
        *keys,
        "submission_id",
        "title",
        "comments",
        *share_columns("pos_pct", "neg_pct"),
    )


def rank_submissions(counts_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the top submissions per group and ``polarity``, with their ``rank`` and ``share``."""
    shares_df = filter_eligible_submissions(counts_df, keys).select(
        "*", explode_polarities(share="{polarity}_pct")
    )
    return rank_by_share(shares_df, keys)


def rank_by_share(shares_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Keep the top submissions by ``share`` per group and polarity. Can also merge top lists."""
    order_by = "share DESC, submission_id, title"
    return top_n_per_group(shares_df, [*keys, "polarity"], order_by, TOP_LIST_SIZE)


@dataclass(frozen=True)
class TopListReport:
    """Report of the submissions with the highest share of one polarity. Overwritten on every run."""

    name: str
    polarity: str

    def path(self, output_dir: str) -> str:
        return f"{output_dir}/{self.name}.csv"

    def write(
        self, counts_df: DataFrame, output_dir: str, complete: bool = True
    ) -> None:
        """Write the top list in descending order of share, from counts by submission and title."""
        eligible_df = filter_eligible_submissions(counts_df).drop("comments")
        ranked_df = eligible_df.orderBy(
            F.desc(f"{self.polarity}_pct"), "submission_id", "title"
        )
        write_csv(ranked_df.limit(TOP_LIST_SIZE), self.path(output_dir), complete)

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        schema = "submission_id string, title string, pos_pct double, neg_pct double"
        return read_csv(spark, self.path(output_dir), schema)


@dataclass(frozen=True)
class BreakdownReport:
    """Report of positive and negative shares by one key. Once complete, later runs skip it."""

    name: str
    key: str
    key_type: str
    derive_key: Callable[[], Column] | None = None
    has_null_group: bool = True

    def path(self, output_dir: str) -> str:
        return f"{output_dir}/{self.name}.csv"

    def is_complete(self, spark: SparkSession, output_dir: str) -> bool:
        return is_complete(spark, self.path(output_dir))

    def with_key(self, df: DataFrame) -> DataFrame:
        """Add the key column if it is derived. Otherwise scored rows already contain it."""
        return df.withColumn(self.key, self.derive_key()) if self.derive_key else df

    def covered(self, df: DataFrame) -> DataFrame:
        """Drop rows with a null key unless the report includes a null group."""
        return df if self.has_null_group else df.dropna(subset=self.key)

    def write(
        self, counts_df: DataFrame, output_dir: str, complete: bool = True
    ) -> None:
        """Write the shares by key to a single file, with one row per day, state or distinct score."""
        report_df = self.covered(counts_df).select(
            self.key, *share_columns("Positive", "Negative")
        )
        sorted_df = report_df.repartition(1).sortWithinPartitions(self.key)
        write_csv(sorted_df, self.path(output_dir), complete)

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the report from CSV. None of its values require quoting."""
        schema = f"{self.key} {self.key_type}, positive double, negative double"
        return read_csv(spark, self.path(output_dir), schema, quoted=False)


TOP_POSITIVE = TopListReport("top_pos_subs", "pos")
TOP_NEGATIVE = TopListReport("top_neg_subs", "neg")
BY_DAY = BreakdownReport("time_data", "date", "string", utc_day_text)
BY_STATE = BreakdownReport(
    "state_data", "state", "string", exact_state, has_null_group=False
)
BY_SUBMISSION_SCORE = BreakdownReport("submission_score", "submission_score", "int")
BY_COMMENT_SCORE = BreakdownReport("comment_score", "comment_score", "int")

TOP_LISTS = (TOP_POSITIVE, TOP_NEGATIVE)
BREAKDOWNS = (BY_DAY, BY_STATE, BY_SUBMISSION_SCORE, BY_COMMENT_SCORE)
REPORTS = (*TOP_LISTS, *BREAKDOWNS)

Report = TopListReport | BreakdownReport

_AGGREGATE_KEY_TYPES = dict.fromkeys(["report", "submission_id", "title"], "string") | {
    report.key: report.key_type for report in BREAKDOWNS
}
AGGREGATE_KEYS = tuple(_AGGREGATE_KEY_TYPES)
AGGREGATES_SCHEMA = ", ".join(
    [*map(" ".join, _AGGREGATE_KEY_TYPES.items()), COUNTS_SCHEMA]
)


def aggregate_for_all_reports(scored_df: DataFrame, group_col: str) -> DataFrame:
    """Compute the aggregates for all reports in a single pass, per value of ``group_col``."""
    report_keys = {_BY_SUBMISSION: ["submission_id", "title"]}
    for report in BREAKDOWNS:
        scored_df = report.with_key(scored_df)
        report_keys[report.name] = [report.key]
    cases = [
        f"WHEN grouping({keys[0]}) = 0 THEN '{name}'"
        for name, keys in report_keys.items()
    ]
    grouping_sets = [[group_col, *keys] for keys in report_keys.values()]
    return scored_df.groupingSets(grouping_sets, group_col, *AGGREGATE_KEYS[1:]).agg(
        F.expr(f"CASE {' '.join(cases)} END AS report"), *flag_count_aggs()
    )


def select_report_aggregates(aggregates_df: DataFrame, report: Report) -> DataFrame:
    """Filter the combined aggregates to the rows for one report."""
    name = _BY_SUBMISSION if isinstance(report, TopListReport) else report.name
    return aggregates_df.where(F.col("report") == name)


def read_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read and union all six reports, with columns report, item, title, positive and negative."""
    report_dfs = {
        top_list.name: top_list.read(spark, output_dir).toDF(
            "item", "title", "positive", "negative"
        )
        for top_list in TOP_LISTS
    }
    for report in BREAKDOWNS:
        item = F.expr(f"string({report.key}) AS item")
        report_dfs[report.name] = report.read(spark, output_dir).select(
            item, "positive", "negative"
        )
    return union_with_label("report", report_dfs)


def union_with_label(label_col: str, dfs: dict[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, prepending a label column. Missing columns become null."""
    labeled_dfs = [
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )
