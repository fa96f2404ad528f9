"""Top-N rankings and rank statistics that never shuffle a whole group to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Probabilities are treated as ties if they are equal when rounded to this many decimal places.
PROBABILITY_DECIMALS = 10

# Ranked values span at most 2^34, giving at most 2^17 blocks of at most 2^17 values each.
_BLOCK_BITS = 17


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked by the SQL ``order_by`` clause.

    A 1-based ``rank`` column follows the keys. Spark pushes limits of up to 1000 into each task
    before the shuffle, so large groups are safe.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS rank"
    non_key_cols = f"* EXCEPT ({', '.join(keys)})"
    return df.selectExpr(*keys, rank_expr, non_key_cols).where(f"rank <= {limit}")


def rank_statistics(
    histogram: DataFrame, keys: Sequence[str], *sum_cols: str
) -> DataFrame:
    """Compute the Mann-Whitney U statistic for each group in a histogram.

    The histogram has one row per group and integer ``value``, with counts of ``positives`` and
    ``negatives``. The result sums both counts and the ``sum_cols``, and adds the statistic as
    ``wins``: the number of positive-negative pairs in which the positive has the greater value,
    with ties counting as half. Values are ranked within blocks, and then the blocks are ranked.
    """
    sum_aggs = [
        F.expr(f"sum({name}) AS {name}")
        for name in ("positives", "negatives", *sum_cols)
    ]

    def merge_bins(
        bins_df: DataFrame, group_cols: Sequence[str], order_by: str
    ) -> DataFrame:
        running_sum = f"sum(negatives) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_by})"
        return (
            bins_df.selectExpr(
                "*", f"double({running_sum} - negatives) AS negatives_below"
            )
            .groupBy(*group_cols)
            .agg(*sum_aggs, F.expr("sum(wins + positives * negatives_below) AS wins"))
        )

    values_df = histogram.selectExpr(
        "*",
        f"shiftright(value, {_BLOCK_BITS}) AS block",
        "positives / 2 * negatives AS wins",
    )
    return merge_bins(merge_bins(values_df, [*keys, "block"], "value"), keys, "block")


def area_under_roc(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ``auc`` per group from ``probability``, ``label`` and ``weight``.

    The AUC is null if either class is missing. The result also has ``examples`` and ``positives``.
    """
    value = F.expr(f"floor(probability * {10**PROBABILITY_DECIMALS} + 0.5) AS value")
    histogram = predictions.groupBy(*keys, value).agg(
        F.expr("sum(weight * label) AS positives"),
        F.expr("sum(weight * (1 - label)) AS negatives"),
    )
    return rank_statistics(histogram, keys).selectExpr(
        *keys,
        "positives + negatives AS examples",
        "positives",
        "try_divide(wins, double(positives) * negatives) AS auc",
    )


def flag_correlations(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``pearson`` and ``spearman`` correlations between a value and a binary flag.

    See :func:`rank_statistics` for the histogram schema. The result includes the row count ``n``.
    Sums use decimals to avoid catastrophic cancellation.
    """
    decimal_value = "CAST(value AS decimal(10, 0))"
    moments = {
        "distinct_values": F.lit(1),
        "n": F.expr("positives + negatives"),
        "value_sum": F.expr(f"{decimal_value} * (positives + negatives)"),
        "square_sum": F.expr(
            f"{decimal_value} * {decimal_value} * (positives + negatives)"
        ),
        "flagged_sum": F.expr(f"{decimal_value} * positives"),
        "tie_cubes": F.expr("pow(positives + negatives, 3)"),
    }
    stats_df = rank_statistics(
        histogram.withColumns(moments), keys, *moments
    ).selectExpr(
        "*",
        "double(positives) * negatives AS pairs",
        "double(n * flagged_sum - positives * value_sum) AS covariation",
        "double(n * square_sum - value_sum * value_sum) AS variation",
        "(pow(n, 3) - tie_cubes) / (12 * n) AS rank_variation",
    )
    has_variance = "distinct_values > 1 AND pairs > 0"
    return stats_df.selectExpr(
        *keys,
        "n",
        f"if({has_variance}, covariation / sqrt(variation * pairs), NULL) AS pearson",
        f"if({has_variance}, (wins - pairs / 2) / sqrt(rank_variation * pairs), NULL) AS spearman",
    )
