"""Data quality audits for dropped or duplicated rows, filter misses and inconsistent ratings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.functions import markers, text
from threadmood.functions.ratings import TARGETS, VALID_RATINGS, rating
from threadmood.functions.states import normalise_state
from threadmood.operators import prepare
from threadmood.operators.classifiers import Classifiers
from threadmood.operators.joins import prefilter_by_keys
from threadmood.runtime import create_local_dataframe, ensure_min_parallelism
from threadmood.sources.dump import Dump
from threadmood.sources.folders import materialize

# Broadcast threshold for the total size of the missing submission ids, in bytes.
MAX_SHIPPED_ID_BYTES = 16 << 20


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows at each pipeline stage, from stored comments to sentiment flags, in one pass."""
    dump = Dump(spark, data_dir)
    body = F.col("body")
    comments = ensure_min_parallelism(dump.comments).select(
        prepare.submission_id_from_link(),
        body.isNotNull().alias("has_body"),
        F.when(~markers.has_sarcasm_or_quote_marker(body), text.parse_body(body)).alias(
            "parsed"
        ),
    )
    passes_filter = F.col("parsed").isNotNull()
    flags = F.get("scores", 0)
    counts_by_submission = (
        Classifiers.load(spark, data_dir)
        .add_scores(comments)
        .groupBy("submission_id")
        .agg(
            F.count("*").alias("stored"),
            F.count_if("has_body").alias("with_body"),
            F.count_if(passes_filter).alias("kept"),
            F.sum(F.when(passes_filter, flags["pos"])).alias("pos"),
            F.sum(F.when(passes_filter, flags["neg"])).alias("neg"),
        )
        .join(
            prepare.count_submission_copies(dump.submissions), "submission_id", "left"
        )
    )
    copies = F.col("copies")
    stage_counts = {
        "stored": F.col("stored"),
        "with_body": F.col("with_body"),
        "kept": F.col("kept"),
        "matched": F.when(copies.isNotNull(), F.col("kept")),
        "final": F.col("kept") * copies,
        "positive": F.col("pos") * copies,
        "negative": F.col("neg") * copies,
    }
    totals = counts_by_submission.agg(
        *(_sum_or_zero(count).alias(stage) for stage, count in stage_counts.items())
    )
    return totals.unpivot([], list(stage_counts), "stage", "row_count")


def missed_sarcasm_and_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes and sarcastic comments that the standard filter fails to drop."""
    body = F.col("body")
    filtered_comments = prepare.drop_quotes_and_sarcasm(
        Dump(spark, data_dir).comments
    ).select(
        "id",
        markers.is_quote(body).alias("is_quote"),
        markers.is_sarcasm(body).alias("is_sarcasm"),
    )
    return filtered_comments.where(F.col("is_quote") | F.col("is_sarcasm"))


def words_lost_to_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comments where stripping a bare URL also removes words, with the repaired text."""
    body = F.col("body")
    comments_with_urls = Dump(spark, data_dir).comments.where(body.contains("://"))
    parsed_variants = F.struct(
        text.parse_body(body).alias("parsed"),
        text.parse_body(body, url_ends_at_space=True).alias("parsed_repaired"),
    )
    parsed = F.col("parsed")
    repaired = F.col("parsed_repaired")
    # The generator blocks predicate pushdown, which would parse both variants a second time.
    return (
        comments_with_urls.select("id", F.inline(F.array(parsed_variants)))
        .where(parsed != repaired)
        .withColumn(
            "tokens_lost", F.size(text.tokens(repaired)) - F.size(text.tokens(parsed))
        )
    )


def unmatched_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orphaned comments for each submission that is missing from the dump.

    Missing submissions are identified first so that only orphaned comment ids are shuffled.
    """
    dump = Dump(spark, data_dir)
    comments = dump.comments.select(
        prepare.submission_id_from_link(), "id", "created_utc"
    )
    referenced_ids = comments.select("submission_id").distinct()
    existing_ids = dump.submissions.select("id")
    missing_ids = materialize(
        referenced_ids.join(existing_ids, F.expr("submission_id = id"), "anti"),
        "missing",
    )
    id_bytes = missing_ids.agg(_sum_or_zero(F.octet_length("submission_id"))).first()[0]
    if id_bytes <= MAX_SHIPPED_ID_BYTES:
        orphaned_comments = comments.join(F.broadcast(missing_ids), "submission_id")
    else:
        orphaned_comments = prepare.join_by_submission(comments, missing_ids)
    return (
        orphaned_comments.unionByName(comments.where("submission_id IS NULL"))
        .groupBy("submission_id")
        .agg(
            F.count("*").alias("comment_rows"),
            F.count_distinct("id").alias("comment_ids"),
            F.min("created_utc").alias("first_created_utc"),
            F.max("created_utc").alias("last_created_utc"),
        )
    )


def flair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each flair and whether the state report matches it or misses it on case or spacing."""
    by_flair = Dump(spark, data_dir).comments.groupBy("author_flair_text")
    state = F.col("state")
    status = (
        F.when(state.isNull(), "none")
        .when(state == F.col("author_flair_text"), "exact")
        .otherwise("near")
    )
    return (
        by_flair.agg(F.count("*").alias("comment_rows"))
        .withColumn("state", normalise_state())
        .select("author_flair_text", "comment_rows", status.alias("status"), state)
    )


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the label distribution per target, with validity and counts usable for training."""
    dump = Dump(spark, data_dir)
    ids_with_body = prepare.with_body(dump.comments).select("id")
    ids_with_body = prefilter_by_keys(
        ids_with_body, dump.ratings.selectExpr("input_id AS id")
    ).distinct()
    label_counts = (
        _rename_target_columns(dump.ratings)
        .groupBy("input_id", *TARGETS)
        .count()
        .join(ids_with_body, F.col("input_id") == F.col("id"), "left")
        .unpivot(["id", "count"], list(TARGETS), "target", "label")
        .groupBy("target", "label")
        .agg(
            F.sum("count").alias("ratings"),
            _sum_or_zero(F.when(F.col("id").isNotNull(), F.col("count"))).alias(
                "usable_ratings"
            ),
        )
    )
    return label_counts.select(
        "target",
        "label",
        F.coalesce(F.col("label").isin(*VALID_RATINGS), F.lit(False)).alias("valid"),
        "ratings",
        (F.col("ratings") / dump.ratings.agg(F.count("*")).scalar()).alias("share"),
        "usable_ratings",
    )


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed and chance agreement between ratings of the same comment, per target.

    Pair counts are derived from each comment's label counts without enumerating the pairs.
    """
    ratings = _rename_target_columns(Dump(spark, data_dir).ratings).dropna(
        subset="input_id"
    )
    label_names = ("pro", "neither", "con")

    def build_label_counts_sql(target: str) -> str:
        count_exprs = [
            f"count_if({target} = '{v}') AS {name}"
            for v, name in zip(VALID_RATINGS, label_names)
        ]
        return f"struct('{target}' AS target, {', '.join(count_exprs)})"

    multi_rated_comments = (
        ratings.groupBy("input_id")
        .agg(
            F.expr(f"inline(array({', '.join(map(build_label_counts_sql, TARGETS))}))")
        )
        .selectExpr("*", "pro + neither + con AS given")
        .where("given > 1")
    )
    agreeing_pairs_sql = " + ".join(
        f"{name} * ({name} - 1) DIV 2" for name in label_names
    )
    chance_agreement_sql = " + ".join(
        f"pow(sum({name}) / sum(given), 2)" for name in label_names
    )
    metrics = multi_rated_comments.groupBy("target").agg(
        F.expr("count(*) AS comments"),
        F.expr("count_if(greatest(pro, neither, con) < given) AS conflicted"),
        F.expr("sum(given * (given - 1) DIV 2) AS pairs"),
        F.expr(f"sum({agreeing_pairs_sql}) AS agreeing_pairs"),
        F.expr("agreeing_pairs / pairs AS agreement"),
        F.expr(f"{chance_agreement_sql} AS chance_agreement"),
    )
    targets = create_local_dataframe(
        spark, [(target,) for target in TARGETS], "target string"
    )
    count_cols = ["comments", "conflicted", "pairs", "agreeing_pairs"]
    return targets.join(metrics, "target", "left").fillna(0, count_cols)


def rater_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rater's disagreement rate and bias against other raters of the same comment.

    ``lean`` is the mean of the rater's rating minus the other rater's. Pair counts are derived
    from a comment's label counts minus the rater's own, without enumerating the pairs.
    """
    rating_log = _rename_target_columns(
        Dump(spark, data_dir).table("rating_log"), "rater_id"
    )
    labels = {"pro": "1", "neither": "0", "con": "-1"}
    rater_counts = (
        rating_log.dropna(subset=["input_id", "rater_id"])
        .unpivot(["input_id", "rater_id"], list(TARGETS), "target", "label")
        .where(F.col("label").isin(*VALID_RATINGS))
        .groupBy("input_id", "rater_id", "target")
        .agg(
            *(
                F.count_if(F.col("label") == label).alias(name)
                for name, label in labels.items()
            )
        )
    )
    # Each window partition has at most one row per rater, however often the comment was rated.
    with_other_counts = rater_counts.selectExpr(
        "*",
        *(
            f"sum({n}) OVER (PARTITION BY input_id, target) - {n} AS other_{n}"
            for n in labels
        ),
    )
    rater_total_sql = "(pro + neither + con)"
    other_total_sql = "(other_pro + other_neither + other_con)"
    agreeing_pairs_sql = " + ".join(f"{name} * other_{name}" for name in labels)
    difference_sql = (
        f"(pro - con) * {other_total_sql} - (other_pro - other_con) * {rater_total_sql}"
    )
    return with_other_counts.groupBy("rater_id", "target").agg(
        F.expr(f"sum({rater_total_sql}) AS ratings"),
        F.expr(f"sum({rater_total_sql} * {other_total_sql}) AS pairs"),
        F.expr(f"pairs - sum({agreeing_pairs_sql}) AS disagreeing_pairs"),
        F.expr("try_divide(disagreeing_pairs, pairs) AS disagreement"),
        F.expr(f"try_divide(sum({difference_sql}), pairs) AS lean"),
    )


def _rename_target_columns(ratings: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``input_id``, ``extra_cols`` and each rating column aliased to its target name."""
    return ratings.select(
        "input_id", *extra_cols, *(F.col(rating(t)).alias(t) for t in TARGETS)
    )


def _sum_or_zero(count: Column) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(count), F.lit(0))
