"""Compute the depth of each comment in its reply tree using pointer jumping.

Every comment has a *pointer*: an ``ancestor`` and the number of ``hops`` to it. A null ancestor
means the pointer is resolved: it has reached the root, and ``hops`` is the comment's depth.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from threadmood.operators.fetches import latest_fetches
from threadmood.operators.joins import skew_aware_join
from threadmood.sources.folders import materialize

# Type prefixes that indicate whether a parent_id refers to a submission or a comment.
_SUBMISSION_PREFIX = "t3_"
_COMMENT_PREFIX = "t1_"


def reply_depths(comments: DataFrame) -> DataFrame:
    """Return the ``depth`` of each ``id`` whose parent chain reaches a submission (0 at top level).

    Each iteration advances a pointer to its ancestor's ancestor, so chains of depth d take at most
    about log2(d) iterations. The loop stops early if an iteration resolves nothing. An intact chain
    always resolves its shallowest pending comment, so the rest lead to a cycle or a missing parent.
    """
    resolved_df, pending_df, should_continue = _checkpoint_iteration(
        _resolve_pointers_in_batch(_build_parent_pointers(comments))
    )
    while should_continue:
        ancestors_df = resolved_df.union(pending_df).toDF(
            "ancestor", "next_ancestor", "next_hops"
        )
        advanced_df = skew_aware_join(ancestors_df, pending_df, "ancestor").selectExpr(
            "id", "next_ancestor AS ancestor", "hops + next_hops AS hops"
        )
        newly_resolved_df, pending_df, should_continue = _checkpoint_iteration(
            advanced_df.hint("rebalance")
        )
        resolved_df = resolved_df.union(newly_resolved_df)
    return resolved_df.selectExpr("id", "int(hops) AS depth")


def _build_parent_pointers(comments: DataFrame) -> DataFrame:
    is_reply = f"startswith(parent_id, '{_COMMENT_PREFIX}')"
    return (
        latest_fetches(comments.select("id", "link_id", "parent_id", "retrieved_on"))
        .where(f"{is_reply} OR startswith(parent_id, '{_SUBMISSION_PREFIX}')")
        .selectExpr(
            "link_id",
            "id",
            f"if({is_reply}, substr(parent_id, {len(_COMMENT_PREFIX) + 1}), NULL) AS ancestor",
            f"bigint({is_reply}) AS hops",
        )
    )


def _resolve_pointers_in_batch(pointers: DataFrame) -> DataFrame:
    """Advance each pointer as far as possible within its Arrow batch, saving most join iterations.

    Sorting by thread places nearly all replies close to their parents. Range partitioning on thread
    and ID splits even the largest thread evenly.
    """

    def advance_pointers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            furthest_idx = np.arange(len(batch))
            hops = np.array(batch["hops"])
            ancestor_idx = np.array(
                pc.index_in(batch["ancestor"], batch["id"]).fill_null(-1)
            )
            for _ in range(len(batch).bit_length()):
                active = np.flatnonzero(ancestor_idx >= 0)
                targets = ancestor_idx[active]
                hops[active] += hops[targets]
                furthest_idx[active], ancestor_idx[active] = (
                    furthest_idx[targets],
                    ancestor_idx[targets],
                )
            columns = [batch["id"], batch["ancestor"].take(furthest_idx), hops]
            yield pa.record_batch(columns, batch.schema)

    sorted_df = pointers.orderBy("link_id", "id").drop("link_id")
    return sorted_df.mapInArrow(advance_pointers, sorted_df.schema)


def _checkpoint_iteration(pointers: DataFrame) -> tuple[DataFrame, DataFrame, bool]:
    """Materialize the pointers and return resolved rows, pending rows and whether to continue."""
    is_resolved = F.isnull("ancestor")
    observation = Observation()
    metrics = F.count_if(is_resolved).alias("arrived"), F.count("ancestor").alias(
        "climbing"
    )
    checkpoint_df = materialize(pointers.observe(observation, *metrics), "reply-depths")
    return (
        checkpoint_df.where(is_resolved),
        checkpoint_df.where(~is_resolved),
        all(observation.get.values()),
    )
