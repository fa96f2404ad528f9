"""Restore apostrophes in contractions by dictionary lookup.

Not used for scoring, because a lookup cannot distinguish "well" from "we'll".
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.functions import text
from threadmood.functions.batches import FlattenedLists
from threadmood.operators.joins import skew_aware_join
from threadmood.runtime import collect_if_small

MAX_BROADCAST_ENTRIES = 100_000


def restore(
    df: DataFrame,
    dictionary: DataFrame,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Add ``restored_text`` and the ``replaced`` token count to rows with ``parsed`` text.

    ``dictionary`` maps distinct ``plain`` tokens to ``restored`` ones. A small dictionary is sent
    to executors in the UDF closure; a larger one is joined.
    """
    entries = collect_if_small(
        dictionary.where(F.col("plain") != ""), max_broadcast_entries
    )
    if entries is None:
        return _restore_by_join(df, dictionary)
    plain, restored = (entries[name].combine_chunks() for name in ("plain", "restored"))

    @F.arrow_udf("struct<restored_text string, replaced int>")
    def restore_tokens(batch: pa.Array) -> pa.Array:
        row_indices, tokens = FlattenedLists.of(pc.split_pattern(batch, " "))
        matches = pc.index_in(tokens, plain)
        restored_tokens = FlattenedLists(
            row_indices, pc.coalesce(restored.take(matches), tokens)
        ).nest(batch)
        counts = np.bincount(
            row_indices[matches.is_valid()], minlength=len(batch)
        ).astype(np.int32)
        fields = [pc.binary_join(restored_tokens, pa.scalar(" ", batch.type)), counts]
        return pa.StructArray.from_arrays(fields, ["restored_text", "replaced"])

    return df.withColumn("result", restore_tokens("parsed")).select(
        *df.columns, "result.*"
    )


def _restore_by_join(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Build a map of matching dictionary entries per distinct text and apply it to the tokens."""
    tokens = text.tokens(F.col("parsed"))
    digest = F.sha2("parsed", 256).alias("digest")
    texts_df = df.select("parsed").distinct()
    tokens_df = texts_df.select(
        digest, F.explode(F.array_distinct(tokens)).alias("plain")
    )
    replacements_df = (
        skew_aware_join(tokens_df, dictionary, "plain")
        .groupBy("digest")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("plain", "restored"))).alias(
                "entries"
            )
        )
    )
    restored_tokens = F.transform(
        tokens, lambda token: F.coalesce(F.col("entries")[token], token)
    )
    matched_tokens = F.filter(tokens, lambda token: F.col("entries")[token].isNotNull())
    return skew_aware_join(
        df.select("*", digest), replacements_df, "digest", "left"
    ).select(
        *df.columns,
        F.array_join(restored_tokens, " ").alias("restored_text"),
        F.size(matched_tokens).alias("replaced"),
    )
