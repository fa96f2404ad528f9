"""Sum per-term weights over the distinct terms in each comment."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from threadmood.functions import ngrams
from threadmood.functions.batches import FlattenedLists, TokenBatch
from threadmood.functions.lexicon import MAX_LEXICON_TERMS, Lexicon
from threadmood.operators.joins import skew_aware_join
from threadmood.operators.term_counts import count_as_arrays
from threadmood.runtime import collect_if_small


class TermWeights:
    """A lookup table with a unique ``term`` column, in which every other column is a weight.

    A table of up to ``max_collected_terms`` terms is collected and sent with the tasks, avoiding a
    shuffle. Larger tables fall back to a join.
    """

    def __init__(self, table: DataFrame, max_collected_terms: int = MAX_LEXICON_TERMS):
        self.table = table
        self.names = [name for name in table.columns if name != "term"]
        self._shipped = collect_if_small(table, max_collected_terms)
        if self._shipped is not None:
            self._lexicon = Lexicon(self._shipped["term"].combine_chunks())

    def add_sums(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add a ``sums`` struct with each weight summed over the distinct terms in ``text_col``.

        ``text_col`` may contain parsed text or arrays of terms.
        """
        if self._shipped is None:
            return self._add_sums_by_join(df, text_col)
        weights = {name: self._shipped[name].to_numpy() for name in self.names}
        return df.withColumn(
            "sums", self._lexicon.weight_sums(F.col(text_col), weights)
        )

    def count_holders(self, df: DataFrame, *group_cols: str) -> DataFrame:
        """Compute document frequencies per group, as arrays of compact term keys and counts.

        The result may include terms that are not in the table.
        """

        def extract_distinct_terms(parsed: pa.Array) -> FlattenedLists:
            term_ids, terms = TokenBatch(parsed).terms().encoded()
            row_indices, distinct_ids = term_ids.distinct()
            return FlattenedLists(row_indices, terms.take(distinct_ids))

        if self._shipped is None:
            return count_as_arrays(df, group_cols, extract_distinct_terms, "string")
        return count_as_arrays(df, group_cols, self._lexicon.find, "int")

    def with_keys(self) -> DataFrame:
        """Return the table with a ``key`` column matching the keys from :meth:`count_holders`."""
        if self._shipped is None:
            return self.table.withColumn("key", F.col("term"))
        term_ids = pa.array(range(self._shipped.num_rows), pa.int32())
        indexed_table = self._shipped.append_column("key", term_ids)
        return self.table.sparkSession.createDataFrame(indexed_table)

    def _add_sums_by_join(self, df: DataFrame, text_col: str) -> DataFrame:
        is_array = isinstance(df.schema[text_col].dataType, ArrayType)
        terms = F.col(text_col) if is_array else ngrams.terms(F.col(text_col))
        # Rows may be duplicated and have no unique key, so aggregate by a hash of the text.
        hashed_df = df.withColumn("digest", F.sha2(F.to_json(F.struct(text_col)), 256))
        terms_df = (
            hashed_df.select("digest", text_col)
            .distinct()
            .select("digest", F.explode(F.array_distinct(terms)).alias("term"))
        )
        sums_df = (
            skew_aware_join(terms_df, self.table, "term")
            .groupBy("digest")
            .agg(
                F.struct(*(F.sum(name).alias(name) for name in self.names)).alias(
                    "sums"
                )
            )
        )
        zeros = F.struct(*(F.lit(0.0).alias(name) for name in self.names))
        joined_df = skew_aware_join(hashed_df, sums_df, "digest", "left")
        return joined_df.select(*df.columns, F.coalesce("sums", zeros).alias("sums"))
