"""Save, load and apply each target's pair of positive and negative logistic classifiers.

Classifiers are saved as two Parquet tables. ``saved_models`` stores each target's intercepts, and
``saved_weights`` stores each term with its weights, so weights and vocabulary always stay in sync.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from threadmood.functions.ratings import MAIN_TARGET, POLARITIES, TARGETS
from threadmood.operators.term_weights import TermWeights
from threadmood.sources.dump import Dump
from threadmood.sources.folders import (
    IncompleteWriteError,
    exists,
    is_complete,
    archive_output,
    materialize_table,
)
from threadmood.sources.versions import NO_VERSION, list_complete_versions, version_path

# Subfolder of a job's output that contains its trained classifiers.
CLASSIFIERS_TABLE = "classifiers"

# A comment is flagged when its probability is strictly above the polarity's threshold.
THRESHOLDS = {"pos": 0.2, "neg": 0.25}

_SCORE_SCHEMA = "struct<target string, pos_probability double, neg_probability double, pos int, neg int>"


def probability_sql(weight_sum: str, intercept: float) -> str:
    """Build the SQL expression for a classifier's probability. The intercept may be infinite."""
    return f"1 / (1 + exp(-({weight_sum} + double('{intercept}'))))"


@dataclass(frozen=True)
class Classifiers:
    """Classifier pairs for a set of targets. Weights are loaded on first use and cached."""

    models: DataFrame
    weights: DataFrame

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        targets: Sequence[str] | None = (MAIN_TARGET,),
    ) -> Classifiers:
        """Load the classifiers that :meth:`find` locates for ``targets``, or all targets if None.

        Raises ``IncompleteWriteError`` for partially written classifiers.
        """
        dumps = [
            Dump(spark, path) for path in cls.find(spark, folder, targets) or [folder]
        ]
        target_filter = (
            F.lit(True) if targets is None else F.col("target").isin(list(targets))
        )

        def read_table(name: str) -> DataFrame:
            return reduce(
                DataFrame.union, [source.table(name) for source in dumps]
            ).where(target_filter)

        for dump in dumps:
            if dump.holds("saved_weights") and not dump.holds("saved_models"):
                raise IncompleteWriteError(dump.folder)
        return cls(read_table("saved_models"), read_table("saved_weights"))

    @classmethod
    def find(
        cls, spark: SparkSession, folder: str, targets: Sequence[str] | None = None
    ) -> list[str]:
        """Resolve ``folder`` to the folders that contain saved classifiers.

        It may contain the tables directly, be a registry of published versions, contain one
        subfolder per target, or be a job's output folder.
        """
        dump = Dump(spark, folder)
        if dump.holds("saved_models") or dump.holds("saved_weights"):
            return [folder]
        if (version := cls.newest_published(spark, folder)) != NO_VERSION:
            return [version_path(folder, version)]
        for candidate_path in (
            dump.inputs().get("classifiers"),
            f"{folder}/{CLASSIFIERS_TABLE}",
        ):
            if candidate_path and exists(spark, candidate_path):
                return cls.find(spark, candidate_path, targets)
        target_paths = [f"{folder}/{target}" for target in targets or TARGETS]
        return [path for path in target_paths if exists(spark, path)]

    @classmethod
    def side_by_side(cls, **pairs: Classifiers) -> Classifiers:
        """Combine single-target pairs under new target names to score comments in one pass."""

        def union_renamed(table_name: str) -> DataFrame:
            dfs = [
                getattr(pair, table_name).withColumn("target", F.lit(name))
                for name, pair in pairs.items()
            ]
            return reduce(DataFrame.unionByName, dfs)

        return cls(union_renamed("models"), union_renamed("weights"))

    @staticmethod
    def are_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether :meth:`save` has completed for the folder."""
        return is_complete(spark, Dump(spark, folder).path("saved_models"))

    @staticmethod
    def newest_published(spark: SparkSession, registry: str) -> int:
        """Return the registry's active version, which is the latest fully written one."""
        return max(
            list_complete_versions(spark, registry, "*/saved_models.parquet"),
            default=NO_VERSION,
        )

    def publish(self, registry: str) -> None:
        """Publish a new version. The previous version stays active until the write completes."""
        active_version = self.newest_published(self.models.sparkSession, registry)
        self.save(version_path(registry, active_version + 1))

    def updated(self, updates: Classifiers) -> Classifiers:
        """Return a copy of these classifiers with ``updates`` upserted by target."""
        is_unchanged = ~F.col("target").isin(updates.targets)
        return Classifiers(
            self.models.where(is_unchanged).unionByName(updates.models),
            self.weights.where(is_unchanged).unionByName(updates.weights),
        )

    def save(self, folder: str) -> None:
        """Write both tables, replacing any existing ones.

        Old intercepts are archived first and new ones are written last, so an interrupted save
        never leaves mismatched intercepts and weights.
        """
        dump = Dump(self.models.sparkSession, folder)
        archive_output(dump.spark, dump.path("saved_models"))
        materialize_table(self.weights, dump.path("saved_weights"))
        materialize_table(self.models, dump.path("saved_models"))

    @property
    def targets(self) -> list[str]:
        """The targets that have classifiers, in sorted order."""
        return [model.target for model in self._intercepts]

    @cached_property
    def fingerprint(self) -> str:
        """A short hash that changes when any intercept, term or weight changes."""
        hash_dfs = [
            df.selectExpr("xxhash64(*) AS hash") for df in (self.models, self.weights)
        ]
        return (
            hash_dfs[0]
            .union(hash_dfs[1])
            .selectExpr("hex(coalesce(bit_xor(hash), 0))")
            .first()[0]
        )

    def score(self, df: DataFrame, text_col: str = "parsed") -> DataFrame:
        """Return one row per input row and target, with ``target``, both probabilities and flags.

        ``text_col`` names a column of parsed text or term arrays.
        """
        # Inline the expression directly. With a column reference, Spark would add an empty-array
        # filter before the generator, computing the scores twice.
        sums_df = self._term_weights.add_sums(df, text_col)
        return sums_df.select("*", F.inline(self._scores)).drop("sums")

    def add_scores(self, df: DataFrame, text_col: str = "parsed") -> DataFrame:
        """Add a ``scores`` array with the values from :meth:`score`, ordered by target."""
        sums_df = self._term_weights.add_sums(df, text_col)
        return sums_df.withColumn("scores", self._scores).drop("sums")

    @cached_property
    def _intercepts(self) -> list[Row]:
        return sorted(self.models.collect())

    @cached_property
    def _term_weights(self) -> TermWeights:
        """Weights pivoted by target and polarity, so a single lookup serves all classifiers."""
        targets = self.targets
        indexed_df = self.weights.withColumn(
            "n", F.array_position(F.lit(targets), F.col("target"))
        )
        weight_exprs = {
            f"{polarity}_{position}": f"if(n = {position}, {polarity}_weight, 0)"
            for position in range(1, len(targets) + 1)
            for polarity in POLARITIES
        }
        matched_df = indexed_df.where("n > 0")
        if len(targets) > 1:
            sums = [
                F.expr(f"sum({weight}) AS {name}")
                for name, weight in weight_exprs.items()
            ]
            return TermWeights(matched_df.groupBy("term").agg(*sums))
        return TermWeights(
            matched_df.selectExpr("term", "pos_weight AS pos_1", "neg_weight AS neg_1")
        )

    @cached_property
    def _scores(self) -> Column:
        """An array of probabilities and flags for all targets, computed from ``sums``."""
        scores = []
        for position, model in enumerate(self._intercepts, 1):
            probabilities, flags = [], []
            for polarity in POLARITIES:
                probability = probability_sql(
                    f"sums.{polarity}_{position}", model[f"{polarity}_intercept"]
                )
                probabilities.append(F.expr(f"{probability} AS {polarity}_probability"))
                flags.append(
                    F.expr(f"int({probability} > {THRESHOLDS[polarity]}) AS {polarity}")
                )
            scores.append(
                F.struct(F.lit(model.target).alias("target"), *probabilities, *flags)
            )
        return F.array(*scores) if scores else F.array().cast(f"array<{_SCORE_SCHEMA}>")
