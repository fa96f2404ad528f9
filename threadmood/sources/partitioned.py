"""Versioned Parquet tables with partition-level reads and overwrites.

A write stores the affected partitions in ``version=N/part=P`` and leaves all other files untouched.
The version's success marker, written last, is a manifest mapping each partition to the versions
that contain its data. This makes writes atomic and lets reads open only the folders they need.
"""

import json
from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.runtime import (
    collect_if_small,
    create_local_dataframe,
    estimate_sort_partitions,
)
from threadmood.sources import folders
from threadmood.sources.versions import NO_VERSION, get_latest_version, version_path

MAX_ID_RANGES = 1024
# Maximum number of folders a partition can span before an append compacts them into one.
FOLDERS_PER_PARTITION = 8

_MAX_PUSHDOWN_RANGES = 128
# Every version is retained, so smaller files are worth a slower write.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 7,
}


def id_range(column: str = "id") -> Column:
    """Return a partition key that groups ids differing only in their last four base-36 digits.

    Ids increase over time, so a delivery touches few ranges. Ranges are hashed into a fixed number
    of partitions so that malformed ids cannot each create a new one.
    """
    return F.pmod(F.xxhash64(_id_prefix(column)), F.lit(MAX_ID_RANGES)).cast("int")


def prune_by_id_ranges(df: DataFrame, lookup_ids: DataFrame, column: str) -> DataFrame:
    """Filter an unpartitioned table to the id ranges of ``lookup_ids``, if there are few ranges.

    Predicate pushdown skips Parquet row groups outside these ranges, and a malformed id does not
    widen the scan to other row groups.
    """
    prefixes = lookup_ids.select(_id_prefix(column)).dropna().distinct()
    collected_prefixes = collect_if_small(prefixes, _MAX_PUSHDOWN_RANGES)
    if collected_prefixes is None:
        return df
    return df.where(
        reduce(
            or_,
            map(F.col("id").startswith, collected_prefixes[0].to_pylist()),
            F.lit(False),
        )
    )


class PartitionedTable:
    """A table partitioned by ``partition``, an integer key with at most ``MAX_ID_RANGES`` values.

    Version numbers must increase with each write. Repeating a committed write is a no-op.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, partition: Column
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.partition = partition

    @property
    def version(self) -> int:
        """The latest committed version, or ``NO_VERSION``."""
        return get_latest_version(self.spark, self.folder)

    def layout(self, version: int | None = None) -> dict[int, list[int]]:
        """Map each partition to the versions containing its rows, optionally as of ``version``."""
        version = get_latest_version(self.spark, self.folder, version)
        if version == NO_VERSION:
            return {}
        return dict(
            json.loads(folders.read_text_file(self.spark, self._marker(version)))
        )

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the partitions that the rows of ``df`` belong to."""
        return {part for part, in df.select(self.partition).distinct().collect()}

    def sizes_of(self, df: DataFrame) -> dict[int, int]:
        """Count the rows of ``df`` per target partition."""
        return dict(df.groupBy(self.partition).count().collect())

    def changed_since(self, version: int) -> set[int]:
        """Return the partitions that were written or dropped after ``version``."""
        previous_layout = self.layout(version)
        current_layout = self.layout()
        return {
            part
            for part in previous_layout | current_layout
            if previous_layout.get(part) != current_layout.get(part)
        }

    def read(
        self, partitions: Collection[int] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default), optionally as of ``version``."""
        paths = [
            f"{version_path(self.folder, part_version)}/part={part}"
            for part, part_versions in self.layout(version).items()
            for part_version in part_versions
            if partitions is None or part in partitions
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def portions(self, row_counts: Mapping[int, int]) -> list[set[int]]:
        """Group partitions by row count into batches that the available cores can sort at once.

        Spark distributes a read across all cores, so reading one batch keeps task sizes bounded.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        batches = []
        batch_rows = 0
        for part, row_count in sorted(row_counts.items()):
            if (
                not batches
                or estimate_sort_partitions(self.spark, batch_rows + row_count)
                > num_cores
            ):
                batches.append(set())
                batch_rows = 0
            batches[-1].add(part)
            batch_rows += row_count
        return batches

    def replace(self, partitions: Collection[int], df: DataFrame, version: int) -> None:
        """Atomically drop ``partitions`` and add the rows of ``df``, shuffled by partition."""
        rebalanced = df.withColumn("part", self.partition).hint("rebalance", "part")
        self.write(partitions, [rebalanced], version)

    def write(
        self, partitions: Collection[int], dfs: Iterable[DataFrame], version: int
    ) -> None:
        """Atomically drop ``partitions`` and add the rows of ``dfs``, without a shuffle.

        The DataFrames are written sequentially and must have the partition key in column ``part``.
        Each task writes one file for each partition it has rows for.
        """
        folder = version_path(self.folder, version)
        if folders.is_complete(self.spark, folder):
            return
        folders.archive_output(self.spark, folder)
        options = {"partitionBy": "part", **_COMPRESSION_OPTIONS}
        for df in dfs:
            folders.write_output(
                df, folder, "parquet", complete=False, append=True, **options
            )
        layout = {
            part: part_versions
            for part, part_versions in self.layout(version - 1).items()
            if part not in partitions
        }
        for path in folders.find_folders(self.spark, folder, "part=*"):
            layout.setdefault(int(path.rpartition("=")[2]), []).append(version)
        folders.write_text_atomically(
            self.spark, self._marker(version), json.dumps(sorted(layout.items()))
        )

    def append(self, df: DataFrame, version: int) -> None:
        """Append rows and compact any partitions that span too many folders."""
        previous_layout = self.layout(version - 1)
        to_compact = {
            part
            for part, part_versions in previous_layout.items()
            if len(part_versions) >= FOLDERS_PER_PARTITION
        }
        self.replace(
            to_compact, df.unionByName(self.read(to_compact, version - 1)), version
        )

    def _marker(self, version: int) -> str:
        return f"{version_path(self.folder, version)}/{folders.SUCCESS_MARKER}"


def _id_prefix(column: str) -> Column:
    return F.left(column, F.length(column) - 4)
