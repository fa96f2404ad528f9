"""Versioned tables stored as numbered Parquet folders.

Complete versions are immutable and are the only ones visible to readers, so an interrupted write
leaves the table unchanged and is safe to retry. This module never deletes old versions; cleanup is
left to the storage retention policy.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from threadmood.runtime import create_local_dataframe
from threadmood.sources.folders import (
    SUCCESS_MARKER,
    find_files,
    is_complete,
    materialize_table,
)

# Sentinel for a table that has never been written. Version numbers start at 0.
NO_VERSION = -1


class VersionedTable:
    """A table stored as ``version=N`` partitions under a base path."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def numbers(self, max_version: int | None = None) -> list[int]:
        """List the complete versions up to and including ``max_version``, in ascending order."""
        versions = list_complete_versions(self.spark, self.folder)
        return [
            version
            for version in versions
            if max_version is None or version <= max_version
        ]

    def has(self, version: int) -> bool:
        """Return whether the given version is complete."""
        return is_complete(self.spark, version_path(self.folder, version))

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Write a version unless it is already complete, and return the stored rows."""
        if self.has(version):
            return self.read([version])
        return materialize_table(df, version_path(self.folder, version))

    def read(self, versions: list[int]) -> DataFrame:
        """Read the union of the given versions."""
        if not versions:
            return create_local_dataframe(self.spark, [], self.schema)
        paths = [version_path(self.folder, version) for version in versions]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_all(self, max_version: int | None = None) -> DataFrame:
        """Read all versions up to ``max_version``. Use for append-only tables."""
        return self.read(self.numbers(max_version))

    def read_latest(self, max_version: int | None = None) -> DataFrame:
        """Read the latest version up to ``max_version``. Use when versions are full snapshots."""
        latest_version = get_latest_version(self.spark, self.folder, max_version)
        return self.read([] if latest_version == NO_VERSION else [latest_version])


def version_path(folder: str, version: int) -> str:
    """Return the path of a version's folder."""
    return f"{folder}/version={version}"


def get_latest_version(
    spark: SparkSession, folder: str, max_version: int | None = None
) -> int:
    """Return the latest complete version up to ``max_version``, checked first to avoid a listing."""
    if (
        max_version == NO_VERSION
        or max_version is not None
        and is_complete(spark, version_path(folder, max_version))
    ):
        return max_version
    candidates = (
        v
        for v in list_complete_versions(spark, folder)
        if max_version is None or v <= max_version
    )
    return max(candidates, default=NO_VERSION)


def list_complete_versions(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> list[int]:
    """List the versions with a success marker in ``version=<pattern>``, in ascending order."""
    markers = find_files(spark, folder, f"version={pattern}/{SUCCESS_MARKER}")
    return sorted(
        int(re.findall(r"/version=(\d+)(?=/)", marker)[-1]) for marker in markers
    )
