"""Read forum tables from a dump of ``<name>.parquet`` tables or from a job's output folder."""

import json
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from threadmood.sources import folders
from threadmood.sources.partitioned import PartitionedTable, id_range
from threadmood.sources.versions import NO_VERSION

# Locations of the incrementally updated tables and the input manifest within a job's folder.
CURRENT, _INPUTS = "current", "_INPUTS"

# The forum's placeholder author name for deleted accounts.
DELETED_AUTHOR = "[deleted]"

_LINES_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "forum_comments": (
        "id string, link_id string, parent_id string, author string, author_flair_text string, "
        "body string, score int, created_utc bigint, retrieved_on bigint"
    ),
    "submissions": "id string, title string, score int, created_utc bigint, retrieved_on bigint",
    "hand_labels": "input_id string, labeldem string, labelgop string, labeldjt string",
    "rating_log": (
        "rating_id bigint, rater_id bigint, rated_utc bigint, "
        "input_id string, labeldem string, labelgop string, labeldjt string"
    ),
    "comment_lines": _LINES_SCHEMA,
    "submission_lines": _LINES_SCHEMA,
    "label_lines": _LINES_SCHEMA,
    "saved_models": "target string, pos_intercept double, neg_intercept double",
    "saved_weights": "term string, target string, pos_weight double, neg_weight double",
    "state_outlines": "point_id bigint, region string, polygon_id bigint, lon double, lat double",
    "contractions": "plain string, restored string",
}

FINAL_DATA_SCHEMA = (
    "id string, created_utc bigint, author_flair_text string, comment_score int, "
    "split_ngrams array<string>, submission_id string, title string, submission_score int"
)
_CURRENT_SCHEMAS = {
    name: f"{SCHEMAS[name]}, added_in int, changed_in int"
    for name in ("forum_comments", "submissions")
} | {"final_data": FINAL_DATA_SCHEMA}


@dataclass(frozen=True)
class Dump:
    """Reads a folder's tables using their declared schemas. Only accessed tables need to exist.

    Tables are resolved in this order: the incrementally updated table, ``<name>.parquet``, the
    job's ingested copy of the raw files, and the table in the job's recorded input folder.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def holds(self, name: str) -> bool:
        """Return whether ``<name>.parquet`` exists directly in this folder."""
        return folders.exists(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        """Return whether :meth:`table` can resolve the table name."""
        return name in self._versions or folders.exists(self.spark, self._locate(name))

    def table(self, name: str) -> DataFrame:
        """Read a table, raising ``IncompleteWriteError`` if it is partially written."""
        if name in self._versions:
            return self.current(name).read().drop("added_in", "changed_in")
        path = self._locate(name)
        is_ingested_copy = not path.endswith(".parquet")
        if folders.is_partially_written(self.spark, path) or (
            is_ingested_copy and not folders.is_complete(self.spark, path)
        ):
            raise folders.IncompleteWriteError(path)
        if is_ingested_copy:
            records = self.spark.read.schema(f"{SCHEMAS[name]}, status string").parquet(
                path
            )
            return records.where("status = 'good'").drop("status")
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def current(self, name: str) -> PartitionedTable:
        """Return the incrementally updated table of comments, submissions or final data."""
        folder = f"{self.folder}/{CURRENT}/{name}"
        return PartitionedTable(self.spark, folder, _CURRENT_SCHEMAS[name], id_range())

    def inputs(self) -> dict[str, str]:
        """Return the job's recorded input folders for ``tables`` and ``classifiers``."""
        return json.loads(
            folders.read_text_file(self.spark, f"{self.folder}/{_INPUTS}") or "{}"
        )

    def record_inputs(self, **input_dirs: str | None) -> None:
        """Merge input folders into the manifest, ignoring any that refer to this folder."""
        paths = {
            kind: folders.qualify_path(self.spark, path)
            for kind, path in input_dirs.items()
            if path
        }
        job_dir = folders.qualify_path(self.spark, self.folder)
        manifest = self.inputs() | {
            kind: path for kind, path in paths.items() if path != job_dir
        }
        folders.write_text_atomically(
            self.spark, f"{self.folder}/{_INPUTS}", json.dumps(manifest)
        )

    @cached_property
    def final_data(self) -> DataFrame | None:
        """The job's prepared comments, or None if they are missing, incomplete or stale."""
        if self._versions:
            up_to_date = self._versions.get("final_data") == max(
                self._versions.values()
            )
            return self.current("final_data").read() if up_to_date else None
        if folders.is_complete(self.spark, self.path("final_data")):
            return self.spark.read.schema(FINAL_DATA_SCHEMA).parquet(
                self.path("final_data")
            )
        return None

    @cached_property
    def comments(self) -> DataFrame:
        """One row per fetch of a comment."""
        return self.table("forum_comments")

    @cached_property
    def submissions(self) -> DataFrame:
        """One row per fetch of a submission."""
        return self.table("submissions")

    @cached_property
    def ratings(self) -> DataFrame:
        """One row per manual rating of a comment."""
        return self.table("hand_labels")

    @cached_property
    def _versions(self) -> dict[str, int]:
        """The latest version of each incrementally updated table."""
        if not folders.exists(self.spark, f"{self.folder}/{CURRENT}"):
            return {}
        versions = {name: self.current(name).version for name in _CURRENT_SCHEMAS}
        return {
            name: version for name, version in versions.items() if version != NO_VERSION
        }

    def _locate(self, name: str) -> str:
        for path in self.path(name), f"{self.folder}/{name}":
            if folders.exists(self.spark, path):
                return path
        return Dump(self.spark, self.inputs().get("tables", self.folder)).path(name)
