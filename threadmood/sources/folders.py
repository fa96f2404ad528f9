"""Manage output folders and their success markers on any Hadoop file system.

Nothing is ever deleted. Before an existing or partial output is replaced, it is moved to a sibling
``_superseded`` folder, so a mistyped output path cannot destroy data.
"""

import re
import tempfile
import uuid
from collections.abc import Callable
from contextlib import closing
from functools import cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
SUPERSEDED_DIR = "_superseded"

_MARK_SUCCESS_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class IncompleteWriteError(OSError):
    """Raised when a required input table was only partially written."""

    def __init__(self, path: str):
        hint = f"Write it again, or add an empty {SUCCESS_MARKER} if it is known to be complete."
        super().__init__(f"{path} is half written. {hint}")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh path below ``spark.checkpoint.dir``, the folder that all executors share.

    Only a session that runs in a single process may leave that setting unset.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"{(root or _local_scratch_root()).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    hadoop_path = _to_hadoop_path(spark, path)
    return _get_file_system(spark, hadoop_path).exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a success marker. Interrupted writes leave files without one."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def is_partially_written(spark: SparkSession, path: str) -> bool:
    """Return whether a table from any writer shows signs of an interrupted write.

    Single files and most other tools' output have no success marker even when complete. A folder
    without one is considered partial if it is empty or has files that follow Spark's naming scheme.
    """
    hadoop_path = _to_hadoop_path(spark, path)
    if not _get_file_system(spark, hadoop_path).isDirectory(hadoop_path) or is_complete(
        spark, path
    ):
        return False
    written_by_spark = exists(spark, f"{path}/_temporary") or find_files(
        spark, path, "part-*-*[-.]c[0-9]*"
    )
    return bool(written_by_spark) or not _glob_status(spark, path, "[^_.]*")


def find_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the files under a folder that match a glob pattern, sorted by path."""
    return sorted(
        status.getPath().toString()
        for status in _glob_status(spark, folder, pattern)
        if status.isFile()
    )


def find_folders(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the subfolders that match a glob pattern, sorted by path."""
    statuses = _glob_status(spark, folder, pattern)
    return sorted(
        status.getPath().toString() for status in statuses if status.isDirectory()
    )


def files_of(rows: DataFrame) -> list[str]:
    """List a DataFrame's input files, sorted by path. Spark reports none for a cached table."""
    return sorted(map(unquote, rows.inputFiles()))


def get_file_fingerprint(spark: SparkSession, path: str) -> tuple[str, int, int]:
    """Return a file's path, size and modification time, for change detection."""
    hadoop_path = _to_hadoop_path(spark, path)
    status = _get_file_system(spark, hadoop_path).getFileStatus(hadoop_path)
    return path, status.getLen(), status.getModificationTime()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    hadoop_path = _to_hadoop_path(spark, path)
    return _get_file_system(spark, hadoop_path).makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents, unless they exist."""
    hadoop_path = _to_hadoop_path(spark, folder)
    _get_file_system(spark, hadoop_path).mkdirs(hadoop_path)


def move_path(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder to ``new_path``, which must not already exist."""
    source = _to_hadoop_path(spark, path)
    destination = _to_hadoop_path(spark, new_path)
    make_folder(spark, destination.getParent().toString())
    if exists(spark, new_path) or not _get_file_system(spark, source).rename(
        source, destination
    ):
        raise OSError(f"Could not move {path} to {new_path}.")


def archive_output(spark: SparkSession, folder: str) -> None:
    """Move any existing output at the path into the sibling ``_superseded`` folder."""
    if exists(spark, folder):
        parent, separator, name = folder.rstrip("/").rpartition("/")
        move_path(
            spark,
            folder,
            f"{parent}{separator}{SUPERSEDED_DIR}/{name}-{uuid.uuid4().hex}",
        )


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    if not exists(spark, path):
        return None
    hadoop_path = _to_hadoop_path(spark, path)
    with closing(_get_file_system(spark, hadoop_path).open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically, skipping the write if its content is unchanged."""
    if read_text_file(spark, path) == text:
        return
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    hadoop_path = _to_hadoop_path(spark, temp_path)
    with closing(_get_file_system(spark, hadoop_path).create(hadoop_path)) as stream:
        stream.write(text.encode())
    archive_output(spark, path)
    move_path(spark, temp_path, path)


def write_output(
    rows: DataFrame,
    folder: str,
    file_format: str,
    complete: bool = True,
    append: bool = False,
    **options,
) -> None:
    """Write a DataFrame to the folder, adding a success marker if ``complete`` is true.

    Existing output is archived first, unless ``append`` is true.
    """
    if not append:
        archive_output(rows.sparkSession, folder)
    writer = rows.write.mode("append" if append else "error")
    writer.option(_MARK_SUCCESS_KEY, complete).save(folder, file_format, **options)


def materialize_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back to avoid recomputation."""
    write_output(rows, folder, "parquet")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def load_or_build_table(
    spark: SparkSession, folder: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Load the folder's Parquet table, building it first if it is missing or incomplete."""
    if is_complete(spark, folder):
        return spark.read.parquet(folder)
    return materialize_table(build(), folder)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to shared storage that survives executor loss."""
    return materialize_table(rows, new_scratch_path(rows.sparkSession, purpose))


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="threadmood-")


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    hadoop_path = _to_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return _get_file_system(spark, hadoop_path).globStatus(hadoop_path) or []


def _to_hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_file_system(spark: SparkSession, hadoop_path):
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
