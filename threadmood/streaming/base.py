"""Shared streaming sources and a base job class with exactly-once micro-batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from threadmood.sources.dump import SCHEMAS
from threadmood.sources.raw import normalize_lines

FILES_PER_BATCH = 1000

# By default, Spark silently skips files a week older than the newest one seen, which can drop
# late-arriving data. This value disables expiry, so the stream retains every file name it has seen.
_MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files under a folder using the schema of the given dump table."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table])
        .parquet(folder)
    )


def read_text_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the plain or compressed text files under a folder as a ``line`` column."""
    return normalize_lines(
        _create_stream_reader(spark, files_per_batch).text(folder, lineSep="\n")
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in one folder.

    Output is versioned by batch id, which makes writes idempotent. When Spark replays a batch after
    a restart, complete versions are skipped and partial ones are overwritten, so no rows are lost
    or duplicated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Run with trigger interval ``every``, or process available data and stop if omitted."""
        writer = self.plan(*streams).writeStream
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            writer.foreachBatch(self.write_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`write_batch`."""
        return stream

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the output of one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=_MAX_FILE_AGE,
        recursiveFileLookup=True,
    )
