"""Streaming ingestion jobs that deduplicate records or upsert the latest fetch of each id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.operators.fetches import merge_fetches
from threadmood.runtime import cached
from threadmood.sources import raw
from threadmood.sources.dump import SCHEMAS, Dump
from threadmood.sources.partitioned import PartitionedTable, id_range
from threadmood.sources.versions import VersionedTable
from threadmood.streaming.base import StreamJob


class DeduplicationJob(StreamJob):
    """Append deduplicated records from a stream of JSON lines and quarantine malformed lines.

    Records are duplicates if all columns match, regardless of JSON formatting or arrival time.
    They are compared by a stored digest, reading only the id-range partitions a batch affects.
    """

    def __init__(
        self, spark: SparkSession, folder: str, source: raw.Source = raw.COMMENTS
    ):
        super().__init__(spark, folder)
        self.source = source
        schema = f"digest binary, {SCHEMAS[source.table]}"
        self.records = PartitionedTable(spark, f"{folder}/records", schema, id_range())
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", "bad_line string"
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        parsed_df = raw.parse_json_lines(stream, self.source)
        return parsed_df.select(
            F.unhex(F.sha2(F.to_json(F.struct("*")), 256)).alias("digest"), "*"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.quarantine.write(raw.select_malformed_lines(batch_df), batch_id)
            valid_df = raw.select_valid_records(batch_df)
            existing_df = self.records.read(
                self.records.partitions_of(valid_df), batch_id - 1
            )
            # Deduplicate before joining. The optimizer would push an anti join below distinct().
            existing_digests = existing_df.select("digest", F.lit(True).alias("seen"))
            joined_df = valid_df.distinct().join(existing_digests, "digest", "left")
            self.records.append(joined_df.where("seen IS NULL").drop("seen"), batch_id)

    def result(self) -> DataFrame:
        return self.records.read().drop("digest")


class UpsertJob(StreamJob):
    """Upsert a stream of fetches, keeping the latest for each id regardless of arrival order."""

    def __init__(
        self, spark: SparkSession, folder: str, source: raw.Source = raw.COMMENTS
    ):
        super().__init__(spark, folder)
        self.table = Dump(spark, folder).current(source.table)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            merge_fetches(self.table, batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop("added_in", "changed_in")
