"""Run streaming jobs against an inventory, with recovery from an interruption at any point.

Jobs do not use Spark's state store. Duplicates can arrive arbitrarily late, so state could never be evicted and every
executor would hold its share of the full history. State is kept in partitioned state tables instead, and each batch
reads only the partitions it can affect.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakesounder.functions.columns import ColumnLike
from lakesounder.inventory import Inventory, SavedTable, Step
from lakesounder.inventory.partitioning import Partitioning
from lakesounder.scaling.scratch import PARQUET_CODEC, scratch_folder
from lakesounder.scaling.skew import row_count, num_partitions_for
from lakesounder.sources.lake import Lake
from lakesounder.sources.schemas import RAW_TABLES

DIGEST = "digest"


class StreamJob(ABC):
    """Base class for jobs that incrementally update saved tables from one raw table."""

    # Identifies the job's checkpoint and its steps in the saved tables.
    name: ClassVar[str]
    # The raw table that the job reads.
    source: ClassVar[str]

    @abstractmethod
    def summarize(self, batch: DataFrame) -> DataFrame:
        """Reduce a micro-batch of raw rows to the summary passed to ``apply``."""

    @abstractmethod
    def apply(self, inventory: Inventory, summary: DataFrame, step: Step) -> None:
        """Merge a batch's summary into the saved tables. Must be idempotent: the same step is retried after a crash."""


def row_digest(*key_columns: ColumnLike) -> Column:
    """Return a 128-bit hash of the key columns, used by state tables to track which rows have been counted."""
    return F.unhex(F.md5(F.to_json(F.struct(*key_columns)))).alias(DIGEST)


def filter_unseen_rows(
    df: DataFrame, state_table: SavedTable, partitioning: Partitioning
) -> DataFrame:
    """Return rows whose ``DIGEST`` is not in the state table, reading only the partitions that could contain them."""
    if not state_table.exists():
        return df
    seen_digests = state_table.read_near(df, partitioning).select(DIGEST)
    # The state table grows with every batch, so scale the partition count. The join shuffles the other side to match.
    if num_partitions := num_partitions_for(
        df.sparkSession, row_count(df.select(DIGEST).union(seen_digests))
    ):
        seen_digests = seen_digests.repartition(num_partitions, DIGEST)
    return df.join(seen_digests, DIGEST, "left_anti")


def require_earlier_batches(step: Step, *tables: SavedTable) -> None:
    """Raise if a running totals table or state table is missing earlier batches, as it would be permanently wrong."""
    for table in tables:
        if step.number > 0 and not table.includes(Step(step.writer, step.number - 1)):
            raise RuntimeError(
                f"{table.sql_name} lacks earlier batches of the stream {step.writer}, perhaps because it was dropped. "
                "Start the stream in a new inventory."
            )


def read_raw_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream, using the raw table's declared schema."""
    reader = spark.readStream.schema(RAW_TABLES[table]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def follow(
    job: StreamJob,
    stream_df: DataFrame,
    inventory: Inventory,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the job's streaming query, or resume it from its checkpoint.

    With a trigger ``interval`` such as "10 minutes" it runs indefinitely; otherwise it processes the available data
    and stops. The checkpoint is stored in the inventory, so the stream offsets always stay with the saved tables.
    """
    spark = inventory.spark

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Stage the summary so the batch is parsed only once, however many times the merges read it.
        summary = job.summarize(batch)
        staging = scratch_folder(spark, "batch")
        summary.write.parquet(staging.uri)
        job.apply(
            inventory,
            spark.read.schema(summary.schema).parquet(staging.uri),
            Step(job.name, batch_id),
        )
        staging.remove()

    writer = stream_df.writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{inventory.folder}/_streams/{job.name}"
    ).start()


def replay(
    job: StreamJob, lake: Lake, inventory: Inventory, num_batches: int = 3
) -> None:
    """Replay an entire raw table through the job, split into ``num_batches`` batches.

    Rows are assigned to batches regardless of event time. The stream processes each batch and stops, then resumes
    from its checkpoint for the next one, just like a scheduled job.
    """
    spark = lake.spark
    folder = scratch_folder(spark, "replay")
    staging = folder / "waiting"
    input_folder = folder / "feed"
    batched_df = lake.read(job.source).withColumn(
        "delivery", F.pmod(F.monotonically_increasing_id(), F.lit(num_batches))
    )
    # Write once to keep batch assignments stable. Avoid partitionBy, which sorts an entire split in memory.
    batched_df.write.parquet(staging.uri, compression=PARQUET_CODEC)
    staged_df = spark.read.schema(batched_df.schema).parquet(staging.uri)
    for batch_index in range(num_batches):
        batch = staged_df.filter(F.col("delivery") == batch_index).drop("delivery")
        batch.write.parquet(
            (input_folder / str(batch_index)).uri, compression=PARQUET_CODEC
        )
        follow(
            job, read_raw_stream(spark, input_folder.uri, job.source), inventory
        ).awaitTermination()
    folder.remove()
