"""Streaming ingestion of newly arrived files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from landfall.config import Job
from landfall.functions.jobs import matches_any_job
from landfall.ingest import load_job
from landfall.operators.commits import load_entries
from landfall.operators.joins import lookup_join
from landfall.runtime import checkpoint
from landfall.sources import Landing, visible_files
from landfall.sources.folder import (
    StoredLanding,
    resolve_source_uri,
    piece_bytes,
    select_file_columns,
)
from landfall.storage import Stores, Table
from landfall.storage.filesystem import SCAN_OPTIONS, literal_path


def read_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the non-empty files under a folder, with the schema of `landfall.sources.folder.select_file_columns`.

    Spark's file source skips subfolders named ``_*`` or ``.*``; a scheduled run loads those.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    # Raise maxFileAge: by default Spark ignores files more than a week older than the newest file.
    scan_df = spark.readStream.load(
        literal_path(folder), "binaryFile", schema, maxFileAge="36500d", **SCAN_OPTIONS
    )
    return select_file_columns(scan_df)


def ingest_file_stream(
    files_df: DataFrame,
    job: Job,
    stores: Stores,
    landing_factory: Callable[[DataFrame, list[Job]], Landing] = Landing,
) -> DataStreamWriter:
    """Run the loader once per micro-batch of incoming files.

    Files are deduplicated against the ledger rather than the streaming checkpoint, so duplicates in
    later batches, replayed batches and concurrent scheduled runs never load anything twice.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_job(
            batch_df.sparkSession, job, stores, landing=landing_factory(batch_df, [job])
        )

    return files_df.filter(matches_any_job([job], "uri")).writeStream.foreachBatch(
        load_batch
    )


def ingest_folder_stream(
    spark: SparkSession, job: Job, stores: Stores | None = None
) -> DataStreamWriter:
    """Apply `ingest_file_stream` to the job's landing folder.

    The stream carries only metadata for large files, each of which is then read by multiple tasks.
    """
    job = resolve_source_uri(spark, job)
    files_df = read_file_stream(spark, job.source_uri)
    is_small = col("size_bytes") <= piece_bytes(spark)
    incoming_df = files_df.filter(is_small).unionByName(
        files_df.filter(~is_small).drop("content"), allowMissingColumns=True
    )
    return ingest_file_stream(
        incoming_df, job, stores or Stores.of(spark, job), StoredLanding
    )


def enqueue_new_content(
    files_df: DataFrame, ledger_df: DataFrame, queue: Table
) -> DataStreamWriter:
    """Append each content hash and its size to ``queue``, unless it is already queued or loaded.

    Deduplicating against the queue itself keeps the stream stateless and makes batch replays idempotent.
    Duplicates are combined before any shuffle, and the ledger and queue are filtered to the batch's hashes.
    """

    def enqueue_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = checkpoint(batch_df.distinct())
        with queue.locked():
            history_df = (
                load_entries(ledger_df)
                .select("content_hash")
                .union(queue.read().select("content_hash"))
            )
            existing_df = lookup_join(
                history_df,
                incoming_df,
                ["content_hash"],
                "left_semi",
                spread_by="content_hash",
            )
            queue.append(incoming_df.join(existing_df, "content_hash", "left_anti"))

    return (
        visible_files(files_df)
        .select("content_hash", "size_bytes")
        .writeStream.foreachBatch(enqueue_batch)
    )
