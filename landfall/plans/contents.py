"""Deduplicate and batch files for loading. Load decisions are made per content hash."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit

from landfall.operators.commits import with_is_loaded
from landfall.operators.ordered import RunningSum, row_count, with_running
from landfall.runtime import checkpoint

# Keeps a batch small enough to broadcast its file metadata and pass its URIs to a single scan.
FILES_PER_INSTALMENT = 150_000


def deduplicate_by_content(inventory: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one inventory row per job and hash, with a ``copies`` count and an ``is_loaded`` flag.

    Among files with identical content, the one with the greatest ``uri`` is kept. Deduplication happens
    before the ledger join, so heavily duplicated content contributes only one row per job.
    """
    keys = ["job_id", "content_hash"]
    metadata_cols = [
        expr(f"max_by({name}, uri) as {name}")
        for name in inventory.columns
        if name not in keys
    ]
    return with_is_loaded(
        inventory.groupBy(*keys).agg(expr("count(*) as copies"), *metadata_cols), ledger
    )


def pending_files(inventory: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the files that the next run of each job would load."""
    return deduplicate_by_content(inventory, ledger).filter("not is_loaded")


def deduplicate_across_jobs(df: DataFrame, job_ids: Sequence[str]) -> DataFrame:
    """Mark content shared by several jobs as loaded for all but the first of them in ``job_ids`` order."""
    if len(job_ids) == 1:
        return df
    job_rank = array_position(lit(list(job_ids)), col("job_id"))
    min_job_rank = F.min(job_rank).over(Window.partitionBy("content_hash"))
    return df.withColumn("is_loaded", col("is_loaded") | (job_rank > min_job_rank))


def build_pending_queue(pending: DataFrame) -> DataFrame:
    """Add the running totals ``files_before`` and ``bytes_before`` to each job's pending files, oldest first."""
    running_totals = {
        "files_before": row_count(),
        "bytes_before": RunningSum(col("size_bytes")),
    }
    return checkpoint(
        with_running(pending, ["job_id"], ["modified_at", "uri"], running_totals)
    )


def split_into_commit_batches(
    pending: DataFrame, files: int, pending_bytes: int, budget_bytes: int
) -> list[DataFrame]:
    """Split one job's pending files into batches, oldest first.

    Each batch is limited to roughly ``budget_bytes`` and at most `FILES_PER_INSTALMENT` files. Committing batch
    by batch bounds the data held on executors, and an interrupted backfill loses only the batch in progress.
    """
    if pending_bytes <= budget_bytes and files <= FILES_PER_INSTALMENT:
        return [pending]
    batch_id_col = expr(
        f"bytes_before div {budget_bytes} + files_before div {FILES_PER_INSTALMENT}"
    )
    queue = build_pending_queue(pending).withColumn("part", batch_id_col)
    return [
        queue.filter(col("part") == batch_id)
        for (batch_id,) in sorted(queue.select("part").distinct().collect())
    ]
