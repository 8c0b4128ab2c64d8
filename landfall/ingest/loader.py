"""Load landing files into raw tables.

All files in a run go through each step together, so the number of Spark jobs does not depend on the
number of files. A run writes the raw table, then the quarantine, then the ledger. Only the ledger
entry commits a file: if a run is interrupted before that, the next run treats the file as pending and
deletes its uncommitted rows, which `landfall.ingest.recovery` locates.
"""

import logging
import math
from collections import Counter
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from landfall.config import Job
from landfall.functions.lineage import (
    Run,
    ledger_entry_columns,
    quarantine_lineage,
    raw_lineage,
    stable_row_id,
)
from landfall.ingest.columns import BlockStats, blocks_to_table, collect_block_stats
from landfall.ingest.recovery import Recovery
from landfall.ingest.run_log import RunLog
from landfall.operators.union import union_all
from landfall.plans.contents import (
    deduplicate_by_content,
    split_into_commit_batches,
    deduplicate_across_jobs,
)
from landfall.runtime import checkpoint, run_concurrently
from landfall.sources import FolderLanding, Landing
from landfall.sources.blocks import explode_malformed_records
from landfall.sources.groups import estimate_text_bytes
from landfall.storage import Stores, taking_turn

# Approximate rows or text bytes per write task. Partitions are coalesced to these targets to avoid small files.
ROWS_PER_WRITER = 50_000
BYTES_PER_WRITER = 16 * 2**20

# Default input bytes per core in each commit batch. Jobs can override the batch size.
BATCH_BYTES_PER_CORE = 2**30

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunStats:
    """File and row counts for a run. Each file found was skipped, dropped as a duplicate or loaded.

    Attributes:
        files_skipped: Files whose content was already marked as loaded in the ledger.
        files_duplicate: Additional copies of content that this run loaded.
        files_recovered: Loaded files whose existing rows in the raw table were replaced.
    """

    files_found: int = 0
    files_skipped: int = 0
    files_duplicate: int = 0
    files_loaded: int = 0
    files_recovered: int = 0
    rows_loaded: int = 0
    corrupt_rows: int = 0


@dataclass(frozen=True)
class Load:
    """A job with its source files and target stores. With ``force``, previously loaded files are reloaded."""

    job: Job
    landing: Landing
    stores: Stores
    force: bool = False

    @classmethod
    def of_folder(cls, job: Job, stores: Stores, force: bool = False) -> "Load":
        """Create a load from the job's landing folder. With ``force``, ignore the hashes cached in the catalog."""
        return cls(
            job,
            FolderLanding(stores.raw.spark, [job], None if force else stores.catalog),
            stores,
            force,
        )


class _Recoveries(NamedTuple):
    raw: Recovery
    quarantine: Recovery


class _ParseResult(NamedTuple):
    """Parsed rows and their counts for a batch of files. A store's DataFrame is ``None`` if it has no rows to write."""

    raw: DataFrame | None
    quarantine: DataFrame | None
    rows_loaded: int
    corrupt_rows: int


def load_job(
    spark: SparkSession,
    job: Job,
    stores: Stores | None = None,
    run: Run | None = None,
    *,
    landing: Landing | None = None,
    force: bool = False,
) -> RunStats:
    """Load the job's files that are not yet in the ledger, deduplicated by content.

    Malformed records are quarantined without failing the run. Storage errors and unreadable files
    raise. Runs that share a ledger are serialized, so concurrent runs never load a file twice.

    Args:
        stores: The target stores. Defaults to `Stores.of` for the job.
        run: The run ID and timestamp to record. Defaults to a new ID and the current time.
        landing: The source files. Defaults to the job's landing folder.
        force: Load all files regardless of the ledger, replacing their existing rows.
    """
    stores = stores or Stores.of(spark, job)
    return load_jobs(
        [
            (
                Load(job, landing, stores, force)
                if landing
                else Load.of_folder(job, stores, force)
            )
        ],
        run,
    )[0]


def load_jobs(loads: Sequence[Load], run: Run | None = None) -> list[RunStats]:
    """Run jobs that share a ledger, with the same result as running them sequentially in the given order.

    A single plan assigns each content hash to the first job that has it, then the jobs write concurrently.
    If one job fails, the others still finish before its error is raised.
    """
    ledger = loads[0].stores.ledger
    with taking_turn(ledger):
        logs = [RunLog(load.stores.run_log, load.job, run or Run()) for load in loads]
        with ExitStack() as stack:
            for log in logs:
                log.note_run("started")
                stack.enter_context(log.noting_failure())
            contents = _plan(loads, ledger.read())
        tasks = []
        for load, log in zip(loads, logs):
            recoveries = _Recoveries(
                Recovery(load.stores.raw, ledger),
                Recovery(load.stores.quarantine, ledger),
            )
            tasks.append(partial(_execute_load, load, log, contents, recoveries))
        return run_concurrently(ledger.spark, tasks)


def raw_rows(
    blocks: DataFrame,
    run: Run,
    stable_row_ids: bool = False,
    census: BlockStats | None = None,
) -> DataFrame:
    """Return the well-formed records as raw table rows with lineage columns."""
    row_id = stable_row_id("content_hash", "record_seq") if stable_row_ids else None
    return blocks_to_table(blocks, raw_lineage(run, row_id), census)


def quarantine_rows(blocks: DataFrame, run: Run) -> DataFrame:
    """Return the malformed records as quarantine rows with lineage columns."""
    return explode_malformed_records(blocks).select(
        expr("corrupt_record as _corrupt_record"), *quarantine_lineage(run)
    )


def _plan(loads: Sequence[Load], ledger: DataFrame) -> DataFrame:
    """Return all jobs' files, deduplicated by content. Each job loads its own files where ``is_loaded`` is false."""
    inventory = union_all(
        run_concurrently(
            ledger.sparkSession, [load.landing.inventory for load in loads]
        )
    )
    is_forced = col("job_id").isin([load.job.job_id for load in loads if load.force])
    contents = deduplicate_by_content(inventory, ledger).withColumn(
        "is_loaded", col("is_loaded") & ~is_forced
    )
    return checkpoint(
        deduplicate_across_jobs(contents, [load.job.job_id for load in loads])
    )


def _execute_load(
    load: Load, log: RunLog, contents: DataFrame, recoveries: _Recoveries
) -> RunStats:
    job, stores, run = load.job, load.stores, log.run
    contents = contents.filter(col("job_id") == job.job_id)
    batch_bytes = (
        job.instalment_bytes
        or BATCH_BYTES_PER_CORE * contents.sparkSession.sparkContext.defaultParallelism
    )
    with log.noting_failure():
        found, skipped, loaded, pending_bytes, pending_text_bytes = (
            contents.withColumn("text", estimate_text_bytes())
            .selectExpr(
                "coalesce(sum(copies), 0)",
                "coalesce(sum(copies) filter (where is_loaded), 0)",
                "count_if(not is_loaded)",
                "sum(size_bytes) filter (where not is_loaded)",
                "sum(text) filter (where not is_loaded)",
            )
            .collect()[0]
        )
        log.note_plan(contents, stores.raw, None if load.force else recoveries.raw)
        write_counts = Counter()
        for files in (
            split_into_commit_batches(
                contents.filter("not is_loaded"), loaded, pending_bytes, batch_bytes
            )
            if loaded
            else ()
        ):
            with recoveries.raw.writing(run), recoveries.quarantine.writing(run):
                write_counts.update(
                    _replace_records(load, files, pending_text_bytes, run, recoveries)
                )
                stores.ledger.append(
                    _coalesce_for_write(files.select(ledger_entry_columns(run)), loaded)
                )
            log.note_files("loaded", files)
    log.note_run("finished")
    stats = RunStats(found, skipped, found - skipped - loaded, loaded, **write_counts)
    _log.info("run %s of %s: %s", run.run_id, job.job_id, stats)
    return stats


def _replace_records(
    load: Load, files: DataFrame, most_text: int, run: Run, recoveries: _Recoveries
) -> dict[str, int]:
    """Parse the files and replace their existing rows. ``most_text`` is a rough upper bound on their text bytes."""
    raw = load.stores.raw
    quarantine = load.stores.quarantine
    hashes = files.selectExpr("content_hash as _source_file_hash")
    with ExitStack() as stack:
        parse = partial(_parse_files, load, files, most_text, run, stack)
        if load.force:
            # The existing rows are committed, so delete them only in the operation that writes their replacements.
            parsed = parse()
            delete_counts = raw.replace(hashes, parsed.raw)
            quarantine.replace(hashes, parsed.quarantine)
        else:
            purge_tasks = [partial(recovery.purge, hashes) for recovery in recoveries]
            parsed, delete_counts, _ = run_concurrently(
                raw.spark, [parse, *purge_tasks]
            )
            raw.append(parsed.raw)
            quarantine.append(parsed.quarantine)
    return {
        "files_recovered": delete_counts.keys,
        "rows_loaded": parsed.rows_loaded,
        "corrupt_rows": parsed.corrupt_rows,
    }


def _parse_files(
    load: Load, files: DataFrame, most_text: int, run: Run, held: ExitStack
) -> _ParseResult:
    blocks = held.enter_context(load.landing.parsed(files))
    valid_count, malformed_count, _ = block_stats = collect_block_stats(blocks)
    raw = (
        raw_rows(blocks, run, load.job.stable_row_ids, block_stats)
        if valid_count
        else None
    )
    return _ParseResult(
        _coalesce_for_write(raw, valid_count, most_text) if valid_count else None,
        quarantine_rows(blocks, run).hint("rebalance") if malformed_count else None,
        valid_count,
        malformed_count,
    )


def _coalesce_for_write(
    rows: DataFrame, row_count: int, size_bytes: int = 0
) -> DataFrame:
    return rows.coalesce(
        math.ceil(max(row_count / ROWS_PER_WRITER, size_bytes / BYTES_PER_WRITER))
    )
