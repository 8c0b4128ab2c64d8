"""Lineage columns that link a stored row to its ingestion run and source file."""

import uuid
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    lit,
    sha2,
    substring,
    substring_index,
    to_date,
)

from landfall.functions.times import moment, utc_now
from landfall.schemas import LOADED

# A batch ID consists of the job ID, this separator and a prefix of the run ID.
BATCH_SEPARATOR = "__"
BATCH_RUN_ID_LENGTH = 8

# Run ID suffix for replays, which append repaired records to a file's rows instead of loading the file.
REPLAY_SUFFIX = "-replay"


@dataclass(frozen=True)
class Run:
    """A single ingestion run. All its rows share one timestamp, so they never span two ingestion dates."""

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: datetime = field(default_factory=utc_now)

    @property
    def ingestion_date(self) -> date:
        """The UTC date under which the run's rows are stored."""
        return (
            self.started_at.astimezone(UTC)
            if self.started_at.tzinfo
            else self.started_at
        ).date()


def batch_id(job_id: Column | str, run_id: Column | str) -> Column:
    """Build the batch ID shared by all rows written by one run of a job."""
    return concat(
        job_id, lit(BATCH_SEPARATOR), substring(run_id, 1, BATCH_RUN_ID_LENGTH)
    )


def extract_job_id(batch_id_col: Column | str = "_batch_id") -> Column:
    """Extract the job ID from a batch ID. For manually inserted rows, this is the entire batch ID."""
    return substring_index(batch_id_col, BATCH_SEPARATOR, 1)


def stable_row_id(file_hash: Column | str, position: Column | str) -> Column:
    """Build a deterministic row ID from the file's content hash and the record's position."""
    return sha2(concat_ws(":", file_hash, position), 256)


def quarantine_lineage(run: Run) -> list[Column]:
    """Build the five lineage columns of a quarantine row from ``job_id``, ``file_name`` and ``content_hash``."""
    return [
        col("file_name").alias("_source_file_name"),
        col("content_hash").alias("_source_file_hash"),
        batch_id("job_id", lit(run.run_id)).alias("_batch_id"),
        lit(run.run_id).alias("_run_id"),
        moment(run.started_at).alias("_ingestion_timestamp"),
    ]


def raw_lineage(run: Run, row_id: Column | None = None) -> list[Column]:
    """Build the eight lineage columns of a raw row. Also requires ``record_seq``; ``row_id`` defaults to a new UUID."""
    row_id = expr("uuid()") if row_id is None else row_id
    return [
        *quarantine_lineage(run),
        to_date(moment(run.started_at)).alias("_ingestion_date"),
        col("record_seq").alias("_record_seq"),
        row_id.alias("_source_row_uuid"),
    ]


def ledger_entry_columns(run: Run) -> list[Column]:
    """Build the columns of the ledger entry that commits a file, from its ``content_hash`` and ``file_name``."""
    audit_columns = [
        lit(LOADED).alias("status"),
        moment(run.started_at).alias("ingestion_timestamp"),
    ]
    return [col("content_hash"), col("file_name"), *audit_columns]
