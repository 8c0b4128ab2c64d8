"""A job's output tables and their default locations."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from landfall.config import Job, JobError
from landfall.schemas import (
    CATALOG_SCHEMA,
    LEDGER_SCHEMA,
    LINEAGE_SCHEMA,
    PARTITION_COLUMN,
    QUARANTINE_SCHEMA,
    RUN_LOG_SCHEMA,
)
from landfall.storage.filesystem import FileSystem
from landfall.storage.lock import holding
from landfall.storage.table import Table

# Default folder names, used as siblings of a job's raw table.
LEDGER_FOLDER = "watermark"
QUARANTINE_FOLDER = "bronze_corrupt"
CATALOG_FOLDER = "landing_catalog"


def raw_table(spark: SparkSession, location: str) -> Table:
    """Return the table of well-formed records, stored as strings with lineage and partitioned by ingestion date."""
    return Table(spark, location, LINEAGE_SCHEMA, PARTITION_COLUMN, evolving=True)


def quarantine_table(spark: SparkSession, location: str) -> Table:
    """Return the table of malformed records, stored verbatim with the same schema for all jobs."""
    return Table(spark, location, QUARANTINE_SCHEMA)


def ledger_table(spark: SparkSession, location: str) -> Table:
    """Return the ledger, which tracks files by content. An entry commits a file's rows and makes later runs skip it."""
    return Table(spark, location, LEDGER_SCHEMA)


def run_log_table(spark: SparkSession, location: str) -> Table:
    """Return the run log, whose numbered entries record each run's per-file actions and final status."""
    return Table(spark, location, RUN_LOG_SCHEMA)


def catalog_table(spark: SparkSession, location: str) -> Table:
    """Return the cache of landing file hashes by URI, size and mtime, which saves later runs from rereading the files."""
    return Table(spark, location, CATALOG_SCHEMA)


@contextmanager
def taking_turn(ledger: Table) -> Iterator[None]:
    """Hold an exclusive lock across all loads and repairs that share ``ledger``, blocking until it is available."""
    with holding(ledger.files, f"{ledger.location}/_turns"):
        ledger.settle()
        yield


@dataclass(frozen=True)
class Stores:
    """A job's raw table and catalog, together with the tables shared by all jobs."""

    raw: Table
    quarantine: Table
    ledger: Table
    run_log: Table | None = None
    catalog: Table | None = None

    def __post_init__(self):
        folders = self._folders()
        for outer, inner in zip(folders, folders[1:]):
            if inner.startswith(outer):
                raise JobError(
                    f"{inner} lies within {outer}, which would make that table unreadable"
                )

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        job: Job,
        ledger_location: str | None = None,
        quarantine_location: str | None = None,
        run_log_location: str | None = None,
        catalog_location: str | None = None,
    ) -> "Stores":
        """Build the stores for ``job``. All default to siblings of its raw table, except the optional run log.

        Each job keeps its catalog in a subfolder of ``catalog_location``.
        """
        raw = raw_table(spark, job.table_location)
        parent = raw.location.rpartition("/")[0]
        stores = cls(
            raw,
            quarantine_table(
                spark, quarantine_location or f"{parent}/{QUARANTINE_FOLDER}"
            ),
            ledger_table(spark, ledger_location or f"{parent}/{LEDGER_FOLDER}"),
            run_log_table(spark, run_log_location) if run_log_location else None,
            catalog_table(
                spark,
                f"{catalog_location or f'{parent}/{CATALOG_FOLDER}'}/{job.job_id}",
            ),
        )
        landing_folder = (
            FileSystem(spark, job.source_uri).qualify(job.source_uri).removesuffix("/")
            + "/"
        )
        for folder in stores._folders():
            if folder == landing_folder or (
                job.takes_subfolders and folder.startswith(landing_folder)
            ):
                raise JobError(
                    f"job {job.job_id!r} would load its own output from {folder}"
                )
        return stores

    def _folders(self) -> list[str]:
        return sorted(f"{table.location}/" for table in vars(self).values() if table)
