"""A point-in-time snapshot of a data lake, exported as one Parquet table per store."""

from dataclasses import replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from landfall.config import Job, jobs_from_table, select_jobs
from landfall.operators.commits import filter_committed_rows
from landfall.runtime import run_concurrently
from landfall.schemas import (
    JOBS_SCHEMA,
    LANDING_SCHEMA,
    LEDGER_SCHEMA,
    LINEAGE_SCHEMA,
    QUARANTINE_SCHEMA,
    RUN_LOG_SCHEMA,
)
from landfall.sources import Landing
from landfall.storage.filesystem import FileSystem

# The timestamp that the built-in queries use as the current time when applying retention periods.
SNAPSHOT_TIME = datetime(2025, 4, 1)

_RAW_PREFIX = "raw_"
_SUFFIX = ".parquet"


class Snapshot:
    """Read-only access to a folder of exported tables, each named ``<table>.parquet``.

    The tables are ``ingest_jobs``, ``landing_files`` (one row per file, with its bytes), ``file_ledger``,
    ``quarantine``, ``run_log`` and one ``raw_<dataset>`` for every dataset that has been loaded.
    An optional ``added_jobs`` table lists jobs whose files are stored in separate tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def location(self, table: str) -> str:
        """Return a table's storage path."""
        return f"{self.folder}/{table}{_SUFFIX}"

    @cached_property
    def jobs(self) -> list[Job]:
        """All jobs, ordered by id. Decompression is disabled, so loads and reports read the same raw bytes."""
        return self._jobs("ingest_jobs")

    @cached_property
    def added_jobs(self) -> list[Job]:
        """Additional jobs that have never run and are excluded from reports."""
        return self._jobs("added_jobs")

    def job(self, job_id: str) -> Job:
        """Look up a job by id in `jobs`, falling back to `added_jobs`."""
        is_ingest_job = any(job.job_id == job_id for job in self.jobs)
        return select_jobs(self.jobs if is_ingest_job else self.added_jobs, [job_id])[0]

    def table(self, name: str) -> DataFrame:
        """Read a table by name, using its stored schema."""
        return self.spark.read.parquet(self.location(name))

    @cached_property
    def landing_files(self) -> DataFrame:
        """All files in the landing zone."""
        return self._read("landing_files", LANDING_SCHEMA)

    def inventory(self) -> DataFrame:
        """Return one row per job and matching file."""
        return Landing(self.landing_files, self.jobs).inventory()

    @cached_property
    def ledger(self) -> DataFrame:
        """The ledger shared by all jobs."""
        return self._read("file_ledger", LEDGER_SCHEMA)

    @cached_property
    def quarantine(self) -> DataFrame:
        """The malformed records from all jobs."""
        return self._read("quarantine", QUARANTINE_SCHEMA)

    @cached_property
    def run_log(self) -> DataFrame:
        """The shipped log lines, including duplicates."""
        return self._read("run_log", RUN_LOG_SCHEMA)

    @cached_property
    def datasets(self) -> list[str]:
        """The datasets that have a raw table."""
        names = FileSystem(self.spark, self.folder).visible_names(self.folder)
        raw_names = [
            name
            for name in names
            if name.startswith(_RAW_PREFIX) and name.endswith(_SUFFIX)
        ]
        return sorted(
            name.removeprefix(_RAW_PREFIX).removesuffix(_SUFFIX) for name in raw_names
        )

    def raw(self, dataset: str) -> DataFrame:
        """Read a dataset's raw table."""
        return self.table(_RAW_PREFIX + dataset)

    def committed(self, dataset: str) -> DataFrame:
        """Return the raw rows whose source file is marked as loaded in the ledger."""
        return filter_committed_rows(self.raw(dataset), self.ledger)

    @cached_property
    def raw_tables(self) -> dict[str, DataFrame]:
        """All raw tables, keyed by dataset."""
        raw_dfs = run_concurrently(
            self.spark,
            [lambda dataset=dataset: self.raw(dataset) for dataset in self.datasets],
        )
        return dict(zip(self.datasets, raw_dfs))

    @cached_property
    def raw_lineage(self) -> dict[str, DataFrame]:
        """The lineage columns of all raw tables, read with an explicit schema to avoid schema inference."""
        return {
            dataset: self._read(_RAW_PREFIX + dataset, LINEAGE_SCHEMA)
            for dataset in self.datasets
        }

    @property
    def established_jobs(self) -> list[Job]:
        """The jobs whose dataset has a raw table."""
        return [job for job in self.jobs if job.dataset in self.datasets]

    def _jobs(self, table: str) -> list[Job]:
        return [
            replace(job, decompress=False)
            for job in jobs_from_table(self._read(table, JOBS_SCHEMA))
        ]

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.location(table))
