"""A writable data lake in scratch space, restored from a snapshot."""

import posixpath
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import cached_property, partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, explode, lit, substr

from landfall.config import Job
from landfall.functions.jobs import matching_job_ids, per_job
from landfall.runtime import run_concurrently, new_scratch_path
from landfall.schemas import PARTITION_COLUMN
from landfall.snapshot.tables import Snapshot
from landfall.storage import Stores, Table, ledger_table, quarantine_table, raw_table
from landfall.storage.filesystem import FileSystem
from landfall.storage.stores import LEDGER_FOLDER, QUARANTINE_FOLDER
from landfall.storage.task_files import TaskFiles


class Sandbox:
    """Landing folders and stores in a new folder under ``spark.checkpoint.dir``. All start out missing."""

    def __init__(self, spark: SparkSession, snapshot_folder: str):
        root = new_scratch_path(spark, "sandbox")
        self.spark = spark
        self.snapshot = Snapshot(spark, snapshot_folder)
        self.files = FileSystem(spark, root)
        self.root = self.files.qualify(root)

    def location(self, name: str) -> str:
        """Return the path for a table or other output stored alongside the raw tables."""
        return f"{self.root}/lake/{name}"

    def job(self, job_id: str, **overrides: object) -> Job:
        """Return a snapshot job configured to read from and write to this sandbox."""
        job = self.snapshot.job(job_id)
        sandbox_job = job.reading_from(f"{self.root}/landing/{job_id}/")
        return replace(
            sandbox_job, table_location=self.location(job.dataset), **overrides
        )

    @cached_property
    def ledger(self) -> Table:
        """The ledger table at its default location."""
        return ledger_table(self.spark, self.location(LEDGER_FOLDER))

    @cached_property
    def quarantine(self) -> Table:
        """The quarantine table at its default location."""
        return quarantine_table(self.spark, self.location(QUARANTINE_FOLDER))

    def raw(self, dataset: str) -> Table:
        """Return a dataset's raw table."""
        return raw_table(self.spark, self.location(dataset))

    def table(self, name: str, schema: str) -> Table:
        """Return a table for a job's output."""
        return Table(self.spark, self.location(name), schema)

    def stores(self, dataset: str) -> Stores:
        """Return a dataset's raw table together with the quarantine and ledger tables."""
        return Stores(self.raw(dataset), self.quarantine, self.ledger)

    def restore(
        self,
        *,
        landing: Sequence[str] = (),
        raw: Sequence[str] = (),
        ledger: bool = False,
        quarantine: bool = False,
    ) -> "Sandbox":
        """Copy selected snapshot data into the sandbox. ``landing`` takes job ids and ``raw`` takes dataset names."""
        actions = [partial(self._restore_raw, dataset) for dataset in raw]
        if landing:
            actions.append(lambda: self.deliver(self.snapshot.landing_files, landing))
        if ledger:
            actions.append(lambda: self.ledger.append(self.snapshot.ledger))
        if quarantine:
            actions.append(lambda: self.quarantine.append(self.snapshot.quarantine))
        run_concurrently(self.spark, actions)
        return self

    def deliver(self, landing_files: DataFrame, job_ids: Sequence[str]) -> None:
        """Write each ``landing_files`` row under these jobs' source folders as a sandbox file, on the executors."""
        self._write_files(self.relocated(landing_files, job_ids))

    def deliver_blocks(self, blocks: DataFrame, job_ids: Sequence[str]) -> None:
        """Like `deliver`, but for files of any size, given as ``content`` blocks ordered by ``block_id``."""
        self._write_files(
            self.relocated(blocks, job_ids)
            .repartition("uri")
            .sortWithinPartitions("uri", "block_id")
        )

    def relocated(self, files: DataFrame, job_ids: Sequence[str]) -> DataFrame:
        """Return the rows under these jobs' source folders, with ``uri`` rewritten to the sandbox path."""
        match_all_jobs = [
            replace(
                self.snapshot.job(job_id), source_pattern="*", source_subfolders=True
            )
            for job_id in job_ids
        ]
        for job_id in job_ids:
            self.files.make_folder(self.job(job_id).source_uri)
        relative_path = substr(
            "uri", per_job(match_all_jobs, lambda job: len(job.source_folder) + 1)
        )
        matched_df = files.withColumn(
            "job_id", explode(matching_job_ids(match_all_jobs, "uri"))
        )
        return matched_df.withColumn(
            "uri", concat_ws("/", lit(f"{self.root}/landing"), "job_id", relative_path)
        )

    def discard(self, folder: str) -> None:
        """Delete a folder inside the sandbox, which contains only data created by this run."""
        if not self.files.qualify(folder).startswith(f"{self.root}/"):
            raise ValueError(f"{folder} does not belong to the sandbox")
        self.files.remove_own(folder)

    def _restore_raw(self, dataset: str) -> None:
        self.raw(dataset).append(
            self.snapshot.raw(dataset).hint("rebalance", PARTITION_COLUMN)
        )

    def _write_files(self, files: DataFrame) -> None:
        """Write consecutive rows with the same ``uri`` to one file. Task retries are idempotent."""
        storage = TaskFiles.of(self.spark)

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            folders = {}
            rows = (
                row
                for batch in batches
                for row in zip(batch["uri"].to_pylist(), batch["content"])
            )
            for (folder, name), chunks in groupby(
                rows, lambda row: posixpath.split(row[0])
            ):
                if folder not in folders:
                    folders[folder] = storage.locate(folder)
                    folders[folder][0].create_dir(folders[folder][1])
                filesystem, path = folders[folder]
                with filesystem.open_output_stream(
                    f"{path}/{name}", compression=None
                ) as file:
                    for _, content in chunks:
                        file.write(content.as_buffer())
            yield pa.record_batch({"folders": [len(folders)]})

        files.select("uri", "content").mapInArrow(write, "folders bigint").write.format(
            "noop"
        ).mode("append").save()
