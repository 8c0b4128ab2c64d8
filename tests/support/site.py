"""A harness for testing individual ingestion runs against a temporary landing directory and tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from landfall.config import Job
from landfall.ingest import Run, RunStats, load_job
from landfall.schemas import LEDGER_SCHEMA, LINEAGE_SCHEMA, LOADED, QUARANTINE_SCHEMA
from landfall.storage import Stores, Table


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping(owner: object, method: str, after_calls: int) -> Iterator[None]:
    """Patch a method to run normally `after_calls` times and raise `Stopped` on every later call."""
    original = getattr(owner, method)
    call_counter = count()

    def call_or_raise(*args):
        if next(call_counter) >= after_calls:
            raise Stopped
        return original(*args)

    with patch.object(owner, method, call_or_raise):
        yield


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a single-partition DataFrame, using Arrow to avoid starting Python workers on every action."""
    struct_type = DataType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type).coalesce(1)


def list_files_by_partition(table: Table) -> dict[str, set[str]]:
    return {
        value: set(table.data_files(table.partition_folders(value)))
        for value in table.partition_values()
    }


class IngestionHarness:
    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = folder
        self.landing = folder / "landing"
        self.landing.mkdir()
        self.job = Job(
            "things_raw",
            "things",
            str(self.landing),
            "bronze_things",
            f"{folder}/lake/things/",
        )
        self.stores = Stores.of(spark, self.job)

    def deliver(self, files: dict[str, bytes]) -> None:
        for name, content in files.items():
            (self.landing / name).parent.mkdir(parents=True, exist_ok=True)
            (self.landing / name).write_bytes(content)

    def load(
        self,
        files: dict[str, bytes] | None = None,
        run: Run | None = None,
        **overrides: object,
    ) -> RunStats:
        self.deliver(files or {})
        return load_job(self.spark, replace(self.job, **overrides), self.stores, run)

    def raw(self, *columns: str) -> DataFrame:
        return self.stores.raw.read().select(*columns)

    def quarantined(self) -> list[str]:
        return sorted(
            row[0]
            for row in self.stores.quarantine.read().select("_corrupt_record").collect()
        )

    def ledger_names(self) -> list[str]:
        return sorted(row.file_name for row in self.stores.ledger.read().collect())

    def store_rows(self, *rows: tuple[str, str, str, int]) -> None:
        """Append rows to the raw table from (id, file hash, run ID, day of January 2025) tuples."""
        timestamps = [datetime(2025, 1, day) for *_, day in rows]
        raw_rows = [
            (
                row_id,
                f"things_raw__{run_id}",
                run_id,
                file_hash,
                file_hash,
                ts,
                ts.date(),
                0,
                f"{row_id}/{run_id}",
            )
            for (row_id, file_hash, run_id, _), ts in zip(rows, timestamps)
        ]
        self.stores.raw.append(
            create_df(self.spark, raw_rows, f"id string, {LINEAGE_SCHEMA}")
        )

    def store_corrupt(self, *records: tuple[str, str, str]) -> None:
        """Append rows to the quarantine table from (record text, file hash, run ID) tuples."""
        rows = [
            (
                text,
                file_hash,
                file_hash,
                f"things_raw__{run_id}",
                run_id,
                datetime(2025, 1, 1),
            )
            for text, file_hash, run_id in records
        ]
        self.stores.quarantine.append(create_df(self.spark, rows, QUARANTINE_SCHEMA))

    def commit(self, *hashes: str) -> None:
        entries = [(file_hash, file_hash, LOADED, None) for file_hash in hashes]
        self.stores.ledger.append(create_df(self.spark, entries, LEDGER_SCHEMA))
