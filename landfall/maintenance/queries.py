"""Dry runs of maintenance jobs on a snapshot: each job runs on a restored copy, which is then read back."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from landfall.maintenance.erasure import erase_customers_by_domain
from landfall.maintenance.ledger import deduplicate_ledger, restore_entries
from landfall.maintenance.rescue import replay_json_lines, salvage_arrays
from landfall.operators.union import union_all
from landfall.runtime import run_concurrently
from landfall.schemas import LINEAGE_COLUMNS, PARTITION_COLUMN
from landfall.snapshot import SNAPSHOT_TIME, Sandbox, Snapshot
from landfall.snapshot.datasets import INSURANCE_COLUMNS
from landfall.sources import FolderLanding
from landfall.sources.blocks import get_value_by_name

RAW_RETENTION = timedelta(days=60)
ERASED_DOMAIN, GUEST_ID = "dov.example", "1"


def rebuild_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the ledger from the lineage of the stored rows and the run log."""
    sandbox = Sandbox(spark, sf_dir)
    snapshot = sandbox.snapshot
    restore_entries(
        sandbox.ledger,
        [*snapshot.raw_lineage.values(), snapshot.quarantine],
        snapshot.run_log,
    )
    return sandbox.ledger.read()


def compact_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ledger deduplicated to one row per content hash and status."""
    ledger = Sandbox(spark, sf_dir).restore(ledger=True).ledger
    deduplicate_ledger(ledger)
    return ledger.read().select(
        "content_hash", "status", "file_name", "ingestion_timestamp"
    )


def replay_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the committed customer records in quarantine and return them, with parsed values for the repaired ones."""
    stores = (
        Sandbox(spark, sf_dir)
        .restore(raw=["customers"], ledger=True, quarantine=True)
        .stores("customers")
    )
    values = [
        get_value_by_name(name) for name in ("id", "name", "email", "city", "address")
    ]
    results = replay_json_lines(stores, "customers_raw")
    return results.select("_source_file_hash", "_corrupt_record", "repaired", *values)


def salvage_truncated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recover the complete orders from truncated JSON array files that would otherwise be quarantined entirely."""
    snapshot = Snapshot(spark, sf_dir)
    values = [
        get_value_by_name(name)
        for name in ("order_id", "customer_id", "ordered_at", "status", "total")
    ]
    salvaged = salvage_arrays(snapshot.landing_files, snapshot.job("orders_raw"))
    return salvaged.select(
        "content_hash", col("record_seq").alias("element_no"), *values
    )
