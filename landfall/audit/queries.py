"""Audit queries over a snapshot's stored rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from landfall.audit.lineage import (
    find_lineage_violations,
    add_dense_record_numbers,
    rows_as_of,
    sample_per_file,
    trace_file,
)
from landfall.audit.overlap import count_previously_seen_records, diff_file_versions
from landfall.snapshot import Snapshot
from landfall.snapshot.datasets import CUSTOMER_COLUMNS, INSURANCE_COLUMNS
from landfall.sources import Landing


def audit_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all violations of the lineage column rules."""
    snapshot = Snapshot(spark, sf_dir)
    return find_lineage_violations(snapshot.raw_lineage, snapshot.ledger)


def committed_rows_as_of(
    spark: SparkSession, sf_dir: str, time: datetime = datetime(2025, 3, 15)
) -> DataFrame:
    """Return the orders committed as of ``time``, excluding crashed and later loads."""
    snapshot = Snapshot(spark, sf_dir)
    return rows_as_of(snapshot.raw("orders"), snapshot.ledger, time).select(
        "_source_row_uuid",
        "order_id",
        "customer_id",
        "status",
        "total",
        "_source_file_hash",
        "committed_at",
    )


def trace_source_file(
    spark: SparkSession, sf_dir: str, name: str = "export.csv"
) -> DataFrame:
    """Return the customer rows and quarantined records ingested from files with the given name."""
    snapshot = Snapshot(spark, sf_dir)
    lineage_cols = (
        "_source_file_hash",
        "_batch_id",
        "_ingestion_timestamp",
        "_record_seq",
    )
    traced_df = trace_file(snapshot.raw("customers"), snapshot.quarantine, name)
    return traced_df.select("store", *lineage_cols, "id", "name", "_corrupt_record")


def renumber_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign the insurance rows consecutive record numbers and row ids that are stable across reloads."""
    return add_dense_record_numbers(Snapshot(spark, sf_dir).raw("medical_insurance"))


def sample_rows_per_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic five-row sample of each insurance file for spot checks."""
    return sample_per_file(Snapshot(spark, sf_dir).raw("medical_insurance")).select(
        "_source_row_uuid",
        "_source_file_hash",
        "sample_no",
        "file_rows",
        *INSURANCE_COLUMNS
    )


def resent_file_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records added, removed and kept by each new version of a customer file."""
    return diff_file_versions(
        Snapshot(spark, sf_dir).committed("customers"), CUSTOMER_COLUMNS
    )


def repeated_records_across_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records in each insurance file that were already ingested from other files."""
    return count_previously_seen_records(
        Snapshot(spark, sf_dir).committed("medical_insurance"), INSURANCE_COLUMNS
    )
