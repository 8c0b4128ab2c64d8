"""Ingestion queries. Each restores its inputs from a snapshot into a sandbox, runs a load and returns the result."""

import json
from dataclasses import astuple, fields, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode, lit, max_by

from landfall.config import Job, validate_jobs
from landfall.config.job_list import job_to_entry, parse_job_file
from landfall.functions.jobs import matches_any_job
from landfall.functions.lineage import Run
from landfall.functions.text import column
from landfall.functions.times import moment
from landfall.ingest.loader import RunStats, load_job, quarantine_rows
from landfall.ingest.typed_source import load_typed_source
from landfall.operators.chunks import write_csv_chunks
from landfall.operators.joins import lookup_join
from landfall.operators.union import union_all
from landfall.plans.contents import pending_files
from landfall.runtime import checkpoint, run_concurrently
from landfall.schemas import LINEAGE_COLUMNS, LOAD_ORDER, source_columns
from landfall.snapshot import Sandbox
from landfall.snapshot.datasets import (
    CUSTOMER_COLUMNS,
    INSURANCE_COLUMNS,
    ORDER_COLUMNS,
)
from landfall.sources import FolderLanding, Landing
from landfall.storage import Stores

# Sandbox runs use a fixed ID and timestamp so that their results are reproducible.
SANDBOX_RUN = Run("0a1b2c3d-0000-4000-8000-000000000001", datetime(2025, 4, 1, 6))
MONTHLY_RUNS = (datetime(2025, 2, 1), datetime(2025, 3, 1), datetime(2025, 4, 1))

RECORD_ORIGIN_COLUMNS = ("_source_file_hash", "_record_seq", "_source_file_name")


def ingest_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load new CSV and JSON Lines files and return the updated customer table."""
    return _load_into_existing(
        spark, sf_dir, "customers_raw", (*CUSTOMER_COLUMNS, "loyalty_tier")
    )


def ingest_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load new files, mostly whole-file JSON arrays with nested values, and return the updated order table."""
    return _load_into_existing(spark, sf_dir, "orders_raw", (*ORDER_COLUMNS, "channel"))


def ingest_medical_insurance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load new CSV files that match the job's file name pattern and return the updated insurance table."""
    return _load_into_existing(
        spark, sf_dir, "medical_insurance_raw", INSURANCE_COLUMNS
    )


def ingest_headerless_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load claims from headerless pipe-delimited files, parsed as CSV regardless of extension."""
    return _load_into_new(
        spark, sf_dir, "claims_raw", [f"_c{index}" for index in range(6)]
    )


def ingest_latin1_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load providers from semicolon-delimited files encoded in ISO-8859-1."""
    return _load_into_new(
        spark, sf_dir, "providers_raw", ["provider_id", "name", "city", "fee"]
    )


def ingest_multiline_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load tickets with multiline quoted fields from a local folder, excluding subfolders."""
    return _load_into_new(
        spark, sf_dir, "tickets_raw", ["ticket_id", "customer_id", "body", "opened_at"]
    )


def ingest_tsv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load stock levels from tab-separated files."""
    return _load_into_new(
        spark, sf_dir, "stock_raw", ["sku", "depot", "on_hand", "remark"]
    )


def ingest_csv_lenient(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load insurance rows, dropping extra fields and padding missing ones instead of quarantining the row."""
    return _load_into_new(
        spark, sf_dir, "medical_insurance_raw", INSURANCE_COLUMNS, csv_lenient=True
    )


def ingest_json_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load app events with nested fields and schema drift, preserving the original number formatting."""
    columns = ["event_id", "sent_at", "reading", "ok", "tags", "context", "battery"]
    return _load_into_new(spark, sf_dir, "app_events_raw", columns)


def ingest_parquet_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load payments from Parquet files whose columns and column types differ from file to file."""
    columns = [
        "payment_id",
        "paid_at",
        "settled",
        "method",
        "amount",
        "attempts",
        "fees",
        "labels",
    ]
    return _load_into_new(spark, sf_dir, "payments_raw", columns)


def ingest_compressed_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load insurance rows from gzip files in ``unsorted/``, the folder for unassigned files next to the job's own."""
    sandbox = Sandbox(spark, sf_dir).restore(ledger=True)
    base_job = sandbox.snapshot.job("medical_insurance_raw")
    unsorted_uri = f"{base_job.source_folder.rsplit('/', 2)[0]}/unsorted/"
    job = replace(
        base_job, source_uri=unsorted_uri, source_pattern="*.gz", decompress=True
    )
    stores = sandbox.stores(job.dataset)
    load_job(
        spark,
        job,
        stores,
        SANDBOX_RUN,
        landing=Landing(sandbox.snapshot.landing_files, [job]),
    )
    return stores.raw.read_columns(INSURANCE_COLUMNS).select(
        *RECORD_ORIGIN_COLUMNS, *INSURANCE_COLUMNS
    )


def ingest_large_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load scans and manifests from CSV, JSON Lines and JSON array files, some of which must be split across tasks."""
    columns = ("shipment_id", "customer_id", "remark", "weight", "shipped_on", "route")

    def load_in_sandbox(job_id: str) -> DataFrame:
        sandbox = Sandbox(spark, sf_dir).restore(ledger=True)
        job = sandbox.job(job_id)
        sandbox.deliver_blocks(sandbox.snapshot.table("bulk_blocks"), [job_id])
        load_job(spark, job, run=SANDBOX_RUN)
        raw = sandbox.raw(job.dataset).read_columns(columns)
        return raw.select(lit(job_id).alias("job_id"), *RECORD_ORIGIN_COLUMNS, *columns)

    return union_all(
        run_concurrently(
            spark,
            [
                partial(load_in_sandbox, job_id)
                for job_id in ("scans_raw", "manifests_raw")
            ],
        )
    )


def ingest_utf16_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load members from UTF-16 CSV files in either byte order."""
    sandbox = Sandbox(spark, sf_dir).restore(ledger=True)
    columns = ("member_id", "name", "city", "remark", "joined_on")
    job = sandbox.job("members_raw")
    sandbox.deliver(sandbox.snapshot.table("utf16_files"), [job.job_id])
    load_job(spark, job, run=SANDBOX_RUN)
    return (
        sandbox.raw(job.dataset)
        .read_columns(columns)
        .select(*RECORD_ORIGIN_COLUMNS, *columns)
    )


def ingest_unknown_layouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load drop zone files with unknown formats and schemas, then unpivot to one row per non-null value."""
    sandbox = Sandbox(spark, sf_dir).restore(landing=["dropzone_raw"], ledger=True)
    job = sandbox.job("dropzone_raw")
    load_job(spark, job, run=SANDBOX_RUN)
    raw = sandbox.raw(job.dataset).read()
    map_args = [
        expr
        for name in source_columns(raw.columns)
        for expr in (lit(name), column(name))
    ]
    unpivoted = raw.select(
        "_source_file_hash",
        "_record_seq",
        explode(create_map(*map_args).cast("map<string,string>")).alias(
            "column_name", "value"
        ),
    ).filter("value is not null")
    snapshot = sandbox.snapshot
    inventory = Landing(snapshot.landing_files, [snapshot.job(job.job_id)]).inventory()
    formats = inventory.groupBy(col("content_hash").alias("_source_file_hash")).agg(
        max_by("detected_format", "uri").alias("detected_format")
    )
    return lookup_join(
        unpivoted, formats, ["_source_file_hash"], "inner", spread_by="_record_seq"
    )


def ingest_typed_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the typed order export into an all-string raw table."""
    sandbox = Sandbox(spark, sf_dir)
    source = sandbox.snapshot.location("order_export")
    stores = sandbox.stores("order_export")
    columns = load_typed_source(spark, "order_export_raw", source, stores, SANDBOX_RUN)
    return stores.raw.read_columns(columns).select(*columns)


def ingest_with_run_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the order job and return its run log in the format that dashboards and repairs read."""
    sandbox = Sandbox(spark, sf_dir)
    job = sandbox.job("orders_raw")
    sandbox.restore(
        landing=[job.job_id], raw=[job.dataset], ledger=True, quarantine=True
    )
    stores = Stores.of(spark, job, run_log_location=sandbox.location("run_log"))
    load_job(spark, job, stores, SANDBOX_RUN)
    return stores.run_log.read().select(
        "run_id", "line_no", "job_id", "event", "file_name"
    )


def split_and_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the insurance rows into five contiguous CSV chunks and reload them into a new raw table."""
    sandbox = Sandbox(spark, sf_dir)
    job = Job(
        job_id="insurance_raw",
        dataset="insurance",
        source_uri=f"{sandbox.root}/landing/insurance_raw/",
        table_name="bronze_insurance",
        table_location=sandbox.location("insurance"),
        csv_delimiter=",",
        csv_multiline=True,
    )
    rows = sandbox.snapshot.raw("medical_insurance")
    write_csv_chunks(
        rows, INSURANCE_COLUMNS, LOAD_ORDER, job.source_uri, "insurance", chunks=5
    )
    load_job(spark, job, run=SANDBOX_RUN)
    reloaded = sandbox.raw(job.dataset).read_columns(INSURANCE_COLUMNS)
    return reloaded.select("_source_file_name", "_record_seq", *INSURANCE_COLUMNS)


def quarantine_malformed_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write malformed records from all pending files to one quarantine table, evaluating each job independently."""
    sandbox = Sandbox(spark, sf_dir)
    job_ids = [job.job_id for job in sandbox.snapshot.jobs]
    sandbox.restore(landing=job_ids)
    landing = FolderLanding(spark, [sandbox.job(job_id) for job_id in job_ids])
    pending = pending_files(landing.inventory(), sandbox.snapshot.ledger).filter(
        "detected_format != 'parquet'"
    )
    malformed = checkpoint(
        quarantine_rows(landing.read(checkpoint(pending)), SANDBOX_RUN).hint(
            "rebalance"
        )
    )
    if not malformed.isEmpty():
        sandbox.quarantine.append(malformed)
    return sandbox.quarantine.read()


def _load_into_existing(
    spark: SparkSession, sf_dir: str, job_id: str, columns: tuple[str, ...]
) -> DataFrame:
    sandbox = Sandbox(spark, sf_dir)
    job = sandbox.job(job_id)
    sandbox.restore(landing=[job_id], raw=[job.dataset], ledger=True, quarantine=True)
    load_job(spark, job, run=SANDBOX_RUN)
    return (
        sandbox.raw(job.dataset)
        .read_columns(columns)
        .select(*columns, *LINEAGE_COLUMNS)
    )


def _load_into_new(
    spark: SparkSession,
    sf_dir: str,
    job_id: str,
    columns: list[str],
    **overrides: object,
) -> DataFrame:
    sandbox = Sandbox(spark, sf_dir)
    job = sandbox.job(job_id, **overrides)
    sandbox.restore(landing=[job_id], ledger=True)
    load_job(spark, job, run=SANDBOX_RUN)
    return (
        sandbox.raw(job.dataset)
        .read_columns(columns)
        .select(*RECORD_ORIGIN_COLUMNS, *columns)
    )


def _find_largest_file(sandbox: Sandbox, job_id: str) -> str:
    """Return the path of the job's largest file relative to its source folder, or an empty string if it has none."""
    job = sandbox.snapshot.job(job_id)
    files = sandbox.snapshot.landing_files.filter(matches_any_job([job], "uri"))
    (uri,) = files.selectExpr("max(struct(length(content), uri)).uri").collect()[0]
    return (uri or "").removeprefix(job.source_folder)
