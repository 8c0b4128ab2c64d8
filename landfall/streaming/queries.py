"""Run the streaming jobs against a snapshot, replaying its tables in batches with a restart between batches."""

from pyspark.sql import DataFrame, SparkSession

from landfall.ingest.queries import RECORD_ORIGIN_COLUMNS
from landfall.snapshot import Sandbox
from landfall.snapshot.datasets import INSURANCE_COLUMNS
from landfall.streaming.arrivals import enqueue_new_content, ingest_file_stream
from landfall.streaming.monitors import (
    RUN_STATE_SCHEMA,
    get_corrupt_rate_table,
    get_run_status,
    monitor_corrupt_rate,
    monitor_runs,
)
from landfall.streaming.release import (
    get_release_table,
    release_when_committed,
    read_released_rows,
)
from landfall.streaming.replay import replay


def stream_ingest_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the insurance files as a stream and return the resulting raw table."""
    sandbox = Sandbox(spark, sf_dir).restore(ledger=True)
    job = sandbox.snapshot.job("medical_insurance_raw")
    stores = sandbox.stores(job.dataset)
    replay(
        [sandbox.snapshot.landing_files],
        lambda files_df: ingest_file_stream(files_df, job, stores),
    )
    return stores.raw.read_columns(INSURANCE_COLUMNS).select(
        *RECORD_ORIGIN_COLUMNS, *INSURANCE_COLUMNS
    )


def stream_new_content(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the work queue after enqueuing each content hash that is not yet loaded exactly once."""
    sandbox = Sandbox(spark, sf_dir)
    snapshot = sandbox.snapshot
    queue = sandbox.table("work_queue", "content_hash string, size_bytes bigint")
    replay(
        [snapshot.landing_files],
        lambda files_df: enqueue_new_content(files_df, snapshot.ledger, queue),
    )
    return queue.read()


def stream_committed_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the order rows released to consumers after their source file was committed to the ledger."""
    sandbox = Sandbox(spark, sf_dir)
    columns = (
        "_source_row_uuid",
        "_source_file_hash",
        "_record_seq",
        "order_id",
        "customer_id",
        "status",
        "total",
    )
    orders_df = sandbox.snapshot.raw("orders").select(*columns)
    release_table = get_release_table(orders_df, sandbox.location("order_feed"))
    replay(
        [orders_df, sandbox.snapshot.ledger],
        lambda raw_df, ledger_df: release_when_committed(
            raw_df, ledger_df, release_table
        ),
    )
    return read_released_rows(release_table)


def stream_corrupt_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return raw and quarantined row counts per job and hour, with an alert where more than 5% are malformed."""
    sandbox = Sandbox(spark, sf_dir)
    snapshot = sandbox.snapshot
    rate_table = get_corrupt_rate_table(spark, sandbox.location("corrupt_rates"))
    source_dfs = (snapshot.quarantine, *snapshot.raw_lineage.values())
    lineage_dfs = [df.select("_batch_id", "_ingestion_timestamp") for df in source_dfs]
    replay(
        lineage_dfs,
        lambda quarantine_df, *raw_streams: monitor_corrupt_rate(
            raw_streams, quarantine_df, rate_table
        ),
    )
    return rate_table.read().drop("day")


def stream_run_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the status of every run after streaming the full run log."""
    sandbox = Sandbox(spark, sf_dir)
    state_table = sandbox.table("run_states", RUN_STATE_SCHEMA)
    replay(
        [sandbox.snapshot.run_log.drop("detail")],
        lambda run_log_df: monitor_runs(run_log_df, state_table),
    )
    return get_run_status(state_table)
