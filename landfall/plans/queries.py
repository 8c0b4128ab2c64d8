"""Load and cleanup plans for a snapshot."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.bloom import FILTER_SCHEMA
from landfall.plans.backlog import summarise_backlog, split_backlog
from landfall.plans.cleanup import MANIFEST_SCHEMA, plan_cleanup, write_manifest
from landfall.plans.contents import pending_files
from landfall.plans.next_run import plan_next_run
from landfall.plans.screening import screen_files, store_ledger_summary
from landfall.runtime import checkpoint
from landfall.snapshot import SNAPSHOT_TIME, Sandbox, Snapshot

LANDING_RETENTION = timedelta(days=14)


def plan_incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether the next run would skip, drop as a duplicate, recover or load each file."""
    snapshot = Snapshot(spark, sf_dir)
    return plan_next_run(
        snapshot.inventory(), snapshot.jobs, snapshot.ledger, snapshot.raw_lineage
    )


def landing_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each job's backlog size, oldest pending time and last finish time."""
    snapshot = Snapshot(spark, sf_dir)
    return summarise_backlog(
        snapshot.inventory(), snapshot.jobs, snapshot.ledger, snapshot.run_log
    )


def plan_backlog_rounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each job's pending files into consecutive runs, each with a budget of a tenth of the pending bytes."""
    snapshot = Snapshot(spark, sf_dir)
    return split_backlog(pending_files(snapshot.inventory(), snapshot.ledger))


def plan_landing_cleanup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each landing file can be archived, and write the eligible files to a manifest."""
    sandbox = Sandbox(spark, sf_dir)
    snapshot = sandbox.snapshot
    target_tables = [*snapshot.raw_lineage.values(), snapshot.quarantine]
    plan = checkpoint(
        plan_cleanup(
            snapshot.landing_files,
            snapshot.ledger,
            target_tables,
            SNAPSHOT_TIME - LANDING_RETENTION,
        )
    )
    write_manifest(plan, sandbox.table("archive_manifest", MANIFEST_SCHEMA))
    return plan


def approx_ledger_membership(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each landing file may already be loaded, using a stored Bloom filter of the ledger."""
    sandbox = Sandbox(spark, sf_dir)
    bloom_table = sandbox.table("ledger_summary", FILTER_SCHEMA)
    store_ledger_summary(sandbox.snapshot.ledger, bloom_table)
    return screen_files(sandbox.snapshot.landing_files, bloom_table)
