"""Deduplicate the ledger, or rebuild a lost one."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from landfall.operators.joins import lookup_join
from landfall.operators.union import union_all
from landfall.schemas import LOADED
from landfall.storage import Table, taking_turn


def deduplicate_ledger(ledger: Table) -> None:
    """Compact the ledger to one row per hash and status, in few files. Ingestion still skips the same files."""
    with taking_turn(ledger), ledger.locked():
        ledger.overwrite(_get_earliest_entries(ledger.read()))


def restore_entries(
    ledger: Table, stored_dfs: Iterable[DataFrame], run_log: DataFrame
) -> None:
    """Add a load entry for every stored file that the run log confirms as loaded by the run that stored it.

    Rows from crashed runs have no such log event, so their files stay pending. Existing ledger entries
    are preserved.
    """
    join_keys = ["run_id", "file_name"]
    stored_files = union_all(
        df.selectExpr(
            "_run_id as run_id",
            "_source_file_name as file_name",
            "_source_file_hash as content_hash",
        )
        for df in stored_dfs
    )
    load_events = run_log.filter("event = 'loaded'")
    load_times = load_events.groupBy(*join_keys).agg(
        F.min("logged_at").alias("ingestion_timestamp")
    )
    confirmed_files = lookup_join(
        stored_files.distinct(),
        load_times,
        join_keys,
        "inner",
        spread_by="content_hash",
    )
    entries = _get_earliest_entries(confirmed_files.withColumn("status", lit(LOADED)))
    with taking_turn(ledger):
        existing_keys = ledger.read().select("content_hash", "status").distinct()
        ledger.append(
            entries.join(existing_keys, existing_keys.columns, "left_anti").select(
                *entries.columns
            )
        )


def _get_earliest_entries(entries: DataFrame) -> DataFrame:
    """Return the earliest entry per hash and status. Null timestamps sort last; ties go to the smallest file name."""
    earliest = expr(
        "min(struct(ingestion_timestamp is null, ingestion_timestamp, file_name)) as earliest"
    )
    return (
        entries.groupBy("content_hash", "status")
        .agg(earliest)
        .select(
            "content_hash",
            "earliest.file_name",
            "status",
            "earliest.ingestion_timestamp",
        )
    )
