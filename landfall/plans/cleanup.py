"""Decide which landing files can be archived. Nothing is moved or deleted here."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, isnull, when

from landfall.functions.times import moment
from landfall.operators.commits import load_entries
from landfall.operators.joins import lookup_join
from landfall.operators.union import union_all
from landfall.runtime import checkpoint
from landfall.sources import visible_files
from landfall.storage import Table

MANIFEST_SCHEMA = "uri string, content_hash string, size_bytes bigint"


def plan_cleanup(
    files: DataFrame,
    ledger: DataFrame,
    target_tables: Iterable[DataFrame],
    loaded_before: datetime,
) -> DataFrame:
    """Assign each visible file an ``action``: ``archive``, or the first matching reason to keep it.

    A file is kept if its content is not loaded (``keep_unloaded``), if it is non-empty but has no
    rows in any of the ``target_tables`` (``keep_unverified``), or if no load entry predates
    ``loaded_before`` (``keep_recent``).
    """
    file_metadata = checkpoint(
        visible_files(files).select("uri", "content_hash", "size_bytes")
    )
    stored_hashes = union_all(
        df.selectExpr("_source_file_hash as content_hash", "true as is_stored")
        for df in target_tables
    )
    load_status = (
        load_entries(ledger)
        .groupBy("content_hash")
        .agg(
            count_if(col("ingestion_timestamp") < moment(loaded_before)).alias(
                "old_entries"
            )
        )
        .join(stored_hashes.distinct(), "content_hash", "left")
    )
    action = (
        when(isnull("old_entries"), "keep_unloaded")
        .when(expr("size_bytes > 0 and is_stored is null"), "keep_unverified")
        .when(expr("old_entries = 0"), "keep_recent")
        .otherwise("archive")
    )
    files_with_status = lookup_join(
        file_metadata, load_status, ["content_hash"], "left", spread_by="uri"
    )
    return files_with_status.select(
        "uri", "content_hash", "size_bytes", action.alias("action")
    )


def write_manifest(plan: DataFrame, manifest: Table) -> None:
    """Overwrite ``manifest`` with the files to archive, for external storage tools to process."""
    manifest.overwrite(plan.filter("action = 'archive'").drop("action"))
