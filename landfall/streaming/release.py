"""Release raw rows to consumers once their source file is committed to the ledger.

A stream-stream join would keep every row in state indefinitely and put all rows of a large file in one
partition. Instead, only pending rows are buffered, in a table, and matched with a regular batch join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from landfall.operators.commits import load_entries
from landfall.operators.joins import lookup_join
from landfall.storage import Table

_FILE_HASH_COLUMN = "_source_file_hash"


def get_release_table(raw_df: DataFrame, location: str) -> Table:
    """Return the `release_when_committed` sink table for rows with the schema of ``raw_df``.

    The table is partitioned by ``_state``: ``released`` is the append-only output; ``waiting`` holds
    pending rows; ``loaded`` holds the file hashes whose ledger entry has arrived; and ``done`` holds
    the ID of the last processed batch.
    """
    schema = f"{raw_df.schema.toNullable().toDDL()}, _batch_no bigint, _state string"
    return Table(raw_df.sparkSession, location, schema, partition_by="_state")


def read_released_rows(table: Table) -> DataFrame:
    """Return all rows released so far."""
    return table.read(table.partition_folders("released")).drop("_state", "_batch_no")


def release_when_committed(
    raw_df: DataFrame, ledger_df: DataFrame, table: Table
) -> DataStreamWriter:
    """Release each raw row once both the row and a load entry for its file have arrived, in either order.

    Entries are matched by content hash, not by run, so rows streamed from a crashed run are also released
    when their file is reloaded. With ``stable_row_ids``, consumers can identify them as duplicates.
    """
    entries_df = load_entries(ledger_df).selectExpr(
        f"content_hash as {_FILE_HASH_COLUMN}", "'loaded' as _state"
    )
    incoming_df = raw_df.withColumn("_state", lit("waiting")).unionByName(
        entries_df, allowMissingColumns=True
    )
    return incoming_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: _release_batch(batch_df, batch_id, table)
    )


def _release_batch(batch_df: DataFrame, batch_id: int, table: Table) -> None:
    """Update the output, pending rows and batch ID in one rewrite, so each batch is atomic and idempotent."""
    with table.locked():
        marker_files = table.data_files(table.partition_folders("done"))
        if not table.read(marker_files).filter(col("_batch_no") >= batch_id).isEmpty():
            return
        entries_df = batch_df.filter("_state = 'loaded'").distinct()
        # Rows from crashed runs can stay pending forever, so rewrite only the files matching this batch's entries.
        affected_files = table.find(
            entries_df.select(_FILE_HASH_COLUMN), table.partition_folders("waiting")
        ).files
        # Prior entries can only release rows from this batch, so filter out the rest to avoid shuffling them.
        batch_hashes_df = (
            batch_df.filter("_state = 'waiting'").select(_FILE_HASH_COLUMN).distinct()
        )
        prior_entries_df = table.read(table.partition_folders("loaded"))
        prior_entries_df = lookup_join(
            prior_entries_df,
            batch_hashes_df,
            [_FILE_HASH_COLUMN],
            "left_semi",
            spread_by="_batch_no",
        )
        combined_df = (
            table.read(affected_files)
            .unionByName(prior_entries_df)
            .drop("_batch_no")
            .unionByName(batch_df)
        )
        loaded_df = (
            combined_df.filter("_state = 'loaded'")
            .select(_FILE_HASH_COLUMN, lit("released").alias("_state"))
            .distinct()
        )
        pending_df = combined_df.filter("_state = 'waiting'").drop("_state")
        result_df = (
            lookup_join(
                pending_df,
                loaded_df,
                [_FILE_HASH_COLUMN],
                "left",
                spread_by="_source_row_uuid",
            )
            .withColumn("_state", expr("coalesce(_state, 'waiting')"))
            .unionByName(entries_df)
            .unionByName(
                table.spark.sql("select 'done' as _state"), allowMissingColumns=True
            )
        )
        table.rewrite(
            [*affected_files, *marker_files],
            result_df.withColumn("_batch_no", lit(batch_id).cast("bigint")),
        )
