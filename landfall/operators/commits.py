"""Determine the commit status of stored rows from the ledger.

Content is *loaded* once any ledger row has its hash with the status `LOADED`, regardless of file name,
timestamp or later entries. Stored rows of loaded content are *committed*; all others come from runs
that crashed or are still in progress.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit

from landfall.functions.text import quoted
from landfall.operators.joins import lookup_join
from landfall.operators.skew import is_broadcastable
from landfall.schemas import LOADED


def load_entries(ledger: DataFrame) -> DataFrame:
    """Return the ledger rows that mark content as loaded."""
    return ledger.filter(col("status") == LOADED)


def get_loaded_hashes(ledger: DataFrame, output_col: str = "content_hash") -> DataFrame:
    """Return the distinct loaded hashes in a column named ``output_col``."""
    return load_entries(ledger).select(col("content_hash").alias(output_col)).distinct()


def get_first_loads(ledger: DataFrame) -> DataFrame:
    """Return each loaded ``content_hash`` with its earliest load timestamp as ``loaded_at`` (null if it has none)."""
    return (
        load_entries(ledger)
        .groupBy("content_hash")
        .agg(F.min("ingestion_timestamp").alias("loaded_at"))
    )


def with_is_loaded(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``is_loaded`` to a DataFrame that has few rows per ``content_hash``."""
    loaded_hashes = get_loaded_hashes(ledger).withColumn("is_loaded", lit(True))
    return df.join(loaded_hashes, "content_hash", "left").withColumn(
        "is_loaded", isnotnull("is_loaded")
    )


def get_uncommitted_hashes(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the distinct ``_source_file_hash`` values in ``df`` that are not marked as loaded."""
    stored_hashes = df.select("_source_file_hash").distinct()
    return stored_hashes.join(
        get_loaded_hashes(ledger, "_source_file_hash"), "_source_file_hash", "left_anti"
    )


def filter_committed_rows(
    df: DataFrame, ledger: DataFrame, spread_by: str = "_source_row_uuid"
) -> DataFrame:
    """Return the rows whose source file is loaded, avoiding a shuffle of ``df`` where possible.

    A small ledger is broadcast. For a large one, the few uncommitted hashes left by crashed runs are
    computed from the hash column alone, and ``df`` is anti-joined to those instead.
    """
    join_keys = ["_source_file_hash"]
    loaded_hashes = get_loaded_hashes(ledger, *join_keys)
    if is_broadcastable(loaded_hashes):
        committed = df.join(broadcast(loaded_hashes), join_keys, "left_semi")
    else:
        committed = lookup_join(
            df,
            get_uncommitted_hashes(df, ledger),
            join_keys,
            "left_anti",
            spread_by=spread_by,
        )
    return committed.selectExpr(*map(quoted, df.columns))
