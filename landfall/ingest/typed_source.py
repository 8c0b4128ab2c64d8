"""Ingest a typed Parquet table into a raw table in a single scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from landfall.functions.files import file_name, decode_file_uri
from landfall.functions.lineage import Run, ledger_entry_columns, raw_lineage
from landfall.functions.plain_text import plain_text_columns
from landfall.ingest.columns import assign_column_name, wide_projection
from landfall.ingest.recovery import Recovery
from landfall.operators.commits import get_loaded_hashes
from landfall.operators.joins import lookup_join
from landfall.runtime import checkpoint
from landfall.schemas import LINEAGE_COLUMNS
from landfall.sources.folder import select_file_columns, compute_fingerprints
from landfall.sources.pieces import verify_files_unchanged
from landfall.storage import Stores, taking_turn
from landfall.storage.filesystem import literal_path, scan_files


def load_typed_source(
    spark: SparkSession,
    job_id: str,
    location: str,
    stores: Stores,
    run: Run | None = None,
) -> list[str]:
    """Load the Parquet file or folder at ``location`` as strings with lineage, skipping already loaded files.

    Intended for exports whose files share a schema. Rows go straight from Spark's Parquet reader to its
    writer without caching or Python processing. Identical files within the export are parts of one table,
    so they are not deduplicated.

    Returns:
        The names of the source's columns in the raw table.
    """
    run = run or Run()
    source = spark.read.parquet(literal_path(location))
    used_names = {name.lower() for name in (*source.columns, *LINEAGE_COLUMNS)}
    string_columns = {
        assign_column_name(name, used_names): col("texts")[name]
        for name in source.columns
    }
    with taking_turn(stores.ledger):
        loaded_hashes = get_loaded_hashes(stores.ledger.read())
        files = checkpoint(
            _hash_files(spark, location).join(
                loaded_hashes, "content_hash", "left_anti"
            )
        )
        if not files.isEmpty():
            recovery = Recovery(stores.raw, stores.ledger)
            recovery.purge(
                files.selectExpr("content_hash as _source_file_hash").distinct()
            )
            rows = lookup_join(
                _stringify_with_position(source),
                files,
                ["uri"],
                "inner",
                spread_by="record_seq",
            )
            rows = rows.withColumn("job_id", lit(job_id))
            with recovery.writing(run):
                stores.raw.append(
                    rows.select(*wide_projection(string_columns), *raw_lineage(run))
                )
                verify_files_unchanged(
                    files.withColumnRenamed("modified_at", "listed_with")
                )
                stores.ledger.append(
                    files.select(ledger_entry_columns(run)).hint("rebalance")
                )
    return list(string_columns)


def _hash_files(spark: SparkSession, location: str) -> DataFrame:
    files = compute_fingerprints(
        select_file_columns(scan_files(spark, [location], "binaryFile"))
    )
    return files.withColumn("file_name", file_name("uri"))


def _stringify_with_position(source: DataFrame) -> DataFrame:
    metadata = source.metadataColumn("_metadata")
    return source.select(
        struct(*plain_text_columns(source)).alias("texts"),
        decode_file_uri(metadata["file_path"]).alias("uri"),
        metadata["row_index"].alias("record_seq"),
    )
