"""Schemas of the tables that the loader maintains. All timestamps are ``timestamp_ntz`` in UTC."""

# The ledger status that makes later runs skip a content hash.
LOADED = "bronze_loaded"

LINEAGE_TYPES = {
    "_batch_id": "string",
    "_run_id": "string",
    "_source_file_name": "string",
    "_source_file_hash": "string",
    "_ingestion_timestamp": "timestamp_ntz",
    "_ingestion_date": "date",
    "_record_seq": "bigint",
    "_source_row_uuid": "string",
}
LINEAGE_COLUMNS = tuple(LINEAGE_TYPES)
PARTITION_COLUMN = "_ingestion_date"

# Sort keys that put raw rows in load order; the row id is the final tie-breaker.
LOAD_ORDER = ("_ingestion_timestamp", "_record_seq", "_source_row_uuid")

LINEAGE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in LINEAGE_TYPES.items()
)
LEDGER_SCHEMA = "content_hash string, file_name string, status string, ingestion_timestamp timestamp_ntz"
QUARANTINE_SCHEMA = (
    "_corrupt_record string, _source_file_name string, _source_file_hash string, "
    "_batch_id string, _run_id string, _ingestion_timestamp timestamp_ntz"
)
RUN_LOG_SCHEMA = "run_id string, line_no int, job_id string, logged_at timestamp_ntz, event string, file_name string, detail string"
LANDING_SCHEMA = "uri string, modified_at timestamp_ntz, content binary"
CATALOG_SCHEMA = "uri string, modified_at timestamp_ntz, size_bytes bigint, content_hash string, head binary"
JOBS_SCHEMA = (
    "job_id string, dataset string, source_uri string, source_format string, source_pattern string, "
    "table_name string, table_location string, csv_header boolean, csv_delimiter string, csv_encoding string, "
    "csv_multiline boolean, json_multiline boolean"
)


def source_columns(columns: list[str]) -> list[str]:
    """Return the raw table columns that came from the source files, excluding lineage columns."""
    return [name for name in columns if name not in LINEAGE_TYPES]
