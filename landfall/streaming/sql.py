"""DuckDB reference queries for tests: the expected output of the streaming jobs after all input is processed."""

from landfall.snapshot.sql import COMMON_CTES

NEW_CONTENTS = f"""{COMMON_CTES}
SELECT DISTINCT content_hash, size_bytes FROM files WHERE NOT is_hidden AND content_hash NOT IN (FROM loaded)
"""

COMMITTED_ORDERS = f"""{COMMON_CTES}
SELECT _source_row_uuid, _source_file_hash, _record_seq, order_id, customer_id, status, total
FROM raw_orders WHERE _source_file_hash IN (FROM loaded)
"""

HOURLY_CORRUPT_RATE = f"""{COMMON_CTES}
SELECT job_id, date_trunc('hour', _ingestion_timestamp) AS hour_start, count(*) FILTER (is_raw) AS raw_rows,
       count(*) FILTER (NOT is_raw) AS corrupt_rows, 20 * corrupt_rows > count(*) AS alert
FROM stored_rows GROUP BY 1, 2
"""

RUN_STATUS = """
SELECT run_id, arg_max(event, line_no) AS last_event, arg_max(logged_at, line_no) AS last_seen_at,
       arg_max(file_name, line_no) FILTER (file_name IS NOT NULL) AS last_file, count(DISTINCT line_no) AS lines_seen,
       max(line_no)::BIGINT - min(line_no) + 1 - lines_seen AS lines_missing,
       NOT bool_or(event IN ('finished', 'failed')) AS is_open
FROM run_log GROUP BY run_id
"""
