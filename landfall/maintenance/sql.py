"""Expected results of the maintenance jobs, written in DuckDB SQL for the tests."""

from landfall.snapshot.sql import COMMON_CTES

COMMITTED_INSURANCE_ROWS = f"""{COMMON_CTES}
SELECT age, sex, bmi, children, smoker, region, charges, _batch_id, _run_id, _source_file_name, _source_file_hash,
       _ingestion_timestamp, _ingestion_date, _record_seq, _source_row_uuid
FROM raw_medical_insurance WHERE _source_file_hash IN (FROM loaded)
"""

LATEST_CUSTOMER_LOADS = f"""{COMMON_CTES}
SELECT _source_row_uuid, _source_file_hash, _run_id, _record_seq, _ingestion_date, id, name
FROM (SELECT *, first(_run_id) OVER (PARTITION BY _source_file_hash ORDER BY _ingestion_timestamp DESC, _run_id DESC)
                    AS latest_run
      FROM raw_customers)
WHERE _run_id = latest_run OR _source_file_hash NOT IN (FROM loaded)
"""

ROLLED_BACK_ROWS = f"""{COMMON_CTES},
unfinished AS (SELECT run_id FROM run_log EXCEPT SELECT run_id FROM run_log WHERE event = 'finished'),
losses AS (
    SELECT _source_file_hash AS content_hash, count(*) FILTER (undone AND is_raw) AS raw_removed,
           count(*) FILTER (undone AND NOT is_raw) AS quarantine_removed, count(*) FILTER (NOT undone) AS rows_left
    FROM (SELECT *, _run_id IN (FROM unfinished) AS undone FROM stored_rows) GROUP BY 1 HAVING bool_or(undone)
)
SELECT content_hash, raw_removed, quarantine_removed,
       (SELECT count(*) FROM load_entries e WHERE e.content_hash = l.content_hash AND rows_left = 0) AS ledger_removed,
       rows_left
FROM losses l
"""

CONFIRMED_LOAD_ENTRIES = f"""{COMMON_CTES}
SELECT _source_file_hash AS content_hash, first(file_name ORDER BY logged_at, file_name) AS file_name,
       'bronze_loaded' AS status, min(logged_at) AS ingestion_timestamp
FROM stored_rows JOIN run_log ON run_id = _run_id AND file_name = _source_file_name AND event = 'loaded'
GROUP BY _source_file_hash
"""

EARLIEST_LEDGER_ENTRIES = """
SELECT content_hash, status, file_name, ingestion_timestamp FROM file_ledger
QUALIFY row_number() OVER (PARTITION BY content_hash, status ORDER BY ingestion_timestamp NULLS LAST, file_name) = 1
"""

LIVE_AND_ARCHIVED_ROWS = f"""{COMMON_CTES}
SELECT dataset, _ingestion_date, count(*) FILTER (_ingestion_date >= '2025-01-31') AS live_rows,
       count(*) FILTER (_ingestion_date < '2025-01-31') AS archived_rows
FROM raw_rows GROUP BY dataset, _ingestion_date
"""
