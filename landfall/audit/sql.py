"""DuckDB reference SQL that defines the expected results of the audit queries in tests."""

from landfall.snapshot.sql import COMMON_CTES

PARTIAL_WRITES = f"""{COMMON_CTES}
SELECT dataset, _source_file_hash AS content_hash, count(*) AS raw_rows, count(DISTINCT _run_id) AS runs,
       max(_ingestion_timestamp) AS last_written_at,
       (SELECT count(*) FROM quarantine q WHERE q._source_file_hash = r._source_file_hash) AS quarantine_rows,
       _source_file_hash IN (SELECT f.content_hash FROM files f) AS in_landing
FROM raw_rows r WHERE _source_file_hash NOT IN (FROM loaded) GROUP BY dataset, _source_file_hash
"""

LOADS_WITHOUT_ROWS = f"""{COMMON_CTES}
SELECT content_hash, min(file_name) AS file_name, min(ingestion_timestamp) AS loaded_at,
       content_hash IN (SELECT content_hash FROM files) AS in_landing
FROM load_entries
WHERE content_hash != sha256('') AND content_hash NOT IN (SELECT _source_file_hash FROM stored_rows)
GROUP BY content_hash
"""

LINEAGE_VIOLATIONS = f"""{COMMON_CTES},
checked AS (
    SELECT dataset, _source_row_uuid,
           _batch_id <> dataset || '_raw__' || left(_run_id, 8) AS batch_id,
           NOT regexp_full_match(_source_file_hash, '[0-9a-f]{{64}}') AS hash_form,
           _ingestion_date <> _ingestion_timestamp::DATE AS ingestion_date,
           _record_seq < 0
               OR count(*) OVER (PARTITION BY dataset, _source_file_hash, _run_id, _record_seq) > 1 AS record_seq,
           NOT EXISTS (FROM load_entries
                       WHERE content_hash = _source_file_hash AND file_name = _source_file_name) AS no_ledger_entry
    FROM raw_rows
)
SELECT dataset, _source_row_uuid, rule
FROM checked UNPIVOT (broken FOR rule IN (batch_id, hash_form, ingestion_date, record_seq, no_ledger_entry))
WHERE broken
"""

ORDERS_AS_OF = f"""{COMMON_CTES},
commits AS (SELECT content_hash, min(ingestion_timestamp) AS committed_at FROM load_entries GROUP BY ALL)
SELECT _source_row_uuid, order_id, customer_id, status, total, _source_file_hash, committed_at
FROM raw_orders JOIN commits ON content_hash = _source_file_hash
WHERE _ingestion_timestamp <= '2025-03-15' AND committed_at <= '2025-03-15'
"""

FILE_TRACE = """
SELECT store, _source_file_hash, _batch_id, _ingestion_timestamp, _record_seq, id, name, _corrupt_record
FROM (SELECT 'raw' AS store, * FROM raw_customers UNION ALL BY NAME SELECT 'quarantine' AS store, * FROM quarantine)
WHERE _source_file_name = 'export.csv'
"""

DENSE_RECORD_NUMBERS = """
SELECT _source_row_uuid, _source_file_hash, _run_id,
       row_number() OVER (PARTITION BY _source_file_hash, _run_id ORDER BY _record_seq, _source_row_uuid) - 1
           AS record_no,
       sha256(_source_file_hash || ':' || record_no) AS stable_row_id
FROM raw_medical_insurance
"""

SAMPLE_PER_FILE = """
SELECT _source_row_uuid, _source_file_hash,
       row_number() OVER (PARTITION BY _source_file_hash ORDER BY sha256(_source_row_uuid))::INT AS sample_no,
       count(*) OVER (PARTITION BY _source_file_hash) AS file_rows,
       age, sex, bmi, children, smoker, region, charges
FROM raw_medical_insurance QUALIFY sample_no <= 5
"""

VERSION_CHANGES = f"""{COMMON_CTES},
versions AS (
    SELECT _source_file_name AS file_name, _source_file_hash AS content_hash,
           row_number() OVER (PARTITION BY _source_file_name ORDER BY min(_ingestion_timestamp), _source_file_hash)
               AS version_no,
           list(DISTINCT json_array(id, name, email, city, address, note)::VARCHAR) AS records
    FROM raw_customers WHERE _source_file_hash IN (FROM loaded) GROUP BY _source_file_name, _source_file_hash
),
compared AS (
    SELECT a.*, b.content_hash AS previous_hash, len(b.records) AS before,
           len(list_intersect(a.records, b.records)) AS kept
    FROM versions a JOIN versions b ON a.file_name = b.file_name AND a.version_no = b.version_no + 1
)
SELECT file_name, version_no, content_hash, previous_hash, len(records) - kept AS added, before - kept AS removed, kept
FROM compared
"""

PREVIOUSLY_SEEN_RECORDS = f"""{COMMON_CTES},
traced AS (
    SELECT _source_file_hash AS content_hash, json_array(age, sex, bmi, children, smoker, region, charges) AS record,
           first(_source_file_hash) OVER (PARTITION BY age, sex, bmi, children, smoker, region, charges
                                          ORDER BY _ingestion_timestamp, _record_seq, _source_row_uuid) AS origin
    FROM raw_medical_insurance WHERE _source_file_hash IN (FROM loaded)
),
by_origin AS (
    SELECT content_hash, origin, count(*) AS copies, count(DISTINCT record) AS records FROM traced GROUP BY ALL
)
SELECT content_hash, sum(copies)::BIGINT AS raw_rows, sum(records)::BIGINT AS distinct_records,
       coalesce(sum(records) FILTER (origin <> content_hash), 0)::BIGINT AS seen_before,
       first(origin ORDER BY records DESC, origin) FILTER (origin <> content_hash) AS main_origin
FROM by_origin GROUP BY content_hash
"""
