"""Shared DuckDB CTEs that define the loader's core concepts over snapshot tables, used by the reference queries."""

DATASETS = ("customers", "orders", "medical_insurance")

COMMON_CTES = r"""
WITH RECURSIVE
files AS (
    SELECT uri, modified_at, content, split_part(uri, '/', -1) AS file_name,
           left(file_name, 1) IN ('.', '_') AS is_hidden,
           sha256(content) AS content_hash, octet_length(content) AS size_bytes,
           CASE WHEN regexp_matches(lower(file_name), '.\.(csv|tsv)$') THEN 'csv'
                WHEN regexp_matches(lower(file_name), '.\.(json|jsonl|ndjson)$') THEN 'json'
                WHEN regexp_matches(lower(file_name), '.\.(parquet|pq)$') THEN 'parquet' END AS by_extension,
           CASE WHEN content[1:4] = 'PAR1'::BLOB THEN 'parquet'
                WHEN regexp_matches(hex(content[1:4]), '^(09|0A|0B|0C|0D|20)*(5B|7B)') THEN 'json'
                ELSE 'csv' END AS by_magic
    FROM landing_files
),
job_files AS (
    SELECT job.job_id, job.dataset, lower(trim(job.source_format)) AS by_override, files.*
    FROM files JOIN ingest_jobs job ON starts_with(uri, source_uri)
    WHERE NOT is_hidden AND CASE
        WHEN regexp_matches(uri, '^(abfss|s3a|gs):') THEN file_name GLOB source_pattern
        WHEN contains(source_pattern, '**') THEN true
        ELSE uri = source_uri || file_name AND file_name GLOB source_pattern END
),
load_entries AS (SELECT * FROM file_ledger WHERE status = 'bronze_loaded'),
loaded AS (SELECT DISTINCT content_hash FROM load_entries),
pending AS (
    SELECT * FROM job_files WHERE content_hash NOT IN (FROM loaded)
    QUALIFY uri = max(uri) OVER (PARTITION BY job_id, content_hash)
),
raw_rows AS (
    SELECT 'customers' AS dataset, COLUMNS('^_') FROM raw_customers
    UNION ALL BY NAME SELECT 'orders' AS dataset, COLUMNS('^_') FROM raw_orders
    UNION ALL BY NAME SELECT 'medical_insurance' AS dataset, COLUMNS('^_') FROM raw_medical_insurance
),
stored_rows AS (
    SELECT *, split_part(_batch_id, '__', 1) AS job_id
    FROM (SELECT true AS is_raw, * FROM raw_rows UNION ALL BY NAME SELECT false AS is_raw, * FROM quarantine)
)
"""
