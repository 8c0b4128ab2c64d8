"""DuckDB reference SQL that defines the expected results of the dashboard queries in tests."""

from landfall.snapshot.sql import DATASETS, COMMON_CTES

TABLE_SUMMARY = "UNION ALL".join(f"""
    SELECT '{dataset}' AS dataset, count(*) AS total_rows, count(DISTINCT _source_file_hash) AS files,
           count(DISTINCT _run_id) AS runs, count(DISTINCT _ingestion_date) AS dates,
           min(_ingestion_timestamp) AS first_loaded_at, max(_ingestion_timestamp) AS last_loaded_at,
           (SELECT string_agg(column_name, ',' ORDER BY column_name) FROM (DESCRIBE raw_{dataset})
            WHERE NOT starts_with(column_name, '_')) AS source_columns
    FROM raw_{dataset}
    """ for dataset in DATASETS)

FILE_VOLUMES = f"""{COMMON_CTES}
SELECT dataset, _source_file_hash AS content_hash, min(_source_file_name) AS file_name, count(*) AS raw_rows,
       count(DISTINCT _run_id) AS runs, min(_ingestion_timestamp) AS first_loaded_at,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS table_share
FROM raw_rows GROUP BY dataset, _source_file_hash
"""

BATCH_VOLUMES = f"""{COMMON_CTES}
SELECT *, sum(batch_rows) OVER (PARTITION BY dataset ORDER BY batch_at, _batch_id)::BIGINT AS running_rows
FROM (SELECT dataset, _batch_id, min(_ingestion_timestamp) AS batch_at,
             count(DISTINCT _source_file_hash) AS files, count(*) AS batch_rows
      FROM raw_rows GROUP BY ALL)
"""

VOLUME_ANOMALIES = f"""{COMMON_CTES},
days AS (SELECT dataset, _ingestion_date, count(*) AS day_rows FROM raw_rows GROUP BY ALL),
compared AS (
    SELECT *, CASE WHEN count(*) OVER history >= 3 THEN median(day_rows) OVER history END AS usual_rows
    FROM days
    WINDOW history AS (PARTITION BY dataset ORDER BY _ingestion_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN usual_rows IS NULL THEN 'unknown' WHEN day_rows > 3 * usual_rows THEN 'high'
               WHEN 3 * day_rows < usual_rows THEN 'low' ELSE 'normal' END AS verdict
FROM compared
"""

DAILY_CORRUPTION_RATE = f"""{COMMON_CTES},
days AS (
    SELECT job_id, _ingestion_timestamp::DATE AS load_day,
           count(*) FILTER (is_raw) AS raw_rows, count(*) FILTER (NOT is_raw) AS corrupt_rows
    FROM stored_rows GROUP BY ALL
)
SELECT *, corrupt_rows / (raw_rows + corrupt_rows) AS corrupt_share,
       sum(corrupt_rows) OVER week / sum(raw_rows + corrupt_rows) OVER week AS corrupt_share_7d
FROM days WINDOW week AS (PARTITION BY job_id ORDER BY load_day RANGE INTERVAL 6 DAYS PRECEDING)
"""

CORRUPTION_BY_TYPE = rf"""{COMMON_CTES},
classified AS (
    SELECT job_id, _corrupt_record, _source_file_hash,
           CASE WHEN regexp_matches(_corrupt_record, '^[ \t\r\n]*[{{\[]') THEN 'broken_json'
                WHEN contains(_corrupt_record, '{{') THEN 'prefixed_json'
                WHEN regexp_matches(_corrupt_record, '[,;\t|]') THEN 'field_count' ELSE 'stray_text' END AS kind
    FROM stored_rows WHERE NOT is_raw
)
SELECT job_id, kind, count(*) AS records, count(DISTINCT _corrupt_record) AS distinct_texts,
       count(DISTINCT _source_file_hash) AS files,
       first(_source_file_hash ORDER BY in_file DESC, _source_file_hash) AS worst_file_hash
FROM (SELECT *, count(*) OVER (PARTITION BY job_id, kind, _source_file_hash) AS in_file FROM classified)
GROUP BY job_id, kind
"""

LATEST_STATUS = """
SELECT content_hash, status, file_name, ingestion_timestamp AS noted_at, count(*) OVER same_hash AS entries,
       bool_or(status = 'bronze_loaded') OVER same_hash AS is_loaded
FROM file_ledger
WINDOW same_hash AS (PARTITION BY content_hash)
QUALIFY row_number() OVER (same_hash ORDER BY ingestion_timestamp DESC NULLS LAST, status DESC, file_name DESC) = 1
"""

WEEKLY_LAG = f"""{COMMON_CTES},
arrivals AS (
    SELECT job_id, content_hash, min(modified_at) AS arrived_at FROM job_files WHERE size_bytes > 0 GROUP BY ALL
),
loads AS (SELECT content_hash, min(ingestion_timestamp) AS loaded_at FROM load_entries GROUP BY ALL),
weeks AS (
    SELECT job_id, date_trunc('week', loaded_at)::DATE AS week_start, count(*) AS files,
           list_sort(list((epoch_us(loaded_at) - epoch_us(arrived_at)) // 1000000)) AS lags
    FROM arrivals JOIN loads USING (content_hash) WHERE loaded_at >= arrived_at GROUP BY ALL
)
SELECT job_id, week_start, files, lags[(files + 1) // 2] AS median_seconds,
       lags[(95 * files + 99) // 100] AS p95_seconds, lags[files] AS max_seconds
FROM weeks
"""

RUN_OUTCOMES = """
SELECT run_id, min(job_id) AS job_id, min(logged_at) AS started_at, max(logged_at) AS ended_at,
       count(DISTINCT line_no) FILTER (event = 'loaded') AS files_loaded,
       count(DISTINCT line_no) FILTER (event = 'skipped') AS files_skipped,
       count(DISTINCT line_no) FILTER (event = 'recovered') AS files_recovered,
       CASE WHEN bool_or(event = 'failed') THEN 'failed'
            WHEN bool_or(event = 'finished') THEN 'finished' ELSE 'unfinished' END AS outcome
FROM run_log GROUP BY run_id
"""

RUN_OVERLAPS = """
WITH spans AS (
    SELECT run_id, min(job_id) AS job_id, min(logged_at) AS started_at, max(logged_at) AS ended_at
    FROM run_log GROUP BY run_id
)
SELECT one.*, count(*) AS other_runs
FROM spans one JOIN spans other ON one.job_id = other.job_id AND one.run_id != other.run_id
WHERE one.started_at <= other.ended_at AND other.started_at <= one.ended_at
GROUP BY ALL
"""

FAILURE_RECOVERIES = """
SELECT DISTINCT run_id, line_no, job_id, file_name, logged_at AS failed_at, split_part(detail, chr(10), 1) AS reason,
       (SELECT min(logged_at) FROM run_log l
        WHERE l.job_id = f.job_id AND l.event = 'finished' AND l.logged_at > f.logged_at) AS next_finished_at,
       (SELECT min(logged_at) FROM run_log l
        WHERE l.job_id = f.job_id AND l.event = 'loaded' AND l.file_name = f.file_name
          AND l.logged_at > f.logged_at) AS reloaded_at
FROM run_log f WHERE event = 'failed'
"""
