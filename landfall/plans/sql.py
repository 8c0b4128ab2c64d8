"""DuckDB reference SQL for testing the planning queries."""

from landfall.snapshot.sql import COMMON_CTES

NEXT_RUN_ACTIONS = f"""{COMMON_CTES},
judged AS (
    SELECT job_id, uri, content_hash,
           (SELECT count(*) FROM raw_rows r
            WHERE r.dataset = f.dataset AND r._source_file_hash = f.content_hash) AS stored,
           max(uri) OVER (PARTITION BY job_id, content_hash) AS chosen_uri
    FROM job_files f
)
SELECT job_id, uri, content_hash, action, if(action = 'recover', stored, 0) AS stale_rows
FROM (SELECT *, CASE WHEN content_hash IN (FROM loaded) THEN 'skip' WHEN uri <> chosen_uri THEN 'duplicate'
                     WHEN stored > 0 THEN 'recover' ELSE 'load' END AS action
      FROM judged)
"""

BACKLOG_BY_JOB = f"""{COMMON_CTES},
jobs AS (
    SELECT job_id,
           (SELECT count(*) FROM job_files f WHERE f.job_id = j.job_id) AS files_found,
           (SELECT max(logged_at) FROM run_log l WHERE l.job_id = j.job_id AND event = 'finished') AS last_finished_at
    FROM ingest_jobs j
)
SELECT job_id, files_found, count(uri) AS pending_files, coalesce(sum(size_bytes), 0)::BIGINT AS pending_bytes,
       min(modified_at) AS oldest_pending_at, last_finished_at,
       count(*) FILTER (modified_at < last_finished_at) AS missed_files
FROM jobs LEFT JOIN pending USING (job_id) GROUP BY job_id, files_found, last_finished_at
"""

BOUNDED_RUNS = f"""{COMMON_CTES},
queue AS MATERIALIZED (
    SELECT job_id, uri, size_bytes, row_number() OVER (PARTITION BY job_id ORDER BY modified_at, uri) AS place,
           (sum(size_bytes) OVER (PARTITION BY job_id) + 9) // 10 AS budget
    FROM pending
),
packed(job_id, place, round_no, filled) AS (
    SELECT job_id, place, 1, size_bytes FROM queue WHERE place = 1
    UNION ALL
    SELECT q.job_id, q.place, round_no + (filled + size_bytes > budget)::INT,
           if(filled + size_bytes > budget, size_bytes, filled + size_bytes)
    FROM packed p JOIN queue q ON q.job_id = p.job_id AND q.place = p.place + 1
)
SELECT job_id, uri, size_bytes, round_no, sum(size_bytes) OVER (PARTITION BY job_id, round_no)::BIGINT AS round_bytes
FROM queue JOIN packed USING (job_id, place)
"""

CLEANUP_ACTIONS = f"""{COMMON_CTES}
SELECT uri, content_hash, size_bytes,
       CASE WHEN content_hash NOT IN (FROM loaded) THEN 'keep_unloaded'
            WHEN size_bytes > 0 AND content_hash NOT IN (SELECT _source_file_hash FROM stored_rows)
                THEN 'keep_unverified'
            WHEN content_hash NOT IN (SELECT content_hash FROM load_entries WHERE ingestion_timestamp < '2025-03-18')
                THEN 'keep_recent'
            ELSE 'archive' END AS action
FROM files WHERE NOT is_hidden
"""
