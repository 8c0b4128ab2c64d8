"""DuckDB SQL reference implementations of the discovery queries, used by the tests."""

from landfall.snapshot.sql import COMMON_CTES

JOB_FILES = f"""{COMMON_CTES}
SELECT job_id, uri, coalesce(nullif(regexp_extract(uri, '^(abfss|s3a|gs):', 1), ''), 'file') AS scheme,
       file_name, content_hash, size_bytes
FROM job_files
"""

FILE_FORMATS = f"""{COMMON_CTES},
overrides AS (SELECT uri, arg_min(by_override, job_id) AS by_override FROM job_files GROUP BY uri)
SELECT uri, coalesce(by_override, by_extension, by_magic) AS detected_format,
       CASE WHEN by_override IS NOT NULL THEN 'override'
            WHEN by_extension IS NOT NULL THEN 'extension' ELSE 'magic' END AS decided_by
FROM files LEFT JOIN overrides USING (uri)
"""

FILE_PROBLEMS = f"""{COMMON_CTES}
SELECT uri,
       CASE WHEN size_bytes = 0 THEN 'empty'
            WHEN hex(content[1:2]) = '1F8B' THEN 'compressed'
            WHEN hex(content[1:2]) IN ('FFFE', 'FEFF') THEN 'utf16'
            WHEN by_magic = 'parquet' AND (size_bytes < 12 OR content[-4:] <> 'PAR1'::BLOB) THEN 'cut_parquet'
            WHEN by_extension <> by_magic THEN 'wrong_extension'
            WHEN by_magic <> 'parquet' AND try(decode(content)) IS NULL THEN 'not_utf8' END AS problem,
       size_bytes
FROM files WHERE NOT is_hidden AND problem IS NOT NULL
"""

DUPLICATE_CONTENTS = f"""{COMMON_CTES}
SELECT content_hash, count(*) AS copies, count(DISTINCT file_name) AS names,
       (SELECT count(DISTINCT job_id) FROM job_files j WHERE j.content_hash = files.content_hash) AS jobs,
       first(uri ORDER BY modified_at, uri) AS first_uri, min(size_bytes) * (count(*) - 1) AS wasted_bytes
FROM files GROUP BY content_hash HAVING count(*) > 1
"""

IDENTITY_GROUPS = f"""{COMMON_CTES},
pairs AS (
    FROM (SELECT file_name, content_hash FROM file_ledger
          UNION SELECT file_name, content_hash FROM files WHERE NOT is_hidden)
    WHERE content_hash <> sha256('')
),
reached(content_hash, origin) AS (
    SELECT content_hash, content_hash FROM pairs
    UNION
    SELECT b.content_hash, origin
    FROM reached JOIN pairs a USING (content_hash) JOIN pairs b ON a.file_name = b.file_name
    WHERE origin < b.content_hash
),
members AS (SELECT content_hash, min(origin) AS group_hash FROM reached GROUP BY content_hash),
sizes AS (
    SELECT group_hash, count(DISTINCT content_hash) AS group_hashes, count(DISTINCT file_name) AS group_names
    FROM members JOIN pairs USING (content_hash) GROUP BY group_hash
)
SELECT content_hash, group_hash, group_hashes, group_names FROM members JOIN sizes USING (group_hash)
"""
