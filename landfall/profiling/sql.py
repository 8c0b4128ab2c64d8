"""DuckDB reference SQL for testing the exact column profile."""

from landfall.snapshot.sql import DATASETS

# Add a dummy row, excluded from the counts, so that columns of empty tables are still profiled.
_ALL_VALUES = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, column_name, value, trim(value, ' ') AS stripped, counts
        FROM (SELECT COLUMNS('^[^_]'), true AS counts FROM raw_{dataset} UNION ALL BY NAME SELECT NULL AS counts)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (counts)))"""
    for dataset in DATASETS
)

COLUMN_PROFILES = rf"""
SELECT * EXCLUDE (filled),
       CASE WHEN filled = 0 THEN 'string' WHEN 100 * integer_values >= 95 * filled THEN 'integer'
            WHEN 100 * (integer_values + decimal_values) >= 95 * filled THEN 'decimal'
            ELSE 'string' END AS suggested_type
FROM (SELECT dataset, column_name, count(counts) - count(value) AS null_values,
             count(DISTINCT value) AS distinct_values, max(length(value)) AS max_length,
             count(*) FILTER (stripped = '') AS blank_values,
             count(*) FILTER (regexp_full_match(stripped, '-?[0-9]+')) AS integer_values,
             count(*) FILTER (regexp_full_match(stripped, '-?[0-9]+\.[0-9]+')) AS decimal_values,
             count(*) FILTER (stripped <> '') AS filled
      FROM ({_ALL_VALUES}) GROUP BY ALL)
"""
