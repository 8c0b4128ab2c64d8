"""Compare every query that can be expressed in SQL against DuckDB."""

import pytest

from landfall.audit import queries as audit
from landfall.audit import sql as audit_sql
from landfall.discovery import queries as discovery
from landfall.discovery import sql as discovery_sql
from landfall.maintenance import queries as maintenance
from landfall.maintenance import sql as maintenance_sql
from landfall.plans import queries as plans
from landfall.plans import sql as plans_sql
from landfall.profiling import queries as profiling
from landfall.profiling import sql as profiling_sql
from landfall.refine import queries as refine
from landfall.refine import sql as refine_sql
from landfall.reports import queries as reports
from landfall.reports import sql as reports_sql
from landfall.streaming import queries as streaming
from landfall.streaming import sql as streaming_sql
from tests.support.compare import assert_matches_sql

# These queries use the same execution strategy regardless of input size.
PLAIN_QUERIES = {
    discovery.discover_files: discovery_sql.JOB_FILES,
    discovery.detect_file_formats: discovery_sql.FILE_FORMATS,
    discovery.preflight_file_checks: discovery_sql.FILE_PROBLEMS,
    discovery.duplicate_deliveries: discovery_sql.DUPLICATE_CONTENTS,
    plans.landing_backlog: plans_sql.BACKLOG_BY_JOB,
    reports.raw_table_summary: reports_sql.TABLE_SUMMARY,
    reports.rows_per_file: reports_sql.FILE_VOLUMES,
    reports.load_volume_outliers: reports_sql.VOLUME_ANOMALIES,
    reports.corrupt_rows_trend: reports_sql.DAILY_CORRUPTION_RATE,
    reports.classify_quarantine: reports_sql.CORRUPTION_BY_TYPE,
    reports.ledger_latest_status: reports_sql.LATEST_STATUS,
    reports.run_file_outcomes: reports_sql.RUN_OUTCOMES,
    audit.trace_source_file: audit_sql.FILE_TRACE,
    audit.sample_rows_per_file: audit_sql.SAMPLE_PER_FILE,
    profiling.profile_raw_columns: profiling_sql.COLUMN_PROFILES,
    maintenance.compact_ledger: maintenance_sql.EARLIEST_LEDGER_ENTRIES,
    streaming.stream_new_content: streaming_sql.NEW_CONTENTS,
    streaming.stream_corrupt_rate: streaming_sql.HOURLY_CORRUPT_RATE,
    streaming.stream_run_status: streaming_sql.RUN_STATUS,
}

# On large inputs, these queries salt their joins or split their groups into chunks.
SIZE_AWARE_QUERIES = {
    discovery.file_identity_groups: discovery_sql.IDENTITY_GROUPS,
    plans.plan_incremental_load: plans_sql.NEXT_RUN_ACTIONS,
    plans.plan_backlog_rounds: plans_sql.BOUNDED_RUNS,
    plans.plan_landing_cleanup: plans_sql.CLEANUP_ACTIONS,
    reports.rows_per_batch: reports_sql.BATCH_VOLUMES,
    reports.ingestion_lag: reports_sql.WEEKLY_LAG,
    reports.overlapping_runs: reports_sql.RUN_OVERLAPS,
    reports.failure_recovery_times: reports_sql.FAILURE_RECOVERIES,
    audit.audit_lineage: audit_sql.LINEAGE_VIOLATIONS,
    audit.committed_rows_as_of: audit_sql.ORDERS_AS_OF,
    audit.renumber_records: audit_sql.DENSE_RECORD_NUMBERS,
    audit.resent_file_changes: audit_sql.VERSION_CHANGES,
    audit.repeated_records_across_files: audit_sql.PREVIOUSLY_SEEN_RECORDS,
    maintenance.rebuild_ledger: maintenance_sql.CONFIRMED_LOAD_ENTRIES,
    refine.upsert_current_customers: refine_sql.CURRENT_CUSTOMERS,
    refine.customer_change_history: refine_sql.CITY_HISTORY,
    refine.orders_ahead_of_customers: refine_sql.EARLY_ORDERS,
    refine.type_insurance_rows: refine_sql.TYPED_INSURANCE_ROWS,
    streaming.stream_committed_rows: streaming_sql.COMMITTED_ORDERS,
}

SQL_BY_QUERY = PLAIN_QUERIES | SIZE_AWARE_QUERIES


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, lake, query):
    assert_matches_sql(query(spark, lake), SQL_BY_QUERY[query], lake)


@pytest.mark.parametrize("query", SIZE_AWARE_QUERIES)
def test_query_matches_sql_with_large_input_strategy(
    spark, awkward_lake, as_if_large, query
):
    assert_matches_sql(query(spark, awkward_lake), SQL_BY_QUERY[query], awkward_lake)
