"""Dashboard metrics for a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from landfall.reports.ledger import get_latest_status, compute_weekly_lag
from landfall.reports.malformed import (
    compute_daily_corruption_rate,
    count_corruption_by_type,
)
from landfall.reports.runs import (
    find_failure_recoveries,
    summarise_runs,
    find_overlapping_runs,
)
from landfall.reports.volumes import (
    compute_batch_volumes,
    compute_file_volumes,
    summarise_tables,
    detect_volume_anomalies,
)
from landfall.snapshot import Snapshot


def raw_table_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise the size, columns and ingestion time range of each raw table."""
    return summarise_tables(Snapshot(spark, sf_dir).raw_tables)


def rows_per_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each source file's stored row count and its share of the table."""
    return compute_file_volumes(Snapshot(spark, sf_dir).raw_lineage)


def rows_per_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row and file counts per batch, with each raw table's growth over time."""
    return compute_batch_volumes(Snapshot(spark, sf_dir).raw_lineage)


def load_volume_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find days with unusually high or low ingestion volume for each raw table."""
    return detect_volume_anomalies(Snapshot(spark, sf_dir).raw_lineage)


def corrupt_rows_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count, rate and rolling seven-day rate of quarantined records per job and day."""
    snapshot = Snapshot(spark, sf_dir)
    return compute_daily_corruption_rate(
        snapshot.raw_lineage.values(), snapshot.quarantine
    )


def classify_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count quarantined records by corruption type to show upstream producers what to fix."""
    return count_corruption_by_type(Snapshot(spark, sf_dir).quarantine)


def ledger_latest_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest ledger status of each file and whether runs would skip it."""
    return get_latest_status(Snapshot(spark, sf_dir).ledger)


def ingestion_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the lag between file arrival and ingestion, per job and week."""
    snapshot = Snapshot(spark, sf_dir)
    return compute_weekly_lag(snapshot.inventory(), snapshot.ledger)


def run_file_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's outcome and its counts of loaded, skipped and recovered files."""
    return summarise_runs(Snapshot(spark, sf_dir).run_log)


def overlapping_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find concurrent runs of the same job."""
    return find_overlapping_runs(Snapshot(spark, sf_dir).run_log)


def failure_recovery_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each logged failure, return when the job next completed and when the failed file was loaded."""
    return find_failure_recoveries(Snapshot(spark, sf_dir).run_log)
