"""Profiling queries over a snapshot's raw tables and landing files."""

from pyspark.sql import DataFrame, SparkSession

from landfall.profiling.columns import profile_columns
from landfall.profiling.layouts import (
    detect_schema_drift,
    profile_csv_headers,
    profile_json_structure,
)
from landfall.profiling.sketches import (
    SKETCH_SCHEMA,
    estimate_distinct_counts,
    find_frequent_values,
    build_monthly_sketches,
)
from landfall.snapshot import Sandbox, Snapshot
from landfall.sources import Landing


def profile_raw_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each source column and suggest a downstream data type."""
    return profile_columns(Snapshot(spark, sf_dir).raw_tables)


def approx_distinct_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate monthly and overall distinct counts for each source column from stored sketches."""
    sandbox = Sandbox(spark, sf_dir)
    sketch_table = sandbox.table("column_sketches", SKETCH_SCHEMA)
    sketch_table.append(build_monthly_sketches(sandbox.snapshot.raw_tables))
    return estimate_distinct_counts(sketch_table.read())


def approx_frequent_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find frequent values and file hashes per raw table to reveal placeholders, default accounts and other skew."""
    return find_frequent_values(Snapshot(spark, sf_dir).raw_tables)


def csv_header_signatures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct CSV headers in each job's landing files."""
    snapshot = Snapshot(spark, sf_dir)
    return profile_csv_headers(snapshot.landing_files, snapshot.jobs)


def json_path_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the paths and types in JSON landing files at every nesting level."""
    snapshot = Snapshot(spark, sf_dir)
    return profile_json_structure(snapshot.landing_files, snapshot.jobs)


def schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the columns in pending files with the raw table schemas."""
    snapshot = Snapshot(spark, sf_dir)
    return detect_schema_drift(
        Landing(snapshot.landing_files, snapshot.established_jobs),
        snapshot.ledger,
        snapshot.raw_tables,
    )
