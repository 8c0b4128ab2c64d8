"""Discovery queries over a snapshot's landing storage."""

from pyspark.sql import DataFrame, SparkSession

from landfall.discovery.identity import find_identity_groups
from landfall.discovery.inventory import (
    detect_formats,
    list_files,
    find_duplicate_contents,
    compute_size_quantiles,
)
from landfall.discovery.preflight import find_file_problems
from landfall.discovery.reader_options import infer_options
from landfall.discovery.routing import suggest_jobs
from landfall.functions.jobs import matches_any_job
from landfall.snapshot import Snapshot


def discover_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each job's files with storage scheme, name, content hash and size."""
    return list_files(Snapshot(spark, sf_dir).inventory())


def detect_file_formats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect each landing file's format by job override, then extension, then magic bytes."""
    snapshot = Snapshot(spark, sf_dir)
    return detect_formats(snapshot.landing_files, snapshot.jobs)


def preflight_file_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find landing files that would fail a job or load as corrupt data."""
    return find_file_problems(Snapshot(spark, sf_dir).landing_files)


def duplicate_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find content delivered more than once and report the storage wasted on duplicates."""
    snapshot = Snapshot(spark, sf_dir)
    return find_duplicate_contents(snapshot.landing_files, snapshot.jobs)


def approx_file_size_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate file size quantiles for each job."""
    return compute_size_quantiles(Snapshot(spark, sf_dir).inventory())


def file_identity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group content hashes that belong to the same logical file across renames and redeliveries."""
    snapshot = Snapshot(spark, sf_dir)
    return find_identity_groups(snapshot.landing_files, snapshot.ledger)


def infer_reader_options(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer reader options for files that match no job."""
    snapshot = Snapshot(spark, sf_dir)
    return infer_options(
        snapshot.landing_files.filter(~matches_any_job(snapshot.jobs, "uri"))
    )


def route_unclaimed_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest a job for each unmatched file, and for a holdout set used to evaluate the suggestions."""
    snapshot = Snapshot(spark, sf_dir)
    return suggest_jobs(snapshot.landing_files, snapshot.jobs)
