"""List landing files, detect their formats, and summarise file sizes and duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    map_from_arrays,
    min_by,
    percentile_approx,
    struct,
    when,
)

from landfall.config import Job
from landfall.functions.files import (
    file_name,
    format_by_extension,
    format_by_magic,
    storage_scheme,
)
from landfall.functions.jobs import matches_any_job, matching_job_ids
from landfall.sources import describe_files

# The relative rank error of the approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def list_files(inventory: DataFrame) -> DataFrame:
    """List each job's files with storage scheme, name, content hash and size."""
    scheme = storage_scheme("uri").alias("scheme")
    return inventory.select(
        "job_id", "uri", scheme, "file_name", "content_hash", "size_bytes"
    )


def detect_formats(files: DataFrame, jobs: Sequence[Job]) -> DataFrame:
    """Detect each file's format and report the method used: ``override``, ``extension`` or ``magic``.

    Files that match no job are included. If several jobs override a file's format, the lowest job id takes precedence.
    """
    override_jobs = sorted(
        (job for job in jobs if job.forced_format is not None),
        key=lambda job: job.job_id,
    )
    overrides = [
        when(matches_any_job([job], "uri"), job.forced_format) for job in override_jobs
    ]
    return files.select(
        "uri",
        coalesce(*overrides, lit(None)).alias("by_override"),
        format_by_extension(file_name("uri")).alias("by_extension"),
        format_by_magic("content").alias("by_magic"),
    ).selectExpr(
        "uri",
        "coalesce(by_override, by_extension, by_magic) as detected_format",
        "nvl2(by_override, 'override', nvl2(by_extension, 'extension', 'magic')) as decided_by",
    )


def find_duplicate_contents(files: DataFrame, jobs: Sequence[Job]) -> DataFrame:
    """Find duplicate files by content hash, with the number of matching jobs and the bytes wasted on extra copies."""
    return (
        describe_files(files)
        .withColumn("job_ids", matching_job_ids(jobs, "uri"))
        .groupBy("content_hash", "size_bytes")
        .agg(
            count("*").alias("copies"),
            count_distinct("file_name").alias("names"),
            expr("bigint(size(array_distinct(flatten(collect_set(job_ids))))) as jobs"),
            min_by("uri", struct("modified_at", "uri")).alias("first_uri"),
        )
        .filter("copies > 1")
        .withColumn("wasted_bytes", expr("size_bytes * (copies - 1)"))
        .drop("size_bytes")
    )


def compute_size_quantiles(
    inventory: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute the exact file count and approximate file size percentiles for each job.

    The sizes are rebalanced into full partitions first. Otherwise a single task per job would have to
    merge one quantile sketch for every task in the full file scan.
    """
    sizes = percentile_approx(
        "size_bytes",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    size_by_percentile = explode(
        map_from_arrays(lit(list(percentiles)), "sizes")
    ).alias("percent", "size_bytes")
    return (
        inventory.select("job_id", "size_bytes")
        .hint("rebalance")
        .groupBy("job_id")
        .agg(count("*").alias("files"), sizes.alias("sizes"))
        .select("job_id", "files", size_by_percentile)
        .select("job_id", "percent", "files", "size_bytes")
    )
