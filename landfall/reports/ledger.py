"""Ledger reports: latest file status and ingestion lag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, struct

from landfall.functions.times import whole_seconds
from landfall.operators.commits import get_first_loads
from landfall.operators.ordered import RunningSum, with_running
from landfall.runtime import checkpoint
from landfall.schemas import LOADED


def get_latest_status(ledger: DataFrame) -> DataFrame:
    """Return the latest entry per content hash, treating null timestamps as oldest.

    ``is_loaded`` is true if any entry marks the hash as loaded, in which case runs skip it.
    """
    return (
        ledger.groupBy("content_hash")
        .agg(
            F.max(struct("ingestion_timestamp", "status", "file_name")).alias("latest"),
            count("*").alias("entries"),
            bool_or(col("status") == LOADED).alias("is_loaded"),
        )
        .withColumn("noted_at", col("latest.ingestion_timestamp"))
        .select(
            "content_hash",
            "latest.status",
            "latest.file_name",
            "noted_at",
            "entries",
            "is_loaded",
        )
    )


def compute_weekly_lag(inventory: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute the exact median, p95 and maximum lag in seconds from first arrival to first load, per job and week.

    Excludes empty files and content that was already loaded before it arrived for this job.
    """
    group_keys = ["job_id", "week_start"]
    histogram = checkpoint(
        inventory.filter("size_bytes > 0")
        .groupBy("job_id", "content_hash")
        .agg(F.min("modified_at").alias("arrived_at"))
        .join(get_first_loads(ledger), "content_hash")
        .filter("loaded_at >= arrived_at")
        .groupBy(
            "job_id",
            expr("trunc(date(loaded_at), 'week') as week_start"),
            whole_seconds(expr("loaded_at - arrived_at")).alias("seconds"),
        )
        .agg(count("*").alias("ties"))
    )
    window_aggs = {
        "shorter": RunningSum(col("ties")),
        "longer": RunningSum(col("ties"), later=True),
    }
    return (
        with_running(histogram, group_keys, ["seconds"], window_aggs)
        .groupBy(*group_keys)
        .agg(
            F.sum("ties").alias("files"),
            _percentile(50).alias("median_seconds"),
            _percentile(95).alias("p95_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def _percentile(percent: int) -> Column:
    return expr(
        f"min(seconds) filter (where 100 * (shorter + ties) >= {percent} * (shorter + ties + longer))"
    )
