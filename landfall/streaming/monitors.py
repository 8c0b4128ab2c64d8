"""Live dashboard tables. Spark maintains the running aggregates, and each micro-batch upserts the changed rows.

Upserts write totals rather than increments, so a replayed batch does not double count.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    col,
    create_map,
    expr,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from landfall.functions.times import hour_start
from landfall.reports.malformed import count_rows_by_period
from landfall.runtime import checkpoint
from landfall.storage import Table

_RATE_SCHEMA = "job_id string, hour_start timestamp_ntz, raw_rows bigint, corrupt_rows bigint, alert boolean, day date"
RUN_STATE_SCHEMA = (
    "run_id string, first_line int, last_line struct<line_no int, event string, logged_at timestamp_ntz>, "
    "last_named struct<line_no int, file_name string>, has_ended boolean, lines_by_segment map<bigint, bigint>"
)


def get_corrupt_rate_table(spark: SparkSession, location: str) -> Table:
    """Return the `monitor_corrupt_rate` sink table, partitioned by ``day`` so a batch rewrites only affected days."""
    return Table(spark, location, _RATE_SCHEMA, partition_by="day")


def monitor_corrupt_rate(
    raw_streams: Iterable[DataFrame],
    quarantine_df: DataFrame,
    rate_table: Table,
    alert_percent: int = 5,
) -> DataStreamWriter:
    """Upsert row counts per job and hour into ``rate_table``; ``alert`` flags corrupt rates above ``alert_percent``."""
    hourly_df = count_rows_by_period(
        raw_streams,
        quarantine_df,
        hour_start(col("_ingestion_timestamp")).alias("hour_start"),
    )
    hourly_df = hourly_df.withColumn(
        "alert",
        expr(f"100 * corrupt_rows > {alert_percent} * (raw_rows + corrupt_rows)"),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.withColumn("day", col("hour_start").cast("date"))
        rate_table.merge(
            checkpoint(updates_df), ["job_id", "hour_start"], _get_latest_counts
        )

    return hourly_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def monitor_runs(run_log_df: DataFrame, state_table: Table) -> DataStreamWriter:
    """Maintain one row per run in ``state_table``, tolerating late, duplicate and missing log lines.

    Each run's line numbers are tracked in bitmap segments of 32,768 bits. Setting a bit is idempotent,
    so deduplication needs no extra state, and a very large run is split into many small groups.
    """
    segments_df = run_log_df.groupBy(
        "run_id", bitmap_bucket_number("line_no").alias("segment")
    ).agg(
        F.min("line_no").alias("first_line"),
        expr("max(struct(line_no, event, logged_at)) as last_line"),
        expr(
            "max(if(file_name is null, null, struct(line_no, file_name))) as last_named"
        ),
        expr("bool_or(event in ('finished', 'failed')) as has_ended"),
        bitmap_count(bitmap_construct_agg(bitmap_bit_position("line_no"))).alias(
            "lines"
        ),
    )
    updates_df = segments_df.withColumn(
        "lines_by_segment", create_map("segment", "lines")
    ).drop("segment", "lines")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table.merge(
            checkpoint(batch_df),
            ["run_id"],
            _merge_run_states,
            ["last_line.logged_at", "run_id"],
        )

    return updates_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def get_run_status(state_table: Table) -> DataFrame:
    """Return each run's latest event and file, its seen and missing line counts, and an ``is_open`` flag."""
    lines_seen = expr(
        "aggregate(map_values(lines_by_segment), 0L, (total, lines) -> total + lines)"
    )
    return (
        state_table.read()
        .withColumn("lines_seen", lines_seen)
        .selectExpr(
            "run_id",
            "last_line.event as last_event",
            "last_line.logged_at as last_seen_at",
            "last_named.file_name as last_file",
            "lines_seen",
            "bigint(last_line.line_no) - first_line + 1 - lines_seen as lines_missing",
            "not has_ended as is_open",
        )
    )


def _get_latest_counts(versions: DataFrame) -> DataFrame:
    """Return the latest counts per job and hour. Counts never decrease, so the maximum is the latest."""
    latest_counts = F.max(struct("raw_rows", "corrupt_rows", "alert")).alias("newest")
    group_keys = ("job_id", "hour_start", "day")
    return (
        versions.groupBy(*group_keys).agg(latest_counts).select(*group_keys, "newest.*")
    )


def _merge_run_states(versions: DataFrame) -> DataFrame:
    agg_exprs = [F.min("first_line").alias("first_line")]
    agg_exprs += [
        F.max(name).alias(name) for name in ("last_line", "last_named", "has_ended")
    ]
    return (
        versions.selectExpr("*", "explode(lines_by_segment) as (segment, lines)")
        .groupBy("run_id", "segment")
        .agg(*agg_exprs, F.max("lines").alias("lines"))
        .groupBy("run_id")
        .agg(
            *agg_exprs,
            expr(
                "map_from_entries(collect_list(struct(segment, lines))) as lines_by_segment"
            ),
        )
    )
