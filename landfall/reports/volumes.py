"""Raw table volumes by table, file, batch and day. Counts include both committed and uncommitted rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    percentile,
    when,
)

from landfall.operators.ordered import RunningSum, with_running
from landfall.operators.union import select_lineage, transform_datasets
from landfall.runtime import checkpoint
from landfall.schemas import source_columns


def summarise_tables(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the size, load time range and source columns of each raw table, including empty tables."""

    def summarise_table(raw_df: DataFrame) -> DataFrame:
        # Three distinct counts expand their input threefold, so pre-aggregate to one row per load.
        loads_df = raw_df.groupBy(
            "_source_file_hash", "_run_id", "_ingestion_date"
        ).agg(
            count("*").alias("load_rows"),
            F.min("_ingestion_timestamp").alias("first_at"),
            F.max("_ingestion_timestamp").alias("last_at"),
        )
        return loads_df.agg(
            expr("coalesce(sum(load_rows), 0) as total_rows"),
            count_distinct("_source_file_hash").alias("files"),
            count_distinct("_run_id").alias("runs"),
            count_distinct("_ingestion_date").alias("dates"),
            F.min("first_at").alias("first_loaded_at"),
            F.max("last_at").alias("last_loaded_at"),
            lit(",".join(sorted(source_columns(raw_df.columns)))).alias(
                "source_columns"
            ),
        )

    return transform_datasets(raw_tables, summarise_table)


def compute_file_volumes(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each source file's stored row count and its share of the table's rows."""
    lineage_df = select_lineage(raw_tables)
    # One row per raw table, so it is safe to broadcast.
    table_sizes_df = lineage_df.groupBy("dataset").agg(count("*").alias("table_rows"))
    return (
        lineage_df.groupBy("dataset", expr("_source_file_hash as content_hash"))
        .agg(
            F.min("_source_file_name").alias("file_name"),
            count("*").alias("raw_rows"),
            count_distinct("_run_id").alias("runs"),
            F.min("_ingestion_timestamp").alias("first_loaded_at"),
        )
        .join(broadcast(table_sizes_df), "dataset")
        .withColumn("table_share", expr("raw_rows / table_rows"))
        .drop("table_rows")
    )


def compute_batch_volumes(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each batch's file and row counts, with the table's cumulative row count as ``running_rows``."""
    batches_df = checkpoint(
        select_lineage(raw_tables)
        .groupBy("dataset", "_batch_id")
        .agg(
            F.min("_ingestion_timestamp").alias("batch_at"),
            count_distinct("_source_file_hash").alias("files"),
            count("*").alias("batch_rows"),
        )
    )
    running_df = with_running(
        batches_df,
        ["dataset"],
        ["batch_at", "_batch_id"],
        {"earlier": RunningSum(col("batch_rows"))},
    )
    return running_df.withColumn("running_rows", expr("earlier + batch_rows")).drop(
        "earlier"
    )


def detect_volume_anomalies(
    raw_tables: Mapping[str, DataFrame],
    factor: float = 3,
    history_days: int = 14,
    min_history_days: int = 3,
) -> DataFrame:
    """Compare each day's row count with the median of the table's previous ``history_days`` days that have rows.

    The ``verdict`` is ``high`` above ``median * factor``, ``low`` below ``median / factor``, and ``unknown``
    with fewer than ``min_history_days`` previous days.
    """
    window = (
        Window.partitionBy("dataset")
        .orderBy("_ingestion_date")
        .rowsBetween(-history_days, -1)
    )
    baseline = when(
        count("*").over(window) >= min_history_days,
        percentile("day_rows", 0.5).over(window),
    )
    verdict = (
        when(isnull("usual_rows"), "unknown")
        .when(col("day_rows") > factor * col("usual_rows"), "high")
        .when(factor * col("day_rows") < col("usual_rows"), "low")
        .otherwise("normal")
    )
    daily_df = (
        select_lineage(raw_tables)
        .groupBy("dataset", "_ingestion_date")
        .agg(count("*").alias("day_rows"))
    )
    return daily_df.withColumn("usual_rows", baseline).withColumn("verdict", verdict)
