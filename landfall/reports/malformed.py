"""Reports on malformed records: counts, rates and corruption types."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, unix_date, when

from landfall.functions.lineage import extract_job_id
from landfall.operators.union import union_all


def count_rows_by_period(
    raw_tables: Iterable[DataFrame], quarantine: DataFrame, period: Column
) -> DataFrame:
    """Count raw and corrupt rows per job and ``period`` of ``_ingestion_timestamp``, for batch or streaming input."""
    sources = [*((raw_df, False) for raw_df in raw_tables), (quarantine, True)]
    combined_df = union_all(
        df.select(
            "_batch_id", "_ingestion_timestamp", lit(is_corrupt).alias("is_corrupt")
        )
        for df, is_corrupt in sources
    )
    return combined_df.groupBy(extract_job_id().alias("job_id"), period).agg(
        expr("count_if(not is_corrupt) as raw_rows"),
        expr("count_if(is_corrupt) as corrupt_rows"),
    )


def compute_daily_corruption_rate(
    raw_tables: Iterable[DataFrame], quarantine: DataFrame
) -> DataFrame:
    """Compute each job's malformed record rate per day and over a trailing window of seven calendar days."""
    window_7d = (
        Window.partitionBy("job_id").orderBy(unix_date("load_day")).rangeBetween(-6, 0)
    )
    total_rows = expr("raw_rows + corrupt_rows")
    return count_rows_by_period(
        raw_tables, quarantine, expr("date(_ingestion_timestamp) as load_day")
    ).withColumns(
        {
            "corrupt_share": col("corrupt_rows") / total_rows,
            "corrupt_share_7d": F.sum("corrupt_rows").over(window_7d)
            / F.sum(total_rows).over(window_7d),
        }
    )


def count_corruption_by_type(quarantine: DataFrame) -> DataFrame:
    """Count quarantined records per job and corruption type, and identify the file with the most in each group."""
    corrupt_record = col("_corrupt_record")
    corruption_type = (
        when(corrupt_record.rlike(r"\A[ \t\r\n]*+[{\[]"), "broken_json")
        .when(corrupt_record.contains("{"), "prefixed_json")
        .when(corrupt_record.rlike(r"[,;\t|]"), "field_count")
        .otherwise("stray_text")
    )
    group_keys = ["job_id", "kind"]
    classified_df = quarantine.withColumns(
        {"job_id": extract_job_id(), "kind": corruption_type}
    )
    distinct_counts = classified_df.groupBy(*group_keys).agg(
        count_distinct(corrupt_record).alias("distinct_texts")
    )
    file_stats = (
        classified_df.groupBy(*group_keys, "_source_file_hash")
        .agg(count("*").alias("records"))
        .groupBy(*group_keys)
        .agg(
            F.sum("records").alias("records"),
            count("*").alias("files"),
            expr(
                "min_by(_source_file_hash, struct(-records, _source_file_hash)) as worst_file_hash"
            ),
        )
    )
    return file_stats.join(distinct_counts, group_keys).select(
        *group_keys, "records", "distinct_texts", "files", "worst_file_hash"
    )
