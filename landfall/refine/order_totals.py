"""Incrementally maintain order counts and amounts per day and status as order files are loaded.

Each order is counted once, using its most recently loaded row. An update can change the date or status of
an order of any age, so a separate table tracks the latest version of every order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, substring, to_json, when

from landfall.functions.text import fully_matches
from landfall.runtime import checkpoint
from landfall.storage import Table, locked

# The raw order columns needed to compute the totals.
TOTALED_COLUMNS = ("order_id", "ordered_at", "status", "total")

_LATEST_SCHEMA = (
    "order_id string, loaded_at timestamp_ntz, content_hash string, record_seq bigint, row_id string, "
    "order_date date, status string, total decimal(14,2)"
)
_TOTALS_SCHEMA = "order_date date, status string, orders bigint, unpriced bigint, amount decimal(28,2), _group string"


def get_latest_orders_table(spark: SparkSession, location: str) -> Table:
    """Return the table holding the most recently loaded date, status and total for each order."""
    return Table(spark, location, _LATEST_SCHEMA)


def get_order_totals_table(spark: SparkSession, location: str) -> Table:
    """Return the table of order counts, unpriced order counts and total amounts per ``order_date`` and ``status``."""
    return Table(spark, location, _TOTALS_SCHEMA)


def refresh_totals(raw_df: DataFrame, latest_table: Table, totals_table: Table) -> None:
    """Refresh the totals from newly committed rows. ``raw_df`` may include rows that were already processed.

    Recomputes every group these orders were in or may now be in. Stored totals are never incremented
    and ``latest_table`` is updated last, so an interrupted refresh is safe to retry.
    """
    versions = checkpoint(_parse_order_versions(raw_df))
    with locked(latest_table, totals_table):
        existing_orders = latest_table.read()
        affected_versions = existing_orders.join(
            versions, "order_id", "left_semi"
        ).unionByName(versions)
        affected_groups = checkpoint(affected_versions.select(_group()).distinct())
        current_orders = existing_orders.join(
            versions, "order_id", "left_anti"
        ).unionByName(_get_latest_versions(affected_versions))
        totals_df = current_orders.groupBy("order_date", "status").agg(
            expr("count(*) as orders"),
            expr("count_if(total is null) as unpriced"),
            expr("cast(coalesce(sum(total), 0) as decimal(28,2)) as amount"),
        )
        totals_table.replace(
            affected_groups,
            totals_df.select("*", _group()).join(
                affected_groups, "_group", "left_semi"
            ),
        )
        latest_table.merge(
            versions,
            ["order_id"],
            _get_latest_versions,
            cluster_by=["loaded_at", "order_id"],
        )


def _parse_order_versions(raw_df: DataFrame) -> DataFrame:
    """Parse the date prefix of ``ordered_at`` and the total (up to two decimal places). Invalid values become null."""
    date_prefix = substring("ordered_at", 1, 10)
    is_valid_total = fully_matches("total", r"-?[0-9]{1,12}(\.[0-9]{1,2})?")
    return raw_df.filter("order_id is not null").select(
        "order_id",
        col("_ingestion_timestamp").alias("loaded_at"),
        col("_source_file_hash").alias("content_hash"),
        col("_record_seq").alias("record_seq"),
        col("_source_row_uuid").alias("row_id"),
        when(
            fully_matches(date_prefix, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"),
            date_prefix.try_cast("date"),
        ).alias("order_date"),
        "status",
        when(is_valid_total, col("total").try_cast("decimal(14,2)")).alias("total"),
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest = F.max(
        struct(
            "loaded_at",
            "content_hash",
            "record_seq",
            "row_id",
            "order_date",
            "status",
            "total",
        )
    )
    return (
        versions.groupBy("order_id")
        .agg(latest.alias("last"))
        .select("order_id", "last.*")
    )


def _group() -> Column:
    """Build a non-null composite key from date and status, so groups containing nulls are also replaced."""
    return to_json(struct("order_date", "status")).alias("_group")
