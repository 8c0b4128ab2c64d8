"""Build each customer's current state and change history from append-only raw records."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last_day, lit, nullif, struct, trim, trunc

from landfall.operators.ordered import (
    GroupSubset,
    NearestNonNull,
    row_count,
    split_hot_groups,
)
from landfall.operators.union import union_all
from landfall.runtime import checkpoint
from landfall.schemas import LOAD_ORDER, PARTITION_COLUMN
from landfall.storage import Table

_CURRENT_SCHEMA = (
    "customer_id string, updated_at timestamp_ntz, record_seq bigint, source_row_uuid string, "
    "name string, email string, city string, first_seen_at timestamp_ntz"
)
_REJECTED_SCHEMA = "_source_row_uuid string, id string, name string, email string, city string, month date"


def get_current_customers_table(spark: SparkSession, location: str) -> Table:
    """Return the table holding the most recently loaded record for each customer."""
    return Table(spark, location, _CURRENT_SCHEMA)


def get_rejected_customers_table(spark: SparkSession, location: str) -> Table:
    """Return the table of rows with a null or blank ID, partitioned by ingestion month."""
    return Table(spark, location, _REJECTED_SCHEMA, partition_by="month")


def normalise_customer_id(id_column: str) -> Column:
    """Trim spaces from the ID, returning null if it is blank."""
    return nullif(trim(id_column), lit("")).alias("customer_id")


def upsert_by_month(
    raw_df: DataFrame, current_table: Table, rejected_table: Table
) -> None:
    """Run `upsert_month` for each ingestion month in ``raw_df``."""
    months = raw_df.select(trunc(PARTITION_COLUMN, "month")).distinct()
    for (month,) in sorted(months.collect()):
        upsert_month(raw_df, month, current_table, rejected_table)


def upsert_month(
    raw_df: DataFrame, month: date, current_table: Table, rejected_table: Table
) -> None:
    """Upsert one month of ``raw_df`` into the current customers table, rejecting rows with a null or blank ID.

    Keeps the most recently loaded record across existing and incoming rows. The upsert is therefore
    idempotent and months can be processed in any order. To resume an interrupted upsert, rerun it.
    """
    month_start = lit(month)
    month_df = raw_df.filter(
        col(PARTITION_COLUMN).between(month_start, last_day(month_start))
    )
    month_df = month_df.select("*", normalise_customer_id("id"))
    updates = month_df.filter("customer_id is not null").selectExpr(
        "customer_id",
        "_ingestion_timestamp as updated_at",
        "_record_seq as record_seq",
        "_source_row_uuid as source_row_uuid",
        "name",
        "email",
        "city",
        "_ingestion_timestamp as first_seen_at",
    )
    current_table.merge(
        checkpoint(_get_latest_per_customer(updates)),
        ["customer_id"],
        _get_latest_per_customer,
    )
    rejected_df = month_df.filter("customer_id is null").select(
        "_source_row_uuid", "id", "name", "email", "city"
    )
    with rejected_table.locked():
        rejected_table.overwrite(
            rejected_df.withColumn("month", month_start),
            rejected_table.partition_folders(month),
        )


def build_city_history(raw_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each customer's city, excluding rows without an ID or a city."""
    city_records = raw_df.select(
        normalise_customer_id("id"), "city", *LOAD_ORDER
    ).dropna(subset=["customer_id", "city"])
    return union_all(
        map(_build_city_periods, split_hot_groups(city_records, ["customer_id"]))
    )


def _build_city_periods(customers: GroupSubset) -> DataFrame:
    """Build validity periods in two passes: detect city changes, then close each period at the next change."""
    window_aggs = {
        "previous_city": NearestNonNull(col("city")),
        "rows_after": row_count(later=True),
    }
    changes = customers.with_running(LOAD_ORDER, window_aggs).filter(
        "city is distinct from previous_city"
    )
    window_aggs = {
        "earlier": row_count(),
        "next": NearestNonNull(
            struct("_ingestion_timestamp", "rows_after"), later=True
        ),
    }
    return (
        replace(customers, rows=changes)
        .with_running(LOAD_ORDER, window_aggs)
        .selectExpr(
            "customer_id",
            "earlier + 1 as version_no",
            "city",
            "_ingestion_timestamp as valid_from",
            "next._ingestion_timestamp as valid_to",
            "rows_after - coalesce(next.rows_after, -1) as deliveries",
        )
    )


def _get_latest_per_customer(versions: DataFrame) -> DataFrame:
    latest = F.max(
        struct("updated_at", "record_seq", "source_row_uuid", "name", "email", "city")
    )
    return (
        versions.groupBy("customer_id")
        .agg(latest.alias("latest"), F.min("first_seen_at").alias("first_seen_at"))
        .select("customer_id", "latest.*", "first_seen_at")
    )
