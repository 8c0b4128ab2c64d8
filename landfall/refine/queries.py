"""Queries that build refined tables from a snapshot's committed raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, substring

from landfall.ingest import load_job
from landfall.ingest.queries import SANDBOX_RUN
from landfall.operators.commits import filter_committed_rows
from landfall.refine.charges import predict_charges
from landfall.refine.customers import (
    build_city_history,
    get_current_customers_table,
    upsert_by_month,
    get_rejected_customers_table,
)
from landfall.refine.insurance import (
    REJECTED_SCHEMA,
    TYPED_SCHEMA,
    publish_typed,
    cast_valid_columns,
)
from landfall.refine.order_totals import (
    TOTALED_COLUMNS,
    get_latest_orders_table,
    get_order_totals_table,
    refresh_totals,
)
from landfall.refine.orders import find_early_arriving_orders, explode_order_items
from landfall.snapshot import Sandbox, Snapshot


def upsert_current_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each month of committed rows and return the current record for each customer."""
    sandbox = Sandbox(spark, sf_dir)
    current_table = get_current_customers_table(
        spark, sandbox.location("current_customers")
    )
    rejected_table = get_rejected_customers_table(
        spark, sandbox.location("rejected_customers")
    )
    upsert_by_month(
        sandbox.snapshot.committed("customers"), current_table, rejected_table
    )
    return current_table.read().select(
        "customer_id",
        "name",
        "email",
        "city",
        "source_row_uuid",
        "updated_at",
        "first_seen_at",
    )


def customer_change_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each customer's city."""
    return build_city_history(Snapshot(spark, sf_dir).committed("customers"))


def type_insurance_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write committed insurance rows to the typed and rejected tables, then read both back with target types."""
    sandbox = Sandbox(spark, sf_dir)
    typed_table = sandbox.table("typed_insurance", TYPED_SCHEMA)
    rejected_table = sandbox.table("rejected_insurance", REJECTED_SCHEMA)
    publish_typed(
        sandbox.snapshot.committed("medical_insurance"), typed_table, rejected_table
    )
    rejected_df = rejected_table.read().select(
        "_source_row_uuid", *cast_valid_columns(), "faulty_columns"
    )
    combined_df = (
        typed_table.read()
        .withColumn("faulty_columns", lit(""))
        .unionByName(rejected_df)
    )
    return combined_df.withColumn("is_valid", expr("faulty_columns = ''"))


def flatten_order_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten committed orders into one typed row per item."""
    return explode_order_items(Snapshot(spark, sf_dir).committed("orders"))


def orders_ahead_of_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find customers whose orders were loaded before their customer record or have no matching record."""
    snapshot = Snapshot(spark, sf_dir)
    return find_early_arriving_orders(
        snapshot.committed("orders"), snapshot.committed("customers")
    )


def refresh_daily_order_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill order totals per day and status, then load the new files and refresh the totals incrementally."""
    sandbox = Sandbox(spark, sf_dir)
    job = sandbox.job("orders_raw")
    raw_table = sandbox.restore(
        landing=[job.job_id], raw=[job.dataset], ledger=True, quarantine=True
    ).raw(job.dataset)
    latest_table = get_latest_orders_table(spark, sandbox.location("latest_orders"))
    totals_table = get_order_totals_table(spark, sandbox.location("order_totals"))
    refresh_totals(
        filter_committed_rows(
            raw_table.read_columns(TOTALED_COLUMNS), sandbox.ledger.read()
        ),
        latest_table,
        totals_table,
    )
    load_job(spark, job, run=SANDBOX_RUN)
    new_rows = raw_table.read_columns(
        TOTALED_COLUMNS, raw_table.partition_folders(SANDBOX_RUN.ingestion_date)
    )
    refresh_totals(
        filter_committed_rows(new_rows, sandbox.ledger.read()),
        latest_table,
        totals_table,
    )
    return totals_table.read().drop("_group")


def predict_insurance_charges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict charges for rows without an amount and for a holdout set used for evaluation."""
    is_holdout = substring("_source_row_uuid", 1, 1).isin("0", "1", "2")
    return predict_charges(Snapshot(spark, sf_dir).raw("medical_insurance"), is_holdout)
