"""Erase customers with an email address at a given domain from the customers, orders and quarantine tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, rlike, trim

from landfall.functions.files import escape_regex
from landfall.operators.joins import lookup_join
from landfall.runtime import checkpoint
from landfall.schemas import PARTITION_COLUMN
from landfall.storage import Table, locked

_ROW_ID = "_source_row_uuid"


def erase_customers_by_domain(
    customers: Table,
    orders: Table,
    quarantine: Table,
    domain: str,
    dispose: Callable[[str], None],
    shared_ids: Sequence[str] = (),
) -> None:
    """Delete records that contain an email address at ``domain``, and all rows of customers who ever had one.

    Both committed and uncommitted rows are deleted. The rows that link an id to the domain are deleted
    last, so rerunning an interrupted erasure finds the same customers.

    Args:
        dispose: Called with every folder of replaced or partially written data files, which still hold erased rows.
            This library never deletes stored files, so the erasure is only complete once the caller deletes them.
        shared_ids: Ids used by many people, such as a guest account id. They do not identify a customer.
    """
    with locked(customers, orders, quarantine):
        customers_df = customers.read_columns(["id", "email"]).withColumn(
            "person", trim("id")
        )
        matched_df = customers_df.filter(_mentions_domain("email", domain))
        subject_ids = (
            matched_df.filter(~col("person").isin("", *shared_ids))
            .select("person")
            .distinct()
        )

        def filter_to_subjects(df: DataFrame) -> DataFrame:
            return lookup_join(
                df, subject_ids, ["person"], "left_semi", spread_by=_ROW_ID
            )

        matched_row_ids = _checkpoint_row_ids(matched_df)
        orders_df = orders.read_columns(["customer_id"]).withColumn(
            "person", trim("customer_id")
        )
        _delete_rows(orders, _checkpoint_row_ids(filter_to_subjects(orders_df)))
        _delete_rows(
            customers,
            _checkpoint_row_ids(
                filter_to_subjects(
                    customers_df.filter(~_mentions_domain("email", domain))
                )
            ),
        )
        _delete_rows(customers, matched_row_ids)
        corrupt_records = quarantine.read().select("_corrupt_record")
        quarantine.delete(
            corrupt_records.filter(
                _mentions_domain("_corrupt_record", domain)
            ).distinct()
        )
        for table in (customers, orders, quarantine):
            for folder in table.retired_folders():
                dispose(folder)


def _mentions_domain(column_name: str, domain: str) -> Column:
    """Check whether a column contains ``@domain``. Case is ignored for ASCII letters only, the Java regex default."""
    return coalesce(rlike(column_name, lit(f"(?i)@{escape_regex(domain)}")), lit(False))


def _checkpoint_row_ids(df: DataFrame) -> DataFrame:
    return checkpoint(df.select(_ROW_ID, PARTITION_COLUMN))


def _delete_rows(raw: Table, row_ids: DataFrame) -> None:
    dates = sorted(
        day for (day,) in row_ids.select(PARTITION_COLUMN).distinct().collect()
    )
    raw.delete(row_ids.select(_ROW_ID).distinct(), raw.partition_folders(*dates))
