"""Maintenance operations modify only the affected data, are idempotent, and can be retried after an interruption.

The customer data and quarantined records are synthetic.
"""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, lit, sequence, sha2

from landfall.functions.text import quoted
from landfall.ingest import Run
from landfall.maintenance.compaction import (
    compact_date_partitions,
    list_data_file_sizes,
)
from landfall.maintenance.erasure import erase_customers_by_domain
from landfall.maintenance.ledger import deduplicate_ledger
from landfall.refine.customers import (
    get_current_customers_table,
    upsert_month,
    get_rejected_customers_table,
)
from landfall.refine.sql import CURRENT_CUSTOMERS
from landfall.runtime import checkpoint
from landfall.snapshot import Snapshot
from landfall.storage import Table
from landfall.storage.filesystem import FileSystem
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.site import (
    IngestionHarness,
    Stopped,
    list_files_by_partition,
    create_df,
    stopping,
)


def test_interrupted_ledger_compaction_loses_no_entries(site):
    site.commit("a", "b")
    site.commit("a")
    with stopping(FileSystem, "move", 2), pytest.raises(Stopped):
        deduplicate_ledger(site.stores.ledger)
    site.commit("c")
    deduplicate_ledger(site.stores.ledger)
    assert (
        site.ledger_names() == ["a", "b", "c"]
        and len(site.stores.ledger.data_files()) == 1
    )


def test_compaction_splits_large_partition_and_skips_compacted_files(spark, site):
    raw_table, target_bytes = site.stores.raw, 500_000
    site.store_rows(("1", "a", "r", 1), ("2", "a", "r", 2))
    large_df = (
        raw_table.read()
        .filter("id = '2'")
        .withColumn("note", explode(sequence(lit(1), lit(20_000))))
    )
    large_df = checkpoint(
        large_df.withColumn("note", sha2(col("note").cast("string"), 256))
    )
    raw_table.append(large_df.coalesce(1))
    large_file = (
        list_data_file_sizes(raw_table)
        .filter(col("size_bytes") > target_bytes)
        .first()
        .uri
    )
    raw_table.append(large_df.repartition(12))
    rows_before = raw_table.read().collect()
    files_before = list_files_by_partition(raw_table)
    assert compact_date_partitions(raw_table, target_bytes) >= 13
    assert_rows(raw_table.read(), rows_before)
    assert (
        list_files_by_partition(raw_table)["2025-01-01"] == files_before["2025-01-01"]
    )
    sizes = [
        row.size_bytes
        for row in list_data_file_sizes(raw_table)
        .filter("_ingestion_date = '2025-01-02'")
        .collect()
    ]
    assert (
        2 < len(sizes) <= -(-sum(sizes) // target_bytes)
        and large_file in raw_table.data_files()
    )
    assert compact_date_partitions(raw_table, target_bytes) == 0


def test_rewrites_preserve_source_columns_with_arbitrary_names(site):
    columns = ["_metadata", "_file", "_rows", "_first", "a.b", "c`d"]
    for value in "123":
        text = ",".join(columns) + "\n" + ",".join(value * 6)
        site.load({"a.csv": text.encode()}, Run(value, datetime(2025, 1, 1)))
    assert compact_date_partitions(site.stores.raw) == 3
    assert (
        site.stores.raw.delete(create_df(site.spark, [("2",)], "_run_id string")).rows
        == 1
    )
    assert_rows(site.raw(*map(quoted, columns)), ["111111", "333333"])


@pytest.mark.parametrize("rewrites", [1, 2])
def test_retried_erasure_matches_same_customers_and_leaves_no_copies(
    spark, site, rewrites
):
    customers_csv = b"id,email\n7,Kim@GONE.example\n 7 ,kim@new.example\n1,guest@gone.example\n1,\n,x@gone.example\n,\n8,\n"
    site.load({"people.csv": customers_csv + b"9,cut@gone.example,surplus\nkept"})
    (site.folder / "orders").mkdir()
    orders = IngestionHarness(spark, site.folder / "orders")
    orders.load({"orders.csv": b"customer_id,note\n7 ,for kim\n1,\n8,\n07,"})

    def erase() -> None:
        tables = site.stores.raw, orders.stores.raw, site.stores.quarantine
        erase_customers_by_domain(
            *tables,
            "gone.example",
            dispose=site.stores.raw.files.remove_own,
            shared_ids=["1"],
        )

    with stopping(Table, "rewrite", rewrites), pytest.raises(Stopped):
        erase()
    erase()
    assert_rows(site.raw("id"), [("1",), (None,), ("8",)])
    assert_rows(orders.raw("customer_id"), [("1",), ("8",), ("07",)])
    stored_text = str(
        [
            pq.ParquetFile(path).read().to_pylist()
            for path in site.folder.rglob("*.parquet")
        ]
    ).lower()
    assert (
        site.quarantined() == ["kept"]
        and "kim" not in stored_text
        and "gone.example" not in stored_text
    )


def test_monthly_upserts_are_order_independent_and_idempotent(
    spark, awkward_lake, tmp_path
):
    customers_df = Snapshot(spark, awkward_lake).committed("customers")
    current_table = get_current_customers_table(spark, f"{tmp_path}/current")
    rejects_table = get_rejected_customers_table(spark, f"{tmp_path}/rejects")
    for month in (3, 4, 1, 2, 1):
        upsert_month(customers_df, date(2025, month, 1), current_table, rejects_table)
    columns = (
        "customer_id",
        "name",
        "email",
        "city",
        "source_row_uuid",
        "updated_at",
        "first_seen_at",
    )
    assert_matches_sql(
        current_table.read().select(*columns), CURRENT_CUSTOMERS, awkward_lake
    )
    missing_id_df = customers_df.filter("id is null or trim(id) = ''").select(
        "_source_row_uuid"
    )
    assert_rows(
        rejects_table.read().select("_source_row_uuid"), missing_id_df.collect()
    )
