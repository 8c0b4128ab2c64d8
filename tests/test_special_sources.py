"""Test large-file loads, UTF-16 loads and order totals against the reference model, plus order edge cases."""

import re
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import date
from decimal import Decimal
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from landfall.ingest.queries import SANDBOX_RUN, ingest_large_files, ingest_utf16_csv
from landfall.refine.order_totals import (
    TOTALED_COLUMNS,
    get_latest_orders_table,
    get_order_totals_table,
    refresh_totals,
)
from landfall.refine.orders import explode_order_items
from landfall.refine.queries import refresh_daily_order_totals
from tests.support.compare import assert_rows
from tests.support.model import File, Lake, project
from tests.support.site import Stopped, create_df, stopping


@pytest.fixture
def snapshot(data_dir) -> str:
    return str(data_dir / "sf0.01")


def build_lake_with_extra_jobs(folder: str, files: list[File]) -> Lake:
    model = Lake(folder)
    model.jobs = {
        job["job_id"]: job
        for job in pq.read_table(f"{folder}/added_jobs.parquet").to_pylist()
    }
    model.files, model.raw = files, defaultdict(list)
    return model


def test_large_file_records_are_numbered_without_gaps(spark, snapshot):
    content_by_uri = defaultdict(bytes)
    for block in (
        pq.read_table(f"{snapshot}/bulk_blocks.parquet").sort_by("block_id").to_pylist()
    ):
        content_by_uri[block["uri"]] += block["content"]
    model = build_lake_with_extra_jobs(
        snapshot, [File(uri, None, content) for uri, content in content_by_uri.items()]
    )
    result_df = ingest_large_files(spark, snapshot)
    expected = []
    for dataset in ("scans", "manifests"):
        model.run(f"{dataset}_raw")
        expected += [
            (f"{dataset}_raw", *row)
            for row in project(model.raw[dataset], result_df.columns[1:])
        ]
    assert_rows(result_df, expected)


def test_utf16_loads_in_either_byte_order(spark, snapshot):
    files = [
        File(**row)
        for row in pq.read_table(f"{snapshot}/utf16_files.parquet").to_pylist()
    ]
    model = build_lake_with_extra_jobs(snapshot, files)
    result_df = ingest_utf16_csv(spark, snapshot)
    assert model.run("members_raw")["rows_loaded"]
    assert_rows(result_df, project(model.raw["members"], result_df.columns))


def test_incremental_totals_match_full_recompute(spark, lake):
    model = Lake(lake)
    model.run("orders_raw", SANDBOX_RUN.run_id, SANDBOX_RUN.started_at)
    load_entries = model.load_entries()
    group_totals = defaultdict(Counter)
    sort_keys = (
        "_ingestion_timestamp",
        "_source_file_hash",
        "_record_seq",
        "_source_row_uuid",
    )
    rows = sorted(
        (
            row
            for row in model.raw["orders"]
            if row["_source_file_hash"] in load_entries
        ),
        key=itemgetter(*sort_keys),
    )
    latest_orders = {
        order_id: values
        for order_id, *values in project(rows, TOTALED_COLUMNS)
        if order_id is not None
    }
    for ordered_at, status, total in latest_orders.values():
        day = None
        has_valid_total = re.fullmatch(r"-?[0-9]{1,12}(\.[0-9]{1,2})?", total or "")
        if date_match := re.match("[0-9]{4}-[0-9]{2}-[0-9]{2}", ordered_at or ""):
            with suppress(ValueError):
                day = date.fromisoformat(date_match[0])
        group_totals[day, status].update(
            orders=1,
            unpriced=not has_valid_total,
            amount=Decimal(total if has_valid_total else 0),
        )
    expected = [
        (*key, sums["orders"], sums["unpriced"], sums["amount"])
        for key, sums in group_totals.items()
    ]
    assert_rows(refresh_daily_order_totals(spark, lake), expected)


def test_resent_order_is_subtracted_from_old_group_once_after_crash(spark, site):
    latest_table = get_latest_orders_table(spark, f"{site.folder}/latest")
    totals_table = get_order_totals_table(spark, f"{site.folder}/totals")
    header = ",".join(TOTALED_COLUMNS).encode()
    site.load(
        {
            "a.csv": header
            + b"\n1,2025-01-02T03,new,1.5\n2,2025-02-30,,2\n3,2025-01-02,new,1e3"
        }
    )
    refresh_totals(site.stores.raw.read(), latest_table, totals_table)
    site.load({"b.csv": header + b"\n2,2025-01-02,paid,-4.25\n1,2025-01-02,paid,1.5"})
    with stopping(latest_table, "rewrite", 0), pytest.raises(Stopped):
        refresh_totals(
            site.stores.raw.read().filter("_source_file_name = 'b.csv'"),
            latest_table,
            totals_table,
        )
    refresh_totals(
        site.stores.raw.read().filter("_source_file_name = 'b.csv'"),
        latest_table,
        totals_table,
    )
    day = date(2025, 1, 2)
    assert_rows(
        totals_table.read().drop("_group"),
        [(day, "new", 1, 1, 0), (day, "paid", 2, 0, Decimal("-2.75"))],
    )


def test_duplicate_json_keys_do_not_drop_order_items(spark):
    order = (
        "u",
        "1",
        '[{"sku":"A","qty":1},{"sku":"B","qty":1,"qty":2}]',
        '{"express":true,"x":1,"x":2}',
    )
    orders_df = create_df(
        spark,
        [order],
        "_source_row_uuid string, order_id string, items string, shipping string",
    )
    assert_rows(
        explode_order_items(orders_df).select("sku", "qty", "express"),
        [("A", 1, True), ("B", 2, True)],
    )
