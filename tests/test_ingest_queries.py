"""End-to-end ingestion tests on snapshots, checked against the brute-force reference model."""

import pyarrow.parquet as pq
import pytest

from landfall.ingest import queries
from landfall.ingest.queries import SANDBOX_RUN
from landfall.schemas import LINEAGE_COLUMNS, LOAD_ORDER
from landfall.snapshot.datasets import INSURANCE_COLUMNS
from tests.support.compare import assert_rows
from tests.support.model import (
    Lake,
    count_by_hash,
    detect_format,
    project,
    stringify_typed_records,
)

RUN = (SANDBOX_RUN.run_id, SANDBOX_RUN.started_at)


@pytest.mark.parametrize(
    ("query", "dataset"),
    [
        (queries.ingest_customers, "customers"),
        (queries.ingest_orders, "orders"),
        (queries.ingest_medical_insurance, "medical_insurance"),
    ],
)
def test_load_into_existing_table(spark, lake, query, dataset):
    model = Lake(lake)
    model.run(f"{dataset}_raw", *RUN)
    result_df = query(spark, lake)
    without_ids_df = result_df.drop("_source_row_uuid")
    assert_rows(without_ids_df, project(model.raw[dataset], without_ids_df.columns))
    row_ids = {row[0] for row in result_df.select("_source_row_uuid").collect()}
    assert len(row_ids) == len(model.raw[dataset])
    assert {row["_source_row_uuid"] for row in model.raw[dataset]} - {None} <= row_ids


@pytest.mark.parametrize(
    ("query", "dataset"),
    [
        (queries.ingest_headerless_csv, "claims"),
        (queries.ingest_latin1_csv, "providers"),
        (queries.ingest_multiline_csv, "tickets"),
        (queries.ingest_tsv, "stock"),
        (queries.ingest_csv_lenient, "medical_insurance"),
        (queries.ingest_json_lines, "app_events"),
        (queries.ingest_parquet_files, "payments"),
    ],
)
def test_load_into_new_table(spark, lake, query, dataset):
    model = Lake(lake)
    model.raw[dataset] = []
    model.jobs[f"{dataset}_raw"]["csv_lenient"] = query is queries.ingest_csv_lenient
    model.run(f"{dataset}_raw")
    result_df = query(spark, lake)
    assert_rows(result_df, project(model.raw[dataset], result_df.columns))


def test_unknown_layouts_preserve_all_values_and_column_names(spark, lake):
    model = Lake(lake)
    formats = {
        file.hash: detect_format(file, model.jobs["dropzone_raw"])
        for file in model.pending("dropzone_raw")
    }
    model.run("dropzone_raw")
    expected = [
        (
            row["_source_file_hash"],
            row["_record_seq"],
            name,
            value,
            formats[row["_source_file_hash"]],
        )
        for row in model.raw["dropzone"]
        for name, value in row.items()
        if name not in LINEAGE_COLUMNS and value is not None
    ]
    assert_rows(queries.ingest_unknown_layouts(spark, lake), expected)


def test_typed_export_is_converted_to_strings(spark, lake):
    export = pq.read_table(f"{lake}/order_export.parquet")
    result_df = queries.ingest_typed_export(spark, lake)
    assert result_df.dtypes == [(name, "string") for name in export.column_names]
    assert_rows(result_df, project(stringify_typed_records(export), result_df.columns))


def get_ledger_with_row_counts(model: Lake) -> list[dict]:
    raw_counts = count_by_hash(model.raw["customers"])
    quarantine_counts = count_by_hash(model.quarantine)
    return [
        entry
        | {
            "raw_rows": raw_counts[entry["content_hash"]],
            "quarantine_rows": quarantine_counts[entry["content_hash"]],
            "run_date": entry["ingestion_timestamp"].date(),
        }
        for entry in model.ledger
    ]


def test_chunks_reload_without_data_loss(spark, lake):
    rows = sorted(
        Lake(lake).raw["medical_insurance"],
        key=lambda row: [row[name] for name in LOAD_ORDER],
    )
    chunk_size = -(-len(rows) // 5)
    expected = [
        (
            f"insurance_chunk_{i // chunk_size + 1}.csv",
            i % chunk_size,
            *(row[name] or None for name in INSURANCE_COLUMNS),
        )
        for i, row in enumerate(rows)
    ]
    assert_rows(queries.split_and_reload(spark, lake), expected)


def test_malformed_records_from_all_jobs_share_one_quarantine_table(spark, lake):
    model = Lake(lake)
    initial_ledger, expected = model.ledger, []
    for job_id in model.jobs:
        model.ledger, model.quarantine = list(initial_ledger), []
        model.run(job_id, *RUN)
        expected += model.quarantine
    result_df = queries.quarantine_malformed_records(spark, lake)
    assert_rows(result_df, project(expected, result_df.columns))
