"""Tests that sketches, predictive models and reader option inference stay within their error bounds."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from landfall.discovery.queries import (
    approx_file_size_quantiles,
    infer_reader_options,
    route_unclaimed_files,
)
from landfall.discovery.reader_options import infer_options
from landfall.plans.queries import approx_ledger_membership
from landfall.profiling.queries import approx_distinct_values, approx_frequent_values
from landfall.profiling.sketches import (
    estimate_distinct_counts,
    find_frequent_values,
    build_monthly_sketches,
)
from landfall.refine.queries import predict_insurance_charges
from landfall.snapshot import Snapshot
from landfall.snapshot.datasets import (
    CUSTOMER_COLUMNS,
    INSURANCE_COLUMNS,
    ORDER_COLUMNS,
)
from tests.support.compare import assert_rows
from tests.support.model import DATASETS, Lake, matches_job, read_file

SOURCE_COLUMNS = dict(
    zip(DATASETS, (CUSTOMER_COLUMNS, ORDER_COLUMNS, INSURANCE_COLUMNS))
)
HELD_OUT = ("0", "1", "2")


def test_distinct_counts_are_within_five_percent(spark, lake):
    model = Lake(lake)
    distinct_values = defaultdict(set)
    for dataset, columns in SOURCE_COLUMNS.items():
        for row in model.raw[dataset]:
            for column in columns:
                for period in (f"{row['_ingestion_date']:%Y-%m}", "all"):
                    distinct_values[dataset, column, period].add(row[column])
    rows = approx_distinct_values(spark, lake).collect()
    assert sorted(row[:3] for row in rows) == sorted(distinct_values)
    for row in rows:
        exact_count = len(distinct_values[row[:3]] - {None})
        assert abs(row.approx_distinct - exact_count) <= 0.05 * exact_count, row


def test_frequent_values_include_heavy_hitters_and_exclude_rare_values(spark, lake):
    model = Lake(lake)
    approx_counts = {
        row[:3]: row.approx_rows
        for row in approx_frequent_values(spark, lake).collect()
    }
    exact_counts = Counter(
        (dataset, column, row[column])
        for dataset, columns in SOURCE_COLUMNS.items()
        for row in model.raw[dataset]
        for column in (*columns, "_source_file_hash")
        if row[column] is not None
    )
    one_percent = {dataset: len(rows) / 100 for dataset, rows in model.raw.items()}
    assert {
        key for key, count in exact_counts.items() if count >= 2 * one_percent[key[0]]
    } <= set(approx_counts)
    for key, estimate in approx_counts.items():
        assert (
            abs(estimate - exact_counts[key])
            <= one_percent[key[0]]
            <= exact_counts[key]
        ), key


def test_sketches_merged_across_partitions_stay_within_error_bounds(spark):
    row_count = 200_000
    value_expr = "case when id % 50 = 0 then '' when id % 110 = 1 then 'rare' when id % 2 = 0 then string(id) end as value"
    raw_df = spark.range(row_count, numPartitions=20).selectExpr(
        value_expr,
        "string(id div 150000) as _source_file_hash",
        "date'2025-01-31' + int(id % 3) as _ingestion_date",
    )
    approx_counts = {
        row[1:3]: row.approx_rows
        for row in find_frequent_values({"things": raw_df}).collect()
    }
    exact_counts = {
        ("value", ""): 4_000,
        ("_source_file_hash", "0"): 150_000,
        ("_source_file_hash", "1"): 50_000,
    }
    assert approx_counts == pytest.approx(exact_counts, abs=row_count / 100)
    overall = (
        estimate_distinct_counts(build_monthly_sketches({"things": raw_df}))
        .filter("period = 'all'")
        .first()
    )
    assert overall.approx_distinct == pytest.approx(96_002, rel=0.05)


def test_size_quantiles_are_within_one_percent_rank_error(spark, lake):
    model = Lake(lake)
    sizes = {
        job_id: sorted(len(file.content) for file in model.job_files(job_id))
        for job_id in model.jobs
    }
    rows = approx_file_size_quantiles(spark, lake).collect()
    expected = [
        (job_id, pct, len(job_sizes))
        for job_id, job_sizes in sizes.items()
        if job_sizes
        for pct in (10, 50, 90, 99)
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    for job_id, pct, num_files, size in rows:
        assert (
            size
            in sizes[job_id][
                max((pct - 1) * num_files // 100 - 1, 0) : math.ceil(
                    (pct + 1) * num_files / 100
                )
            ]
        )


def test_ledger_membership_has_no_false_negatives_and_few_false_positives(spark, lake):
    model = Lake(lake)
    result_df = approx_ledger_membership(spark, lake)
    assert_rows(
        result_df.select("uri", "content_hash"),
        [(file.uri, file.hash) for file in model.files],
    )
    membership = set(result_df.select("content_hash", "maybe_loaded").collect())
    loaded = model.load_entries()
    assert len(membership) == len(dict(membership))
    assert all(
        maybe_loaded for file_hash, maybe_loaded in membership if file_hash in loaded
    )
    unloaded_flags = [
        maybe_loaded
        for file_hash, maybe_loaded in membership
        if file_hash not in loaded
    ]
    assert sum(unloaded_flags) <= 0.02 * len(unloaded_flags) + 3


def test_predicted_charges_are_finite_and_beat_mean_baseline(spark, lake):
    def parse_label(row: dict) -> float | None:
        integer_part, point, fraction = (row["charges"] or "").strip(" ").partition(".")
        is_number = (
            (integer_part + fraction).isascii()
            and integer_part.isdigit()
            and (fraction.isdigit() or not point)
        )
        return float(row["charges"]) if is_number and len(integer_part) <= 9 else None

    labels = {
        row["_source_row_uuid"]: parse_label(row)
        for row in Lake(lake).raw["medical_insurance"]
    }
    scoring_labels = {
        row_id: value
        for row_id, value in labels.items()
        if value is None or row_id.startswith(HELD_OUT)
    }
    rows = predict_insurance_charges(spark, lake).collect()
    assert sorted(row[:2] for row in rows) == sorted(scoring_labels.items())
    assert all(math.isfinite(row.predicted_charges) for row in rows)
    evaluation_pairs = [row[1:] for row in rows if row.actual_charges is not None]
    if len(evaluation_pairs) >= 500:
        training_mean = fmean(
            value for row_id, value in labels.items() if row_id not in scoring_labels
        )
        actual, predicted = zip(*evaluation_pairs)
        assert math.dist(actual, predicted) <= 0.55 * math.dist(
            actual, [training_mean] * len(actual)
        )


def test_held_out_charges_do_not_affect_predictions(spark, data_dir, tmp_path):
    table = pq.read_table(data_dir / "sf0.001" / "raw_medical_insurance.parquet")
    is_held_out = pc.is_in(
        pc.utf8_slice_codeunits(table["_source_row_uuid"], 0, 1), pa.array(HELD_OUT)
    )
    modified = table.drop_columns("charges").append_column(
        "charges", pc.if_else(is_held_out, "1", table["charges"])
    )
    pq.write_table(modified, tmp_path / "raw_medical_insurance.parquet")
    baseline_df = predict_insurance_charges(spark, str(data_dir / "sf0.001")).drop(
        "actual_charges"
    )
    assert_rows(
        predict_insurance_charges(spark, str(tmp_path)).drop("actual_charges"),
        baseline_df.collect(),
    )


def test_most_held_out_files_are_routed_to_correct_job(spark, lake):
    model = Lake(lake)
    files = [file for file in model.files if file.content and not file.hidden]
    matches = {
        file.uri: [
            job_id for job_id, job in model.jobs.items() if matches_job(file, job)
        ]
        for file in files
    }
    job_by_uri = {uri: min(job_ids, default=None) for uri, job_ids in matches.items()}
    scoring_uris = {
        file.uri
        for file in files
        if job_by_uri[file.uri] is None or file.hash.startswith(HELD_OUT)
    }
    rows = route_unclaimed_files(spark, lake).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (uri, job_by_uri[uri]) for uri in scoring_uris
    )
    assert {row.suggested_job for row in rows} <= {
        job_id for uri, job_id in job_by_uri.items() if uri not in scoring_uris
    }
    is_correct = [row.suggested_job == row.actual_job for row in rows if row.actual_job]
    assert len(is_correct) < 50 or fmean(is_correct) >= 0.85


def test_inferred_options_parse_most_files_like_configured_options(spark, data_dir):
    model = Lake(data_dir / "sf0.01")
    inferred = infer_options(
        Snapshot(spark, data_dir / "sf0.01").landing_files
    ).collect()
    options = {
        row.uri: {
            name: value for name, value in row.asDict().items() if value is not None
        }
        for row in inferred
    }
    for job_id, job in model.jobs.items():
        files = [file for file in model.job_files(job_id) if file.content]
        assert (
            fmean(
                read_file(file, job | options[file.uri]) == read_file(file, job)
                for file in files
            )
            >= 0.9
        ), job_id


def test_inferred_options_for_unmatched_files_report_read_errors(spark, awkward_lake):
    inferred_df = infer_reader_options(spark, awkward_lake)
    assert_rows(
        inferred_df.selectExpr(
            "substring_index(uri, '/', -1)", "source_format", "csv_encoding", "obstacle"
        ),
        [
            ("export.csv", "csv", "utf-8", None),
            ("t.csv", "csv", "utf-8", None),
            ("p5.CSV", "csv", "utf-8", None),
            ("clm_s02_c", "csv", "utf-8", None),
            ("wide.csv", "csv", "utf-16", None),
            ("really_json.csv", "json", None, None),
            ("p.csv.gz", "csv", "utf-8", None),
            ("cut.csv.gz", None, None, "compressed"),
            ("cut.parquet", "parquet", None, "cut_parquet"),
            ("short", "parquet", None, "cut_parquet"),
        ],
    )
