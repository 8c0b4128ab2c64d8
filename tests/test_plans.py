"""Tests for query plan properties that determine performance at scale."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame

from landfall.audit.queries import sample_rows_per_file, trace_source_file
from landfall.discovery.queries import (
    detect_file_formats,
    discover_files,
    preflight_file_checks,
)
from landfall.ingest import Run
from landfall.ingest.loader import quarantine_rows, raw_rows
from landfall.runtime import checkpoint
from landfall.sources import FolderLanding


@pytest.fixture
def plan_of(capsys, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )

    def explain(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def csv_blocks(spark, site) -> DataFrame:
    header = ",".join(f"column_{i}" for i in range(70))
    site.deliver({"wide.csv": f"{header}\n{header}\nshort".encode()})
    landing = FolderLanding(spark, [replace(site.job, csv_encoding="iso-8859-1")])
    return landing.read(checkpoint(landing.inventory()))


@pytest.mark.parametrize(
    "query", [discover_files, detect_file_formats, preflight_file_checks]
)
def test_file_discovery_has_no_shuffle_join_or_python_udf(
    spark, awkward_lake, plan_of, query
):
    assert not re.search("Exchange|Join|Python", plan_of(query(spark, awkward_lake)))


def test_lineage_filter_is_pushed_down_to_both_scans(spark, awkward_lake, plan_of):
    plan = plan_of(trace_source_file(spark, awkward_lake))
    assert (
        plan.count("EqualTo(_source_file_name,export.csv)") == 2 and "email" not in plan
    )


def test_sample_limit_is_applied_before_shuffle(spark, awkward_lake, plan_of):
    assert "row_number(), 5, Partial" in plan_of(
        sample_rows_per_file(spark, awkward_lake)
    )


def test_csv_records_are_neither_shuffled_nor_sent_to_python(csv_blocks, plan_of):
    assert not re.search(
        r"\bExchange|Python|Arrow", plan_of(raw_rows(csv_blocks, Run()))
    )


def test_raw_and_quarantine_plans_each_parse_file_once(csv_blocks, plan_of):
    for build_rows in (raw_rows, quarantine_rows):
        assert plan_of(build_rows(csv_blocks, Run())).count("ISO-8859-1") == 1


def test_wide_file_codegen_stays_below_jit_method_size_limit(csv_blocks, plan_of):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(raw_rows(csv_blocks, Run()), "codegen")
    )
    assert max(map(int, method_sizes)) < 8_000
