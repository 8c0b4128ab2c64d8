"""Tests for job configuration and job file parsing."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from landfall.config import Job, JobError, read_job_file, select_jobs, validate_jobs

JOB = Job("a_raw", "A", "s3a://in.invalid/a", "bronze_a", "s3a://raw.invalid/a/")
JOB_CONFIG_ENTRY = {
    "job_id": "a_raw",
    "dataset": "A",
    "source": {"uri": "s3a://in.invalid/a", "format": None},
    "bronze": {"table_name": "bronze_a", "location": "s3a://raw.invalid/a/"},
    "options": {"parquet": {}},
}


@pytest.mark.parametrize(
    ("settings", "message"),
    [
        ({"source_uri": " "}, "source_uri is blank"),
        ({"source_format": "xml"}, "source_format"),
        ({"table_name": "silver_a"}, "lacks the prefix"),
        ({"table_name": "bronze_A"}, "lacks the ending"),
        ({"csv_delimiter": '"'}, "csv_delimiter"),
        ({"csv_encoding": "runes"}, "csv_encoding"),
        ({"csv_header": "yes"}, "csv_header"),
        ({"instalment_bytes": 0}, "instalment_bytes"),
    ],
)
def test_validation_error_identifies_invalid_setting(settings, message):
    with pytest.raises(JobError, match=message):
        validate_jobs([replace(JOB, **settings)])


def test_all_validation_errors_are_reported_together():
    with pytest.raises(JobError, match="source_format.*listed 2 times"):
        validate_jobs([JOB, replace(JOB, source_format="xml")])


def test_source_format_ignores_case_and_surrounding_whitespace():
    (job,) = validate_jobs([replace(JOB, source_format=" Json ")])
    assert job.forced_format == "json"


def test_jobs_are_selected_by_id():
    other_job = replace(JOB, job_id="b_raw")
    assert select_jobs([other_job, JOB]) == [JOB, other_job]
    assert select_jobs([JOB, other_job], ["b_raw", "a_raw", "b_raw"]) == [
        other_job,
        JOB,
    ]
    with pytest.raises(JobError, match="unknown job c_raw"):
        select_jobs([JOB], ["c_raw"])


@pytest.mark.parametrize(
    ("uri", "pattern", "subfolders", "names"),
    [
        ("gs://b/a", "*.csv", True, "*.csv"),
        ("/in/a", "*.csv", False, "*.csv"),
        ("/in/a", "**/*.csv", True, "*"),
    ],
)
def test_overriding_source_uri_preserves_file_matching(uri, pattern, subfolders, names):
    job = replace(JOB, source_uri=uri, source_pattern=pattern)
    for variant in (job, job.reading_from("/copy"), job.reading_from("s3a://copy/")):
        assert (variant.takes_subfolders, variant.name_pattern) == (subfolders, names)


def test_example_job_file_is_valid():
    pytest.importorskip("yaml")
    tickets, shipments = read_job_file(
        Path(__file__).parents[1] / "examples" / "jobs.yaml"
    )
    assert (tickets.csv_delimiter, tickets.csv_encoding, tickets.csv_multiline) == (
        ";",
        "iso-8859-1",
        True,
    )
    assert (shipments.forced_format, shipments.json_multiline) == ("json", True)


def test_json_job_file_uses_defaults(tmp_path):
    (tmp_path / "jobs.json").write_text(json.dumps({"jobs": [JOB_CONFIG_ENTRY]}))
    assert read_job_file(tmp_path / "jobs.json") == [JOB]


def test_json_options_alias_is_accepted_and_unknown_keys_only_warn(tmp_path, caplog):
    entry = JOB_CONFIG_ENTRY | {
        "owner": "us",
        "options": {"json_opts": {"multiline": True}, "csv": {"delimeter": ";"}},
    }
    (tmp_path / "jobs.json").write_text(json.dumps({"jobs": [entry]}))
    assert read_job_file(tmp_path / "jobs.json") == [replace(JOB, json_multiline=True)]
    assert "unknown setting options.csv.delimeter" in caplog.text


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("{", "not valid JSON"),
        ('{"jobs": []}', "at least one job"),
        (
            json.dumps({"jobs": [JOB_CONFIG_ENTRY | {"source": {}}]}),
            "source.uri is missing",
        ),
    ],
)
def test_invalid_job_file_is_rejected(tmp_path, text, message):
    (tmp_path / "jobs.json").write_text(text)
    with pytest.raises(JobError, match=message):
        read_job_file(tmp_path / "jobs.json")
