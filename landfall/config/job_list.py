"""Load job lists from YAML files, JSON files or tables, and validate them."""

import json
import logging
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import MISSING, fields
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame

from landfall.config.job import Job, JobError

# Jobs are configuration and get embedded in query plans, so job tables with more rows than this are rejected.
MAX_JOBS = 10_000

# Maps each dotted path in a job file to its Job field.
SETTING_PATHS = {
    "job_id": "job_id",
    "dataset": "dataset",
    "source.uri": "source_uri",
    "source.format": "source_format",
    "source.pattern": "source_pattern",
    "source.subfolders": "source_subfolders",
    "source.sniff_format": "sniff_format",
    "source.decompress": "decompress",
    "bronze.table_name": "table_name",
    "bronze.location": "table_location",
    "bronze.stable_row_ids": "stable_row_ids",
    "bronze.instalment_bytes": "instalment_bytes",
    "options.csv.header": "csv_header",
    "options.csv.delimiter": "csv_delimiter",
    "options.csv.encoding": "csv_encoding",
    "options.csv.multiline": "csv_multiline",
    "options.csv.lenient": "csv_lenient",
    "options.json.multiline": "json_multiline",
    "options.json_opts.multiline": "json_multiline",
}

_log = logging.getLogger(__name__)


def read_job_file(path: str | Path) -> list[Job]:
    """Read and validate the jobs under the ``jobs`` key. ``.json`` files are parsed as JSON, all others as YAML."""
    return parse_job_file(Path(path).read_text(encoding="utf-8"), str(path))


def parse_job_file(text: str, file_name: str) -> list[Job]:
    """Parse and validate already-fetched ``text`` like `read_job_file`; ``file_name`` determines the format."""
    config = (
        _parse_json(text) if file_name.lower().endswith(".json") else _parse_yaml(text)
    )
    entries = config.get("jobs") if isinstance(config, dict) else None
    if (
        not entries
        or not isinstance(entries, list)
        or not all(isinstance(entry, dict) for entry in entries)
    ):
        raise JobError(
            f"{file_name} needs a key 'jobs' with a list of at least one job"
        )
    return validate_jobs([_job_from_entry(entry) for entry in entries])


def job_to_entry(job: Job) -> dict:
    """Serialize a job to a job file entry, omitting settings left at their defaults."""
    entry = {}
    defaults = {field.name: field.default for field in fields(Job)}
    for path, name in SETTING_PATHS.items():
        if name in defaults and getattr(job, name) != defaults.pop(name):
            *sections, key = path.split(".")
            reduce(
                lambda parent, section: parent.setdefault(section, {}), sections, entry
            )[key] = getattr(job, name)
    return entry


def jobs_from_table(jobs_df: DataFrame) -> list[Job]:
    """Load jobs, sorted by id, from a table whose column names match the fields of `Job`."""
    columns = [field.name for field in fields(Job) if field.name in jobs_df.columns]
    rows = jobs_df.select(*columns).take(MAX_JOBS + 1)
    if len(rows) > MAX_JOBS:
        raise JobError(f"the job table has more than {MAX_JOBS} rows")
    return sorted((Job(**row.asDict()) for row in rows), key=lambda job: job.job_id)


def validate_jobs(jobs: Sequence[Job]) -> list[Job]:
    """Return the jobs if they are valid; otherwise raise a single `JobError` listing all validation errors."""
    errors = [
        f"job {job.job_id!r}: {error}" for job in jobs for error in job.problems()
    ]
    id_counts = Counter(str(job.job_id) for job in jobs)
    errors += [
        f"job {job_id!r} is listed {count} times"
        for job_id, count in id_counts.items()
        if count > 1
    ]
    if errors:
        raise JobError("; ".join(errors))
    return list(jobs)


def select_jobs(jobs: Sequence[Job], job_ids: Sequence[str] | None = None) -> list[Job]:
    """Return the jobs for ``job_ids``, deduplicated and in the given order. Defaults to all jobs, sorted by id."""
    jobs_by_id = {job.job_id: job for job in jobs}
    job_ids = sorted(jobs_by_id) if job_ids is None else dict.fromkeys(job_ids)
    unknown_ids = [job_id for job_id in job_ids if job_id not in jobs_by_id]
    if unknown_ids:
        raise JobError(
            f"unknown job {', '.join(unknown_ids)}; the list has {', '.join(sorted(jobs_by_id))}"
        )
    return [jobs_by_id[job_id] for job_id in job_ids]


def _parse_json(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError as error:
        raise JobError(f"the job file is not valid JSON: {error}") from error


def _parse_yaml(text: str) -> object:
    try:
        import yaml
    except ImportError as error:
        raise JobError(
            "YAML job files need PyYAML; install it or write the file as JSON"
        ) from error
    try:
        return yaml.safe_load(text)
    except yaml.YAMLError as error:
        raise JobError(f"the job file is not valid YAML: {error}") from error


def _job_from_entry(entry: dict) -> Job:
    config = dict(_flatten_settings(entry))
    required = {field.name for field in fields(Job) if field.default is MISSING}
    missing = [
        f"{path} is missing"
        for path, name in SETTING_PATHS.items()
        if name in required and path not in config
    ]
    if missing:
        raise JobError(f"job {entry.get('job_id')!r}: {'; '.join(missing)}")
    for path in sorted(config.keys() - SETTING_PATHS.keys()):
        _log.warning("job %r: ignoring the unknown setting %s", entry["job_id"], path)
    return Job(
        **{
            SETTING_PATHS[path]: value
            for path, value in config.items()
            if path in SETTING_PATHS
        }
    )


def _flatten_settings(section: dict, prefix: str = "") -> Iterator[tuple[str, object]]:
    """Flatten a nested mapping into (dotted path, value) pairs. Null values are treated as unset."""
    for key, value in section.items():
        if isinstance(value, dict):
            yield from _flatten_settings(value, f"{prefix}{key}.")
        elif value is not None:
            yield f"{prefix}{key}", value
