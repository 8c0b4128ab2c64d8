"""A brute-force reference implementation of the loader in plain Python, parsing each file character by character.

It shares no code with the library, so the two can be checked against each other.
"""

import hashlib
import io
import json
from collections import Counter
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from fnmatch import fnmatchcase
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

WHITESPACE = " \t\n\r\x0b\x0c"
FORMAT_BY_EXTENSION = dict(
    csv="csv",
    tsv="csv",
    json="json",
    jsonl="json",
    ndjson="json",
    parquet="parquet",
    pq="parquet",
)
DATASETS = ("customers", "orders", "medical_insurance")
TODAY = datetime(2025, 4, 1)


@dataclass(frozen=True)
class File:
    uri: str
    modified_at: datetime
    content: bytes

    @property
    def name(self) -> str:
        return self.uri.split("/")[-1]

    @property
    def hidden(self) -> bool:
        return self.name.startswith((".", "_"))

    @cached_property
    def hash(self) -> str:
        return hashlib.sha256(self.content).hexdigest()


@dataclass(frozen=True)
class RawJsonLiteral:
    text: str


def matches_job(file: File, job: dict) -> bool:
    if file.hidden or not file.uri.startswith(job["source_uri"]):
        return False
    if not file.uri.startswith(("abfss:", "s3a:", "gs:")):
        if "**" in job["source_pattern"]:
            return True
        if "/" in file.uri[len(job["source_uri"]) :]:
            return False
    return fnmatchcase(file.name, job["source_pattern"])


def detect_format(file: File, job: dict) -> str:
    if job["source_format"] is not None:
        return job["source_format"].strip().lower()
    stem, _, extension = file.name.rpartition(".")
    if stem and extension.lower() in FORMAT_BY_EXTENSION:
        return FORMAT_BY_EXTENSION[extension.lower()]
    magic = file.content[:4]
    return (
        "parquet"
        if magic == b"PAR1"
        else "json" if magic.lstrip()[:1] in (b"{", b"[") else "csv"
    )


def decode_text(content: bytes, encoding: str = "utf-8") -> str:
    if encoding == "utf-16" and content[:2] not in (b"\xff\xfe", b"\xfe\xff"):
        encoding = "utf-16-be"
    return content.removeprefix(b"\xef\xbb\xbf").decode(encoding, "replace")


def parse_csv_rows(
    text: str, delimiter: str, multiline: bool
) -> list[tuple[str, list]]:
    """Return the raw text and parsed fields of each non-blank record."""
    rows, fields, field, start, pos, in_quotes = [], [], "", 0, 0, False
    while pos <= len(text):
        newline_length = (
            2
            if text.startswith("\r\n", pos)
            else 1 if text.startswith("\n", pos) else 0
        )
        if pos == len(text) or (newline_length and not (in_quotes and multiline)):
            if text[start:pos].strip(WHITESPACE):
                rows.append(
                    (text[start:pos], [value or None for value in [*fields, field]])
                )
            pos += newline_length or 1
            fields, field, start, in_quotes = [], "", pos, False
        elif in_quotes and text.startswith('""', pos):
            field, pos = field + '"', pos + 2
        elif text[pos] == '"':
            in_quotes, pos = not in_quotes, pos + 1
        elif not in_quotes and text.startswith(delimiter, pos):
            fields, field, pos = [*fields, field], "", pos + len(delimiter)
        else:
            field, pos = field + text[pos], pos + 1
    return rows


def parse_csv_records(content: bytes, job: dict) -> list[dict | str]:
    rows = parse_csv_rows(
        decode_text(content, job["csv_encoding"]),
        job["csv_delimiter"],
        job["csv_multiline"],
    )
    if not rows:
        return []
    names = (
        rows.pop(0)[1]
        if job["csv_header"]
        else [f"_c{index}" for index in range(len(rows[0][1]))]
    )
    lenient = job.get("csv_lenient")
    return [
        dict(zip(names, fields)) if lenient or len(fields) == len(names) else raw_text
        for raw_text, fields in rows
    ]


def parse_json(text: str) -> object:
    return json.loads(
        text, parse_int=RawJsonLiteral, parse_float=RawJsonLiteral, parse_constant=int
    )


def stringify_json_value(value: object, top_level: bool = True) -> str | None:
    if isinstance(value, RawJsonLiteral):
        return value.text
    if isinstance(value, dict):
        members = [
            f"{stringify_json_value(k, False)}:{stringify_json_value(v, False)}"
            for k, v in sorted(value.items())
            if v is not None
        ]
        return "{" + ",".join(members) + "}"
    if isinstance(value, list):
        return (
            "["
            + ",".join(stringify_json_value(element, False) for element in value)
            + "]"
        )
    return (
        value
        if top_level and not isinstance(value, bool)
        else json.dumps(value, ensure_ascii=False)
    )


def parse_json_objects(content: bytes, job: dict) -> list[dict | str]:
    """Return a file's parsed JSON objects, with raw text in place of each malformed document."""
    text = decode_text(content)
    if job["json_multiline"]:
        documents = [text[:-2] if text.endswith("\r\n") else text.removesuffix("\n")]
    else:
        documents = text.replace("\r\n", "\n").split("\n")
    records = []
    for document in filter(lambda candidate: candidate.strip(WHITESPACE), documents):
        try:
            value = parse_json(document)
        except ValueError:
            value = None
        objects = value if isinstance(value, list) else [value]
        records += (
            objects
            if all(isinstance(element, dict) for element in objects)
            else [document]
        )
    return records


def double_text(value: float) -> str:
    if value != value or abs(value) == float("inf"):
        return json.dumps(value)
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value)
    normalized = Decimal(repr(value)).normalize()
    digits = "".join(map(str, normalized.as_tuple().digits))
    return f"{'-' if value < 0 else ''}{digits[0]}.{digits[1:] or '0'}E{normalized.adjusted()}"


def stringify_typed_value(
    value: object, dtype: pa.DataType, top_level: bool = True
) -> str | None:
    if value is None:
        return None if top_level else "null"
    if pa.types.is_struct(dtype):
        non_null_fields = [field for field in dtype if value[field.name] is not None]
        return (
            "{"
            + ",".join(
                f'"{f.name}":{stringify_typed_value(value[f.name], f.type, False)}'
                for f in non_null_fields
            )
            + "}"
        )
    if pa.types.is_map(dtype):
        return (
            "{"
            + ",".join(
                f'"{k}":{stringify_typed_value(v, dtype.item_type, False)}'
                for k, v in value
            )
            + "}"
        )
    if pa.types.is_list(dtype):
        return (
            "["
            + ",".join(
                stringify_typed_value(element, dtype.value_type, False)
                for element in value
            )
            + "]"
        )
    if isinstance(value, (str, bool)):
        return stringify_json_value(value, top_level)
    if isinstance(value, float):
        return double_text(value)
    if isinstance(value, bytes):
        return value.decode("utf-8", "replace")
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%d %H:%M:%S.%f}".rstrip("0").rstrip(".")
    return str(value)


def stringify_typed_records(table: pa.Table) -> list[dict]:
    dtypes = dict(zip(table.column_names, table.schema.types))
    return [
        {
            name: stringify_typed_value(value, dtypes[name])
            for name, value in row.items()
        }
        for row in table.to_pylist()
    ]


def read_file(file: File, job: dict) -> tuple[list[dict], list[str]]:
    """Parse a file and return its valid and malformed records."""
    file_format = detect_format(file, job)
    if not file.content:
        records = []
    elif file_format == "csv":
        records = parse_csv_records(file.content, job)
    elif file_format == "json":
        records = [
            (
                record
                if isinstance(record, str)
                else {key: stringify_json_value(value) for key, value in record.items()}
            )
            for record in parse_json_objects(file.content, job)
        ]
    else:
        records = stringify_typed_records(pq.read_table(io.BytesIO(file.content)))
    return [r for r in records if isinstance(r, dict)], [
        r for r in records if isinstance(r, str)
    ]


def count_by_hash(rows: list[dict]) -> Counter:
    return Counter(row["_source_file_hash"] for row in rows)


def project(rows: list[dict], columns: list[str]) -> list[tuple]:
    return [tuple(row.get(name) for name in columns) for row in rows]


class Lake:
    """An in-memory copy of a snapshot's tables that simulates ingestion runs."""

    def __init__(self, snapshot_dir: str):
        def read_table(name: str) -> list[dict]:
            return pq.read_table(Path(snapshot_dir) / f"{name}.parquet").to_pylist()

        self.jobs = {job["job_id"]: job for job in read_table("ingest_jobs")}
        self.files = [File(**row) for row in read_table("landing_files")]
        self.ledger = read_table("file_ledger")
        self.quarantine = read_table("quarantine")
        self.raw = {job["dataset"]: [] for job in self.jobs.values()}
        self.raw |= {name: read_table(f"raw_{name}") for name in DATASETS}

    def without_stores(self) -> "Lake":
        self.ledger, self.quarantine, self.raw = (
            [],
            [],
            {dataset: [] for dataset in self.raw},
        )
        return self

    def load_entries(self) -> Counter:
        return Counter(
            entry["content_hash"]
            for entry in self.ledger
            if entry["status"] == "bronze_loaded"
        )

    def job_files(self, job_id: str) -> list[File]:
        return sorted(
            (file for file in self.files if matches_job(file, self.jobs[job_id])),
            key=lambda file: file.uri,
        )

    def distinct_files(self, job_id: str) -> list[File]:
        return list({file.hash: file for file in self.job_files(job_id)}.values())

    def pending(self, job_id: str) -> list[File]:
        loaded = self.load_entries()
        return [file for file in self.distinct_files(job_id) if file.hash not in loaded]

    def run(
        self,
        job_id: str,
        run_id: str = "run",
        started_at: datetime = TODAY,
        force: bool = False,
    ) -> Counter:
        job = self.jobs[job_id]
        loaded = {} if force else self.load_entries()
        discovered = self.job_files(job_id)
        pending = self.distinct_files(job_id) if force else self.pending(job_id)
        pending_hashes = {file.hash for file in pending}
        stats = Counter(files_found=len(discovered), files_loaded=len(pending))
        stats["files_skipped"] = sum(file.hash in loaded for file in discovered)
        stats["files_duplicate"] = (
            len(discovered) - len(pending) - stats["files_skipped"]
        )
        stats["files_recovered"] = len(
            pending_hashes & set(count_by_hash(self.raw[job["dataset"]]))
        )
        raw_rows = self.raw[job["dataset"]]
        raw_rows[:] = [
            row for row in raw_rows if row["_source_file_hash"] not in pending_hashes
        ]
        self.quarantine = [
            row
            for row in self.quarantine
            if row["_source_file_hash"] not in pending_hashes
        ]
        for file in pending:
            valid_records, malformed_records = read_file(file, job)
            lineage = {
                "_source_file_name": file.name,
                "_source_file_hash": file.hash,
                "_batch_id": f"{job_id}__{run_id[:8]}",
                "_run_id": run_id,
                "_ingestion_timestamp": started_at,
            }
            for seq, record in enumerate(valid_records):
                metadata = lineage | {
                    "_ingestion_date": started_at.date(),
                    "_record_seq": seq,
                    "_source_row_uuid": None,
                }
                raw_rows.append(
                    {
                        f"src_{name}" if name in metadata else name: value
                        for name, value in record.items()
                    }
                    | metadata
                )
            self.quarantine += [
                lineage | {"_corrupt_record": text} for text in malformed_records
            ]
            entry = {
                "content_hash": file.hash,
                "file_name": file.name,
                "status": "bronze_loaded",
            }
            self.ledger.append(entry | {"ingestion_timestamp": started_at})
            stats.update(
                rows_loaded=len(valid_records), corrupt_rows=len(malformed_records)
            )
        return stats
