"""Compare file and JSON parsing queries with the brute-force reference model, as they have no exact SQL equivalent."""

import gzip
import json
from collections import defaultdict
from landfall.ingest.queries import (
    SANDBOX_RUN,
    ingest_compressed_files,
    ingest_with_run_log,
)
from landfall.maintenance.queries import replay_quarantine, salvage_truncated_documents
from landfall.profiling.queries import (
    csv_header_signatures,
    json_path_types,
    schema_drift,
)
from landfall.refine.queries import flatten_order_items
from landfall.snapshot.datasets import (
    CUSTOMER_COLUMNS,
    INSURANCE_COLUMNS,
    ORDER_COLUMNS,
)
from landfall.streaming.queries import stream_ingest_files
from tests.support.compare import assert_rows
from tests.support.model import (
    DATASETS,
    WHITESPACE,
    File,
    Lake,
    count_by_hash,
    parse_csv_rows,
    detect_format,
    parse_json_objects,
    stringify_json_value,
    parse_json,
    project,
    read_file,
    decode_text,
)

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def try_parse_json_as(expected_type: type, text: str | None, parser=parse_json):
    """Parse ``text`` as JSON, returning ``None`` if it is invalid or not of the expected type."""
    try:
        value = parser(text or "")
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def compute_expected_reconciliation(model: Lake) -> list[tuple]:
    ledger_entries = model.load_entries()
    quarantine_counts = count_by_hash(model.quarantine)
    rows = []
    for dataset in DATASETS:
        job_id = f"{dataset}_raw"
        raw_counts = count_by_hash(model.raw[dataset])
        for file in model.distinct_files(job_id):
            if file.hash in ledger_entries:
                source_counts = tuple(map(len, read_file(file, model.jobs[job_id])))
                stored_counts = (raw_counts[file.hash], quarantine_counts[file.hash])
                has_missing_rows = (
                    stored_counts[0] < source_counts[0]
                    or stored_counts[1] < source_counts[1]
                )
                status = (
                    "missing"
                    if has_missing_rows
                    else "ok" if stored_counts == source_counts else "surplus"
                )
                rows.append((job_id, file.hash, *source_counts, *stored_counts, status))
    return rows


def test_compressed_files_are_hashed_before_decompression(spark, lake):
    model = Lake(lake)
    job = model.jobs["medical_insurance_raw"]
    job |= {
        "source_uri": job["source_uri"].rsplit("/", 2)[0] + "/unsorted/",
        "source_pattern": "*.gz",
    }
    expected = [
        (file.hash, seq, file.name, *map(record.get, INSURANCE_COLUMNS))
        for file in model.pending(job["job_id"])
        for seq, record in enumerate(
            read_file(File(file.uri[:-3], None, gzip.decompress(file.content)), job)[0]
        )
    ]
    assert_rows(ingest_compressed_files(spark, lake), expected)


def test_run_log_has_numbered_entries_for_each_distinct_file(spark, lake):
    model = Lake(lake)
    pending_files = model.pending("orders_raw")
    raw_counts = count_by_hash(model.raw["orders"])
    files_by_event = {
        "skipped": set(model.distinct_files("orders_raw")) - set(pending_files),
        "recovered": [file for file in pending_files if file.hash in raw_counts],
        "loaded": pending_files,
    }
    file_events = [
        (event, file.name)
        for event in files_by_event
        for file in sorted(files_by_event[event], key=lambda file: file.uri)
    ]
    lines = enumerate([("started", None), *file_events, ("finished", None)], 1)
    expected = [
        (SANDBOX_RUN.run_id, line_no, "orders_raw", *line) for line_no, line in lines
    ]
    assert_rows(ingest_with_run_log(spark, lake), expected)


def test_streaming_ingestion_matches_batch_run(spark, lake):
    model = Lake(lake)
    model.raw["medical_insurance"] = []
    model.run("medical_insurance_raw")
    result_df = stream_ingest_files(spark, lake)
    without_file_name_df = result_df.drop("_source_file_name")
    assert_rows(
        without_file_name_df,
        project(model.raw["medical_insurance"], without_file_name_df.columns),
    )
    source_files = {
        (file.hash, file.name) for file in model.job_files("medical_insurance_raw")
    }
    assert (
        set(result_df.select("_source_file_hash", "_source_file_name").collect())
        <= source_files
    )


def test_header_signatures(spark, lake):
    model, expected = Lake(lake), []
    for job_id, job in model.jobs.items():
        mtimes_by_header = defaultdict(list)
        for file in model.job_files(job_id):
            if job["csv_header"] and detect_format(file, job) == "csv":
                text = decode_text(file.content, job["csv_encoding"])
                for _, header in parse_csv_rows(
                    text, job["csv_delimiter"], job["csv_multiline"]
                )[:1]:
                    mtimes_by_header[tuple(header)].append(file.modified_at)
        main_header = min(
            mtimes_by_header,
            key=lambda header: (-len(mtimes_by_header[header]), "|".join(header)),
            default=None,
        )
        for header, mtimes in mtimes_by_header.items():
            relation = (
                "main"
                if header == main_header
                else "reordered" if set(header) == set(main_header) else "different"
            )
            expected.append(
                (
                    job_id,
                    "|".join(header),
                    len(mtimes),
                    min(mtimes),
                    max(mtimes),
                    relation,
                )
            )
    assert_rows(csv_header_signatures(spark, lake), expected)


def test_json_paths_at_every_depth(spark, lake):
    def walk_json_paths(path: str, value: object):
        children = (
            [(f"{path}.{key}", member) for key, member in value.items()]
            if isinstance(value, dict)
            else []
        )
        children += (
            [(f"{path}[]", element) for element in value]
            if isinstance(value, list)
            else []
        )
        for child_path, child in children:
            yield child_path, JSON_TYPES.get(type(child), "number")
            yield from walk_json_paths(child_path, child)

    model = Lake(lake)
    hashes_by_path = defaultdict(list)
    for job_id, job in model.jobs.items():
        for file in model.distinct_files(job_id):
            for record in (
                parse_json_objects(file.content, job)
                if detect_format(file, job) == "json"
                else ()
            ):
                for path_and_type in walk_json_paths("$", record):
                    hashes_by_path[job_id, *path_and_type].append(file.hash)
    assert_rows(
        json_path_types(spark, lake),
        [
            (*key, len(hashes), len(set(hashes)))
            for key, hashes in hashes_by_path.items()
        ],
    )


def test_schema_drift_detects_added_and_missing_columns(spark, lake):
    model, expected = Lake(lake), []
    for dataset, known_columns in zip(
        DATASETS, (CUSTOMER_COLUMNS, ORDER_COLUMNS, INSURANCE_COLUMNS)
    ):
        job_id = f"{dataset}_raw"
        files_by_column = defaultdict(list, {name: [] for name in known_columns})
        for file in model.pending(job_id):
            for record in read_file(file, model.jobs[job_id])[0]:
                for name in (
                    name for name, value in record.items() if value is not None
                ):
                    files_by_column[name].append((file.modified_at, file.hash))
        for name, files in files_by_column.items():
            change = (
                "added" if name not in known_columns else "kept" if files else "absent"
            )
            stored_count = sum(row.get(name) is not None for row in model.raw[dataset])
            expected.append(
                (
                    job_id,
                    name,
                    change,
                    stored_count,
                    len(files),
                    len(set(files)),
                    min(files, default=[None])[0],
                )
            )
    assert_rows(schema_drift(spark, lake), expected)


def test_replay_repairs_prefixes_and_trailing_commas_only(spark, lake):
    model, expected = Lake(lake), []
    ledger_entries = model.load_entries()
    for row in model.quarantine:
        if (
            row["_batch_id"].startswith("customers_raw__")
            and row["_source_file_hash"] in ledger_entries
        ):
            text = "".join(row["_corrupt_record"].partition("{")[1:])
            record = try_parse_json_as(
                dict, text[:-2] + "}" if text.endswith(",}") else text
            )
            values = [
                stringify_json_value((record or {}).get(name))
                for name in CUSTOMER_COLUMNS[:5]
            ]
            expected.append(
                (
                    row["_source_file_hash"],
                    row["_corrupt_record"],
                    record is not None,
                    *values,
                )
            )
    assert_rows(replay_quarantine(spark, lake), expected)


def test_salvage_recovers_longest_valid_prefix_of_object_array(spark, lake):
    model, expected = Lake(lake), []
    for file in model.distinct_files("orders_raw"):
        text = decode_text(file.content).lstrip(WHITESPACE)
        if (
            detect_format(file, model.jobs["orders_raw"]) == "json"
            and try_parse_json_as(list, text) is None
        ):
            prefixes = (
                try_parse_json_as(list, text[:end] + "]")
                for end in range(len(text), 0, -1)
                if text[end - 1] == "}"
            )
            records = next(
                (
                    prefix
                    for prefix in prefixes
                    if prefix and set(map(type, prefix)) == {dict}
                ),
                [],
            )
            expected += [
                (
                    file.hash,
                    seq,
                    *(
                        stringify_json_value(record.get(name))
                        for name in ORDER_COLUMNS[:5]
                    ),
                )
                for seq, record in enumerate(records)
            ]
    assert_rows(salvage_truncated_documents(spark, lake), expected)


def test_order_item_fields_are_null_on_type_mismatch(spark, lake):
    def get_typed_field(value: object, name: str, *allowed_types: type):
        return (
            value[name]
            if isinstance(value, dict) and type(value.get(name)) in allowed_types
            else None
        )

    model, expected = Lake(lake), []
    ledger_entries = model.load_entries()
    for row in (
        row for row in model.raw["orders"] if row["_source_file_hash"] in ledger_entries
    ):
        express = get_typed_field(
            try_parse_json_as(dict, row["shipping"], json.loads), "express", bool
        )
        for position, item in enumerate(
            try_parse_json_as(list, row["items"], json.loads) or []
        ):
            quantity = get_typed_field(item, "qty", int)
            price = get_typed_field(item, "price", int, float)
            quantity = (
                quantity if quantity is None or -(2**63) <= quantity < 2**63 else None
            )
            typed_values = (
                get_typed_field(item, "sku", str),
                quantity,
                None if price is None else float(price),
                express,
            )
            expected.append(
                (row["_source_row_uuid"], position, row["order_id"], *typed_values)
            )
    assert_rows(flatten_order_items(spark, lake), expected)
