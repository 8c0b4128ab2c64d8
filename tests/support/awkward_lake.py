"""Build a small data lake snapshot of edge cases. All data is synthetic, and the corrupt files are intentional."""

import gzip
import hashlib
import io
import random
import uuid
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT, TIME = pa.string(), pa.timestamp("us")
QUARANTINE_LINEAGE = {
    "_source_file_name": TEXT,
    "_source_file_hash": TEXT,
    "_batch_id": TEXT,
    "_run_id": TEXT,
    "_ingestion_timestamp": TIME,
}
RAW_LINEAGE = QUARANTINE_LINEAGE | {
    "_ingestion_date": pa.date32(),
    "_record_seq": pa.int64(),
}

JOB_SETTINGS = {
    "customers": {"source_uri": "abfss://in@lake.invalid/customers/"},
    "orders": {"source_uri": "abfss://in@lake.invalid/orders/", "json_multiline": True},
    "medical_insurance": {
        "source_uri": "abfss://in@lake.invalid/policies/",
        "source_pattern": "*.csv",
    },
    "claims": {
        "source_uri": "s3a://in.invalid/claims/",
        "source_format": " CSV ",
        "source_pattern": "clm_s???_*",
        "csv_header": False,
        "csv_delimiter": "|",
    },
    "providers": {
        "source_uri": "gs://in.invalid/providers/",
        "source_pattern": "*.[cC][sS][vV]",
        "csv_delimiter": ";",
        "csv_encoding": "iso-8859-1",
    },
    "tickets": {
        "source_uri": "file:///in/tickets/",
        "source_pattern": "*.csv",
        "csv_multiline": True,
    },
    "stock": {
        "source_uri": "s3a://in.invalid/events/stock/",
        "source_pattern": "*.tsv",
        "csv_delimiter": "\t",
    },
    "app_events": {"source_uri": "s3a://in.invalid/events/"},
    "payments": {"source_uri": "gs://in.invalid/payments/"},
    "dropzone": {"source_uri": "file:///in/drop+zone/", "source_pattern": "**/*.none"},
}

# Use few distinct timestamps so that ties are common. One falls in the America/New_York DST gap.
TIMES = [
    datetime(2025, 1, 5, 23, 59, 59, 999999),
    datetime(2025, 1, 30, 8),
    datetime(2025, 1, 31),
    datetime(2025, 2, 2, 12, 0, 0, 500000),
    datetime(2025, 2, 6, 12),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 15),
    datetime(2025, 3, 18),
    datetime(2025, 4, 1),
]

SOURCE_VALUES = {
    "customers": {
        "id": ["1", "1", "1", " 1 ", "007", "7", "2", "\t2", "", "  ", None],
        "name": ["Ada", "ada", "", None],
        "email": ["a@x.example", None],
        "city": ["Zürich", "Zürich", "zürich", "𝒜", "\uff21", "", None],
        "address": [None],
        "note": [None, None, "12\n"],
    },
    "orders": {
        "order_id": ["10", "11", None],
        "customer_id": ["1", "1", " 7", "99", "", None],
        "ordered_at": ["2025-01-02T03:04:05Z", "soon"],
        "status": ["paid", None],
        "total": ["1.50", "-3", " 4.25 "],
        "items": [
            '[{"price":1.5,"qty":2,"sku":"K1"},null,7,[1],{"sku":5,"qty":"2","price":"1"}]',
            '[{"qty":1.0,"price":1e2},{"qty":1e2,"price":3},{"qty":9223372036854775808,"price":true}]',
            '[{"qty":-9223372036854775808,"price":0.1234567890123456789012345678901234567890123,"sku":""}]',
            ' [{"sku":"padded"}] ',
            '[{"sku":"K1"}] trailing',
            '[{"sku":"K1"}],[1]',
            '[{"sku":"K1"}',
            '{"sku":"K1"}',
            '"[1]"',
            "[]",
            "",
            None,
        ],
        "shipping": [
            '{"express":true}',
            '{"express":false}',
            '{"express":"true"}',
            '{"express":true}x',
            "[true]",
            None,
        ],
    },
    "medical_insurance": {
        "age": ["19", "19", "19", " 64 ", "007", "1000", "19\n", "١٩", None],
        "sex": ["female", "female", "female", "MALE ", "?"],
        "bmi": ["27.9", "27.9", "27.9", "30", "27,9", "1.123456", "1.", ""],
        "children": ["0", "0", "0", "-1"],
        "smoker": ["yes", "no", "no", "y"],
        "region": ["northeast", "northeast", "SouthWest", "ſouthwest", None],
        "charges": [
            "16884.924",
            "16884.924",
            "999999999.99999",
            '$1,2"3',
            "a\r\nb\r",
            "\\",
        ],
    },
}

CORRUPT_RECORDS = [
    'INFO sent {"id":1.10,"name":"Ada","address":{"z":null,"city":"Ü","floor":1.0E1}}',
    '{"id":2,"email":null,}',
    '{"id":3,}\n',
    '{"id":4}{"id":5}',
    '[{"id":6}]',
    ' \n{"id":',
    "1,Ada",
    "a|b",
    "END",
    "",
]


def to_parquet_bytes(columns: dict[str, pa.Array], **options: object) -> bytes:
    sink = io.BytesIO()
    pq.write_table(pa.table(columns), sink, **options)
    return sink.getvalue()


def _build_landing_files() -> dict[str, dict[str, bytes]]:
    customers = b"id,name\n1,Ada\n1,Ada\n2,Bo,surplus\n3\n"
    policies = b"age,sex,bmi,children,smoker,region,charges\r\n19,female,27.9,0,yes,southwest,1.5\r\n"
    decimal_parquet = to_parquet_bytes(
        {
            "payment_id": pa.array([1, None]),
            "paid_at": pa.array(
                [datetime(2025, 3, 9, 2, 30, 0, 500000), datetime(2025, 1, 10)], TIME
            ),
            "amount": pa.array(
                [Decimal("12.50"), Decimal("-0.01")], pa.decimal128(12, 2)
            ),
            "method": pa.array(
                [{"kind": 'c"\\ä\n', "issuer": None}, None],
                pa.struct({"kind": TEXT, "issuer": TEXT}),
            ),
            "fees": pa.array([[1, None], []], pa.list_(pa.int32())),
            "labels": pa.array([[("z", None), ("a", "1")], []], pa.map_(TEXT, TEXT)),
        }
    )
    double_parquet = to_parquet_bytes(
        {
            "amount": pa.array([12.5, 1.25e7, 5e-4, 2e23]),
            "settled": pa.array([True, False] * 2),
        }
    )
    return {
        "customers": {
            "a/export.csv": customers,
            "b/export.csv": b'\xef\xbb\xbf\r\n"name",id\r\n \t\r\n"Ada ""A"", Jr.",4\r\n"",\r\nback\\,5\rx\r\n\xff,6',
            "b/copy 100%+[1].CSV": customers,
            "k=v/%20.csv": b"id,name,loyalty_tier\n8,Cy,gold\nid,name,loyalty_tier\n",
            "header_only.csv": b"id,name\r\n",
            "blank.csv": b"\n \n",
            "empty.done": b"",
            "lines.ndjson": (
                b'{"id":1.10,"address":{"z":null,"b":[1,null,{}],"a":"\\u00e9\\/"}}\n'
                b'\n{"id":\n[{"id":9},{}]\n[]\n7\n'
            ),
            "sniffed": b'  {"id":1e5,"note":"","city":true}',
            "all_bad.json": b'nope\r\n{"id":NaN}\r\n[{"id":1},2]\r\n{"id":1} x',
            "_SUCCESS": b"id\nhidden\n",
            ".partial.csv": customers,
        },
        "orders": {
            "whole.json": (
                b'[\n{"order_id": 1, "total": 2.50, "items": [{"sku": "K", "qty": 1}], "channel": "web"}\n]\n'
            ),
            "one.json": b'{\n"order_id": 2, "shipping": {"slot": null, "a.b": [[]]}}',
            "cut.json": (
                b' [{"order_id": 3, "status": "a},{]"} ,\n{"order_id": 4, "total": 1.10}, {"order_id": 5, "it\r\n'
            ),
            "cut_early.json": b'[{"order_id": 6',
            "no_comma.json": b'[{"order_id": 7} {"order_id": 8}]\n\n',
            "not_objects.json": b'[{"order_id": 9}, 1]',
            "stops_at_number.json": b'[{"order_id": 10}, 1, {"order_id": 11}',
            "none.json": b"[\n\n]\n",
            "also_customers.csv": customers,
            "empty.json": b"",
        },
        "medical_insurance": {
            "p1.csv": policies
            + b"20,male\r\n21,male,1,2,no,north,3,surplus\r\nEND\r\n",
            "p2.csv": b"sex,age\nmale, 30 \n",
            "p3.csv": policies,
            "again/p3.csv": policies,
            "p4.csv": b"age,sex\n1,2\n3\n",
            "p5.CSV": policies + b"\n",
        },
        "claims": {
            "clm_s001_a.json": b'{a\t1}|2\n007| x \n1|2|3\n"A|R"|\n',
            "clm_s002_b": b"1|2|3|4|5|6|7\n",
            "clm_s02_c": b"1|2\n",
        },
        "providers": {
            "p.cSv": 'provider_id;name;fee\n1;"Hôpital; Süd";35,60 £\n2\n'.encode(
                "latin-1"
            )
        },
        "tickets": {
            "t.csv": b'ticket_id,body\r\n1,"a\r\n\r\n""b"",\nc"\r\n\r\n2,"x\ny",surplus\r\n3,\r\n',
            "sub/t.csv": b"ticket_id\n4\n",
        },
        "stock": {"s.tsv": b'sku\tremark\nK1\t"a\tb"\n\t\nK2\t\nK3\ta,b \nK4\n'},
        "app_events": {
            "e.jsonl": b'{"event_id":1000000000005000003180,"reading":-0.0E+0,"ok":false,"tags":[null]}\n'
        },
        "payments": {
            "a.parquet": decimal_parquet,
            "b.pq": double_parquet,
            "c": decimal_parquet,
            "z.parquet": b"",
        },
        "dropzone": {
            "x/y/u1": "ref,unit.price,qty (box),`q`,größe,_run_id\nU1,1.0,2,3,,r\nU2\n".encode(),
            "u2.txt": b'\n\t{"ref":"U3","_batch_id":"b","select":{"b":1,"a":2}}',
            "u3.out": to_parquet_bytes(
                {"ref": pa.array(["U4"]), "Order No": pa.array([5])}
            ),
            "u4": b"    {x}\n{y}",
        },
        "": {
            "abfss://in@lake.invalid/customers2/export.csv": customers,
            "abfss://in@lake.invalid/customers2/cut.csv.gz": gzip.compress(
                customers, mtime=0
            )[:-12],
            "abfss://in@lake.invalid/unsorted/p.csv.gz": gzip.compress(
                policies, mtime=0
            ),
            "abfss://in@lake.invalid/unsorted/wide.csv": policies.decode().encode(
                "utf-16"
            ),
            "abfss://in@lake.invalid/unsorted/cut.parquet": decimal_parquet[:100],
            "abfss://in@lake.invalid/unsorted/short": b"PAR1PAR1",
            "abfss://in@lake.invalid/unsorted/really_json.csv": b'{"id":1}',
            "abfss://in@lake.invalid/unsorted/.json": b"a,b",
        },
    }


def build_job_row(dataset: str, **overrides: object) -> dict:
    """Return an ``ingest_jobs`` row for the dataset, with ``overrides`` applied to the defaults."""
    defaults = {
        "job_id": f"{dataset}_raw",
        "dataset": dataset,
        "source_uri": f"s3a://in.invalid/{dataset}/",
        "source_format": None,
        "source_pattern": "*",
        "table_name": f"bronze_{dataset}",
        "table_location": f"abfss://raw@lake.invalid/{dataset}/",
        "csv_header": True,
        "csv_delimiter": ",",
        "csv_encoding": "utf-8",
        "csv_multiline": False,
        "json_multiline": False,
    }
    return defaults | overrides


def write_edge_case_lake(folder: Path, seed: int = 7) -> str:
    """Write all snapshot tables to ``folder``. The seed controls the timestamps, stored rows and ledger entries."""
    rng = random.Random(seed)
    jobs = [
        build_job_row(dataset, **settings) for dataset, settings in JOB_SETTINGS.items()
    ]
    files_by_dataset = _build_landing_files()
    source_uris = {job["dataset"]: job["source_uri"] for job in jobs}
    files = [
        {
            "uri": source_uris.get(dataset, "") + path,
            "modified_at": rng.choice(TIMES),
            "content": content,
        }
        for dataset, contents in files_by_dataset.items()
        for path, content in contents.items()
    ]
    ledger, quarantine, log = [], [], []
    for dataset, values in SOURCE_VALUES.items():
        loads = _generate_past_loads(rng, dataset, files_by_dataset[dataset])
        rows = [
            _generate_raw_row(rng, load, values)
            for load in loads
            for _ in range(rng.choice([0, 1, 3, 8, 40]))
        ]
        _write(
            folder,
            f"raw_{dataset}",
            rows,
            {"_source_row_uuid": TEXT} | dict.fromkeys(values, TEXT) | RAW_LINEAGE,
        )
        quarantine += [
            load | {"_corrupt_record": text}
            for load in loads
            for text in rng.choices(CORRUPT_RECORDS, k=rng.choice([0, 5]))
        ]
        ledger += _generate_ledger_rows(rng, loads)
        log += _generate_log_lines(rng, dataset, loads)
    pq.write_table(pa.Table.from_pylist(jobs), folder / "ingest_jobs.parquet")
    pq.write_table(_build_order_export(), folder / "order_export.parquet")
    _write(
        folder,
        "landing_files",
        files,
        {"uri": TEXT, "modified_at": TIME, "content": pa.binary()},
    )
    ledger_columns = {
        "content_hash": TEXT,
        "file_name": TEXT,
        "status": TEXT,
        "ingestion_timestamp": TIME,
    }
    _write(folder, "file_ledger", ledger, ledger_columns)
    _write(
        folder, "quarantine", quarantine, {"_corrupt_record": TEXT} | QUARANTINE_LINEAGE
    )
    log_columns = {
        "run_id": TEXT,
        "line_no": pa.int32(),
        "job_id": TEXT,
        "logged_at": TIME,
    }
    _write(
        folder,
        "run_log",
        log,
        log_columns | dict.fromkeys(["event", "file_name", "detail"], TEXT),
    )
    return str(folder)


def write_empty_lake(folder: Path) -> str:
    """Write a snapshot in which every table except ``ingest_jobs`` is empty."""
    for table_path in Path(write_edge_case_lake(folder)).glob("*.parquet"):
        if table_path.stem != "ingest_jobs":
            pq.write_table(pq.read_schema(table_path).empty_table(), table_path)
    return str(folder)


def _write(
    folder: Path, table_name: str, rows: list[dict], columns: dict[str, pa.DataType]
) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{table_name}.parquet"
    )


def _generate_uuid(rng: random.Random) -> str:
    return str(uuid.UUID(int=rng.getrandbits(128), version=4))


def _generate_past_loads(
    rng: random.Random, dataset: str, contents: dict[str, bytes]
) -> list[dict]:
    """Generate lineage records for past loads.

    Covers files present in and absent from the landing zone, files loaded by multiple runs, and one manual load.
    """
    hashes = [
        hashlib.sha256(content).hexdigest()
        for content in [*contents.values(), *map(rng.randbytes, [9] * 8)]
    ]
    run_ids = [_generate_uuid(rng) for _ in range(6)]
    loads = [
        {
            "_source_file_name": rng.choice(
                [
                    "export.csv",
                    "export.csv",
                    "Export.csv",
                    f"{file_hash[0]}.csv",
                    f"{dataset}{file_hash[:3]}",
                ]
            ),
            "_source_file_hash": file_hash,
            "_batch_id": f"{dataset}_raw__{run_id[:8]}",
            "_run_id": run_id,
            "_ingestion_timestamp": rng.choice(TIMES),
        }
        for file_hash in hashes
        for run_id in rng.sample(run_ids, rng.choice([0, 1, 1, 2, 3]))
    ]
    return [
        *loads,
        loads[0] | {"_batch_id": "manual", "_source_file_hash": hashes[-1] + "\n"},
    ]


def _generate_raw_row(rng: random.Random, load: dict, values: dict[str, list]) -> dict:
    return (
        load
        | {name: rng.choice(choices) for name, choices in values.items()}
        | {
            "_source_row_uuid": _generate_uuid(rng),
            "_ingestion_date": load["_ingestion_timestamp"].date()
            + timedelta(days=rng.random() < 0.05),
            "_record_seq": rng.choice(
                [rng.randrange(-1, 50), 2**33 + rng.randrange(1000)]
            ),
        }
    )


def _generate_ledger_rows(rng: random.Random, loads: list[dict]) -> list[dict]:
    rows = [
        {
            "content_hash": load["_source_file_hash"],
            "file_name": load["_source_file_name"],
            "status": rng.choice(
                ["bronze_loaded"] * 4
                + ["Bronze_Loaded", "bronze_loaded ", "verified", "failed"]
            ),
            "ingestion_timestamp": rng.choice([*TIMES, None, None]),
        }
        for load in loads
        for _ in range(rng.choice([0, 1, 1, 2]))
    ]
    return rows + rows[::4]


def _generate_log_lines(
    rng: random.Random, dataset: str, loads: list[dict]
) -> list[dict]:
    file_names = [
        None,
        *sorted({load["_source_file_name"] for load in loads})[:3],
        "export.csv",
    ]
    events = ["loaded"] * 4 + [
        "started",
        "skipped",
        "recovered",
        "failed",
        "finished",
        "Finished",
    ]
    lines = [
        {
            "run_id": run_id,
            "line_no": line_no,
            "job_id": f"{dataset}_raw",
            "logged_at": rng.choice(TIMES),
            "event": rng.choice(events),
            "file_name": rng.choice(file_names),
            "detail": rng.choice([None, "", "disk full", "timeout\r\n  at step 3"]),
        }
        for run_id in sorted({load["_run_id"] for load in loads})[1:]
        for line_no in rng.sample(
            [-(2**31), -1, *range(12), 32768, 32769, 2**31 - 1], rng.choice([1, 6, 14])
        )
    ]
    return lines + lines[::3]


def _build_order_export() -> pa.Table:
    item_type = pa.struct(
        {"sku": TEXT, "qty": pa.int32(), "price": pa.decimal128(10, 2)}
    )
    return pa.table(
        {
            "order_id": pa.array([1, 1, 2, 3]),
            "ordered_at": pa.array([TIMES[5], TIMES[5], TIMES[3], None], TIME),
            "deliver_on": pa.array([date(2025, 1, 2), date(2025, 1, 2), None, None]),
            "total": pa.array(
                [Decimal("-1.50"), Decimal("-1.50"), Decimal(0), None],
                pa.decimal128(12, 2),
            ),
            "weight": pa.array([2e23, 2e23, float("nan"), 5e-4]),
            "receipt": pa.array([b"r\xc3\xa9f", b"r\xc3\xa9f", b"\xff", None]),
            "note": pa.array(['"a"\n', '"a"\n', "", None]),
            "items": pa.array(
                [[], [], [{"sku": "é\n", "price": Decimal("2.50")}, {}, None], None],
                pa.list_(item_type),
            ),
        }
    )
