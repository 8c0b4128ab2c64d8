"""Files read in chunks yield the same records as files read whole. All test data is synthetic."""

import csv
import gzip
import io
import json
import os
import random
from dataclasses import asdict, replace
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from landfall.ingest import load_job
from landfall.runtime import checkpoint
from landfall.sources import FolderLanding
from landfall.sources.blocks import explode_malformed_records, explode_valid_records
from landfall.sources.folder import PIECE_BYTES_SETTING
from landfall.storage import Table
from tests.support.awkward_lake import to_parquet_bytes
from tests.support.compare import assert_rows
from tests.support.model import File, read_file

COLUMNS = ("id", "text", "nested")


@pytest.fixture(autouse=True)
def tiny_pieces(settings):
    settings({PIECE_BYTES_SETTING: "64"})


def generate_edge_case_text(rng: random.Random, alphabet: str) -> str:
    return "".join(rng.choices(alphabet, k=rng.choice([0, 3, 10, 150])))


def generate_csv_file(alphabet: str) -> bytes:
    rng = random.Random(alphabet)
    buffer = io.StringIO()
    records = [
        [i, generate_edge_case_text(rng, alphabet), "surplus"][
            : rng.choice([0, 2, 2, 3])
        ]
        for i in range(150)
    ]
    csv.writer(buffer).writerows([[], ["id", "text"], *records])
    return buffer.getvalue().encode("utf-8-sig")


def generate_json_records() -> list[dict]:
    rng = random.Random(3)
    alphabet = 'a"\\\\{}[],é\n'
    return [
        {
            "id": i,
            "text": generate_edge_case_text(rng, alphabet),
            "nested": [{"a": {}}, {"b": generate_edge_case_text(rng, alphabet)}],
        }
        for i in range(100)
    ]


def assert_load_matches_model(site, files: dict[str, bytes], **settings) -> None:
    job = replace(site.job, csv_delimiter=",", **settings)
    site.deliver(files)
    load_job(site.spark, job)
    expected_rows, expected_corrupt = [], []
    for name, content in files.items():
        decompressed = gzip.decompress(content) if name.endswith(".gz") else content
        well_formed, malformed = read_file(
            File(name.removesuffix(".gz"), None, decompressed), asdict(job)
        )
        file_hash = File(name, None, content).hash
        expected_rows += [
            (name, file_hash, seq, *map(record.get, COLUMNS))
            for seq, record in enumerate(well_formed)
        ]
        expected_corrupt += malformed
    raw_df = site.stores.raw.read_columns(COLUMNS)
    assert_rows(
        raw_df.select(
            "_source_file_name", "_source_file_hash", "_record_seq", *COLUMNS
        ),
        expected_rows,
    )
    assert site.quarantined() == sorted(expected_corrupt)


@pytest.mark.parametrize("header", [True, False])
def test_csv_lines(site, header):
    files = {
        "a.csv": generate_csv_file('ab ,"é'),
        "b.csv.gz": gzip.compress(generate_csv_file("xy")),
        "small.csv": b"id\n1",
    }
    assert_load_matches_model(site, files, csv_header=header)


def test_csv_with_quoted_newlines(site, as_if_large):
    assert_load_matches_model(
        site, {"a.csv": generate_csv_file('a,"\r\n')}, csv_multiline=True
    )


def test_csv_with_non_splittable_encoding(site):
    with_bom = generate_csv_file("aĊ").decode("utf-8-sig").encode("utf-16")
    without_bom = with_bom.decode("utf-16").encode("utf-16-be")
    assert_load_matches_model(
        site,
        {
            "a.csv": with_bom,
            "b.csv": without_bom,
            "cut.csv.gz": gzip.compress(with_bom[:-1]),
        },
        csv_encoding="utf-16",
    )


def test_json_lines(site):
    lines = [json.dumps(record) for record in generate_json_records()]
    malformed_lines = [
        line[:-1] if i % 9 else "\ufeff" + line for i, line in enumerate(lines)
    ]
    one_line = json.dumps(generate_json_records()).encode()
    files = {
        "many_lines.jsonl": "\n".join(lines + malformed_lines).encode(),
        "two_long_lines.json": one_line + b"\n" + one_line,
        "one_line.json": one_line + b"\r\n",
        "one_cut_line.json": one_line[:-1],
        "nothing.json.gz": gzip.compress(b""),
    }
    assert_load_matches_model(site, files)


def test_json_arrays(site, as_if_large):
    records = generate_json_records()
    files = {
        "tight.json": json.dumps(
            records, separators=(",", ":"), ensure_ascii=False
        ).encode("utf-8-sig"),
        "indented.json.gz": gzip.compress(json.dumps(records, indent=2).encode()),
        "late_start.json": b"[" + b" " * 200 + json.dumps(records).encode()[1:],
        "one_object.json": json.dumps(
            {"id": records[1], "text": records[2], "nested": records}
        ).encode(),
    }
    assert_load_matches_model(site, files, json_multiline=True)


def test_invalid_json_array_is_one_malformed_record(site):
    valid_json = json.dumps(generate_json_records()).encode()
    files = {
        "sound.json": valid_json,
        "cut.json": valid_json[:-300],
        "leading_comma.json": b"[" + b" " * 200 + b"," + valid_json[1:],
        "trailing_comma.json": valid_json[:-1] + b",]",
        "missing_comma.json": valid_json.replace(b'}, {"id": 50', b'} {"id": 50'),
        "a_number.json": valid_json.replace(b'{"id": 50', b'7, {"id": 50'),
        "twice.json": valid_json + valid_json,
    }
    assert_load_matches_model(site, files, json_multiline=True)


@pytest.mark.parametrize("multiline", [True, False])
def test_json_array_is_split_into_blocks(spark, site, multiline):
    site.deliver({"a.json": json.dumps(generate_json_records()).encode()})
    landing = FolderLanding(spark, [replace(site.job, json_multiline=multiline)])
    blocks_df = landing.read(checkpoint(landing.inventory()))
    total_records, max_per_block = blocks_df.agg(
        F.sum("well_formed"), F.max("well_formed")
    ).first()
    assert total_records == 100 and max_per_block <= 2


def test_load_survives_shuffle_and_cache_loss_before_each_write(
    spark, site, monkeypatch
):
    original_append = Table.append
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def append_after_executor_loss(table: Table, rows) -> None:
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().removeRdd(rdd_id)
        original_append(table, rows)

    monkeypatch.setattr(Table, "append", append_after_executor_loss)
    files = {
        "a.csv.gz": gzip.compress(generate_csv_file('a,"\n')),
        "b.json": json.dumps(generate_json_records()).encode(),
        "c": b"id\n1",
    }
    assert_load_matches_model(site, files, csv_multiline=True)


def test_parquet_files_with_different_schemas(site, as_if_large):
    numbers = range(50)
    files = {
        "a.parquet": to_parquet_bytes(
            {"id": pa.array(numbers), "nested": [[n, None] for n in numbers]},
            row_group_size=7,
        ),
        "b +%20.parquet": to_parquet_bytes(
            {"text": [n / 4 for n in numbers], "id": [Decimal("1.50")] * 50}
        ),
        "nanoseconds.parquet": to_parquet_bytes(
            {"text": pa.array([n * 10**8 for n in numbers], pa.timestamp("ns"))}
        ),
        "no_rows.parquet": to_parquet_bytes({"id": pa.array([], pa.string())}),
    }
    assert_load_matches_model(site, files)


@pytest.mark.parametrize("multiline", [True, False])
def test_records_are_independent_of_chunk_size_with_misplaced_quotes(
    spark, site, settings, multiline
):
    rng = random.Random(5)
    tokens = [
        b"a",
        b"bcdefg",
        b",",
        b",",
        b"\n",
        b"\r\n",
        b"\r",
        b" ",
        b'""',
        b"\xef\xbb\xbf",
    ]
    for i in range(40):
        weights = [1] * len(tokens) + [rng.choice([0.002, 0.05, 1])] * 2
        body = b"".join(
            rng.choices([*tokens, b'"', b',"'], weights, k=rng.choice([200, 2_500]))
        )
        header = rng.choice([b"", b"\xef\xbb\xbf", b" \n" * 100]) + rng.choice(
            [b"id,text\n", b'"id,text\n']
        )
        site.deliver({f"{i}.{rng.choice(['csv'] * 9 + ['gz'])}": header + body})
    results = []
    for chunk_bytes in (2**30, 4_096, 64):
        settings(
            {
                PIECE_BYTES_SETTING: str(chunk_bytes),
                "spark.sql.files.openCostInBytes": "0",
            }
        )
        landing = FolderLanding(
            spark, [replace(site.job, source_format="csv", csv_multiline=multiline)]
        )
        with landing.parsed(checkpoint(landing.inventory())) as blocks_df:
            valid_df = explode_valid_records(blocks_df).select(
                "file_name", "record_seq", "columns", "fields"
            )
            corrupt_df = explode_malformed_records(blocks_df).select(
                "file_name", "corrupt_record"
            )
            results.append((sorted(valid_df.collect()), sorted(corrupt_df.collect())))
    assert all(results[0]) and results[0] == results[1] == results[2]


def test_file_with_large_decompressed_size_is_split(spark, site, settings):
    settings({PIECE_BYTES_SETTING: "2000"})
    assert_load_matches_model(
        site,
        {
            "a.csv.gz": gzip.compress(b"id\n" + b"1\n" * 20_000),
            "b.csv.gz": gzip.compress(b"id\n2"),
        },
    )
    landing = FolderLanding(spark, [site.job])
    assert (
        landing.read(checkpoint(landing.inventory()))
        .agg(F.max("well_formed"))
        .first()[0]
        <= 1_000
    )


def test_finds_header_beyond_first_split(site, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "100",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines = b"".join(b"%d,x\n" % i for i in range(40))
    assert_load_matches_model(
        site,
        {
            f"{num_blanks}.csv": b"\n" * num_blanks + b"id,text\n" + lines
            for num_blanks in (92, 93, 100, 101)
        },
    )


@pytest.mark.parametrize("name", ["a.csv", "a.csv.gz", "a.parquet"])
@pytest.mark.parametrize(
    "moment", ["catalog", "quarantine"], ids=["before reading", "after reading"]
)
def test_same_size_overwrite_fails_run(site, monkeypatch, name, moment):
    content = (
        to_parquet_bytes({"id": [1]})
        if name.endswith("parquet")
        else generate_csv_file("ab")
    )
    site.deliver({name: gzip.compress(content) if name.endswith(".gz") else content})
    original_append = getattr(site.stores, moment).append

    def append_and_overwrite(rows) -> None:
        original_append(rows)
        os.utime(site.landing / name, (1, 1))

    monkeypatch.setattr(getattr(site.stores, moment), "append", append_and_overwrite)
    with pytest.raises(Exception, match=f"{name} changed while"):
        site.load()
    assert site.ledger_names() == []


def test_files_of_all_sizes_load_from_hadoop_viewfs_mount(site, settings):
    settings(
        {
            "fs.viewfs.mounttable.landfall.link./in": site.landing.as_uri(),
            PIECE_BYTES_SETTING: "2000",
        }
    )
    lines = "\n".join(map(json.dumps, generate_json_records())).encode()
    files = {
        "a.csv": generate_csv_file("ab"),
        "b.json": lines,
        "c.parquet": to_parquet_bytes({"id": pa.array(range(500))}),
    }
    files |= {
        "d.csv": b"id\n1",
        "e.json": b'{"id": 1}',
        "f.parquet": to_parquet_bytes({"id": [1]}),
    }
    assert_load_matches_model(site, files, source_uri="viewfs://landfall/in")


def test_supported_parquet_uses_native_spark_reader(spark, site):
    site.deliver(
        {
            "a.parquet": to_parquet_bytes({"id": [1]}),
            "b.parquet": to_parquet_bytes({"id": [[0.5]]}),
        }
    )
    landing = FolderLanding(spark, [site.job])
    blocks_df = landing.read(checkpoint(landing.inventory()))
    assert "Arrow" not in blocks_df._jdf.queryExecution().executedPlan().toString()
    assert_rows(blocks_df.select("rows"), [([["1"]],), ([["[0.5]"]],)])


def test_small_parquet_files_are_cached(spark, site):
    site.deliver(
        {
            "a.parquet": to_parquet_bytes({"id": [1]}),
            "b.parquet": to_parquet_bytes({"id": [[0.5]]}),
        }
    )
    landing = FolderLanding(spark, [site.job])
    with landing.parsed(checkpoint(landing.inventory())) as blocks_df:
        assert (
            "InMemoryRelation"
            in blocks_df._jdf.queryExecution().optimizedPlan().toString()
        )
        assert_rows(
            blocks_df.select("file_name", "rows"),
            [("a.parquet", [["1"]]), ("b.parquet", [["[0.5]"]])],
        )


def test_small_parquet_files_need_no_inner_join_at_write_time(spark, site):
    nanosecond_parquet = to_parquet_bytes({"text": pa.array([0], pa.timestamp("ns"))})
    site.deliver(
        {"a.parquet": to_parquet_bytes({"id": [1]}), "b.parquet": nanosecond_parquet}
    )
    landing = FolderLanding(spark, [site.job])
    with landing.parsed(checkpoint(landing.inventory())) as blocks_df:
        assert (
            "Join Inner"
            not in blocks_df._jdf.queryExecution().optimizedPlan().toString()
        )
        assert_rows(
            blocks_df.select("file_name", "first_seq", "well_formed"),
            [("a.parquet", 0, 1), ("b.parquet", 0, 1)],
        )
