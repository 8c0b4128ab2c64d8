"""Tests for individual ingestion runs against real directories. The corrupt files are synthetic."""

import bz2
import gzip
import json
import os
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest
from landfall.ingest import Run, RunStats, load_job
from landfall.ingest.typed_source import load_typed_source
from landfall.reports.runs import summarise_runs
from landfall.runtime import checkpoint, run_concurrently
from landfall.schemas import LINEAGE_TYPES, source_columns
from landfall.sources import FolderLanding
from landfall.storage import Stores
from tests.support.awkward_lake import to_parquet_bytes
from tests.support.compare import assert_rows
from tests.support.plans import get_coalesce_and_broadcast_steps
from tests.support.site import Stopped, stopping

MIXED_FORMAT_FILES = {
    "a.csv": b"id,name\n1,Ada\n2,Bo\n3\n",
    "b.json": b'{"id": 4, "name": "Cy"}',
    "c.csv": b"name,id\nDi,5",
}
MIXED_FORMAT_ROWS = [("1", "Ada"), ("2", "Bo"), ("4", "Cy"), ("5", "Di")]


def get_file_mtimes(folder: Path) -> dict[Path, float]:
    return {path: path.stat().st_mtime for path in folder.rglob("*") if path.is_file()}


def test_mixed_formats_load_into_one_table_with_lineage(site):
    run = Run("12345678-abcd", datetime(2025, 3, 9, 2, 30))
    stats = site.load(
        MIXED_FORMAT_FILES
        | {
            "copy.csv": MIXED_FORMAT_FILES["a.csv"],
            "empty": b"",
            "_hidden.csv": b"id\n9",
        },
        run,
    )
    assert stats == RunStats(
        files_found=5, files_duplicate=1, files_loaded=4, rows_loaded=4, corrupt_rows=1
    )
    assert (
        dict(site.stores.raw.read().dtypes)
        == {"id": "string", "name": "string"} | LINEAGE_TYPES
    )
    assert_rows(site.raw("id", "name"), MIXED_FORMAT_ROWS)
    assert_rows(
        site.raw(
            "_batch_id", "_run_id", "_ingestion_timestamp", "_ingestion_date"
        ).distinct(),
        [("things_raw__12345678", run.run_id, run.started_at, date(2025, 3, 9))],
    )
    assert site.quarantined() == ["3"]
    assert site.ledger_names() == ["b.json", "c.csv", "copy.csv", "empty"]
    assert sorted(os.listdir(site.folder / "lake")) == [
        "bronze_corrupt",
        "landing_catalog",
        "things",
        "watermark",
    ]


def test_run_without_new_content_writes_no_data(site):
    site.load(MIXED_FORMAT_FILES)
    mtimes_before = get_file_mtimes(site.folder / "lake")
    assert site.load() == RunStats(files_found=3, files_skipped=3)
    assert get_file_mtimes(site.folder / "lake") == mtimes_before
    assert site.load({"renamed.csv": MIXED_FORMAT_FILES["a.csv"]}) == RunStats(
        files_found=4, files_skipped=4
    )
    changed_files = (
        get_file_mtimes(site.folder / "lake").items() ^ mtimes_before.items()
    )
    assert all("landing_catalog" in path.parts for path, _ in changed_files)


def test_new_columns_are_null_in_existing_rows(site):
    site.load({"a.csv": b"id\n1"})
    site.load({"a.csv": b"city,ID\nOslo,2"})
    assert_rows(site.raw("id", "city"), [("1", None), ("2", "Oslo")])


@pytest.mark.parametrize("store", ["raw", "quarantine", "ledger"])
def test_retry_after_crash_matches_clean_run(site, store):
    with stopping(getattr(site.stores, store), "append", 0), pytest.raises(Stopped):
        site.load(MIXED_FORMAT_FILES)
    assert site.ledger_names() == []
    assert site.load().files_recovered == (0 if store == "raw" else 3)
    assert_rows(site.raw("id", "name"), MIXED_FORMAT_ROWS)
    assert (site.quarantined(), site.ledger_names()) == (
        ["3"],
        sorted(MIXED_FORMAT_FILES),
    )


def test_failed_forced_reload_preserves_committed_rows(spark, site):
    site.load(MIXED_FORMAT_FILES)
    with pytest.raises(Exception, match="cannot read"):
        load_job(spark, replace(site.job, source_format="parquet"), force=True)
    assert_rows(site.raw("id", "name"), MIXED_FORMAT_ROWS)


def test_tables_with_existing_timezone_aware_timestamps_stay_readable(spark, site):
    site.deliver({"old.csv": b"id\n1", "crashed.csv": b"id\n2"})
    existing_df = spark.sql(
        """select string(id) as id, sha2('id\\n' || id, 256) as _source_file_hash,
           timestamp '2025-03-09 02:30:00Z' as _ingestion_timestamp, '2025-03-09' as _ingestion_date
           from range(1, 3, 1, 1)"""
    )
    existing_df.write.partitionBy("_ingestion_date").parquet(site.job.table_location)
    ledger_df = existing_df.filter("id = '1'").selectExpr(
        "_source_file_hash", "id", "'bronze_loaded'", "_ingestion_timestamp"
    )
    ledger_df.toDF(*site.stores.ledger.read().columns).write.parquet(
        site.stores.ledger.location
    )
    previous_ts = datetime(2025, 3, 9, 2, 30)
    current_ts = datetime(2025, 3, 9, 2, 45, 0, 123456)
    assert site.load(run=Run(started_at=current_ts)).files_recovered == 1
    assert_rows(
        site.raw("id", "_ingestion_timestamp"), [("1", previous_ts), ("2", current_ts)]
    )
    assert_rows(
        site.stores.ledger.read().select("ingestion_timestamp"),
        [(previous_ts,), (current_ts,)],
    )


def test_interrupted_backfill_preserves_committed_batches(site):
    files = {f"{i}.csv": f"id\n{i}\n".encode() for i in range(4)}
    with stopping(site.stores.quarantine, "append", 1), pytest.raises(Stopped):
        site.load(files, instalment_bytes=10)
    assert site.load() == RunStats(
        files_found=4, files_skipped=2, files_loaded=2, files_recovered=2, rows_loaded=2
    )
    assert_rows(site.raw("id"), ["0", "1", "2", "3"])


def test_concurrent_runs_load_each_file_exactly_once(spark, site):
    site.deliver(MIXED_FORMAT_FILES)
    results = run_concurrently(spark, [lambda: load_job(spark, site.job)] * 2)
    assert sorted(stats.files_loaded for stats in results) == [0, 3]
    assert_rows(site.raw("id", "name"), MIXED_FORMAT_ROWS)


def test_spark_job_count_does_not_grow_with_files_or_schemas(spark, site):
    def count_spark_jobs(label: str, num_files: int) -> int:
        spark.sparkContext.setJobGroup(label, label)
        site.load(
            {
                f"{label}{n}.csv": f"id,column_{n % 20}\n{label},{n}\nshort".encode()
                for n in range(num_files)
            }
        )
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(label))

    count_spark_jobs("first", 1)
    # Adaptive query execution may add or skip a small job, depending on which stage finishes first.
    assert count_spark_jobs("many", 200) <= count_spark_jobs("few", 1) + 5


def test_missing_landing_folder_raises(site):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        site.load(source_uri=f"{site.folder}/nowhere")


def test_unreadable_ledger_is_not_treated_as_empty(site):
    (site.folder / "lake/watermark").mkdir(parents=True)
    (site.folder / "lake/watermark/part-0.parquet").write_bytes(b"not a Parquet file")
    with pytest.raises(Exception, match="part-0.parquet"):
        site.load(MIXED_FORMAT_FILES)
    assert not site.stores.raw.has_data()


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("cut.parquet", to_parquet_bytes({"id": pa.array([1])})[:40]),
        ("cut.csv.gz", gzip.compress(b"id\n1")[:-9]),
    ],
    ids=["parquet", "gzip"],
)
def test_unreadable_file_raises_with_file_name(site, name, content):
    with pytest.raises(Exception, match=f"cannot read .*{name}"):
        site.load(MIXED_FORMAT_FILES | {name: content})
    assert (site.ledger_names(), site.quarantined()) == ([], [])


def test_file_modified_after_hashing_is_not_loaded_with_stale_hash(spark, site):
    site.deliver({"a.csv": b"id\n1"})
    landing = FolderLanding(spark, [site.job])
    inventory_df = checkpoint(landing.inventory())
    site.deliver({"a.csv": b"id\n2"})
    with pytest.raises(Exception, match="a.csv changed while"):
        landing.read(inventory_df).collect()


def test_unselected_files_are_not_reopened(spark, site):
    site.deliver({f"{i}.csv": f"id\n{i}".encode() for i in range(3)})
    landing = FolderLanding(spark, [site.job])
    selected_df = checkpoint(landing.inventory().filter("file_name != '1.csv'"))
    (site.landing / "1.csv").unlink()
    assert_rows(landing.read(selected_df).select("file_name"), [["0.csv"], ["2.csv"]])


def test_unknown_extension_raises_without_format_sniffing(site):
    with pytest.raises(Exception, match="cannot tell the format of a.dat"):
        site.load({"a.dat": b"id\n1"}, sniff_format=False)


def test_infers_delimiter_and_compression_from_extension(site):
    compressed_files = {
        "b.tsv.gz": gzip.compress(b"id\tname\n2\tb,"),
        "c.json.bz2": bz2.compress(b'{"id": 3}'),
        "d.csv.zst": pa.compress(b"id\n4", "zstd", asbytes=True),
        "not_packed.gz": b"id\n5",
    }
    site.load({"a.tsv": b"id\tname\n1\ta,"} | compressed_files)
    assert_rows(
        site.raw("id", "name"),
        [("1", "a,"), ("2", "b,"), ("3", None), ("4", None), ("5", None)],
    )


def test_preserves_values_with_empty_duplicate_or_reserved_column_names(site):
    site.load(
        {
            "a.csv": b"id,id,,_Run_Id,src__run_id\n1,2,3,4,5",
            "b.json": b'{"ID": 6, "id": 7}',
        }
    )
    raw_df = site.stores.raw.read()
    columns = source_columns(raw_df.columns)
    assert columns == ["id", "id_2", "unnamed", "src__Run_Id_2", "src__run_id"]
    assert_rows(
        raw_df.select(columns),
        [("1", "2", "3", "4", "5"), ("6", "7", None, None, None)],
    )


def test_supports_arbitrary_column_names(site):
    columns = [" ", "*", "a\nb", "\0", "a=b/c", "`", "'", "${x}", "x" * 100_000]
    site.load({"a.json": json.dumps(dict(zip(columns, range(9)))).encode()})
    raw_df = site.stores.raw.read()
    assert source_columns(raw_df.columns) == columns and raw_df.first()[:9] == tuple(
        "012345678"
    )


def test_very_wide_file_loads_all_columns_without_affecting_other_files(site):
    columns = [f"c{i:04}" for i in range(2_100)]
    site.load(
        MIXED_FORMAT_FILES | {"wide.csv": (",".join(columns) + "\n").encode() * 9}
    )
    rows = [row.asDict() for row in site.stores.raw.read().collect()]
    assert (
        sorted((row["id"], row["name"]) for row in rows if row["id"])
        == MIXED_FORMAT_ROWS
    )
    assert [[row[name] for name in columns] for row in rows if not row["id"]] == [
        columns
    ] * 8


def test_edge_case_content_does_not_fail_run(site):
    edge_case_files = {
        "quotes.csv": b'id,name\n1,a"b\n2,"open\n3,"x"y',
        "binary.csv": bytes(range(256)),
        "deep.json": b'{"id":' + b"[" * 100_000 + b"]" * 100_000 + b"}",
        "no_columns.json": b"{}",
    }
    stats = site.load(edge_case_files)
    assert (stats.files_loaded, stats.rows_loaded + stats.corrupt_rows) == (4, 6)


def test_deeply_nested_json_loads_as_record(site):
    nested = "[" * 5_000 + "]" * 5_000
    site.load({"a.jsonl": f'{{"id": {nested}}}\n{{"id": {nested[1:]}}}'.encode()})
    assert site.raw("id").first().id == nested and len(site.quarantined()) == 1


def test_hidden_file_filter_checks_only_basename(site):
    names = [
        "_late/a.csv",
        ".in/b.csv",
        "e_10:00:00.csv",
        "x/_y/.z/c:[1].csv",
        "_k=v/d.csv",
        "_late/_hidden.csv",
    ]
    files = {name: f"id\n{i}".encode() for i, name in enumerate(names)}
    assert site.load(files | {".in/empty": b""}, source_pattern="**").files_found == 6
    assert_rows(site.raw("id"), "01234")


@pytest.mark.parametrize(
    ("address", "settings", "loaded"),
    [
        ("", {"source_pattern": "20*/*.csv"}, "2"),
        ("a.csv", {}, "0"),
        ("a.csv", {"source_subfolders": True}, "015"),
    ],
    ids=[
        "pattern with a folder",
        "one file",
        "one object and those that start like it",
    ],
)
def test_job_can_load_subset_of_folder(site, address, settings, loaded):
    names = [
        "a.csv",
        "a.csv.2",
        "2025/b.csv",
        "2025/deeper/c.csv",
        "x2025/d.csv",
        "a.csv.d/e.csv",
        "2025/_f.csv",
    ]
    files = {name: f"id\n{i}".encode() for i, name in enumerate(names)}
    site.load(files, source_uri=f"{site.landing}/{address}", **settings)
    assert_rows(site.raw("id"), loaded)


def test_few_large_rows_are_written_by_multiple_tasks(site):
    site.load(
        {f"{i}.csv": b"text\n" + (b"%d" % i * 100_000 + b"\n") * 60 for i in range(8)}
    )
    assert len(site.stores.raw.data_files()) == 3


def test_stable_row_ids_survive_forced_reload(spark, site):
    site.load(MIXED_FORMAT_FILES, stable_row_ids=True)
    rows_before = site.raw("id", "_source_row_uuid").collect()
    assert (
        load_job(
            spark, replace(site.job, stable_row_ids=True), force=True
        ).files_recovered
        == 3
    )
    assert_rows(site.raw("id", "_source_row_uuid"), rows_before)


def test_typed_source_loads_exactly_once_after_crash(spark, site):
    parquet_bytes = to_parquet_bytes({"id": [1, 2], "_run_id": [True, None]})
    site.deliver({"a.parquet": parquet_bytes, "b.parquet": parquet_bytes})
    load_source = partial(
        load_typed_source, spark, site.job.job_id, site.job.source_uri, site.stores
    )
    with stopping(site.stores.ledger, "append", 0), pytest.raises(Stopped):
        load_source()
    load_source()
    assert_rows(
        site.raw(*load_source(), "_record_seq"), [("1", "true", 0), ("2", None, 1)] * 2
    )
    assert site.ledger_names() == ["a.parquet", "b.parquet"]


def test_run_log_records_outcome_of_each_run(spark, site):
    site.stores = Stores.of(spark, site.job, run_log_location=f"{site.folder}/log")
    site.load({"a.csv": b"id\n1"}, Run("first"))
    with pytest.raises(Exception, match="b.parquet"):
        site.load({"b.parquet": b"PAR1"}, Run("second"))
    outcomes_df = summarise_runs(site.stores.run_log.read()).select(
        "run_id", "files_loaded", "files_skipped", "outcome"
    )
    assert_rows(outcomes_df, [("first", 1, 0, "finished"), ("second", 0, 1, "failed")])


def test_catalog_avoids_rehashing_unchanged_files(site):
    site.load({"a.csv": b"id\n1", "empty": b""})
    mtime_ns = (site.landing / "a.csv").stat().st_mtime_ns
    site.deliver({"a.csv": b"id\n2"})
    os.utime(site.landing / "a.csv", ns=(mtime_ns, mtime_ns))
    assert site.load() == RunStats(files_found=2, files_skipped=2)
    os.utime(site.landing / "a.csv")
    assert site.load().rows_loaded == 1


def test_supports_paths_with_glob_characters_spaces_and_percent_signs(spark, site):
    root = site.folder / "a [b] {c} 100%25*"
    site.landing = root / "in"
    site.job = replace(
        site.job, source_uri=str(site.landing), table_location=f"{root}/things"
    )
    site.stores = Stores.of(spark, site.job)
    site.load(MIXED_FORMAT_FILES)
    load_job(spark, replace(site.job, source_pattern="a.*"), force=True)
    assert_rows(site.raw("id", "name"), MIXED_FORMAT_ROWS)


@pytest.mark.parametrize(
    ("extension", "text"), [("csv", b"id\n%d"), ("json", b'{"id": %d}')]
)
def test_listing_join_runs_once_per_task_not_per_scan_partition(
    spark, site, extension, text
):
    site.deliver({f"{i}.{extension}": text % i for i in range(40)})
    landing = FolderLanding(spark, [site.job])
    blocks_df = landing.read(checkpoint(landing.inventory()))
    assert get_coalesce_and_broadcast_steps(blocks_df) == [
        "Coalesce",
        "BroadcastHashJoin",
    ]
    assert_rows(
        blocks_df.select("file_name", "well_formed"),
        [(f"{i}.{extension}", 1) for i in range(40)],
    )


def test_catalog_comparison_coalesces_scan_partitions(spark, site, settings):
    def get_hashed_files():
        return FolderLanding(spark, [site.job], site.stores.catalog).hashed

    settings({"spark.sql.files.maxPartitionBytes": "4m"})
    site.deliver({f"{i}.csv": b"id\n%d" % i for i in range(20)})
    get_hashed_files()
    site.deliver({f"{i}.csv": b"id\n%d\n" % i for i in range(15, 30)})
    files_df = get_hashed_files()
    assert files_df.rdd.getNumPartitions() <= 2
    assert_rows(
        files_df.groupBy("state").count(),
        [("unchanged", 15), ("changed", 5), ("new", 10)],
    )
