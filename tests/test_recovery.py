"""Test that runs read only new or uncommitted data, and that a shared folder is enough to serialize concurrent runs."""

import threading
from contextlib import nullcontext, suppress
from dataclasses import replace
from datetime import datetime
from functools import partial
from unittest.mock import Mock

import pytest

from landfall.ingest import Run, load_job, loader
from landfall.plans import contents
from landfall.runtime import run_concurrently
from landfall.sources.sieve import build_file_prefilter, build_file_summary
from landfall.storage import Stores, lock
from landfall.storage.lock import FolderLock
from tests.support.compare import assert_rows
from tests.support.site import Stopped, create_df, stopping


def create_run_on_day(day: int) -> Run:
    return Run(started_at=datetime(2025, 1, day))


def test_load_and_recovery_do_not_scan_earlier_partitions(site):
    site.load({"a.csv": b"id\n1"}, create_run_on_day(1))
    (earlier_file,) = (site.folder / "lake/things").glob("*/*.parquet")
    original_bytes = earlier_file.read_bytes()
    # Corrupt every Parquet page so that any scan of the file fails. Only the footer stays intact.
    footer_size = 8 + int.from_bytes(original_bytes[-8:-4], "little")
    earlier_file.with_name(f".{earlier_file.name}.crc").unlink()
    earlier_file.write_bytes(
        b"\xff" * (len(original_bytes) - footer_size) + original_bytes[-footer_size:]
    )
    site.load({"b.csv": b"id\n2"}, create_run_on_day(2))
    with stopping(site.stores.ledger, "append", 0), pytest.raises(Stopped):
        site.load({"c.csv": b"id\n3\n4,surplus"}, create_run_on_day(3))
    assert site.load(run=create_run_on_day(4)).files_recovered == 1
    earlier_file.write_bytes(original_bytes)
    assert_rows(site.raw("id"), "123")
    assert site.quarantined() == ["4,surplus"]


def test_uncommitted_rows_are_tracked_until_content_is_redelivered(site):
    site.load({"a.csv": b"id\n1"}, create_run_on_day(1))
    with stopping(site.stores.ledger, "append", 0), pytest.raises(Stopped):
        site.load({"b.csv": b"id\n2\n,"}, create_run_on_day(2))
    assert site.load({"b.csv": b"id\n3"}, create_run_on_day(3)).files_recovered == 0
    assert (
        site.load({"again.csv": b"id\n2\n,"}, create_run_on_day(4)).files_recovered == 1
    )
    assert_rows(site.raw("id"), "123")
    assert site.quarantined() == [","]


def test_reload_replaces_rows_after_ledger_entry_is_deleted(spark, site):
    site.load({"a.csv": b"id\n1", "b.csv": b"id\n2"})
    site.stores.ledger.delete(create_df(spark, [("a.csv",)], "file_name string"))
    assert site.load().files_recovered == 1
    assert_rows(site.raw("id"), "12")


def test_rerun_does_not_open_landing_files(site, settings):
    site.load({"a.csv": b"id\n1", "empty": b""})
    settings({"spark.sql.sources.binaryFile.maxLength": "0"})
    assert site.load().files_skipped == 2


def test_prefilter_stays_selective_for_large_file_sets(spark):
    file_columns = (
        "id",
        "'s3a://in/' || id as uri",
        "timestamp_ntz '2025-01-01' as modified_at",
    )
    files_df = spark.range(200_000).selectExpr(*file_columns)
    selected_df = files_df.filter("id < 150000")
    filtered_df = files_df.filter(
        build_file_prefilter(
            selected_df, selected_df.agg(build_file_summary()).first()[0]
        )
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 150000)", "count_if(id >= 150000)"
    ).first()
    assert true_positives == 150_000 and false_positives < 0.05 * 50_000


def test_load_batches_respect_file_count_limit(site, monkeypatch):
    monkeypatch.setattr(contents, "FILES_PER_INSTALMENT", 2)
    with stopping(site.stores.ledger, "append", 1), pytest.raises(Stopped):
        site.load({f"{number}.csv": b"id\n%d" % number for number in range(3)})
    assert site.ledger_names() == ["0.csv", "1.csv"]


@pytest.mark.parametrize(
    ("has_lock", "loads"),
    [(True, [0, 1]), (False, [1, 1])],
    ids=["with lock", "without"],
)
def test_concurrent_applications_need_folder_lock_to_avoid_duplicate_loads(
    spark, site, monkeypatch, has_lock, loads
):
    """The second run accesses the ledger through a symlink, so in-process locking does not serialize the runs."""
    site.deliver({"a.csv": b"id\n1"})
    (site.folder / "lake/watermark").mkdir(parents=True)
    (site.folder / "link").symlink_to(site.folder / "lake/watermark")
    other_stores = Stores.of(
        spark,
        replace(site.job, table_location=f"{site.folder}/other/things"),
        f"{site.folder}/link",
    )
    original_plan = loader._plan
    planning_barrier = threading.Barrier(2)

    def bypass_run_lock(filesystem, folder):
        return (
            nullcontext(Mock())
            if folder.endswith("_turns")
            else FolderLock(filesystem, folder)
        )

    def plan_and_wait(*args):
        load_plan = original_plan(*args)
        with suppress(threading.BrokenBarrierError):
            planning_barrier.wait(timeout=3 if has_lock else 60)
        return load_plan

    monkeypatch.setattr(loader, "_plan", plan_and_wait)
    if not has_lock:
        monkeypatch.setattr(lock, "FolderLock", bypass_run_lock)
    run_stats = run_concurrently(
        spark,
        [
            partial(load_job, spark, site.job, stores)
            for stores in (site.stores, other_stores)
        ],
    )
    assert sorted(stats.files_loaded for stats in run_stats) == loads and len(
        site.ledger_names()
    ) == sum(loads)
