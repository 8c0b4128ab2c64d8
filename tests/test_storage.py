"""Test that tables recover from a crash at any point and that locks serialize writers."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from unittest.mock import patch

import pytest
from py4j.java_gateway import JavaMember
from pyspark.sql import functions as F

from landfall.storage import Table
from landfall.storage import table as tables
from landfall.storage.filesystem import FileSystem
from landfall.storage.lock import FolderLock, LockError
from landfall.storage.task_files import TaskFiles
from tests.support.compare import assert_rows
from tests.support.site import Stopped, list_files_by_partition, create_df, stopping

SCHEMA = "key string, value int, day string"

# Deleting key x rewrites all files in partition a and one in b, empties c and leaves d untouched.
FIRST_BATCH = [
    ("x", 1, "a"),
    ("y", 2, "a"),
    ("x", 3, "b"),
    ("y", 4, "b"),
    ("x", 5, "c"),
    ("y", 6, "d"),
]
SECOND_BATCH = [("z", 7, "b")]
ROWS_AFTER_DELETE = [row for row in FIRST_BATCH + SECOND_BATCH if row[0] != "x"]


def create_populated_table(spark, folder, partition_by: str | None = "day") -> Table:
    table = Table(spark, str(folder), SCHEMA, partition_by)
    for rows in (FIRST_BATCH, SECOND_BATCH):
        table.append(create_df(spark, rows, SCHEMA))
    return table


@pytest.fixture
def doomed(spark):
    return create_df(spark, [("x",), ("absent",)], "key string")


def test_missing_table_reads_as_empty_and_is_not_created(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), SCHEMA)
    assert table.read().isEmpty() and table.read().columns == ["key", "value", "day"]
    assert table.read_columns(["note"]).columns == ["note", "key", "value", "day"]
    assert not (tmp_path / "table").exists()


def test_delete_rewrites_only_affected_files(spark, tmp_path, doomed):
    table = create_populated_table(spark, tmp_path)
    files_before = list_files_by_partition(table)
    assert table.delete(doomed).rows == 3
    files_after = list_files_by_partition(table)
    assert_rows(table.read(), ROWS_AFTER_DELETE)
    assert {
        day: len(files & files_before[day]) for day, files in files_after.items()
    } == {"a": 0, "b": 1, "d": 1}
    assert (
        table.delete(doomed).rows == 0 and list_files_by_partition(table) == files_after
    )


def test_large_delete_processes_partitions_in_batches(
    spark, tmp_path, doomed, monkeypatch
):
    monkeypatch.setattr(tables, "FILES_PER_STEP", 2)
    table = create_populated_table(spark, tmp_path)
    assert table.delete(doomed) == tables.DeleteCounts(rows=3, keys=1)
    assert_rows(table.read(), ROWS_AFTER_DELETE)
    assert len(list((tmp_path / "_replaced").iterdir())) == 2


def test_replaced_files_are_kept(spark, tmp_path, doomed):
    create_populated_table(spark, tmp_path).delete(doomed)
    (replaced_dir,) = (tmp_path / "_replaced").iterdir()
    assert_rows(Table(spark, str(replaced_dir), SCHEMA, "day").read(), FIRST_BATCH[:5])


@pytest.mark.parametrize("partition_by", ["day", None])
def test_delete_interrupted_at_any_file_move_completes_on_retry(
    spark, tmp_path, doomed, partition_by
):
    for moves_before_crash in count():
        table = create_populated_table(
            spark, tmp_path / str(moves_before_crash), partition_by
        )
        try:
            with stopping(FileSystem, "move", moves_before_crash):
                table.delete(doomed)
        except Stopped:
            table.delete(doomed)
            assert_rows(table.read(), ROWS_AFTER_DELETE)
        else:
            break
    assert moves_before_crash >= 4


def test_append_does_not_commit_output_of_failed_append(spark, tmp_path):
    create_df(spark, FIRST_BATCH, SCHEMA).write.parquet(
        str(tmp_path / "_temporary/0/task_0")
    )
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(create_df(spark, SECOND_BATCH, SCHEMA))
    assert_rows(table.read(), SECOND_BATCH)


def test_merge_upserts_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), "key string, value int")
    table.append(create_df(spark, [("untouched", 1)], table.schema))
    (untouched_file,) = table.data_files()
    table.append(create_df(spark, [("updated", 1), ("neighbour", 1)], table.schema))
    updates_df = create_df(spark, [("updated", 2), ("new", 2)], table.schema)
    table.merge(
        updates_df,
        ["key"],
        lambda df: df.groupBy("key").agg(F.max("value").alias("value")),
    )
    assert_rows(
        table.read(), [("untouched", 1), ("neighbour", 1), ("updated", 2), ("new", 2)]
    )
    assert untouched_file in table.data_files()


@pytest.mark.parametrize(
    ("uri", "kind", "path"),
    [
        ("file:/in/100% a?.csv", "local", "/in/100% a?.csv"),
        (
            "abfss://landing@lake.dfs.core.windows.net/in/100% a?.csv",
            "abfs",
            "landing/in/100% a?.csv",
        ),
        ("s3a://landing/in/100% a?.csv", "s3", "landing/in/100% a?.csv"),
        ("viewfs://lake/data/in/100% a?.csv", "local", "/mounted here/100% a?.csv"),
    ],
)
def test_task_files_treat_uris_literally_and_use_hadoop_config(
    spark, settings, uri, kind, path
):
    # These are dummy credentials and are never used to contact a service.
    settings(
        {
            f"fs.s3a.{name}": "none"
            for name in ("access.key", "bucket.landing.secret.key", "endpoint.region")
        }
    )
    settings({"fs.azure.account.key.lake.dfs.core.windows.net": "none"})
    settings({"fs.viewfs.mounttable.lake.link./data/in": "file:///mounted%20here"})
    filesystem, resolved_path = TaskFiles.of(spark).locate(uri)
    assert (filesystem.type_name, resolved_path) == (kind, path)


def test_folder_lock_provides_mutual_exclusion(spark, tmp_path):
    filesystem = FileSystem(spark, str(tmp_path))
    lock_holders = []

    def count_other_holders(worker_id: int) -> int:
        with FolderLock(filesystem, str(tmp_path)):
            lock_holders.append(worker_id)
            time.sleep(0.1)
            lock_holders.remove(worker_id)
            return len(lock_holders)

    with ThreadPoolExecutor(6) as pool:
        assert list(pool.map(count_other_holders, range(6))) == [0] * 6


def test_abandoned_lock_blocks_until_lease_expires(spark, tmp_path):
    filesystem = FileSystem(spark, str(tmp_path))
    lock_file = tmp_path / "claim"
    lock_file.touch()
    with pytest.raises(LockError), FolderLock(
        filesystem, str(tmp_path), lease=60, patience=0
    ):
        pass
    os.utime(lock_file, (0, time.time() - 61))
    with FolderLock(filesystem, str(tmp_path), lease=60, patience=0):
        assert lock_file.exists()


def test_lock_outlives_lease_only_while_renewal_succeeds(spark, tmp_path):
    with FolderLock(FileSystem(spark, str(tmp_path)), str(tmp_path), lease=2) as lock:
        time.sleep(2.5)
        lock.confirm()
        with stopping(FileSystem, "write_text", 0):
            time.sleep(2.5)
        with pytest.raises(LockError):
            lock.confirm()


def test_folder_listing_avoids_per_file_jvm_calls(spark, tmp_path):
    visible_names = {f"part {number}%20.parquet" for number in range(200)} | {"_day=a"}
    for name in visible_names | {"_SUCCESS", ".hidden"}:
        (tmp_path / name).touch()
    filesystem = FileSystem(spark, str(tmp_path))
    with patch.object(
        JavaMember, "__call__", autospec=True, side_effect=JavaMember.__call__
    ) as jvm_calls:
        assert filesystem.visible_names(str(tmp_path)) == visible_names
    assert jvm_calls.call_count < 50
    assert filesystem.visible_names(f"{tmp_path}/missing") == set()
