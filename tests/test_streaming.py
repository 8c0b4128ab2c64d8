"""Test that a stream that crashes between writing and committing a micro-batch replays it without duplicates."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from landfall.schemas import (
    LEDGER_SCHEMA,
    LINEAGE_SCHEMA,
    QUARANTINE_SCHEMA,
    RUN_LOG_SCHEMA,
)
from landfall.sources.folder import PIECE_BYTES_SETTING
from landfall.storage import Table, run_log_table
from landfall.streaming.arrivals import ingest_folder_stream
from landfall.streaming.monitors import (
    RUN_STATE_SCHEMA,
    get_corrupt_rate_table,
    get_run_status,
    monitor_corrupt_rate,
    monitor_runs,
)
from landfall.streaming.release import (
    get_release_table,
    release_when_committed,
    read_released_rows,
)
from tests.support.compare import assert_rows
from tests.support.site import Stopped, list_files_by_partition, create_df


@pytest.fixture
def catch_up(tmp_path, monkeypatch):
    """Run a stream on all available data. With ``crash_after``, crash once after that table method, then restart."""

    def run_stream(
        writer: DataStreamWriter, crash_after: tuple[Table, str] | None = None
    ) -> None:
        writer = writer.option("checkpointLocation", f"{tmp_path}/progress").trigger(
            availableNow=True
        )
        if crash_after:
            original_write = getattr(*crash_after)

            def write_and_crash(*args):
                original_write(*args)
                raise Stopped

            with monkeypatch.context() as patches, pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                patches.setattr(*crash_after, write_and_crash)
                writer.start().awaitTermination()
        writer.start().awaitTermination()

    return run_stream


def test_folder_stream_deduplicates_files_by_content(spark, site, catch_up):
    writer = ingest_folder_stream(spark, site.job, site.stores)
    site.deliver({"a 100%.csv": b"id\n1\n2,surplus", "deeper/not_taken.csv": b"id\n9"})
    catch_up(writer, crash_after=(site.stores.quarantine, "append"))
    site.deliver({"copy.csv": b"id\n1\n2,surplus", "b.json": b'{"id": 3}'})
    catch_up(writer)
    assert_rows(
        site.raw("id", "_source_file_name"), [("1", "a 100%.csv"), ("3", "b.json")]
    )
    assert site.quarantined() == ["2,surplus"]


def test_stream_does_not_read_large_file_into_single_row(
    spark, site, settings, catch_up
):
    settings(
        {"spark.sql.sources.binaryFile.maxLength": "100", PIECE_BYTES_SETTING: "100"}
    )
    ids = list(map(str, range(200)))
    site.deliver(
        {"large.csv": "\n".join(["id", *ids]).encode(), "small.csv": b"id\nsmall"}
    )
    catch_up(ingest_folder_stream(spark, site.job))
    assert_rows(site.raw("_record_seq", "id"), [*enumerate(ids), (0, "small")])


def test_rows_are_released_exactly_once_after_ledger_commit(spark, site, catch_up):
    site.store_rows(
        ("1", "early", "r", 1), ("2", "late", "r", 1), ("3", "crashed", "r", 1)
    )
    site.commit("early")
    raw_df = spark.readStream.schema(f"id string, {LINEAGE_SCHEMA}").parquet(
        site.stores.raw.location
    )
    ledger_df = spark.readStream.schema(LEDGER_SCHEMA).parquet(
        site.stores.ledger.location
    )
    release_table = get_release_table(raw_df, f"{site.folder}/feed")
    writer = release_when_committed(raw_df, ledger_df, release_table)
    catch_up(writer)
    assert_rows(read_released_rows(release_table).select("id"), ["1"])
    site.store_rows(("4", "early", "r", 2))
    site.commit("late", "early")
    catch_up(writer, crash_after=(release_table, "rewrite"))
    assert_rows(read_released_rows(release_table).select("id"), ["1", "2", "4"])


def test_hourly_counts_are_idempotent_and_leave_other_partitions_untouched(
    spark, site, catch_up
):
    site.store_rows(
        *((str(number), "a", "r", 1) for number in range(19)), ("other", "b", "r", 2)
    )
    site.store_corrupt(("bad", "a", "r"))
    raw_df = spark.readStream.schema(LINEAGE_SCHEMA).parquet(site.stores.raw.location)
    quarantine_df = spark.readStream.schema(QUARANTINE_SCHEMA).parquet(
        site.stores.quarantine.location
    )
    rates_table = get_corrupt_rate_table(spark, f"{site.folder}/rates")
    writer = monitor_corrupt_rate([raw_df], quarantine_df, rates_table)
    catch_up(writer)
    other_day_row = ("things_raw", datetime(2025, 1, 2), 1, 0, False)
    files_before = list_files_by_partition(rates_table)
    assert_rows(
        rates_table.read().drop("day"),
        [("things_raw", datetime(2025, 1, 1), 19, 1, False), other_day_row],
    )
    site.store_corrupt(("bad", "a", "r"))
    catch_up(writer, crash_after=(rates_table, "merge"))
    assert_rows(
        rates_table.read().drop("day"),
        [("things_raw", datetime(2025, 1, 1), 19, 2, True), other_day_row],
    )
    assert (
        list_files_by_partition(rates_table)["2025-01-02"] == files_before["2025-01-02"]
    )


def test_late_and_duplicate_log_events_are_counted_once(spark, tmp_path, catch_up):
    log_table = run_log_table(spark, f"{tmp_path}/log")
    state_table = Table(spark, f"{tmp_path}/states", RUN_STATE_SCHEMA)
    event_time = datetime(2025, 1, 1)
    started_event = ("r", 1, "job", event_time, "started")
    loaded_event = ("r", 2, "job", event_time, "loaded", "a.csv")
    log_table.append(
        create_df(
            spark,
            [started_event, ("r", 4, "job", event_time, "finished")],
            RUN_LOG_SCHEMA,
        )
    )
    writer = monitor_runs(
        spark.readStream.schema(RUN_LOG_SCHEMA).parquet(log_table.location), state_table
    )
    catch_up(writer)
    log_table.append(create_df(spark, [started_event, loaded_event], RUN_LOG_SCHEMA))
    catch_up(writer, crash_after=(state_table, "merge"))
    assert_rows(
        get_run_status(state_table),
        [("r", "finished", event_time, "a.csv", 3, 1, False)],
    )
