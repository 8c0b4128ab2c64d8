"""Validate, query and renumber stored rows using their lineage columns."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    row_number,
    sha2,
    when,
)

from landfall.functions.lineage import batch_id, stable_row_id
from landfall.functions.text import fully_matches
from landfall.functions.times import moment
from landfall.operators.commits import get_first_loads, load_entries
from landfall.operators.joins import lookup_join
from landfall.operators.ordered import row_count, with_running
from landfall.operators.union import select_lineage, union_all

# A job id is expected to be the dataset name plus this suffix.
JOB_SUFFIX = "_raw"

_ROW_ID = "_source_row_uuid"


def find_lineage_violations(
    raw_tables: Mapping[str, DataFrame], ledger: DataFrame
) -> DataFrame:
    """Return one row per raw row and violated ``rule``.

    * ``batch_id``: the batch id is not derived from the dataset's job id and the row's run id.
    * ``hash_form``: the file hash is not a lowercase hex SHA-256 digest.
    * ``ingestion_date``: the ingestion date does not match the row's ingestion timestamp.
    * ``record_seq``: the sequence number is negative or duplicated within the same load.
    * ``no_ledger_entry``: no load entry matches both the row's file hash and file name.
    """
    lineage_df = select_lineage(raw_tables)
    checks = {
        "batch_id": col("_batch_id")
        == batch_id(concat("dataset", lit(JOB_SUFFIX)), "_run_id"),
        "hash_form": fully_matches("_source_file_hash", "[0-9a-f]{64}"),
        "ingestion_date": expr("_ingestion_date = date(_ingestion_timestamp)"),
    }
    failed_check = explode(
        array(*(when(~is_valid, rule) for rule, is_valid in checks.items()))
    )

    seq_keys = ["dataset", "_source_file_hash", "_run_id", "_record_seq"]
    invalid_seqs = (
        lineage_df.groupBy(*seq_keys)
        .count()
        .filter("count > 1 or _record_seq < 0")
        .drop("count")
    )
    entries = load_entries(ledger).selectExpr(
        "content_hash as _source_file_hash", "file_name as _source_file_name"
    )
    bad_seq_df = lookup_join(
        lineage_df, invalid_seqs, seq_keys, "left_semi", spread_by=_ROW_ID
    )
    orphan_df = lookup_join(
        lineage_df, entries.distinct(), entries.columns, "left_anti", spread_by=_ROW_ID
    )
    candidates = [
        (lineage_df, failed_check),
        (bad_seq_df, lit("record_seq")),
        (orphan_df, lit("no_ledger_entry")),
    ]
    violations = union_all(
        df.select("dataset", _ROW_ID, rule.alias("rule")) for df, rule in candidates
    )
    return violations.filter("rule is not null")


def rows_as_of(raw_df: DataFrame, ledger: DataFrame, as_of: datetime) -> DataFrame:
    """Return the raw rows committed as of the given timestamp, with each row's ``committed_at``."""
    commits = (
        get_first_loads(ledger)
        .filter(col("loaded_at") <= moment(as_of))
        .toDF("_source_file_hash", "committed_at")
    )
    ingested_df = raw_df.filter(col("_ingestion_timestamp") <= moment(as_of))
    return lookup_join(
        ingested_df, commits, ["_source_file_hash"], "inner", spread_by=_ROW_ID
    )


def trace_file(
    raw_df: DataFrame, quarantine_df: DataFrame, file_name: str
) -> DataFrame:
    """Return all rows ingested from files with this exact name; ``store`` is ``raw`` or ``quarantine``."""
    raw_matches, quarantine_matches = (
        df.filter(col("_source_file_name") == file_name).withColumn("store", lit(store))
        for store, df in (("raw", raw_df), ("quarantine", quarantine_df))
    )
    return raw_matches.unionByName(quarantine_matches, allowMissingColumns=True)


def add_dense_record_numbers(raw_df: DataFrame) -> DataFrame:
    """Assign each row a consecutive ``record_no`` within its load and a ``stable_row_id`` reproducible on reload."""
    load_keys = ["_source_file_hash", "_run_id"]
    order_cols = ["_record_seq", _ROW_ID]
    numbered = with_running(
        raw_df.select(*load_keys, *order_cols),
        load_keys,
        order_cols,
        {"record_no": row_count()},
    )
    row_id = stable_row_id("_source_file_hash", "record_no")
    return numbered.select(
        _ROW_ID, *load_keys, "record_no", row_id.alias("stable_row_id")
    )


def sample_per_file(raw_df: DataFrame, sample_size: int = 5) -> DataFrame:
    """Return a deterministic sample of each file's rows, with ``sample_no`` and the file's row count, ``file_rows``.

    Spark applies the rank limit before the shuffle, so even a huge file shuffles only a few rows per task.
    """
    window = Window.partitionBy("_source_file_hash").orderBy(sha2(_ROW_ID, 256))
    sample = raw_df.withColumn("sample_no", row_number().over(window)).filter(
        col("sample_no") <= sample_size
    )
    return sample.join(
        raw_df.groupBy("_source_file_hash").agg(count("*").alias("file_rows")),
        "_source_file_hash",
    )
