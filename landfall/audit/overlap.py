"""Detect record-level overlap between files, which deduplication by file hash cannot catch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    min_by,
    sha2,
    struct,
    to_json,
    unhex,
)

from landfall.functions.text import column
from landfall.operators.joins import lookup_join
from landfall.operators.ordered import NearestNonNull, row_count, with_running
from landfall.runtime import checkpoint
from landfall.schemas import LOAD_ORDER


def diff_file_versions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the distinct records ``added``, ``removed`` and ``kept`` by each new version of a file name.

    Each record is emitted for both its own version and the next one, which avoids a self-join
    between versions no matter how many a file name has.
    """
    version_keys = ["file_name", "content_hash"]
    records = df.select(
        expr("_source_file_name as file_name"),
        expr("_source_file_hash as content_hash"),
        "_ingestion_timestamp",
        record_digest(columns).alias("record"),
    )
    versions = with_running(
        checkpoint(
            records.groupBy(*version_keys).agg(
                F.min("_ingestion_timestamp").alias("first_at")
            )
        ),
        ["file_name"],
        ["first_at", "content_hash"],
        {"earlier": row_count(), "previous_hash": NearestNonNull(col("content_hash"))},
    )
    versions = checkpoint(
        versions.selectExpr(*version_keys, "earlier + 1 as version_no", "previous_hash")
    )
    changes = (
        lookup_join(
            records,
            versions.drop("previous_hash"),
            version_keys,
            "inner",
            spread_by="record",
        )
        .selectExpr(
            "file_name",
            "record",
            "stack(2, version_no, true, version_no + 1, false) as (version_no, is_own)",
        )
        .groupBy("file_name", "version_no", "record")
        .agg(
            expr("bool_or(is_own) as in_this"),
            expr("bool_or(not is_own) as in_previous"),
        )
        .groupBy("file_name", "version_no")
        .agg(
            expr("count_if(not in_previous) as added"),
            expr("count_if(not in_this) as removed"),
            expr("count_if(in_this and in_previous) as kept"),
        )
    )
    return versions.filter("version_no > 1").join(changes, ["file_name", "version_no"])


def count_previously_seen_records(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each file's distinct records first seen in another file, and report their most common origin file."""
    occurrences = checkpoint(
        df.groupBy(
            record_digest(columns).alias("record"),
            expr("_source_file_hash as content_hash"),
        ).agg(
            count("*").alias("raw_rows"), F.min(struct(*LOAD_ORDER)).alias("first_row")
        )
    )
    origins = (
        occurrences.groupBy("record")
        .agg(
            min_by("content_hash", "first_row").alias("origin"),
            count("*").alias("files"),
        )
        .filter("files > 1")
        .drop("files")
    )
    return (
        lookup_join(occurrences, origins, ["record"], "left", spread_by="content_hash")
        .groupBy("content_hash", expr("nullif(origin, content_hash) as other"))
        .agg(F.sum("raw_rows").alias("raw_rows"), count("*").alias("records"))
        .groupBy("content_hash")
        .agg(
            expr("sum(raw_rows) as raw_rows"),
            expr("sum(records) as distinct_records"),
            expr("sum(nvl2(other, records, 0)) as seen_before"),
            expr(
                "min_by(other, struct(-records, other)) filter (where other is not null) as main_origin"
            ),
        )
    )


def record_digest(columns: Sequence[str]) -> Column:
    """Hash a record of any size to a 32-byte shuffle key. Nulls and empty strings hash differently."""
    return unhex(sha2(to_json(array(*map(column, columns))), 256))
