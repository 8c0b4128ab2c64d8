"""Compact the small files that appends leave in a raw table."""

import itertools
from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, floor, xxhash64

from landfall.functions.files import decode_file_uri
from landfall.runtime import create_empty_df
from landfall.schemas import PARTITION_COLUMN
from landfall.storage import Table
from landfall.storage.filesystem import literal_path

TARGET_FILE_BYTES = 64 * 2**20

# Rows are assigned to output files in contiguous chunks of this size to preserve their compression ratio.
_ROWS_PER_CHUNK = 1024

# Raw tables can have source columns of any name, so these temporary columns are prefixed to avoid collisions.
_STRETCH = "_landfall_stretch"
_FIRST = "_landfall_first"
_FILES = "_landfall_files"


def list_data_file_sizes(raw: Table, folders: Sequence[str] | None = None) -> DataFrame:
    """Return each data file's ``uri``, ``size_bytes`` and ingestion date by listing the table, or only ``folders``."""
    if folders == [] or not raw.has_data():
        return create_empty_df(
            raw.spark, f"uri string, size_bytes bigint, {PARTITION_COLUMN} date"
        )
    paths = list(map(literal_path, folders or [raw.location]))
    listing = raw.spark.read.load(paths, "binaryFile", basePath=raw.location)
    return listing.select(
        decode_file_uri("_metadata.file_path").alias("uri"),
        col("length").alias("size_bytes"),
        col(PARTITION_COLUMN).cast("date"),
    )


def compact_date_partitions(raw: Table, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact each date partition to at most ``ceil(size / target_bytes)`` files; return the number of files replaced.

    Partitions within that limit and files already at the target size are left untouched. A large partition
    is written with one task per output file. Compacted files are smaller than their inputs combined, so
    compaction repeats until every partition is within the limit.
    """
    with raw.locked():
        return sum(
            _compact_group(raw, folders, target_bytes)
            for folders in raw.partition_groups()
        )


def _compact_group(raw: Table, folders: Sequence[str], target_bytes: int) -> int:
    replaced_counts = []
    while target_counts := _get_target_file_counts(
        files := list_data_file_sizes(raw, folders), target_bytes
    ):
        small_files = files.filter(
            col(PARTITION_COLUMN).isin(*target_counts)
            & (col("size_bytes") < target_bytes)
        )
        uris = [uri for (uri,) in small_files.select("uri").collect()]
        if replaced_counts and len(uris) >= replaced_counts[-1]:
            raise RuntimeError(
                f"{raw.location} got no fewer files; is spark.sql.files.maxRecordsPerFile set?"
            )
        df = raw.read(raw.partition_folders(*target_counts))
        df = df.filter(df.metadataColumn("_metadata")["file_size"] < target_bytes)
        raw.rewrite(uris, _repartition_by_output_file(df, target_counts))
        replaced_counts.append(len(uris))
        folders = list(filter(raw.files.exists, folders))
    return sum(replaced_counts)


def _get_target_file_counts(files: DataFrame, target_bytes: int) -> dict[date, int]:
    """For each date with too many files, return the number of output files to compact its small files into."""
    partition_stats = files.groupBy(PARTITION_COLUMN).agg(
        expr(f"count(*) > ceil(sum(size_bytes) / {target_bytes}) as is_crowded"),
        expr(
            f"ceil(sum(size_bytes) filter (where size_bytes < {target_bytes}) / {target_bytes}) as wanted"
        ),
    )
    return dict(partition_stats.filter("is_crowded").drop("is_crowded").collect())


def _repartition_by_output_file(
    df: DataFrame, target_counts: dict[date, int]
) -> DataFrame:
    """Distribute each date's rows evenly over its own range of Spark partitions. The broadcast has one row per date."""
    *offsets, num_partitions = itertools.accumulate(target_counts.values(), initial=0)
    ranges = pa.table(
        {
            PARTITION_COLUMN: list(target_counts),
            _FIRST: offsets,
            _FILES: list(target_counts.values()),
        }
    )
    metadata = df.metadataColumn("_metadata")
    return (
        df.withColumn(
            _STRETCH,
            xxhash64(
                metadata["file_path"], floor(metadata["row_index"] / _ROWS_PER_CHUNK)
            ),
        )
        .join(broadcast(df.sparkSession.createDataFrame(ranges)), PARTITION_COLUMN)
        .repartitionById(
            num_partitions, expr(f"int({_FIRST} + pmod({_STRETCH}, {_FILES}))")
        )
        .drop(_STRETCH, _FIRST, _FILES)
    )
