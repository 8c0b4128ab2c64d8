"""Arrow fallback for Parquet data that `landfall.sources.parquet_scans` cannot pass to Spark's native reader.

This covers content supplied as a column value rather than a file, and files with types that Spark does
not support, such as nanosecond timestamps. Both readers format values identically.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from landfall.functions.arrow_text import to_plain_text_array
from landfall.sources.blocks import RECORDS_PER_BLOCK, Block, parse_in_python
from landfall.sources.pieces import repartition_round_robin, with_file_result
from landfall.storage.task_files import TaskFiles, naming_file


def read_parquet(files_df: DataFrame) -> DataFrame:
    """Parse Parquet ``content`` into blocks of string values. An unreadable file raises an error naming the file."""
    return parse_in_python(files_df, struct("uri", "content"), _read_content_blocks)


def read_row_groups(
    listing_df: DataFrame, piece_bytes: int, num_tasks: int
) -> DataFrame:
    """Like `read_parquet`, but for stored files of any size. Each ``piece`` is a range of consecutive row groups."""
    storage = TaskFiles.of(listing_df.sparkSession)

    def batch_row_groups(file: pa.NativeFile, row: dict) -> list[list[int]]:
        footer = pq.read_metadata(file)
        row_groups = range(footer.num_row_groups)
        offsets = np.cumsum(
            [0, *(footer.row_group(index).total_byte_size for index in row_groups)]
        )
        return [
            list(indices)
            for _, indices in groupby(
                row_groups, lambda index: offsets[index] // piece_bytes
            )
        ]

    def read_piece_blocks(piece: dict) -> Iterator[Block]:
        with storage.open_unchanged(
            piece["uri"], piece["size_bytes"], piece["listed_with"]
        ) as file:
            yield from _read_blocks(file, piece["row_groups"])

    files_df = with_file_result(
        listing_df.repartition(num_tasks).drop("piece"),
        "runs",
        "array<array<int>>",
        batch_row_groups,
    )
    pieces_df = repartition_round_robin(
        files_df.selectExpr(
            "* except (runs)", "posexplode(runs) as (piece, row_groups)"
        ),
        num_tasks,
    )
    return parse_in_python(
        pieces_df,
        struct("uri", "size_bytes", "listed_with", "row_groups"),
        read_piece_blocks,
    )


def _read_content_blocks(file: dict) -> Iterator[Block]:
    with naming_file(file["uri"]):
        yield from _read_blocks(pa.BufferReader(file["content"]))


def _read_blocks(
    file: pa.NativeFile, row_groups: list[int] | None = None
) -> Iterator[Block]:
    parquet_file = pq.ParquetFile(file, coerce_int96_timestamp_unit="us")
    for batch in parquet_file.iter_batches(
        RECORDS_PER_BLOCK, row_groups, use_threads=False
    ):
        column_major = pa.concat_arrays(
            [to_plain_text_array(column) for column in batch.columns]
        )
        row_major = column_major.take(
            np.arange(len(column_major)).reshape(batch.num_columns, -1).T.ravel()
        )
        row_offsets = np.arange(batch.num_rows + 1) * batch.num_columns
        yield Block(
            batch.schema.names, pa.ListArray.from_arrays(row_offsets, row_major)
        )
