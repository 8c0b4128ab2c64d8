"""Read large line-delimited files with Spark's text source.

The text source splits a file across tasks but exposes neither line positions nor the file's header.
Each task therefore batches its lines into numbered pieces and prepends the header, without a shuffle.
"""

import codecs
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from landfall.functions.files import decode_file_uri
from landfall.sources.groups import FileGroup
from landfall.sources.quoted_pieces import read_first_record
from landfall.storage.filesystem import plain_address, scan_files
from landfall.storage.task_files import TaskFiles

# Spark's text source decompresses files with these extensions regardless of their content.
AUTO_DECOMPRESSED_EXTENSIONS = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)


def scan_line_pieces(group: FileGroup, piece_bytes: int) -> DataFrame:
    """Return one row per ``piece`` of each file, with its ``content``. CSV pieces start with the file's first record."""
    spark = group.listing.sparkSession
    is_csv = group.kind == "csv"
    storage = TaskFiles.of(spark)

    def build_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (path, offset), chunks in groupby(
            _batch_lines(batches, piece_bytes), lambda chunk: chunk[0]
        ):
            header = _read_header(storage, plain_address(path)) if is_csv else b""
            # The text source drops a leading BOM and starts each subsequent split after its first line ending.
            header_overlap = len(
                header[offset:].partition(b"\n")[2]
                if offset
                else header.removeprefix(codecs.BOM_UTF8)
            )
            for piece, (_, lines) in enumerate(chunks, 2 * offset):
                # A blank line prevents a mid-file BOM from being treated as a leading BOM.
                content = (header or b"\n") + lines[header_overlap:]
                yield pa.record_batch(
                    {"path": [path], "piece": [piece], "content": [content]}
                )
                header_overlap = max(header_overlap - len(lines), 0)

    lines_df = scan_files(spark, group.addresses(), "text", lineSep="\n").select(
        "_metadata.file_path", "_metadata.file_block_start", col("value").cast("binary")
    )
    pieces_df = lines_df.mapInArrow(
        build_pieces, "path string, piece bigint, content binary"
    )
    return group.described(
        pieces_df.select(decode_file_uri("path").alias("uri"), "piece", "content"),
        spread_by="piece",
    )


def _read_header(storage: TaskFiles, uri: str) -> bytes:
    filesystem, path = storage.locate(uri)
    with filesystem.open_input_file(path) as file:
        return read_first_record(file)


def _batch_lines(
    batches: Iterator[pa.RecordBatch], piece_bytes: int
) -> Iterator[tuple[tuple[str, int], bytes]]:
    """Yield consecutive lines in chunks of about ``piece_bytes``, keyed by file path and split offset."""
    for paths, offsets, lines in (batch.columns for batch in batches):
        cumulative_bytes = np.cumsum(pc.binary_length(lines).to_numpy() + 1)
        is_boundary = pc.not_equal(paths[1:], paths[:-1]).to_numpy(zero_copy_only=False)
        is_boundary |= (np.diff(offsets.to_numpy()) != 0) | (
            np.diff(cumulative_bytes // piece_bytes) != 0
        )
        for start, end in pairwise([0, *np.flatnonzero(is_boundary) + 1, len(lines)]):
            joined = pc.binary_join(
                pa.ListArray.from_arrays([start, end], lines), b"\n"
            )[0].as_py()
            yield (paths[start].as_py(), offsets[start].as_py()), joined + b"\n"
