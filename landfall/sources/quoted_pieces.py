"""Split large CSV files with multiline quoted values, which Spark's built-in reader handles in one task.

Whether a line starts inside a quoted value follows the quoting rule in `landfall.functions.csv_text`.
An even-length run of quotes has no effect. An odd-length run closes the open value if there is one.
Otherwise it opens a value, but only at the start of a field and only if another odd run follows later.

An odd run at the start of a field therefore *flips* the quote state, and any other odd run *resets* it.
Each byte range is summarized independently, and running sums over the summaries give the record boundaries.
"""

import codecs
import io

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from landfall.sources.pieces import (
    split_into_byte_ranges,
    repartition_round_robin,
    aggregate_preceding_pieces,
    with_end_offsets,
    with_fetched_content,
    with_file_result,
)

_PIECE_SUMMARY_TYPE = "struct<first_line bigint, first_free_line bigint, last_run bigint, resets boolean, flips bigint>"


def fetch_quoted_pieces(
    listing_df: DataFrame, delimiter: Column, piece_bytes: int, num_partitions: int
) -> DataFrame:
    """Return one row per ``piece`` of each listed file. Each ``content`` starts with the file's first record.

    Args:
        delimiter: The field delimiter, as bytes.
    """
    ranges_df = split_into_byte_ranges(
        listing_df.withColumn("_delimiter", delimiter), piece_bytes, num_partitions
    )
    flips_before_reset = aggregate_preceding_pieces(
        when(col("_outline.resets"), col("_flips")), F.max
    )
    in_quotes = ((col("_flips") - flips_before_reset) % 2 == 1) & expr(
        "_outline.first_line <= _last_run"
    )
    pieces_df = (
        with_file_result(ranges_df, "_outline", _PIECE_SUMMARY_TYPE, _outline)
        .withColumn("_flips", aggregate_preceding_pieces("_outline.flips"))
        .withColumn(
            "_last_run",
            F.max("_outline.last_run").over(Window.partitionBy("job_id", "uri")),
        )
        .withColumn("_is_inside", in_quotes)
        .withColumn(
            "_start",
            expr("if(_is_inside, _outline.first_free_line, _outline.first_line)"),
        )
        .drop("_outline")
    )
    return with_fetched_content(
        repartition_round_robin(with_end_offsets(pieces_df), num_partitions),
        listing_df.columns,
        _read_records,
    )


def read_first_record(
    file: pa.NativeFile, delimiter: bytes = b"", last_run_offset: int = -1
) -> bytes:
    """Read through the end of the first non-blank record. No quoted value stays open past ``last_run_offset``."""
    lines, in_quotes, is_blank = [], False, True
    reader = io.BufferedReader(file)
    while (is_blank or (in_quotes and reader.tell() <= last_run_offset)) and (
        line := reader.readline()
    ):
        text = line if lines else line.removeprefix(codecs.BOM_UTF8)
        lines.append(line)
        in_quotes = _compute_quote_states(
            _find_odd_quote_runs(text, delimiter)[1], in_quotes
        )[-1]
        is_blank = is_blank and not text.strip()
    reader.detach()
    return b"".join(lines)


def _find_odd_quote_runs(
    lines: bytes, delimiter: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of odd-length quote runs in complete lines, and a mask of those that flip the state."""
    padding = max(len(delimiter), 1)
    data = np.frombuffer(b"\n" * padding + lines + b"\n", np.uint8)
    edges = np.flatnonzero(np.diff(data == ord('"'))) + 1
    run_starts = edges[::2][(edges[1::2] - edges[::2]) % 2 == 1]
    follows_delimiter = np.all(
        [data[run_starts - i] == byte for i, byte in enumerate(delimiter[::-1], 1)],
        axis=0,
    )
    return run_starts - padding, (data[run_starts - 1] == ord("\n")) | follows_delimiter


def _compute_quote_states(flips: np.ndarray, starts_in_quotes: bool) -> np.ndarray:
    """Return whether a quoted value is open before the first odd-length run and after each one."""
    flip_counts = np.cumsum(np.append(starts_in_quotes, flips))
    return (
        flip_counts
        - np.maximum.accumulate(np.where(np.append(True, flips), 0, flip_counts))
    ) % 2 == 1


def _outline(file: pa.NativeFile, piece: dict) -> dict:
    """Summarize the offsets and quote state changes of the lines that start within a byte range.

    ``first_free_line`` is the first record boundary, assuming the first line starts inside a quoted value.
    """
    start = piece["piece"] * piece["_length"]
    length = piece["_length"]
    reader = io.BufferedReader(file)
    if start:
        reader.seek(start - 1)
        reader.readline(length + 1)
    first_line_offset = reader.tell()
    lines = reader.read(start + length - first_line_offset)
    if not lines:
        return {"last_run": -1}
    lines += b"" if lines.endswith(b"\n") else reader.readline()
    text = lines if start else lines.removeprefix(codecs.BOM_UTF8)
    offset = first_line_offset + len(lines) - len(text)
    run_starts, flips = _find_odd_quote_runs(text, piece["_delimiter"])
    line_starts = np.flatnonzero(np.frombuffer(text, np.uint8)[:-1] == ord("\n")) + 1
    record_starts = line_starts[
        ~_compute_quote_states(flips, True)[run_starts.searchsorted(line_starts)]
    ]
    return {
        "first_line": first_line_offset,
        "first_free_line": (
            offset + int(record_starts[0]) if len(record_starts) else None
        ),
        "last_run": offset + int(run_starts[-1]) if len(run_starts) else -1,
        "resets": not flips.all(),
        "flips": int(_compute_quote_states(flips, False)[-1]),
    }


def _read_records(file: pa.NativeFile, piece: dict) -> bytes:
    first_record = read_first_record(file, piece["_delimiter"], piece["_last_run"])
    start = max(piece["_start"], len(first_record))
    return first_record + file.read_at(max(piece["_end"] - start, 0), start)
