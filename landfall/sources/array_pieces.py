"""Split a large JSON array into smaller arrays, so that tasks can parse one document in parallel.

A byte range alone does not reveal its nesting depth or whether it starts inside a string. Each range
is therefore summarised for both quote states, and prefix sums over the summaries determine the actual
state and where a top-level element starts. Based on the two-pass approach in Ge et al., "Speculative
Distributed CSV Data Parsing for Big Data Analytics" (SIGMOD 2019).
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get

from landfall.sources.pieces import (
    split_into_byte_ranges,
    repartition_round_robin,
    aggregate_preceding_pieces,
    with_end_offsets,
    with_fetched_content,
    with_file_result,
)

_PIECE_SUMMARY_TYPE = "struct<quotes bigint, cases array<struct<depth_change bigint, object_at bigint, object_depth bigint>>>"
_ESCAPE = re.compile(rb"\\.", re.DOTALL)
_JSON_WHITESPACE = b" \t\r\n"


def fetch_array_pieces(
    listing: DataFrame, piece_bytes: int, num_tasks: int
) -> DataFrame:
    """Return one row per ``piece`` of each listed document, with the piece's elements as a JSON array in ``content``.

    If every piece is an array of objects, so is the document. Otherwise the document must be read without splitting.
    """
    pieces_df = (
        with_file_result(
            split_into_byte_ranges(listing, piece_bytes, num_tasks),
            "_outline",
            _PIECE_SUMMARY_TYPE,
            _outline,
        )
        .withColumn(
            "_case",
            get(
                "_outline.cases",
                (aggregate_preceding_pieces("_outline.quotes") % 2).cast("int"),
            ),
        )
        .withColumn(
            "_depth",
            aggregate_preceding_pieces("_case.depth_change")
            + col("_case.object_depth"),
        )
        .withColumn(
            "_start",
            expr("case when piece = 0 then 0 when _depth = 1 then _case.object_at end"),
        )
        .drop("_outline", "_case", "_depth")
    )
    return with_fetched_content(
        repartition_round_robin(with_end_offsets(pieces_df), num_tasks),
        listing.columns,
        _read_elements,
    )


def _outline(file: pa.NativeFile, piece: dict) -> tuple[int, list[dict]]:
    """Return a byte range's quote count and its nesting summaries for starting outside and inside a string."""
    start, length = piece["piece"] * piece["_length"], piece["_length"]
    # Extend the range back over preceding backslashes to avoid splitting an escape sequence.
    while start and file.read_at(1, start - 1) == b"\\":
        start, length = start - 1, length + 1
    byte_values = np.frombuffer(
        _ESCAPE.sub(b"__", file.read_at(length, start)), np.uint8
    )
    offsets = np.flatnonzero(np.isin(byte_values, list(b'"[]{}')))
    tokens = byte_values[offsets]
    is_quote = tokens == ord('"')
    depth_deltas = np.isin(tokens, list(b"[{")).astype(np.int8) - np.isin(
        tokens, list(b"]}")
    )

    def summarise_nesting(outside_string: np.ndarray) -> dict:
        depths = np.cumsum(depth_deltas * outside_string)
        summary = {"depth_change": int(depth_deltas[outside_string].sum())}
        if (
            object_starts := np.flatnonzero(outside_string & (tokens == ord("{")))
        ).size:
            outermost = object_starts[depths[object_starts].argmin()]
            summary |= {
                "object_at": start + int(offsets[outermost]),
                "object_depth": int(depths[outermost]) - 1,
            }
        return summary

    even_quote_parity = np.cumsum(is_quote) % 2 == 0
    return int(is_quote.sum()), [
        summarise_nesting(even_quote_parity),
        summarise_nesting(~even_quote_parity),
    ]


def _read_elements(file: pa.NativeFile, piece: dict) -> bytes:
    elements = file.read_at(piece["_end"] - piece["_start"], piece["_start"])
    if piece["_end"] < piece["size_bytes"]:
        before_comma, _, after_comma = elements.rpartition(b",")
        if before_comma.rstrip(_JSON_WHITESPACE).endswith(
            b"}"
        ) and not after_comma.strip(_JSON_WHITESPACE):
            elements = before_comma + b"]"
    return b"[" + elements if piece["_start"] else elements
