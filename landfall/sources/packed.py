"""Decompress files. A file is still identified by the hash of its original compressed bytes."""

import io
import uuid
from codecs import BOM_UTF8
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, pandas_udf, when

from landfall.functions.text import resolve_byte_order
from landfall.runtime import checkpoint
from landfall.sources.pieces import with_file_result
from landfall.storage.task_files import COPY_BUFFER_BYTES, TaskFiles, naming_file

# Assumed ratio of decompressed to compressed size for text files, used to size tasks.
DECOMPRESSION_RATIO = 8

_PROBE_BYTES = 2**18


def with_decompressed_content(files_df: DataFrame) -> DataFrame:
    """Decompress the ``content`` column of small files using each file's ``codec``."""
    return files_df.withColumn(
        "content", pandas_udf(_decompress_or_raise, "binary")("uri", "content", "codec")
    )


def decompressed_size_exceeds(limit: int) -> Column:
    """Check whether ``content`` decompresses to more than ``limit`` bytes, stopping once the limit is exceeded."""

    def exceeds_limit(uri: str, content: bytes, codec: str) -> bool:
        with naming_file(uri):
            stream, size = pa.CompressedInputStream(pa.BufferReader(content), codec), 0
            while size <= limit and (chunk := stream.read(_PROBE_BYTES)):
                size += len(chunk)
        return size > limit

    @pandas_udf("boolean")
    def exceeds_limit_udf(
        uris: pd.Series, contents: pd.Series, codecs: pd.Series
    ) -> pd.Series:
        return pd.Series(map(exceeds_limit, uris, contents, codecs), dtype=bool)

    return exceeds_limit_udf("uri", "content", "codec")


def try_decompress(content: Column, codec: Column) -> Column:
    """Decompress ``content`` with ``codec``, returning null if the codec is null or the data is corrupt."""
    return pandas_udf(_decompress_or_null, "binary")(
        when(isnotnull(codec), content), codec
    )


def plain_copies(listing_df: DataFrame, encoding: Column, output_dir: str) -> DataFrame:
    """Stream large files to copies in ``output_dir`` and update ``uri`` and ``size_bytes`` to match the copies.

    A file is decompressed if it has a ``codec`` and transcoded to UTF-8 if it has an ``encoding``. The
    original can only be read sequentially, but the copy can be split across tasks.
    """
    storage = TaskFiles.of(listing_df.sparkSession)

    def copy_file(input_file: pa.NativeFile, row: dict) -> dict:
        # Each task attempt writes to its own file.
        output_uri = f"{output_dir}/{uuid.uuid4().hex}"
        chunk = b""
        filesystem, path = storage.locate(output_uri)
        with filesystem.open_output_stream(path) as output_file:
            for chunk in _iter_decoded_chunks(
                input_file, row["codec"], row["_encoding"]
            ):
                output_file.write(chunk)
            # A trailing carriage return is data. Append a line ending so that every reader preserves it.
            output_file.write(b"\r\n" if chunk.endswith(b"\r") else b"")
            return {"uri": output_uri, "size_bytes": output_file.tell()}

    result_schema = "struct<uri string, size_bytes bigint, listed_with timestamp_ntz>"
    copies_df = checkpoint(
        with_file_result(
            listing_df.withColumn("_encoding", encoding),
            "copy",
            result_schema,
            copy_file,
        )
    )
    return copies_df.selectExpr(
        "* except (uri, size_bytes, listed_with, _encoding, copy)", "copy.*"
    )


def _decompress(content: bytes, codec: str) -> bytes:
    return pa.CompressedInputStream(pa.BufferReader(content), codec).read()


def _decompress_or_null(contents: pd.Series, codecs: pd.Series) -> pd.Series:
    def decompress_file(content: bytes | None, codec: str | None) -> bytes | None:
        try:
            return None if content is None else _decompress(content, codec)
        except (pa.ArrowException, OSError):
            return None

    return pd.Series(map(decompress_file, contents, codecs), dtype=object)


def _decompress_or_raise(
    uris: pd.Series, contents: pd.Series, codecs: pd.Series
) -> pd.Series:
    def decompress_file(uri: str, content: bytes, codec: str) -> bytes:
        with naming_file(uri):
            return _decompress(content, codec)

    return pd.Series(map(decompress_file, uris, contents, codecs), dtype=object)


def _iter_decoded_chunks(
    input_file: pa.NativeFile, codec: str | None, encoding: str | None
) -> Iterator[bytes]:
    stream = io.BufferedReader(
        pa.CompressedInputStream(input_file, codec) if codec else input_file
    )
    if encoding is None:
        yield from iter(lambda: stream.read(COPY_BUFFER_BYTES), b"")
        return
    if stream.peek(len(BOM_UTF8)).startswith(BOM_UTF8):
        stream.read(len(BOM_UTF8))
    text_stream = io.TextIOWrapper(
        stream, resolve_byte_order(encoding, stream.peek(4)), "replace", newline=""
    )
    # Readers strip one leading BOM, so emit one to protect a leading U+FEFF that is part of the data.
    yield BOM_UTF8
    yield from iter(lambda: text_stream.read(COPY_BUFFER_BYTES).encode(), b"")
