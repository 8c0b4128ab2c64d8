"""Preflight checks for files that would fail a job or load as corrupt data."""

import codecs

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, is_valid_utf8, length, lit, substring, when

from landfall.functions.files import (
    GZIP_MAGIC,
    PARQUET_MAGIC,
    format_by_extension,
    format_by_magic,
    starts_with,
)
from landfall.sources import visible_files

# Leading and trailing magic bytes plus the footer length field.
MIN_PARQUET_BYTES = 12


def find_file_problems(files: DataFrame) -> DataFrame:
    """Return the first failed check for each visible file, omitting files that pass all checks."""
    problem = (
        when(col("size_bytes") == 0, "empty")
        .when(is_compressed("content"), "compressed")
        .when(is_utf16("content"), "utf16")
        .when(is_truncated_parquet("content"), "cut_parquet")
        .when(
            format_by_extension("file_name") != format_by_magic("content"),
            "wrong_extension",
        )
        .when(~starts_with("content", PARQUET_MAGIC) & ~is_utf8("content"), "not_utf8")
    )
    return (
        visible_files(files)
        .select("uri", problem.alias("problem"), "size_bytes")
        .filter("problem is not null")
    )


def is_compressed(content_col: str) -> Column:
    """Check whether the content starts with the gzip magic bytes."""
    return starts_with(content_col, GZIP_MAGIC)


def is_utf16(content_col: str) -> Column:
    """Check whether the content starts with a UTF-16 byte-order mark."""
    return starts_with(content_col, codecs.BOM_UTF16_LE) | starts_with(
        content_col, codecs.BOM_UTF16_BE
    )


def is_utf8(content_col: str) -> Column:
    """Check whether the entire content is valid UTF-8."""
    return is_valid_utf8(col(content_col).cast("string"))


def is_truncated_parquet(content_col: str) -> Column:
    """Check whether the content starts with the Parquet magic bytes but is too short or does not end with them."""
    has_footer_magic = substring(
        content_col, -len(PARQUET_MAGIC), len(PARQUET_MAGIC)
    ) == lit(PARQUET_MAGIC)
    return starts_with(content_col, PARQUET_MAGIC) & ~(
        has_footer_magic & (length(content_col) >= MIN_PARQUET_BYTES)
    )
