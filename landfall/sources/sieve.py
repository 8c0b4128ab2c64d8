"""Prune files from a scan without passing it an explicit file list.

The prefilter combines a modification time range with a single-hash Bloom filter on the URI. It uses
four bytes per file and has a false positive rate of about 3%. It depends only on listing metadata,
so Spark applies it before opening a file.
"""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, expr, getbit, lit, substr

from landfall.functions.times import moment

# Spark's bitmaps have 32,768 bits. Beyond MAX_BITMAPS (four million files), the false positive rate rises.
BITMAP_BITS = 32_768
FILES_PER_BITMAP = 1_000
MAX_BITMAPS = 4_096

_BITMAP_AGG_SQL = f"bitmap_construct_agg(pmod(xxhash64(uri), {BITMAP_BITS}))"


def build_file_summary() -> Column:
    """Build the aggregate over ``uri`` and ``modified_at`` that `build_file_prefilter` takes as its summary."""
    return expr(
        f"(count(*) as files, min(modified_at) as oldest, max(modified_at) as newest, {_BITMAP_AGG_SQL} as bits)"
    )


def build_file_prefilter(files_df: DataFrame, summary: Row) -> Column:
    """Build a predicate that is true for every file in ``files_df`` and false for most others.

    If the files fit in one bitmap, ``summary`` is sufficient and ``files_df`` is not evaluated.
    """
    num_bitmaps = min(math.ceil(summary.files / FILES_PER_BITMAP), MAX_BITMAPS)
    bits = bytes(summary.bits)
    bit_index = f"int(pmod(xxhash64(uri), {num_bitmaps * BITMAP_BITS}))"
    if num_bitmaps > 1:
        bitmaps = dict(
            files_df.groupBy(expr(f"{bit_index} div {BITMAP_BITS}"))
            .agg(expr(_BITMAP_AGG_SQL))
            .collect()
        )
        bits = b"".join(
            bitmaps.get(bucket, bytes(BITMAP_BITS // 8))
            for bucket in range(num_bitmaps)
        )
    bitmap_byte = conv(
        F.hex(substr(lit(bits), expr(f"int({bit_index} div 8) + 1"), lit(1))), 16, 10
    ).cast("int")
    in_time_range = col("modified_at").between(
        moment(summary.oldest), moment(summary.newest)
    )
    return in_time_range & (getbit(bitmap_byte, expr(f"{bit_index} % 8")) == 1)
