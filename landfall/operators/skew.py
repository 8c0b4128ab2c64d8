"""Estimate DataFrame sizes and detect the hot keys that cause data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, octet_length, struct, xxhash64

from landfall.functions.text import column

HOT_ROWS_SETTING = "spark.landfall.minHotKeyRows"
DEFAULT_HOT_ROWS = 100_000

# The sampling fraction is chosen to yield about this many rows for the smallest hot key.
SAMPLED_HOT_ROWS = 100

# Spark's broadcast threshold is meant for compressed files, which take several times their size in memory.
DECOMPRESSION_RATIO = 8
ROW_OVERHEAD_BYTES = 64


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the sizes of its files put ``frame`` within ``spark.sql.autoBroadcastJoinThreshold``. Nothing is run."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= _get_broadcast_threshold(df.sparkSession)


def estimate_row_bytes(columns: Sequence[str]) -> Column:
    """Estimate the in-memory size in bytes of a row with these columns."""
    return (
        octet_length(struct(*map(column, columns)).cast("string")) + ROW_OVERHEAD_BYTES
    )


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Check whether ``size_bytes``, a sum of `estimate_row_bytes`, is small enough to broadcast."""
    return size_bytes <= DECOMPRESSION_RATIO * _get_broadcast_threshold(spark)


def get_min_hot_key_rows(spark: SparkSession) -> int:
    """Return the minimum row count for a key to be treated as hot."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the ``xxhash64`` of each hot key to the number of tasks needed for its rows.

    A hot key must exceed both the configured minimum and half the rows of an average shuffle partition, so there
    are fewer than two per partition. Counts are sampled, which affects performance but never correctness.
    """
    if is_broadcastable(df):
        return {}
    min_rows = get_min_hot_key_rows(df.sparkSession)
    max_keys = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(SAMPLED_HOT_ROWS / min_rows, 1.0)
    sample = df.select(xxhash64(*keys).alias("key")).sample(fraction, seed=0)
    # The rollup adds the grand total under a null key.
    counts = dict(
        sample.rollup("key").count().orderBy(desc("count")).take(max_keys + 1)
    )
    threshold = max(counts.pop(None, 0) / max_keys, min_rows * fraction)
    return {
        key: math.ceil(count / threshold)
        for key, count in counts.items()
        if count > threshold
    }


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
