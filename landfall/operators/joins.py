"""Lookup joins that handle skewed join keys.

Adaptive query execution (AQE) alone is not enough. It detects a small lookup only after the large side
has been shuffled, and it splits a skewed join only if the lookup does not come from an aggregation.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from landfall.operators.skew import (
    fits_broadcast,
    find_hot_keys,
    is_broadcastable,
    estimate_row_bytes,
)
from landfall.runtime import checkpoint

# Prefixed to avoid collisions, since raw tables can have source columns of any name.
_HOT_KEY = "_landfall_hot_key"
_WAYS = "_landfall_ways"
_SALT = "_landfall_salt"


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, *, spread_by: str
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with few rows per key, broadcasting it if small and using `salted_join` otherwise.

    A lookup derived from large tables is materialized and measured first, since it is often
    small enough to broadcast, which avoids shuffling ``df``.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        spread_by: The column of ``df`` to derive the salt from. It should vary within a key, e.g. a row id.
    """
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    # In an inner join Spark would broadcast df instead, limiting parallelism to the lookup's few tasks.
    if how != "inner" and is_broadcastable(df):
        return df.join(lookup, list(keys), how)
    lookup = checkpoint(lookup)
    if fits_broadcast(
        df.sparkSession,
        lookup.agg(F.sum(estimate_row_bytes(lookup.columns))).collect()[0][0] or 0,
    ):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how, spread_by=spread_by)


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, *, spread_by: str
) -> DataFrame:
    """Run a shuffle join, salting each hot key into a number of buckets proportional to its row count.

    Only the lookup rows of hot keys are replicated. The salt is a deterministic hash, so a
    retried task sends every row to the same partition.
    """
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return df.join(lookup, list(keys), how)
    buckets_by_key = broadcast(
        df.sparkSession.createDataFrame(
            pa.table({_HOT_KEY: [*hot_keys], _WAYS: [*hot_keys.values()]})
        )
    )
    is_hot = xxhash64(*keys) == col(_HOT_KEY)
    num_buckets = coalesce(_WAYS, lit(1))
    salted = df.join(buckets_by_key, is_hot, "left").withColumn(
        _SALT, pmod(xxhash64(spread_by), num_buckets)
    )
    replicated = lookup.join(buckets_by_key, is_hot, "left").withColumn(
        _SALT, explode(sequence(lit(0), num_buckets - 1))
    )
    return (
        salted.drop(_HOT_KEY, _WAYS)
        .join(replicated.drop(_HOT_KEY, _WAYS), [*keys, _SALT], how)
        .drop(_SALT)
    )
