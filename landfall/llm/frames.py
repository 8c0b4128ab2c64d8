"""Shared DataFrame helpers: deterministic random values, bounded sampling and filtering by id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import shiftrightunsigned, struct, xxhash64

from landfall.functions.text import column
from landfall.operators.bloom import build_filter, with_might_contain
from landfall.operators.skew import is_broadcastable
from landfall.storage.interim import materialize

# Sampling first keeps about this multiple of the row limit, then applies the exact limit.
OVERSAMPLING_FACTOR = 1.5


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def draw(*keys: Column | str) -> Column:
    """Hash ``keys`` to a pseudorandom value in [0, 1), so that the result is stable across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / 2**53


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows, taking those whose ``key`` has the lowest `draw` value."""
    fraction = OVERSAMPLING_FACTOR * max_rows / max(df.count(), 1)
    return df.filter(draw(key) < fraction).orderBy(draw(key)).limit(max_rows)


def semi_join_ids(df: DataFrame, id_column: str, ids: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose integer id is in the ``id`` column of ``ids``."""
    candidates, _ = _split_by_bloom_filter(df, id_column, ids)
    return candidates.join(ids, "id", "left_semi").select("row.*")


def anti_join_ids(df: DataFrame, id_column: str, ids: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose integer id is null or not in the ``id`` column of ``ids``."""
    candidates, unmatched = _split_by_bloom_filter(df, id_column, ids)
    return (
        candidates.join(ids, "id", "left_anti")
        .select("row.*")
        .union(unmatched.select("row.*"))
    )


def _split_by_bloom_filter(
    df: DataFrame, id_column: str, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into join candidates and non-matches that skip the shuffle, if the Bloom filter is small enough."""
    packed = df.select(
        column(id_column).cast("long").alias("id"), struct("*").alias("row")
    )
    if is_broadcastable(ids) or not is_broadcastable(
        bloom := materialize(build_filter(ids, "id"))
    ):
        return packed, packed.limit(0)
    flagged = with_might_contain(packed, "id", bloom, "suspect", spread_by="id")
    return flagged.filter("suspect"), flagged.filter("not suspect")
