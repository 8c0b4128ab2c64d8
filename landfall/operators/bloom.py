"""A Bloom filter stored as a table, so it is never built in one task or broadcast, however many keys it holds.

It is a blocked Bloom filter (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007): a key
sets eight bits within one row of four 64-bit words. Building it is an aggregation, and probing it is a join
on the block index. It uses under three bytes per key and has a false positive rate of about 0.1%.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, isnotnull, lit, pmod, xxhash64

from landfall.operators.joins import lookup_join

KEYS_PER_BLOCK = 15
WORDS = ("word_0", "word_1", "word_2", "word_3")
FILTER_SCHEMA = ", ".join(f"{name} bigint" for name in ("block", "blocks", *WORDS))


def build_filter(keys_df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter with schema `FILTER_SCHEMA` from a DataFrame of distinct keys."""
    num_blocks = keys_df.count() // KEYS_PER_BLOCK + 1
    words = [bit_or(_build_bit_mask(key, word)).alias(word) for word in WORDS]
    return keys_df.groupBy(
        _block(key, num_blocks), lit(num_blocks).cast("bigint").alias("blocks")
    ).agg(*words)


def with_might_contain(
    df: DataFrame, key: str, bloom: DataFrame, output_column: str, *, spread_by: str
) -> DataFrame:
    """Add a non-null boolean ``output_column`` that is true for every key in the filter and for any false positives."""
    num_blocks = next((row.blocks for row in bloom.select("blocks").take(1)), 1)
    joined = lookup_join(
        df.select("*", _block(key, num_blocks)),
        bloom,
        ["block"],
        "left",
        spread_by=spread_by,
    )
    all_bits_set = isnotnull("blocks")
    for word in WORDS:
        all_bits_set &= col(word).bitwiseAND(
            _build_bit_mask(key, word)
        ) == _build_bit_mask(key, word)
    return joined.select(*df.columns, all_bits_set.alias(output_column))


def _block(key: str, num_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(num_blocks)).alias("block")


def _build_bit_mask(key: str, word: str) -> Column:
    """Build a mask that sets two bits of a word, each selected by a separate six-bit slice of a second hash."""
    offset = 12 * WORDS.index(word)
    bits = [
        f"shiftleft(1L, int(shiftright(xxhash64('bits', `{key}`), {shift}) & 63))"
        for shift in (offset, offset + 6)
    ]
    return expr(" | ".join(bits))
