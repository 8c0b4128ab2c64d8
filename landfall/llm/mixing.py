"""Mix sources to target weights by apportioning a token budget in fixed-size blocks.

1. Each source gets a target: its weighted share of the budget, capped at a maximum number of passes
   over the source. Any excess from capped sources is redistributed to the others.
2. The Sainte-Lague method (highest quotients ``weight / (2 * allocated + 1)``) apportions the budget's
   blocks to the sources, and then each source's blocks to its shards. It is not biased towards large or
   small weights, and the integer quotas add up exactly.
3. A shard's documents form a ring in seeded random order. Its quota is read as consecutive blocks from a
   seeded offset, so no document repeats until all have been used, and at most two are split.

A source's shard count is proportional to its row count, so hot sources do not cause task skew.
"""

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    xxhash64,
)

from landfall.functions.text import column
from landfall.storage.interim import interim_tables, materialize

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

# One row per source is collected and broadcast, and a single task apportions across a source's shards.
MAX_SOURCES = 1_000_000
MAX_SHARDS_PER_SOURCE = 2**16

# The block size is reduced if a shard would get fewer blocks than this, limiting rounding error to 0.5%.
MIN_BLOCKS_PER_SHARD = 100


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Return null for null input."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))


def allocate_capped_shares(
    weights: np.ndarray, budget: float, caps: np.ndarray
) -> np.ndarray:
    """Allocate a budget by weight, redistributing any excess until no share exceeds its cap."""
    order = np.flatnonzero(weights > 0)
    order = order[np.argsort(caps[order] / weights[order], kind="stable")]
    allocated = np.cumsum(caps[order]) - caps[order]
    rates = (budget - allocated) / np.cumsum(weights[order][::-1])[::-1]
    within_cap = np.flatnonzero(rates * weights[order] <= caps[order])
    return (
        np.minimum(rates[within_cap[0]] * weights, caps)
        if len(within_cap)
        else np.where(weights > 0, caps, 0.0)
    )


def apportion_sainte_lague(
    weights: np.ndarray, total: int, limits: np.ndarray
) -> np.ndarray:
    """Apportion ``total`` units by highest quotients, subject to ``limits``. Ties go to the lower index.

    All units above the cutoff quotient are allocated at once, so the running time does not grow with ``total``.
    """
    limits = np.where(weights > 0, limits, 0).astype(np.int64)
    if total >= limits.sum():
        return limits

    def allocate_at_rate(rate: float) -> np.ndarray:
        return np.minimum(np.floor(weights * rate + 0.5), limits).astype(np.int64)

    low = 0.0
    high = float(np.max((limits[weights > 0] + 1) / weights[weights > 0]))
    while low < (middle := (low + high) / 2) < high:
        low, high = (
            (middle, high) if allocate_at_rate(middle).sum() <= total else (low, middle)
        )
    # Lower the rate slightly so that the sort below resolves quotients that differ only by rounding error.
    quotas = allocate_at_rate(low * (1 - 1e-15))
    quotients = np.where(quotas < limits, weights / (2 * quotas + 1), -1)
    quotas[np.argsort(-quotients, kind="stable")[: total - quotas.sum()]] += 1
    return quotas


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    *,
    budget_share: float = 1.0,
    max_passes: int = 1,
    size: Column | None = None,
    block_tokens: int = 1_024,
    shard_documents: int = 256,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many tokens each document contributes to the mix.

    Returns one row per input row with its id, ``size``, the ``source_size`` and ``target`` of its source,
    the tokens ``taken`` from it including repeats, that amount in whole ``copies``, and the input
    ``row`` as a struct. The result does not depend on how the input is partitioned.

    Null is treated as its own source. A null or empty text has size 0 and is never selected. Long texts,
    duplicate rows and null ids get no special handling. Empty input produces empty output.

    Args:
        weights: A mapping from source to weight, with 0 for missing sources; or a function that takes all
            sources, sorted by code point with null last, and returns their weights.
        budget_share: The size of the mix, as a multiple of the total input size.
        max_passes: The maximum number of passes over a source, and therefore over any document.
        size: A document's token count. Defaults to its `word_count`.
        block_tokens: The maximum number of tokens per block.
        shard_documents: The target number of documents per shard.
    """
    size = word_count(column(text_column)) if size is None else size
    rows = documents.select(
        column(id_column).alias("id"),
        column(source_column).cast("string").alias("source"),
        greatest(size, lit(0)).cast("long").alias("size"),
        xxhash64(lit(seed), column(id_column), column(text_column)).alias("draw"),
        struct("*").alias("row"),
    )
    with interim_tables(documents.sparkSession) as store:
        sizes = store(rows.select("source", "size", "draw"))
        sources, block_size = _compute_source_quotas(
            sizes, weights, budget_share, max_passes, block_tokens, shard_documents
        )
        quotas = materialize(
            _compute_shard_quotas(
                _assign_shards(sizes, sources), block_size, max_passes, seed
            )
        )
    shard_window = (
        Window.partitionBy("party", "shard")
        .orderBy("draw", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sharded = _assign_shards(rows, sources).join(quotas, ["party", "shard"])
    return sharded.withColumn(
        "start", F.sum("size").over(shard_window) - col("size")
    ).select(
        col("id").alias(id_column),
        "size",
        "source_size",
        "target",
        _count_selected_tokens("start", "size").alias("taken"),
        _count_selected_tokens("(start + size div 2)", "least(size, 1)").alias(
            "copies"
        ),
        "row",
    )


def mix_sources(documents: DataFrame, weights: Weights, **kwargs) -> DataFrame:
    """Apply `plan_mix` to whole documents, emitting each row ``copies`` times with all its columns.

    A document split by a shard's first or last block is included if its midpoint falls in the block.
    """
    plan = plan_mix(documents, weights, **kwargs)
    return plan.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def _compute_source_quotas(
    sizes: DataFrame,
    weights: Weights,
    budget_share: float,
    max_passes: int,
    block_tokens: int,
    shard_documents: int,
) -> tuple[DataFrame, int]:
    """Return each source's token target, shard count and block quota, along with the block size."""
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    source_stats = totals.limit(MAX_SOURCES + 1).toArrow().sort_by("source")
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources")
    names = source_stats["source"].to_pylist()
    caps = max_passes * source_stats["source_size"].to_numpy().astype(float)
    source_weights = np.array(
        (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        ),
        float,
    )
    if not np.all(np.isfinite(source_weights) & (source_weights >= 0)):
        raise ValueError("weights must be finite and not negative")
    targets = allocate_capped_shares(
        source_weights,
        budget_share * source_stats["source_size"].to_numpy().sum(),
        caps,
    )
    shard_counts = np.minimum(
        -(-source_stats["documents"].to_numpy() // shard_documents),
        MAX_SHARDS_PER_SOURCE,
    )
    block_size = max(
        math.floor(
            (targets / shard_counts / MIN_BLOCKS_PER_SHARD)[targets > 0].min(
                initial=block_tokens
            )
        ),
        1,
    )
    columns = {
        "source": source_stats["source"],
        "party": np.arange(len(source_stats)),
        "source_size": source_stats["source_size"],
        "target": targets,
        "shards": shard_counts,
        "blocks": apportion_sainte_lague(
            targets, round(targets.sum() / block_size), np.ceil(caps / block_size)
        ),
    }
    return sizes.sparkSession.createDataFrame(pa.table(columns)), block_size


def _assign_shards(df: DataFrame, sources: DataFrame) -> DataFrame:
    source_lookup = broadcast(sources.withColumnRenamed("source", "name"))
    return df.join(source_lookup, col("source").eqNullSafe(col("name"))).withColumn(
        "shard", pmod("draw", "shards")
    )


def _compute_shard_quotas(
    sizes: DataFrame, block_size: int, max_passes: int, seed: int
) -> DataFrame:
    """Return each shard's token count (``ring``) and its selected token range, from ``first`` to ``end``."""

    def apportion_blocks(shards: pa.Table) -> pa.Table:
        shards = shards.sort_by("shard")
        shard_sizes = shards["ring"].to_numpy()
        quotas = apportion_sainte_lague(
            shard_sizes,
            shards["blocks"][0].as_py(),
            -(-max_passes * shard_sizes // block_size),
        )
        return shards.select(["party", "shard", "ring"]).append_column(
            "quota", [quotas]
        )

    shards = sizes.groupBy("party", "shard", "blocks").agg(F.sum("size").alias("ring"))
    quotas = shards.groupBy("party").applyInArrow(
        apportion_blocks, "party long, shard long, ring long, quota long"
    )
    shard_quotas = quotas.withColumn("ring", greatest("ring", lit(1)))
    start_offset = block_size * pmod(
        xxhash64(lit(seed), "party", "shard"), ceil(col("ring") / block_size)
    )
    end_offset = start_offset + least(
        block_size * col("quota"), max_passes * col("ring")
    )
    return shard_quotas.select(
        "party", "shard", "ring", start_offset.alias("first"), end_offset.alias("end")
    )


def _count_selected_tokens(start: str, length: str) -> Column:
    """Count a span's tokens in the range from ``first`` to ``end``, which may wrap around the ring multiple times."""

    def count_tokens_before(offset: str) -> Column:
        return expr(
            f"{offset} div ring * {length} + least(greatest({offset} % ring - {start}, 0), {length})"
        )

    return count_tokens_before("end") - count_tokens_before("first")
