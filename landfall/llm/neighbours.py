"""Find the vectors with the largest inner products by multi-index hashing.

Rows are hash-partitioned by id into shards and queries into blocks, both of bounded size, so neither side
is broadcast and duplicate vectors cause no hot keys. A task indexes the binary codes of one shard, retrieves
all codes within a Hamming radius of each query in one block, and ranks them by their exact inner products.

The radius is estimated from the data. A sample of the queries is searched by brute force over all rows,
and the smallest radius that reaches the target recall on that sample is used.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    exists,
    expr,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from landfall.functions.text import column
from landfall.llm.binary_codes import CodeBook, MultiIndexHash, hamming_distance
from landfall.llm.frames import bounded_sample
from landfall.runtime import create_empty_df
from landfall.storage.interim import interim_tables

# Takes shard vectors, query vectors and each query's minimum candidate count; yields each query's candidate indices.
Retrieval = Callable[[np.ndarray, np.ndarray, np.ndarray], Iterable[np.ndarray]]

# Fewer queries would not amortize the cost of indexing a shard, even if cores are idle.
MIN_BLOCK_SIZE = 256

RESULT_SCHEMA = "query_id long, rank int, neighbour_id long, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Tuning parameters for `find_nearest_neighbours`.

    Attributes:
        bits: Length of a binary code. Longer codes leave fewer candidates to rank.
        recall: Target recall used to choose the Hamming radius.
        sample_rows: Maximum number of rows sampled to fit the codebook.
        sample_queries: Maximum number of queries sampled to estimate the radius.
        shard_values: Approximate number of vector components per shard.
        block_queries: Approximate maximum number of queries per task. The rows are shuffled once per block.
    """

    bits: int = 128
    recall: float = 0.97
    sample_rows: int = 10_000
    sample_queries: int = 200
    shard_values: int = 2**22
    block_queries: int = 16_384


def find_nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The columns are ``query_id``, ``rank`` (1-based), ``neighbour_id`` and ``score``. The score is the inner
    product in double precision, and ties are broken by the lower id. Rows with the query's own id are
    excluded. A query gets ``k`` results whenever at least ``k`` rows are eligible.

    Null ids, null or zero vectors, and vectors with a null or non-finite component are filtered out.
    Shorter vectors are zero-padded. Rows that share an id use their best score, and queries that share an
    id get one result list. Other columns are ignored. If either input is empty, the result is empty.
    """
    search = _ShardedSearch(
        _filter_valid_vectors(rows, id_column, vector_column),
        _filter_valid_vectors(queries, id_column, vector_column),
        k,
        settings,
    )
    if not search.row_count or not search.query_count:
        return create_empty_df(rows.sparkSession, RESULT_SCHEMA)
    sample = bounded_sample(search.rows, "id", settings.sample_rows).toArrow()
    codebook = CodeBook.fit(
        _to_matrix(sample["vector"], search.dimensions), settings.bits
    )
    return search.run(
        search.queries,
        search.query_count,
        _make_hamming_retriever(codebook, _estimate_hamming_radius(search, codebook)),
    )


def find_exact_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find the exact nearest neighbours by brute force, with the same conventions as `find_nearest_neighbours`."""
    search = _ShardedSearch(
        _filter_valid_vectors(rows, id_column, vector_column),
        _filter_valid_vectors(queries, id_column, vector_column),
        k,
        settings,
    )
    return search.run(search.queries, search.query_count, _retrieve_all_rows)


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``retrieved``, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "neighbour_id"]
    joined = exact.join(
        retrieved.selectExpr(*join_keys, "true as hit"), join_keys, "left"
    )
    hits, total = joined.agg(F.count("hit"), F.count("*")).first()
    return hits / total if total else 1.0


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).alias("vector"),
    )
    is_finite = forall(
        "vector", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return vectors.filter(
        isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)
    )


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions))
    matrix[
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = pc.list_flatten(vectors)
    return matrix


def _retrieve_all_rows(
    vectors: np.ndarray, asked: np.ndarray, needs: np.ndarray
) -> Iterable[np.ndarray]:
    return [np.arange(len(vectors))] * len(asked)


def _make_hamming_retriever(codebook: CodeBook, radius: int) -> Retrieval:
    def retrieve(
        vectors: np.ndarray, asked: np.ndarray, needs: np.ndarray
    ) -> Iterable[np.ndarray]:
        index = MultiIndexHash(codebook.row_codes(vectors))
        for code, min_candidates in zip(
            codebook.query_codes(asked), np.minimum(needs, len(vectors))
        ):
            search_radius = radius
            while len(candidates := index.within(code, search_radius)) < min_candidates:
                search_radius += 4
            yield candidates

    return retrieve


class _ShardedSearch:
    """Searches every shard of ``rows`` with every block of queries."""

    def __init__(
        self, rows: DataFrame, queries: DataFrame, k: int, settings: SearchSettings
    ):
        self.rows = rows
        self.queries = queries
        self.k = k
        self.settings = settings
        all_vectors = rows.withColumn("is_row", lit(True)).union(
            queries.withColumn("is_row", lit(False))
        )
        stats = all_vectors.selectExpr(
            "count_if(is_row)", "count_if(not is_row)", "coalesce(max(size(vector)), 1)"
        )
        self.row_count, self.query_count, self.dimensions = stats.first()
        # A single shard must be large enough to supply all k results for a query.
        self._shards = (
            self.row_count // max(settings.shard_values // self.dimensions, 8 * k + 64)
            + 1
        )

    def run(
        self, queries: DataFrame, query_count: int, retrieve: Retrieval
    ) -> DataFrame:
        """Return each query's top ``k`` among the candidates that ``retrieve`` finds across all shards."""
        k = self.k
        dimensions = self.dimensions
        n_shards = self._shards
        blocks_for_parallelism = math.ceil(
            queries.sparkSession.sparkContext.defaultParallelism / n_shards
        )
        n_blocks = max(
            query_count // self.settings.block_queries + 1,
            min(blocks_for_parallelism, query_count // MIN_BLOCK_SIZE),
        )

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _rank_candidates(shard, block, retrieve, k, dimensions)

        shard_id, block_id = (
            pmod(xxhash64("id"), lit(count)) for count in (n_shards, n_blocks)
        )
        all_shard_ids, all_block_ids = (
            expr(f"explode(sequence(0L, {count - 1}))")
            for count in (n_shards, n_blocks)
        )
        row_shards = self.rows.select(
            "*", shard_id.alias("shard"), all_block_ids.alias("block")
        )
        query_blocks = queries.select(
            "*", all_shard_ids.alias("shard"), block_id.alias("block")
        )
        query_blocks = query_blocks.withColumn(
            "need", when(col("shard") == shard_id, k + 1).otherwise(0)
        )
        # Set the partition count explicitly, since the queries' small byte size does not reflect their compute cost.
        n_partitions = 2 * n_shards * n_blocks
        row_shards, query_blocks = (
            df.repartition(n_partitions, "shard", "block").groupBy("shard", "block")
            for df in (row_shards, query_blocks)
        )
        candidates = row_shards.cogroup(query_blocks).applyInArrow(
            search_shard, "query_id long, neighbour_id long, score double"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "neighbour_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "neighbour_id", "score"
        ).filter(col("rank") <= k)


def _rank_candidates(
    shard: pa.Table, block: pa.Table, retrieve: Retrieval, k: int, dimensions: int
) -> pa.Table:
    """Return the top ``k`` candidates in one shard for each query in one block."""
    query_ids = [np.zeros(0, np.int64)]
    neighbour_ids = [np.zeros(0, np.int64)]
    scores = [np.zeros(0)]
    if len(shard) and len(block):
        ids = shard["id"].to_numpy()
        vectors = _to_matrix(shard["vector"], dimensions)
        n_duplicates = len(ids) - len(np.unique(ids))
        query_vectors = _to_matrix(block["vector"], dimensions)
        min_candidates = block["need"].to_numpy()
        candidates = retrieve(
            vectors, query_vectors, min_candidates + n_duplicates * (min_candidates > 0)
        )
        for query_id, query, indices in zip(
            block["id"].to_numpy(), query_vectors, candidates
        ):
            indices = indices[ids[indices] != query_id]
            # Unlike a matrix product, this sums in the same order for every row, so duplicate vectors tie exactly.
            products = np.einsum("ij,j->i", vectors.take(indices, 0), query)
            top_indices = _top_k_indices(products, ids[indices], k + n_duplicates)
            query_ids.append(np.full(len(top_indices), query_id))
            neighbour_ids.append(ids[indices[top_indices]])
            scores.append(products[top_indices])
    names = ["query_id", "neighbour_id", "score"]
    pairs = pa.table(
        [np.concatenate(values) for values in (query_ids, neighbour_ids, scores)], names
    )
    return (
        pairs.group_by(names[:2], use_threads=False)
        .aggregate([("score", "max")])
        .rename_columns(names)
    )


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    cutoff = np.partition(scores, -count)[-count] if len(scores) > count else -np.inf
    top_indices = np.flatnonzero(scores >= cutoff)
    return top_indices[np.lexsort([ids[top_indices], -scores[top_indices]])[:count]]


def _estimate_hamming_radius(search: _ShardedSearch, codebook: CodeBook) -> int:
    settings = search.settings
    with interim_tables(search.rows.sparkSession) as store:
        sample = store(bounded_sample(search.queries, "id", settings.sample_queries))
        ground_truth = search.run(sample, settings.sample_queries, _retrieve_all_rows)
        ground_truth = store(
            ground_truth.join(broadcast(sample.toDF("query_id", "query")), "query_id")
        )
        pairs = search.rows.join(
            broadcast(ground_truth), col("id") == col("neighbour_id")
        )
        pairs = (
            pairs.dropDuplicates(["query_id", "id"]).select("query", "vector").toArrow()
        )
    if not len(pairs):
        return 0
    query_vectors, neighbour_vectors = (
        _to_matrix(pairs[name], search.dimensions) for name in ("query", "vector")
    )
    return int(
        np.quantile(
            hamming_distance(
                codebook.query_codes(query_vectors),
                codebook.row_codes(neighbour_vectors),
            ),
            settings.recall,
            method="higher",
        )
    )
