"""Test multi-index hashing and nearest neighbour search against brute-force results."""

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm.binary_codes import MultiIndexHash, hamming_distance
from landfall.llm.neighbours import (
    SearchSettings,
    find_exact_neighbours,
    find_nearest_neighbours,
    recall,
)
from tests.llm.corpus import collect_sorted_tuples, add_conflicting_columns


def _create_vectors_df(spark, rows):
    ids, vectors = zip(*rows) if rows else ((), ())
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    return add_conflicting_columns(spark.createDataFrame(table))


@pytest.mark.parametrize(
    "count", [500, 40_000], ids=["8-bit substrings", "16-bit substrings"]
)
def test_probing_finds_all_codes_within_hamming_radius(count):
    rng = np.random.default_rng(0)
    bits = rng.random((count, 128)) < rng.random((count, 1)) ** 2
    query = rng.integers(0, 2**64, 2, np.uint64)
    codes = np.packbits(bits, axis=1).view(np.uint64) ^ query
    index = MultiIndexHash(codes)
    for radius in (0, 1, 7, 8, 15, 16, 17, 40, 128, 150):
        assert (
            index.within(query, radius).tolist()
            == np.flatnonzero(hamming_distance(codes, query) <= radius).tolist()
        )


def test_recall_on_unnormalized_vectors_across_shards_and_blocks(spark):
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(0.3, 1, (3_000, 24)) * rng.lognormal(0, 0.4, (3_000, 1))
    ).astype(np.float32)
    matrix[2_000:] = matrix[0]
    vectors_df = _create_vectors_df(spark, list(enumerate(matrix.tolist())))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    settings = SearchSettings(shard_values=24_000, block_queries=60)
    dot_products = matrix.astype(float) @ matrix.astype(float)[::20].T
    dot_products[np.arange(0, 3_000, 20), np.arange(150)] = -np.inf
    top_ids = np.argsort(-dot_products.round(9), axis=0, kind="stable")[:10]
    exact_df = find_exact_neighbours(vectors_df, queries_df, 10, settings).cache()
    expected = [
        (20 * query_index, rank + 1, int(vec_id))
        for (rank, query_index), vec_id in np.ndenumerate(top_ids)
    ]
    assert collect_sorted_tuples(exact_df.drop("score")) == sorted(expected, key=repr)

    approximate_df = find_nearest_neighbours(
        vectors_df, queries_df, 10, settings
    ).cache()
    assert approximate_df.count() == 1_500 and recall(approximate_df, exact_df) >= 0.9
    for row in approximate_df.collect():
        assert row.score == pytest.approx(
            dot_products[row.neighbour_id, row.query_id // 20], rel=1e-12
        )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1, 1]),
        (5, [2, 0]),
        (3, [0, 2]),
        (3, [0, 2]),
        (4, [-1]),
        (4, [-3, 0]),
    ]
    invalid_rows = [
        (6, None),
        (7, [0, 0]),
        (8, [1, None]),
        (9, [np.nan, 1]),
        (10, [np.inf, 1]),
        (11, []),
        (None, [9, 9]),
    ]
    df = _create_vectors_df(spark, valid_rows + invalid_rows)
    result_df = find_nearest_neighbours(
        df, df.filter("vec_id in (0, 6, 7)").union(df.filter("vec_id = 0")), 5
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 1, 3, 2.0),
        (0, 2, 5, 2.0),
        (0, 3, 4, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["no rows", "no candidate"])
def test_returns_empty_result_without_candidates(spark, rows):
    assert (
        find_nearest_neighbours(
            _create_vectors_df(spark, rows), _create_vectors_df(spark, rows), 3
        ).collect()
        == []
    )
