"""Test the parity-sketch similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from landfall.llm.parity_sketch import Similarity
from tests.llm.corpus import (
    collect_sorted_tuples,
    create_documents_df,
    generate_text,
    words,
)


def _get_shingles(text: str | None) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def _compute_expected_clusters(rows: list[tuple]) -> list[tuple]:
    shingles = {
        doc_id: _get_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    clusters = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            min_cluster, max_cluster = sorted((clusters[left_id], clusters[right_id]))
            clusters = {
                doc_id: min_cluster if cluster == max_cluster else cluster
                for doc_id, cluster in clusters.items()
            }
    return sorted(
        ((doc_id, len(shingles[doc_id]), clusters[doc_id]) for doc_id in shingles),
        key=repr,
    )


def _apply_random_edits(
    rng: random.Random, tokens: list[str], num_edits: int
) -> list[str]:
    edited = list(tokens)
    for _ in range(num_edits):
        position = rng.randrange(len(edited) + 1)
        edited[position : position + rng.randrange(2)] = words(rng, rng.randrange(2))
    return edited


def _rows() -> list[tuple]:
    """Generate test documents.

    Covers clusters near the similarity threshold, a transitive chain, shared boilerplate, pairs exactly
    at the threshold, and edge cases.
    """
    rng, texts = random.Random(0), []
    for length, num_copies in [
        (3, 4),
        (9, 8),
        (20, 10),
        (36, 20),
        (68, 20),
        (130, 120),
        (30_000, 2),
    ]:
        original = words(rng, length)
        texts += [
            _apply_random_edits(rng, original, rng.randrange(2 + min(length // 25, 5)))
            for _ in range(num_copies)
        ]
    texts.append(words(rng, 100))
    for _ in range(30):
        texts.append(_apply_random_edits(rng, texts[-1], 2))
    boilerplate = words(rng, 60)
    texts += [boilerplate + words(rng, rng.randrange(40)) for _ in range(60)]
    for num_shingles in (4, 8, 16, 28, 32, 64, 104, 128):
        original = [
            f"w{num_shingles}-{position}"
            for position in range(num_shingles * 5 // 4 + 4)
        ]
        texts += [original, original[: num_shingles + 4], original[-num_shingles - 3 :]]
    texts = [
        *map(" ".join, texts),
        None,
        None,
        "",
        " \n",
        "A  b",
        "a\tB",
        "É",
        "é",
        "x " * 50,
        "x " * 7,
        "x x",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -3))
    return [*rows, *rows[:20], (None, "a b")]


@pytest.mark.parametrize("percent", [50, 80, 95, 100])
def test_similar_sets_share_a_key_after_prefix_filtering(percent):
    similarity = Similarity(percent=percent)
    rng = np.random.default_rng(0)
    for union_size in [*range(1, 300), *range(1, 40), 1_280, 5_000]:
        hashes = rng.integers(0, 2**64, union_size, np.uint64)
        max_distance = union_size - -(-union_size * percent // 100)
        for offset in (0, max_distance // 2):
            shingle_sets = hashes[offset:], hashes[: union_size - max_distance + offset]
            prefix_keys = [
                {
                    key
                    for keys, slack in similarity.sketches(shingles)
                    for key in np.sort(keys)[: len(keys) - slack]
                }
                for shingles in shingle_sets
            ]
            assert prefix_keys[0] & prefix_keys[1]
            shared_keys = set.intersection(
                *(
                    {
                        key
                        for keys, _ in similarity.sketches(shingle_set)
                        for key in keys
                    }
                    for shingle_set in shingle_sets
                )
            )
            for shingles in shingle_sets:
                assert any(
                    len(shared_keys & set(keys)) > slack
                    for keys, slack in similarity.sketches(shingles)
                )


def test_clusters_match_brute_force(spark):
    assert collect_sorted_tuples(
        find_near_duplicate_groups(create_documents_df(spark, _rows()))
    ) == _compute_expected_clusters(_rows())


def test_clusters_match_brute_force_with_small_tiles_and_salted_joins(
    spark, as_if_large
):
    assert collect_sorted_tuples(
        find_near_duplicate_groups(
            create_documents_df(spark, _rows()), max_tile_weight=2_000
        )
    ) == _compute_expected_clusters(_rows())


def test_finds_all_similar_distinct_sets_and_one_pair_per_exact_duplicate(spark):
    canonical_ids, expected = {}, []
    for doc_id, text in sorted(
        {row for row in _rows() if row[0] is not None and _get_shingles(row[1])}
    ):
        canonical_id = canonical_ids.setdefault(frozenset(_get_shingles(text)), doc_id)
        expected += [(canonical_id, doc_id, 1.0)] * (canonical_id != doc_id)
    for (left_shingles, left_id), (right_shingles, right_id) in combinations(
        canonical_ids.items(), 2
    ):
        overlap = len(left_shingles & right_shingles)
        if 100 * overlap >= 80 * (
            union_size := len(left_shingles) + len(right_shingles) - overlap
        ):
            expected.append((left_id, right_id, overlap / union_size))
    assert collect_sorted_tuples(
        find_similar_pairs(create_documents_df(spark, _rows()), max_tile_weight=8_000)
    ) == sorted(expected, key=repr)


def test_keeps_lowest_id_per_cluster(spark):
    text = generate_text(random.Random(1), 80)
    other_text = generate_text(random.Random(2), 80)
    rows = [
        (5, text),
        (2, text + " end"),
        (7, other_text),
        (9, other_text),
        (9, "a second text"),
    ]
    documents_df = create_documents_df(
        spark, [*rows, (3, None), (4, None), (None, text)]
    )
    expected_df = documents_df.filter("doc_id in (2, 3, 4, 7) or doc_id is null")
    assert collect_sorted_tuples(
        drop_near_duplicates(documents_df)
    ) == collect_sorted_tuples(expected_df)


def test_deduplicates_rows_with_same_id_and_text(spark):
    rows = [(1, "a b", source) for source in ("x", "y", None)] * 50
    rows += [
        (1, "another text", "x"),
        (2, "a b", "x"),
        (2, "a b", "x"),
        (3, None, "x"),
        (3, None, "x"),
        (4, "c", "x"),
    ]
    documents_df = create_documents_df(spark, rows, source=pa.string())
    deduplicated_rows = collect_sorted_tuples(drop_near_duplicates(documents_df))
    assert [row[:2] for row in deduplicated_rows] == [
        (1, "a b"),
        (1, "another text"),
        (3, None),
        (4, "c"),
    ]
    assert set(deduplicated_rows) <= set(collect_sorted_tuples(documents_df))


def test_compares_heavily_duplicated_row_once(spark):
    text = generate_text(random.Random(1), 80)
    documents_df = create_documents_df(
        spark, [(4, text)] * 20_000 + [(2, text + " end")]
    )
    assert collect_sorted_tuples(find_near_duplicate_groups(documents_df)) == [
        (2, 77, 2),
        (4, 76, 2),
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
