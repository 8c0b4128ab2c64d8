"""Test decontamination against a brute-force n-gram search."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm import decontamination
from landfall.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import collect_sorted_tuples, create_documents_df, generate_text

_rng = random.Random(0)
PASSAGE = generate_text(_rng, 30)
BENCHMARK_ITEMS = [
    (9, PASSAGE),
    (10, PASSAGE[20:] + " more"),
    (2, "Short É item"),
    (2, "lone"),
]
BENCHMARK_ITEMS += [(3, None), (4, "?!"), (None, "x 1")]
DOCUMENTS = [
    (1, f"Né {PASSAGE.upper().replace(' ', ', ')} end"),
    (2, " ".join(PASSAGE.split()[:9])),
    (3, " ".join(PASSAGE.split()[9:18])),
    (4, "SHORT_É-item; short é item; lone lone x lone"),
    (5, None),
    (6, ""),
    (7, generate_text(_rng, 100_000).replace("lone", "") + " x:1"),
    (None, "alone"),
    *[(8, "a lone word")] * 2,
]


def _tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def _compute_expected_contamination(doc_id: int | None, text: str | None) -> tuple:
    tokens = _tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_tokens in (
        (item_id, _tokenize(item_text))
        for item_id, item_text in BENCHMARK_ITEMS
        if _tokenize(item_text)
    ):
        ngram_size = min(len(item_tokens), 10)
        ngrams = {
            tuple(item_tokens[start : start + ngram_size])
            for start in range(len(item_tokens) - ngram_size + 1)
        }
        for start in range(len(tokens)):
            if tuple(tokens[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add("" if item_id is None else str(item_id))
    return doc_id, len(tokens), len(matched_positions), sorted(matched_item_ids)


@pytest.fixture(scope="module")
def items(spark):
    return create_documents_df(spark, BENCHMARK_ITEMS).withColumnRenamed(
        "doc_id", "item_id"
    )


@pytest.mark.parametrize("limit", [2**20, 1_200], ids=["one broadcast", "in parts"])
def test_finds_and_removes_contaminated_spans(spark, items, limit):
    documents_df = create_documents_df(spark, DOCUMENTS).coalesce(1)
    contamination_df = find_contamination(
        documents_df, items, max_broadcast_bytes=limit
    )
    assert collect_sorted_tuples(contamination_df.drop("spans")) == sorted(
        (_compute_expected_contamination(*row) for row in DOCUMENTS), key=repr
    )
    cleaned_df = remove_contaminated_spans(
        documents_df, items, max_broadcast_bytes=limit
    )
    expected_changes = {
        1: "Né \n end",
        4: "\n; short é item; \n x \n",
        7: DOCUMENTS[6][1][:-3] + "\n",
        8: "a \n word",
    }
    assert cleaned_df.columns == documents_df.columns
    assert {row.doc_id: row.text for row in cleaned_df.collect()} == dict(
        DOCUMENTS
    ) | expected_changes


def test_drop_contaminated_preserves_clean_documents(spark, items):
    documents_df = create_documents_df(spark, DOCUMENTS)
    expected_df = documents_df.filter("doc_id in (2, 3, 5, 6) or doc_id is null")
    assert collect_sorted_tuples(
        drop_contaminated(documents_df, items)
    ) == collect_sorted_tuples(expected_df)


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "WindowHasher",
        lambda _: lambda starts, _: np.zeros(len(starts), np.uint64),
    )
    windows = decontamination._WindowSet.of(
        pa.table({"phrase": ["a b", "c d"], "items": [["1"], ["2"]]})
    )
    assert windows.search(pa.array(["b a d c", "a c d"])).field(
        "items"
    ).to_pylist() == [[], ["2"]]


def test_handles_empty_documents_or_benchmark(spark, items):
    assert find_contamination(create_documents_df(spark, []), items).collect() == []
    assert drop_contaminated(
        create_documents_df(spark, DOCUMENTS), items.limit(0)
    ).count() == len(DOCUMENTS)
