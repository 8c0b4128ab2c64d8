"""Test splitting and hashing of text batches against reference regexes."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm.spans import replace_spans, running_maxima, running_sums
from landfall.llm.texts import NOT_SPACE, Texts, WindowHasher, balanced_slices

BATCHES = st.lists(
    st.none() | st.text("aab  \n\0é😀", max_size=40), min_size=2, max_size=8
)


@given(BATCHES)
@settings(deadline=None)
def test_words_have_correct_bytes_offsets_and_unique_hashes(values):
    texts = Texts.of(pa.array(values, pa.string())[1:])
    words = texts.runs(texts.marks(NOT_SPACE))
    matches = [
        match for value in values[1:] for match in re.finditer(r"[^ \n]+", value or "")
    ]
    assert words.take(np.arange(len(matches))).to_pylist() == [
        match[0].encode() for match in matches
    ]
    assert texts.code_points(words.rows, words.ends).tolist() == [
        match.end() for match in matches
    ]
    hash_word_pairs = set(zip(words.hashes().tolist(), (match[0] for match in matches)))
    assert (
        len(hash_word_pairs)
        == len(dict(hash_word_pairs))
        == len({word for _, word in hash_word_pairs})
    )


def test_window_hash_is_position_independent():
    words = Texts.of(pa.array(["one two three", "zero one two three two one"])).words()
    original_hash, shifted_hash, reversed_hash = WindowHasher(words)(
        np.array([0, 4, 6]), 3
    )
    assert original_hash == shifted_hash != reversed_hash


def test_non_ascii_punctuation_separates_words():
    words = Texts.lower_case(pa.array(["«ÉTÉ» “Ab”—c。d"])).words()
    assert [word.decode() for word in words.take(np.arange(4)).to_pylist()] == [
        "été",
        "ab",
        "c",
        "d",
    ]


def test_slices_are_balanced_by_bytes_and_cover_all_rows():
    values = pa.array(["x" * 1000] * 4 + [None] + ["x" * 10] * 400)
    slices = list(balanced_slices(values, 2000, row_bytes=1))
    assert [
        i for row_slice in slices for i in range(row_slice.start, row_slice.stop)
    ] == list(range(len(values)))
    assert all(values[row_slice].nbytes < 3000 for row_slice in slices) and slices[
        0
    ] == slice(0, 2)
    assert not list(balanced_slices(values[:0]))


def test_running_aggregates_carry_across_block_boundaries(spark):
    df = spark.sql(
        "select transform(array_repeat(0, n), (_, at) -> at * 7 % 601) v from values 0, 1, 256, 700 t(n)"
    )
    for values, sums, maxima in df.selectExpr(
        "v", running_sums("v"), running_maxima("v")
    ).collect():
        assert (
            sums == np.cumsum([0, *values]).tolist()
            and maxima == np.maximum.accumulate([0, *values]).tolist()
        )


def test_overlapping_spans_are_replaced_once(spark):
    spans = ", ".join(
        f"struct({start} as start, {end} as end)"
        for start, end in [(1, 4), (2, 3), (3, 5), (5, 6)]
    )
    assert (
        spark.range(1)
        .selectExpr(replace_spans("'é1234567'", f"array({spans})", "'*'"))
        .first()[0]
        == "é**67"
    )
