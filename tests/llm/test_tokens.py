"""Test token counts and token files against reference tokenizers run on unsplit texts."""

import random
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm import token_files, tokenizer
from landfall.llm.token_counts import count_tokens
from landfall.llm.token_files import TokenCorpus, read_token_files, write_token_files
from landfall.llm.tokenizer import Encoder, vocabulary_path
from tests.llm.corpus import create_documents_df, generate_text

BYTE_LEVEL_VOCABULARY = "byte_bpe_50k.json"
VOCABULARIES = [BYTE_LEVEL_VOCABULARY, "word_bpe_49k.json", "piece_bpe_32k.model"]

SEPARATORS = "   \n\n\t\r\x0b\x1c\x85\xa0᠎  　.,!?:'\0▁"
FRAGMENTS = [*SEPARATORS, *"the a 12 é à ß 語 😀 's 'll <|endoftext|> <s>".split()]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=12,
)


@cache
def _library(name: str):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=vocabulary_path(name)
        ).encode
    reference_tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(name))
    return lambda text: reference_tokenizer.encode(text, add_special_tokens=False).ids


@cache
def _load_encoder(name: str) -> Encoder:
    return Encoder(Path(name).suffix, Path(vocabulary_path(name)).read_bytes())


def _rows() -> list[tuple]:
    rng = random.Random(0)
    rows = [(i * 7 % 101, generate_text(rng, i)) for i in range(60)]
    rows += [
        (200, None),
        (201, ""),
        (-5, generate_text(rng, 50_000)),
        (202, "語" * 5_000),
        (203, "a <|endoftext|> b"),
    ]
    return rows + [(204, "twice"), (204, "twice"), (None, "no id")]


@pytest.mark.parametrize("name", VOCABULARIES)
@given(texts=EDGE_CASE_TEXTS)
@settings(deadline=None, max_examples=300)
def test_splitting_text_does_not_change_tokens(name, texts):
    token_ids, lengths = _load_encoder(name).encode(pa.array(texts))
    assert [
        ids.tolist() for ids in np.split(token_ids, np.cumsum(lengths)[:-1])
    ] == list(map(_library(name), texts))


def test_cache_eviction_does_not_change_tokens(monkeypatch):
    monkeypatch.setattr(tokenizer, "MEMORY_BYTES", 100)
    for text in ("one two three four five six", "six five seven"):
        assert _load_encoder(BYTE_LEVEL_VOCABULARY).encode(pa.array([text]))[
            0
        ].tolist() == _library(BYTE_LEVEL_VOCABULARY)(text)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_token_counts_match_reference_tokenizer(spark, name):
    counts_df = count_tokens(
        create_documents_df(spark, _rows()).coalesce(2),
        vocabulary_path(name),
        batch_bytes=2_000,
    )
    expected = [
        (doc_id, len((text or "").encode()), len(_library(name)(text or "")))
        for doc_id, text in _rows()
    ]
    assert list(map(tuple, counts_df.collect())) == expected


@pytest.mark.parametrize(("end_id", "width"), [(2, 2), (70_000, 4)])
def test_token_files_contain_all_documents_sorted_by_id(
    spark, tmp_path, monkeypatch, end_id, width
):
    monkeypatch.setattr(token_files, "ENCODE_BATCH_BYTES", 500)
    folder = str(tmp_path / "corpus")
    vocab_path = vocabulary_path(BYTE_LEVEL_VOCABULARY)
    assert (
        write_token_files(
            create_documents_df(spark, _rows()),
            folder,
            vocab_path,
            end_id=end_id,
            tasks=4,
            shard_tokens=300,
        ).count()
        > 4
    )
    rows = sorted(_rows(), key=lambda row: (row[0] is not None, row[0]))
    token_ids = [
        [*_library(BYTE_LEVEL_VOCABULARY)(text or ""), end_id] for _, text in rows
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], offset, len(ids), np.array(ids, "<u4").tobytes())
        for row, offset, ids in zip(rows, offsets, token_ids)
    ]
    stored_bytes = b"".join(
        path.read_bytes() for path in sorted(Path(folder).glob("*.tokens"))
    )
    assert stored_bytes == np.concatenate(token_ids).astype(f"<u{width}").tobytes()

    # Simulate an orphaned shard left by a task whose executor was lost.
    Path(folder, "shard-000001-abandoned.tokens").write_bytes(b"\1\2\3")
    assert (
        sorted(
            map(tuple, read_token_files(spark, folder).collect()),
            key=lambda row: row[1],
        )
        == expected
    )
    assert [document.tolist() for document in TokenCorpus(folder)] == token_ids
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, []), folder, vocab_path, end_id=end_id
        )


def test_many_identical_rows_are_distributed_across_tasks(spark, tmp_path):
    df = spark.range(8_000, numPartitions=8).selectExpr(
        "7 as doc_id", "'one text' as text"
    )
    manifest_df = write_token_files(
        df, str(tmp_path), vocabulary_path(BYTE_LEVEL_VOCABULARY), end_id=2, tasks=4
    )
    shard_sizes = [shard.n_documents for shard in manifest_df.collect()]
    assert sum(shard_sizes) == 8_000 and max(shard_sizes) <= 4_000


def test_handles_empty_input(spark, tmp_path):
    empty_df = create_documents_df(spark, [])
    vocab_path = vocabulary_path(BYTE_LEVEL_VOCABULARY)
    assert count_tokens(empty_df, vocab_path).collect() == []
    assert (
        write_token_files(empty_df, str(tmp_path), vocab_path, end_id=2).collect() == []
    )
    assert (
        read_token_files(spark, str(tmp_path)).collect() == []
        and len(TokenCorpus(str(tmp_path))) == 0
    )
