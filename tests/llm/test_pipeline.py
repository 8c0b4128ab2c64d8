"""Test the pipeline on a synthetic corpus with injected duplicates, benchmark leaks and edge-case rows."""

import random
from collections import Counter

import pyarrow as pa
import pytest
import tokenizers

import corpus_pipeline
from landfall.llm.queries import EOS_TOKEN_ID, VOCABULARY_FILE
from landfall.llm.token_files import TokenCorpus
from landfall.llm.tokenizer import vocabulary_path
from landfall.storage.interim import materialize
from tests.llm.corpus import SYLLABLES, create_documents_df, generate_text

LANGUAGE_SYLLABLES = {"en": SYLLABLES[:30], "fr": SYLLABLES[30:]}
UNREADABLE = {100, 101, 102}
COPIES = {103, 104}
LEAKS = {105}


@pytest.fixture
def planted(spark, tmp_path):
    rng = random.Random(0)
    labels = rng.choices(list(LANGUAGE_SYLLABLES), k=90)
    rows = [
        (n, generate_text(rng, 80, LANGUAGE_SYLLABLES[label]), label, "abc"[n % 3])
        for n, label in enumerate(labels)
    ]
    benchmark_text = generate_text(rng, 20, LANGUAGE_SYLLABLES["en"])
    clean_texts = [generate_text(rng, 80, LANGUAGE_SYLLABLES["en"]) for _ in range(2)]
    rows += [(100, None, "en", "a"), (101, "", None, None), (102, "12 34", "fr", "b")]
    rows += [
        (103, *rows[0][1:]),
        (104, rows[1][1].upper() + " ba", *rows[1][2:]),
        rows[2],
    ]
    rows += [
        (105, f"{clean_texts[0]} {benchmark_text}", "en", "a"),
        (None, clean_texts[1], None, None),
    ]
    rows += [(106, generate_text(rng, 5_000, LANGUAGE_SYLLABLES["fr"]), "fr", "a")]
    benchmark_df = create_documents_df(
        spark, [(1, benchmark_text), (2, None)]
    ).withColumnRenamed("doc_id", "item_id")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return create_documents_df(spark, rows, lang=pa.string(), source=pa.string())


def _exclude_rows(rows: list, excluded_ids: set[int]) -> Counter:
    """Count the rows whose IDs are not excluded. For ``COPIES``, also deduplicate identical rows."""
    return Counter(
        row
        for row in (set(rows) if excluded_ids is COPIES else rows)
        if row.doc_id not in excluded_ids
    )


def test_pipeline_applies_each_stage_and_preserves_clean_documents(
    spark, planted, tmp_path
):
    stage_dfs = [planted]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path))))
    assert all(df.columns == planted.columns for df in stage_dfs[:-1])
    *filtered, mixed_rows, written_rows = (df.collect() for df in stage_dfs)
    for before, after, excluded_ids in zip(
        filtered, filtered[1:], (UNREADABLE, COPIES, LEAKS)
    ):
        assert Counter(after) == _exclude_rows(before, excluded_ids)

    source_counts = Counter(row.source for row in mixed_rows if row.doc_id in range(90))
    assert (
        set(mixed_rows) <= set(filtered[-1])
        and source_counts["c"] > source_counts["b"] > 0
    )
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        vocabulary_path(VOCABULARY_FILE)
    )
    texts = [
        row.text
        for row in sorted(
            mixed_rows, key=lambda row: (row.doc_id is not None, row.doc_id)
        )
    ]
    stored_ids = [ids.tolist() for ids in TokenCorpus(written_rows[0].folder)]
    assert stored_ids == [
        [*reference_tokenizer.encode(text).ids, EOS_TOKEN_ID] for text in texts
    ] and len(written_rows) == len(mixed_rows)


@pytest.mark.parametrize(
    "name, gone", [("near_duplicates", COPIES), ("decontamination", LEAKS)]
)
def test_downstream_filters_handle_rows_normally_dropped_upstream(
    spark, planted, tmp_path, name, gone
):
    filtered_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](
        spark, planted, str(tmp_path)
    )
    assert Counter(filtered_df.collect()) == _exclude_rows(planted.collect(), gone)


def test_mixing_handles_edge_case_rows(spark, planted, tmp_path):
    input_counts = Counter(planted.collect())
    mixed_counts = Counter(
        corpus_pipeline.mix_to_weights(spark, planted, str(tmp_path)).collect()
    )
    assert all(
        row.text and count <= 2 * input_counts[row]
        for row, count in mixed_counts.items()
    )
    assert [count for row, count in mixed_counts.items() if row.source is None] == [2]


def test_tokenization_handles_edge_case_rows(spark, planted, tmp_path):
    written_rows = (
        corpus_pipeline.write_tokens(spark, planted, str(tmp_path))
        .orderBy("start")
        .collect()
    )
    assert [row.doc_id for row in written_rows] == [
        row.doc_id for row in planted.orderBy("doc_id").collect()
    ]
    assert [row.doc_id for row in written_rows if row.n_tokens == 1] == [100, 101]


def test_empty_input_produces_no_tokens(spark, planted, tmp_path):
    planted.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
