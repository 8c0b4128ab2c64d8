"""Test the built-in corpus queries on full tables against SQL, brute-force results or held-out labels."""

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers

from landfall.llm import queries, sql
from landfall.llm.tokenizer import vocabulary_path
from tests.llm.test_personal_data import REFERENCE_RULES, find_rule_spans
from tests.support.compare import assert_matches_sql, assert_rows


@pytest.fixture(scope="module")
def tables(data_dir) -> str:
    return str(data_dir / "sf0.01")


def _read_column(folder: str, table_name: str, column_name: str) -> dict:
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column_name].to_pylist())))


def _is_held_out(number: int) -> bool:
    return zlib.crc32(str(number).encode()) % 5 == 0


def test_toxicity_on_held_out_labels(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    labels = _read_column(folder, "labels", "toxic")
    rows = queries.toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == _is_held_out(row.doc_id) and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion[1, 1] >= 0.85 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] <= 0.005 * confusion[0, 0]
    )


def test_personal_data_matches_reference_regexes(spark, tables):
    texts = _read_column(tables, "documents", "text")
    rows = queries.personal_data_spans(spark, tables).collect()
    assert sorted(row.doc_id for row in rows) == list(texts)
    for row in rows:
        spans = [
            ":".join(map(str, span)) for span in find_rule_spans(texts[row.doc_id])
        ]
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_RULES
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))


def test_low_quality_documents_have_higher_pseudo_perplexity(spark, tables):
    quality_labels = _read_column(tables, "labels", "quality")
    perplexities_by_quality = defaultdict(list)
    for row in (
        queries.pseudo_likelihood_scores(spark, tables).filter("n_tokens > 0").collect()
    ):
        perplexities_by_quality[quality_labels.get(row.doc_id)].append(
            row.pseudo_perplexity
        )
    assert np.mean(perplexities_by_quality[0]) > np.mean(perplexities_by_quality[1]) > 1


def test_token_counts_and_files_match_reference_tokenizer(spark, tables):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        vocabulary_path(queries.VOCABULARY_FILE)
    )
    counts = []
    digests = []
    offset = 0
    for doc_id, text in _read_column(tables, "documents", "text").items():
        token_ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        counts.append(
            (doc_id, len((text or "").encode()), len(token_ids), len(token_ids) > 512)
        )
        digests.append(
            (
                doc_id,
                offset,
                len(token_ids) + 1,
                zlib.crc32(np.array([*token_ids, 2], "<u4")),
            )
        )
        offset += len(token_ids) + 1
    assert_rows(queries.token_counts(spark, tables), counts)
    assert_rows(queries.token_file_digests(spark, tables), digests)


def test_neighbours_against_brute_force(spark, tables):
    vectors = {
        vec_id: vector
        for vec_id, vector in _read_column(tables, "embeddings", "embedding").items()
        if vector
    }
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    neighbours_by_query = defaultdict(list)
    for row in queries.embedding_neighbours(spark, tables).orderBy("rank").collect():
        assert row.score == pytest.approx(
            np.dot(vectors[row.query_id], vectors[row.vec_id]), abs=1e-12
        )
        neighbours_by_query[row.query_id].append(row.vec_id)
    assert {
        query_id: len(neighbours)
        for query_id, neighbours in neighbours_by_query.items()
    } == dict.fromkeys(ids[ids % 20 == 0].tolist(), 20)
    dot_products = {
        query_id: np.where(ids == query_id, -np.inf, matrix @ vectors[query_id])
        for query_id in neighbours_by_query
    }
    assert (
        np.mean(
            [
                np.isin(ids[np.argsort(-dot_products[query_id])[:20]], neighbours)
                for query_id, neighbours in neighbours_by_query.items()
            ]
        )
        >= 0.9
    )


def test_language_accuracy_on_held_out_documents(spark, tables):
    languages = _read_column(tables, "documents", "lang")
    rows = queries.predicted_languages(spark, tables).collect()
    assert [row.held_out for row in sorted(rows)] == list(map(_is_held_out, languages))
    eval_rows = [
        row for row in rows if row.held_out and languages[row.doc_id] and row.score
    ]
    assert (
        len(eval_rows) > 150
        and np.mean([row.lang_pred == languages[row.doc_id] for row in eval_rows])
        >= 0.98
    )


def test_near_duplicates_match_sql(spark, tables):
    assert_matches_sql(
        queries.near_duplicate_components(spark, tables),
        sql.NEAR_DUPLICATE_COMPONENTS,
        tables,
    )


def test_source_mix_meets_targets_for_cyclic_weights(spark, tables):
    sources = _read_column(tables, "documents", "source")
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, tables).collect():
        assert 0 <= row.taken <= 2 * row.size
        rows_by_source[sources[row.doc_id]].append(row)
    sorted_groups = [
        rows_by_source[name]
        for name in sorted(rows_by_source, key=lambda name: (name is None, name))
    ]
    sizes, targets = np.array(
        [(sum(row.size for row in rows), rows[0].target) for rows in sorted_groups]
    ).T
    weights = np.resize([3, 1, 2], len(sizes))
    assert targets.sum() == pytest.approx(1.5 * sizes.sum())
    assert targets == pytest.approx(
        np.minimum(weights * (targets / weights).max(), 2 * sizes)
    )
    assert [sum(row.taken for row in rows) for rows in sorted_groups] == pytest.approx(
        targets, rel=0.01
    )


def test_benchmark_overlap_matches_sql(spark, tables):
    assert_matches_sql(
        queries.benchmark_overlap(spark, tables), sql.BENCHMARK_OVERLAP, tables
    )
