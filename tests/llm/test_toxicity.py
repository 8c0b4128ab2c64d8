"""Test sentence-level toxicity detection trained on document-level labels. The insults are synthetic."""

import random

import pyarrow as pa
import pytest

from landfall.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import SYLLABLES, create_documents_df, generate_text

INSULTS = ("zorvex", "quaxxle", "wizhole")


def _generate_documents(count: int, seed: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        sentences = [
            generate_text(rng, rng.randint(3, 9)) for _ in range(rng.randint(2, 12))
        ]
        if doc_id % 4 == 0:
            insult = rng.choice(INSULTS) + rng.choice(["", "s", "ing"])
            sentences[rng.randrange(len(sentences))] += " " + insult
        rows.append((doc_id, ". ".join(sentences), int(doc_id % 4 == 0)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "zorvex", 0),
        (900, None, 0),
        (901, "", 1),
        (902, "zorvex", None),
        (903, "ba", 0),
        (903, "ba", 0),
    ]
    labelled_df = create_documents_df(
        spark, _generate_documents(400, 0) + edge_cases, toxic=pa.int32()
    )
    return fit_toxicity(labelled_df, labelled_df)


def test_classifies_unseen_documents_and_locates_toxic_sentences(spark, model):
    rows = _generate_documents(200, 1)
    for prediction in score_toxicity(create_documents_df(spark, rows), model).collect():
        _, text, toxic = rows[prediction.doc_id]
        assert (prediction.score >= 0.5) == toxic
        toxic_sentences = [
            sentence
            for sentence in text.split(".")
            if any(insult in sentence for insult in INSULTS)
        ]
        assert [
            text[span.start : span.end] for span in prediction.offending
        ] == toxic_sentences


def test_document_length_does_not_affect_classification(spark, model):
    long_text = ". ".join(
        generate_text(random.Random(seed), 6) for seed in range(40_000)
    )
    rows = [
        (1, long_text),
        (2, long_text + ". É QUAXXLE!"),
        (3, None),
        (4, ""),
        (None, "zorvex"),
        (None, "zorvex"),
    ]
    predictions = score_toxicity(create_documents_df(spark, rows), model).collect()
    assert [row.score >= 0.5 for row in predictions] == [
        False,
        True,
        False,
        False,
        True,
        True,
    ]
    assert (
        predictions[0].score
        == predictions[2].score
        == predictions[3].score
        == pytest.approx(model.leak)
    )
    assert [(span.start, span.end) for span in predictions[1].offending] == [
        (len(long_text) + 1, len(long_text) + 11)
    ]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    df = create_documents_df(
        spark, enumerate(["ba zorv", "du quax", "ba zorv. du quax"])
    )
    p_first_clean, p_second_clean, p_both_clean = (
        (1 - row.score) / (1 - model.leak)
        for row in score_toxicity(df, model).collect()
    )
    assert p_first_clean < 1 and p_both_clean == pytest.approx(
        p_first_clean * p_second_clean
    )


def _generate_long_toxic_duplicates(num_exact: int, num_near: int) -> list[tuple]:
    rng = random.Random(2)
    words = [
        "".join(rng.choices(SYLLABLES, k=5)) + "." * (i % 10 == 9) for i in range(800)
    ]
    variants = [words] * num_exact + [
        [*words[:i], "ba", *words[i + 1 :]] for i in range(num_near)
    ]
    return [
        (1_000 + i, " ".join([*variant, INSULTS[0]]), 1)
        for i, variant in enumerate(variants)
    ]


def test_long_toxic_duplicates_do_not_prevent_learning_other_insults(spark):
    labelled_df = create_documents_df(
        spark,
        _generate_documents(400, 0) + _generate_long_toxic_duplicates(150, 150),
        toxic=pa.int32(),
    )
    rows = _generate_documents(200, 1)
    predictions = score_toxicity(
        create_documents_df(spark, rows), fit_toxicity(labelled_df, labelled_df)
    ).collect()
    assert [row.score >= 0.5 for row in predictions] == [toxic for _, _, toxic in rows]


def test_training_sample_is_deduplicated(spark):
    duplicates = _generate_long_toxic_duplicates(300, 0)
    unique_df, duplicated_df = (
        create_documents_df(
            spark, _generate_documents(100, 0) + extra_rows, toxic=pa.int32()
        )
        for extra_rows in (duplicates[:1], duplicates * 2)
    )
    expected, actual = (
        fit_toxicity(df, df, max_documents=101) for df in (unique_df, duplicated_df)
    )
    assert len(actual.cues) and actual.cues.tolist() == expected.cues.tolist()
    assert actual.weights == pytest.approx(expected.weights)


def test_training_sample_respects_max_documents(spark):
    labelled_df = create_documents_df(
        spark, _generate_documents(400, 0), toxic=pa.int32()
    )
    assert not len(fit_toxicity(labelled_df, labelled_df, max_documents=1).cues)


def test_handles_empty_input_and_training_set(spark):
    empty_df = create_documents_df(spark, [], toxic=pa.int32())
    untrained_model = fit_toxicity(empty_df, empty_df)
    assert score_toxicity(empty_df, untrained_model).collect() == []
    assert (
        score_toxicity(create_documents_df(spark, [(1, "zorvex")]), untrained_model)
        .first()
        .score
        == 0
    )
