"""Test language identification on synthetic languages, where related languages share most syllables."""

import random

import pyarrow as pa
import pytest

from landfall.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpus import SYLLABLES, create_documents_df, generate_text

LANGUAGE_SYLLABLES = {
    "da": [*SYLLABLES[:20], "ø", "æg"],
    "sv": [*SYLLABLES[:20], "ö", "äk"],
    "nb": [*SYLLABLES[:20], "kj", "øy"],
    "es": [*SYLLABLES[25:45], "ñ", "ll"],
    "pt": [*SYLLABLES[25:45], "ão", "lh"],
    "unlisted": ["да", "не", "то"],
}


def _generate_documents(num_documents: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    labels = rng.choices(list(LANGUAGE_SYLLABLES), k=num_documents)
    return [
        (doc_id, generate_text(rng, 60, LANGUAGE_SYLLABLES[label]), label)
        for doc_id, label in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None, "da"),
        (1, "", "sv"),
        (2, "123", "numbers"),
        (3, "ba", None),
    ]
    return fit_language_model(
        create_documents_df(
            spark, _generate_documents(600, 0) * 2 + edge_cases, lang=pa.string()
        ),
        max_examples=80,
    )


def test_groups_and_distinguishes_related_languages(spark, model):
    assert model.families == (("da", "nb", "sv"), ("es", "pt"), ("unlisted",))
    assert len(model.weights) == 3 + 3 + 1
    rows = _generate_documents(300, 1)
    predictions = identify_languages(create_documents_df(spark, rows), model).collect()
    assert sum(
        row.language == rows[row.doc_id][2] for row in predictions
    ) >= 0.98 * len(rows)
    assert all(0 < row.score <= 1 for row in predictions)


def test_uses_full_text_and_marks_text_without_letters_undetermined(spark, model):
    rng = random.Random(2)
    long_text = (
        generate_text(rng, 2_000, LANGUAGE_SYLLABLES["da"])
        + " "
        + generate_text(rng, 300_000, LANGUAGE_SYLLABLES["pt"]).upper()
    )
    documents_df = create_documents_df(
        spark,
        [
            (1, long_text),
            (2, None),
            (3, ""),
            (4, "12 + €3 😀"),
            (None, "да не"),
            (None, "да не"),
        ],
    )
    predictions = identify_languages(documents_df, model).collect()
    assert [row.language for row in predictions] == [
        "pt",
        "und",
        "und",
        "und",
        "unlisted",
        "unlisted",
    ]
    assert [row.score for row in predictions[1:4]] == [0, 0, 0]
    filtered_df = filter_by_language(documents_df, model)
    assert filtered_df.columns == documents_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [1, None, None]
    assert filter_by_language(documents_df, model, languages=["pt", "es"]).count() == 1


def test_breaks_ties_alphabetically(spark):
    documents_df = create_documents_df(
        spark, [(1, "ba du", "pt"), (2, "ki lo", "es")], lang=pa.string()
    )
    model = fit_language_model(documents_df)
    model.weights[:] = 0
    assert {
        (row.language, row.score)
        for row in identify_languages(documents_df, model).collect()
    } == {("es", 0.5)}


def test_handles_empty_input(spark):
    empty_df = create_documents_df(spark, [], lang=pa.string())
    untrained_model = fit_language_model(empty_df)
    assert identify_languages(empty_df, untrained_model).collect() == []
    assert (
        identify_languages(create_documents_df(spark, [(1, "ba")]), untrained_model)
        .first()
        .language
        == "und"
    )
