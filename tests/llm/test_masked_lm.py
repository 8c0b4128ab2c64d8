"""Test that the masked language model returns normalized probabilities and learns from bidirectional context."""

import math
import random

import numpy as np
import pytest

from landfall.llm.masked_lm import fit_masked_model, score_documents
from landfall.llm.window_network import Trainer, WindowNetwork
from tests.llm.corpus import SYLLABLES, create_documents_df


def _predict_probabilities(
    network: WindowNetwork, left_token: int, right_token: int
) -> np.ndarray:
    token_ids = np.array(
        [[left_token, token, right_token] for token in range(network.padding)]
    ).ravel()
    return np.exp(network.log_probabilities(token_ids, np.arange(1, len(token_ids), 3)))


def test_untrained_network_predicts_unigram_frequencies():
    counts = np.array([50, 20, 20, 7, 2, 1])
    assert _predict_probabilities(
        WindowNetwork.untrained(counts, 1, 8, 0), 0, 3
    ) == pytest.approx(counts / 100, rel=1e-5)


@pytest.mark.parametrize("side", [0, 2], ids=["left", "right"])
def test_learns_from_left_or_right_context(side):
    windows = np.random.default_rng(0).integers(0, 6, (40_000, 3))
    windows[:, 1] = 5 - windows[:, side]
    trainer = Trainer(WindowNetwork.untrained(np.ones(6), 1, 8, 0))
    trainer.learn(windows.ravel(), np.arange(1, windows.size, 3))
    probs = _predict_probabilities(trainer.network, 1, 3)
    assert (
        probs.sum() == pytest.approx(1, rel=1e-5) and probs[4 if side == 0 else 2] > 0.9
    )


def _generate_cyclic_sequence(rng: random.Random, length: int) -> list[str]:
    start = rng.randrange(30)
    return [SYLLABLES[(start + offset) % 30] for offset in range(length)]


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark):
    rng = random.Random(0)
    corpus = [
        (doc_id, " ".join(_generate_cyclic_sequence(rng, 200))) for doc_id in range(600)
    ]
    model = fit_masked_model(
        create_documents_df(spark, [*corpus, (None, None), (0, "once")]).coalesce(2),
        mask_rate=1.0,
    )
    fluent_tokens = _generate_cyclic_sequence(rng, 100)
    texts = [
        fluent_tokens,
        rng.sample(fluent_tokens, 100),
        ["unheard"] * 100,
        _generate_cyclic_sequence(rng, 400_000),
        [],
    ]
    rows = [
        *enumerate(map(" ".join, texts)),
        (None, None),
        (0, " ".join(fluent_tokens).upper()),
    ]
    fluent, shuffled, unknown, long, empty, null, uppercase = score_documents(
        create_documents_df(spark, rows), model
    ).collect()
    assert (
        fluent.pseudo_perplexity < 3
        and 30 < shuffled.pseudo_perplexity < unknown.pseudo_perplexity
    )
    assert fluent.pseudo_perplexity == pytest.approx(
        math.exp(-fluent.log_likelihood / 100)
    )
    assert (unknown.n_rare, fluent.n_rare, long.n_tokens) == (
        100,
        0,
        400_000,
    ) and tuple(uppercase) == pytest.approx(fluent)
    assert empty[1:] == null[1:] == (0, 0, 0.0, None)


def test_scores_out_of_vocabulary_words_by_frequency(spark, as_if_large):
    word_counts = {"ba": 90, "du": 60, "ki": 39, "lo": 9, "me": 1, "unheard": 0}
    corpus_df = create_documents_df(
        spark, enumerate(f"{word} " * count for word, count in word_counts.items())
    ).coalesce(1)
    model = fit_masked_model(corpus_df, vocabulary_size=2, epochs=0)
    documents_df = create_documents_df(
        spark, [(None, text) for text in [*word_counts, "ki lo ki ba", "ki lo ki ba"]]
    ).coalesce(2)
    rows = score_documents(documents_df, model, id_column="text").collect()
    probs = {row.text: math.exp(row.log_likelihood) for row in rows}
    assert [
        probs[word] / probs["unheard"] for word in ("ki", "lo", "me")
    ] == pytest.approx([40, 10, 2], rel=1e-5)
    assert sum(probs[word] for word in word_counts) == pytest.approx(1, rel=1e-5)
    expected = math.log(probs["ki"] ** 2 * probs["lo"] * probs["ba"])
    assert [row.log_likelihood for row in rows if row.n_rare == 3] == pytest.approx(
        [expected, expected], rel=1e-5
    )


def test_handles_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    untrained_model = fit_masked_model(empty_df)
    assert score_documents(empty_df, untrained_model).collect() == []
    assert (
        score_documents(create_documents_df(spark, [(1, "ba du")]), untrained_model)
        .first()
        .log_likelihood
        == 0
    )
