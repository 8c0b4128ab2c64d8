"""Score documents for toxicity and locate the offending sentences, using only document-level labels.

This is multiple-instance learning. A document is a bag of sentences, each with a logistic score, and
it is toxic if any sentence is toxic (noisy-OR)::

    P(document) = 1 - (1 - leak) * product of (1 - P(sentence))

``leak`` accounts for toxic documents that no sentence explains. A sentence is scored by its *cues*, the
word and prefix features selected during training. A sentence without a cue scores 0, so length alone
never makes a document toxic, and one toxic sentence is not diluted by many clean ones.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log, when, xxhash64

from landfall.functions.text import column
from landfall.llm.frames import bounded_sample, draw
from landfall.llm.texts import (
    BATCH_BYTES,
    Spans,
    Texts,
    WindowHasher,
    balanced_slices,
    sizes_to_offsets,
    byte_class,
    to_list_array,
    map_batches,
    map_texts,
    sizes_to_group_ids,
    mix64,
    sorted_distinct,
    to_struct_array,
    sanitize_text,
)
from landfall.storage.interim import Materializer, interim_tables

PREFIX_LENGTHS = range(4, 9)
# Number of words on each side of a word that are included in its shingle.
SHINGLE_RADIUS = 2

# Minimum ratio of a cue's frequency in toxic documents to its frequency in clean ones.
MIN_ENRICHMENT = 3
# Roughly the highest log-likelihood ratio, in nats, that a harmless word reaches by chance.
# Weights are penalized heavily below this threshold and lightly above it.
SIGNIFICANCE_THRESHOLD = 8.0
# Fraction of sentences dropped at each step of feature selection. Without dropout, a cue that only
# co-occurs with other cues would be eliminated.
SENTENCE_DROPOUT = 0.5
# Minimum weight for a cue to be selected, and the L2 strength that pulls the final fit toward the first fit's weights.
MIN_WEIGHT = 1.0
REGULARIZATION_STRENGTH = 0.02

_IN_SENTENCE = byte_class(lambda byte: byte not in ".!?\n")
_RESULT_TYPE = "struct<score: double, offending: array<struct<start: int, end: int, score: double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model: hashed ``cues``, their ``weights``, the ``bias`` for sentences with a cue, and the ``leak``."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    def judge(self, text: Column, sentence_threshold: float = 0.5) -> Column:
        """Return a struct of the text's ``score`` and its ``offending`` sentences; see `score_toxicity`."""

        def score_batch(texts: pa.Array) -> pa.Array:
            sentences, sentence_ids, cue_ids = _find_sentence_cues(texts, self.cues)
            matched_ids, inverse = np.unique(sentence_ids, return_inverse=True)
            hazards = np.logaddexp(
                0,
                self.bias
                + np.bincount(inverse, self.weights[cue_ids], len(matched_ids)),
            )
            rows = sentences.rows[matched_ids]
            probs = -np.expm1(-hazards)
            scores = 1 - (1 - self.leak) * np.exp(
                -np.bincount(rows, hazards, len(texts))
            )
            max_probs = np.zeros(len(texts))
            np.maximum.at(max_probs, rows, probs)
            is_offending = (probs >= sentence_threshold) | (
                (probs == max_probs[rows]) & (scores[rows] >= 0.5)
            )
            rows = rows[is_offending]
            matched_ids = matched_ids[is_offending]
            offending = to_struct_array(
                start=sentences.texts.code_points(rows, sentences.starts[matched_ids]),
                end=sentences.texts.code_points(rows, sentences.ends[matched_ids]),
                score=probs[is_offending],
            )
            return to_struct_array(
                score=scores, offending=to_list_array(offending, rows, len(texts))
            )

        return map_texts(score_batch, text, _RESULT_TYPE)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, a ``score`` from 0 to 1, and the spans of its ``offending`` sentences.

    Offending sentences are those that score at least 0.5. If none does but the document does, its
    highest-scoring sentences are returned. Texts are scored in full, without a shuffle. A null or empty
    text scores the model's leak. Null ids and duplicate rows pass through, and other columns are ignored.
    """
    scored = documents.select(
        column(id_column).alias("id"), model.judge(column(text_column)).alias("found")
    )
    return scored.select(col("id").alias(id_column), "found.*")


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 50_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model from ``labels``, which hold a document id and 1 if the document is toxic, otherwise 0.

    Null labels and ids are ignored, and a document with several labels is toxic if any label is positive.
    Duplicate texts with the same label count once. Every feature that passes the likelihood-ratio test is
    trained on all sampled texts. Unless both classes are present, the model gives every text a constant
    score: the fraction of toxic examples, or 0 if there are no examples.

    Args:
        max_documents: Maximum number of distinct labelled texts to sample. The optimizer holds their cues in memory.
    """
    doc_labels = labels.select(
        column(id_column).alias("id"),
        (column(label_column).cast("int") > 0).alias("toxic"),
    )
    doc_labels = doc_labels.dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    texts = documents.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    with interim_tables(documents.sparkSession) as materialize:
        examples = materialize(
            _sample_examples(
                texts.withColumn("text", sanitize_text(col("text"))),
                doc_labels,
                max_documents,
                materialize,
            )
        )
        cues, llr_scores = _select_candidate_features(
            materialize(_count_features(examples))
        )
        bags = _Bags.of(_build_bags(examples, cues).toArrow().sort_by("draw"))
    return _fit_bags(bags, cues, llr_scores)


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_documents: int, materialize: Materializer
) -> DataFrame:
    """Sample distinct (``text``, ``toxic``) pairs, each with its minimum ``id`` and its MinHash as ``family``."""
    texts = texts.withColumn("digest", xxhash64("text"))
    labelled = texts.select("id", "digest").join(labels, "id")
    deduplicated = materialize(
        labelled.groupBy("digest", "toxic").agg(F.min("id").alias("id"))
    )
    sampled = broadcast(bounded_sample(deduplicated, "id", max_documents))
    examples = texts.join(sampled, ["id", "digest"]).dropDuplicates(["id", "digest"])
    return examples.withColumn(
        "family", map_texts(_compute_minhashes, col("text"), "long")
    )


def _hash_shingles(words: Spans) -> np.ndarray:
    """Hash each word together with its neighbours in the same text."""
    positions = np.arange(len(words.starts))
    rows = words.rows
    starts = np.maximum(positions - SHINGLE_RADIUS, words.edges[rows])
    ends = np.minimum(positions + SHINGLE_RADIUS + 1, words.edges[rows + 1])
    return (WindowHasher(words)(starts, ends - starts) + words.hashes()).view(np.int64)


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    """Return each text's minimum shingle hash (MinHash), which most of its near-duplicates share."""
    words = Texts.lower_case(texts).words()
    minhashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(minhashes, words.rows, _hash_shingles(words))
    return pa.array(minhashes)


def _extract_features(words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word indices and feature hashes, covering each word and its prefixes."""
    lengths = words.ends - words.starts
    heads = words.heads()
    word_ids = [np.arange(len(lengths))]
    hashes = [words.hashes()]
    for prefix_length in PREFIX_LENGTHS:
        word_ids.append(np.flatnonzero(lengths >= prefix_length))
        hashes.append(mix64(heads[word_ids[-1]] << np.uint64(64 - 8 * prefix_length)))
    return np.concatenate(word_ids), np.concatenate(hashes)


def _find_sentence_cues(
    texts: pa.Array, cues: np.ndarray
) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Return a batch's sentences and its distinct, sorted (sentence index, cue index) matches as parallel arrays."""
    batch = Texts.lower_case(texts)
    sentences = batch.runs(batch.marks(_IN_SENTENCE))
    words = batch.words()
    word_ids, hashes = _extract_features(words)
    cue_ids = pd.Index(cues).get_indexer(hashes)
    sentence_ids = (
        sentences.starts.searchsorted(words.starts[word_ids[cue_ids >= 0]], "right") - 1
    )
    base = max(len(cues), 1)
    return sentences, *np.divmod(
        sorted_distinct(sentence_ids * base + cue_ids[cue_ids >= 0]), base
    )


def _iter_first_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Spans, np.ndarray, np.ndarray]]:
    """Yield batch slices, their words, and `_extract_features` output for each word's first occurrence in a text."""
    for batch in batches:
        for rows in balanced_slices(batch["text"], 4 * BATCH_BYTES):
            words = Texts.lower_case(batch["text"][rows]).words()
            is_first = ~pd.Index(
                words.hashes() + words.rows.astype(np.uint64)
            ).duplicated()
            word_ids, hashes = _extract_features(words)
            yield batch[rows], words, word_ids[is_first[word_ids]], hashes[
                is_first[word_ids]
            ].view(np.int64)


def _count_features(examples: DataFrame) -> DataFrame:
    """Count the words that have each ``feature`` in ``toxic`` and in ``clean`` documents.

    A word counts once per document, and once across near-duplicates (same ``family``) that have it in the same
    shingle. Otherwise harmless words in many near-duplicates would outweigh the toxic words in all other documents.
    """

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, word_ids, hashes in _iter_first_occurrences(batches):
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[
                words.rows[word_ids]
            ]
            codes, features = pd.factorize(hashes)
            counts = np.bincount(2 * codes + is_toxic, minlength=2 * len(features))
            yield pa.record_batch(
                {"feature": features, "clean": counts[::2], "toxic": counts[1::2]}
            )

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, words, word_ids, hashes in _iter_first_occurrences(batches):
            rows = words.rows[word_ids]
            dedup_keys = (
                _hash_shingles(words)[word_ids] + batch["family"].to_numpy()[rows]
            )
            yield pa.record_batch(
                {
                    "origin": dedup_keys,
                    "feature": hashes,
                    "toxic": batch["toxic"].take(rows),
                }
            )

    duplicate_groups = broadcast(
        examples.groupBy("family").count().where("count > 1").select("family")
    )
    singletons, near_duplicates = (
        examples.join(duplicate_groups, "family", how)
        for how in ("left_anti", "left_semi")
    )
    occurrences = map_batches(
        near_duplicates, extract_occurrences, "origin long, feature long, toxic boolean"
    ).distinct()
    counts = map_batches(
        singletons, count_per_batch, "feature long, clean long, toxic long"
    )
    counts = counts.union(
        occurrences.selectExpr("feature", "bigint(not toxic)", "bigint(toxic)")
    )
    return counts.groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )


def _select_candidate_features(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the features enriched in toxic documents that pass a log-likelihood ratio (LLR) test, and their LLRs."""
    toxic_total, clean_total = (
        total or 1 for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    pooled_rate = (col("toxic") + col("clean")) / (toxic_total + clean_total)
    llr = sum(
        when(
            col(name) > 0, col(name) * log(col(name) / (total * pooled_rate))
        ).otherwise(0)
        for name, total in (("toxic", toxic_total), ("clean", clean_total))
    )
    enriched = counts.where(
        col("toxic") / toxic_total >= MIN_ENRICHMENT * col("clean") / clean_total
    )
    filtered = enriched.withColumn("evidence", llr).where("toxic > 1 and evidence > 1")
    candidates = filtered.select("feature", "evidence").toArrow().sort_by("feature")
    return (
        candidates["feature"].to_numpy().view(np.uint64),
        candidates["evidence"].to_numpy(),
    )


def _build_bags(examples: DataFrame, cues: np.ndarray) -> DataFrame:
    """Encode each example as its sentence count and its (sentence, cue) matches."""

    def encode_batch(texts: pa.Array) -> pa.Array:
        sentences, sentence_ids, cue_ids = _find_sentence_cues(texts, cues)
        rows = sentences.rows[sentence_ids]
        hits = to_struct_array(
            sentence=(sentence_ids - sentences.edges[rows]).astype(np.int32),
            cue=cue_ids.astype(np.int32),
        )
        return to_struct_array(
            sentences=sentences.counts, hits=to_list_array(hits, rows, len(texts))
        )

    bag = map_texts(
        encode_batch,
        col("text"),
        "struct<sentences: long, hits: array<struct<sentence: int, cue: int>>>",
    )
    bags = examples.select(
        draw("id", "digest").alias("draw"), "toxic", bag.alias("bag")
    )
    return bags.select("draw", "toxic", "bag.*")


@dataclass(frozen=True)
class _Bags:
    """Training documents as sparse arrays. Only sentences with a cue are stored; the others are counted."""

    toxic: np.ndarray
    plain_sentences: np.ndarray
    sentence_documents: np.ndarray
    hit_sentences: np.ndarray
    hit_cues: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Bags":
        sentence_counts = table["sentences"].to_numpy()
        hits = table["hits"].combine_chunks()
        doc_ids = sizes_to_group_ids(pc.list_value_length(hits).to_numpy())
        positions, cue_ids = (field.to_numpy() for field in hits.flatten().flatten())
        _, first_hits, sentence_ids = np.unique(
            sizes_to_offsets(sentence_counts)[doc_ids] + positions,
            return_index=True,
            return_inverse=True,
        )
        unmatched_counts = sentence_counts - np.bincount(
            doc_ids[first_hits], minlength=len(sentence_counts)
        )
        return cls(
            table["toxic"].to_numpy(),
            unmatched_counts,
            doc_ids[first_hits],
            sentence_ids,
            cue_ids,
        )

    def hazards(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Return ``-log(1 - P)`` for each stored sentence."""
        return np.logaddexp(
            0, bias + np.bincount(self.hit_sentences, weights[self.hit_cues])
        )

    def by_document(self, hazards: np.ndarray) -> np.ndarray:
        """Sum the hazards of the stored sentences per document."""
        return np.bincount(self.sentence_documents, hazards, len(self.toxic))

    def restricted_to(self, cue_mask: np.ndarray) -> "_Bags":
        """Filter the bags to the cues selected by ``cue_mask`` and the sentences that contain them."""
        hit_mask = cue_mask[self.hit_cues]
        sentence_ids, inverse = np.unique(
            self.hit_sentences[hit_mask], return_inverse=True
        )
        cue_ids = np.cumsum(cue_mask)[self.hit_cues[hit_mask]] - 1
        return _Bags(
            self.toxic,
            np.zeros(len(self.toxic)),
            self.sentence_documents[sentence_ids],
            inverse,
            cue_ids,
        )


def _fit_bags(bags: _Bags, cues: np.ndarray, llr_scores: np.ndarray) -> ToxicityModel:
    """Select cues with an L1-penalized fit, then refit the weights of the selected cues."""
    if bags.toxic.all() or not bags.toxic.any():
        return ToxicityModel(cues[:0], np.zeros(0), 0.0, float(bags.toxic.any()))
    bias = np.log(
        bags.toxic.sum()
        / (bags.plain_sentences.sum() + len(bags.sentence_documents) + 1)
    )
    l1_penalties = (SIGNIFICANCE_THRESHOLD / llr_scores) ** 4
    weights, bias, _ = _maximize_likelihood(
        bags, np.zeros(len(cues)), bias, lambda _: l1_penalties, SENTENCE_DROPOUT
    )
    selected = weights >= MIN_WEIGHT
    final_params = _maximize_likelihood(
        bags.restricted_to(selected),
        weights[selected],
        bias,
        lambda w: REGULARIZATION_STRENGTH * (w - weights[selected]),
    )
    return ToxicityModel(cues[selected], *final_params)


def _maximize_likelihood(
    bags: _Bags,
    weights: np.ndarray,
    bias: float,
    penalty_gradient: Callable[[np.ndarray], np.ndarray],
    dropout: float = 0.0,
    steps: int = 300,
    learning_rate: float = 0.4,
) -> tuple[np.ndarray, float, float]:
    """Fit non-negative weights, the bias and the leak with Adam on the penalized noisy-OR likelihood.

    A *hazard* is ``-log(1 - P)``, so a document's hazard is the sum of its sentence hazards and the leak hazard.
    """
    params = np.append(weights, [bias, -7.0])
    rng = np.random.default_rng(0)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, steps + 1):
        weights = params[:-2]
        bias = params[-2]
        leak_hazard = np.exp(params[-1])
        hazards = bags.hazards(weights, bias)
        baseline_hazard = np.logaddexp(0, bias)
        hazards *= rng.random(len(hazards)) >= dropout
        totals = (
            bags.by_document(hazards)
            + bags.plain_sentences * baseline_hazard
            + leak_hazard
        )
        grad_totals = np.where(bags.toxic, np.exp(-totals) / np.expm1(-totals), 1.0)
        grad_logits = grad_totals[bags.sentence_documents] * -np.expm1(-hazards)
        grad_weights = np.bincount(
            bags.hit_cues, grad_logits[bags.hit_sentences], len(weights)
        ) + penalty_gradient(weights)
        grad_bias = grad_logits.sum() - (grad_totals @ bags.plain_sentences) * np.expm1(
            -baseline_hazard
        )
        # A pseudocount of half a document keeps the leak above zero.
        gradient = np.append(
            grad_weights, [grad_bias, grad_totals.sum() * leak_hazard - 0.5]
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        params = params - learning_rate * (1 - step / steps) * direction
        params[:-2] = np.maximum(params[:-2], 0)
    return params[:-2], float(params[-2]), float(-np.expm1(-np.exp(params[-1])))
