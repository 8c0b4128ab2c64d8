"""Score documents by their pseudo-log-likelihood under a small masked language model.

The network predicts each word from its left and right context. A document's score is the sum of these
conditional log-probabilities over all its words (Salazar et al., "Masked Language Model
Scoring", ACL 2020). Text that is unlike the corpus gets a high pseudo-perplexity.

Word counts and training both use the full corpus. Training is data-parallel: in each round, every task
trains a replica of the network on its partition, and Spark averages the parameter deltas.

The network has one token per frequent word and a shared token for all *rare* (out-of-vocabulary) words.
A table of all word counts is used to split that token's probability among the rare words::

    P(rare word | context) = P(rare token | context) * (word count + 1) / rare_total
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exp,
    inline,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    pmod,
    rint,
    try_divide,
    xxhash64,
)

from landfall.functions.text import column
from landfall.llm.texts import (
    BATCH_BYTES,
    Texts,
    balanced_slices,
    to_list_array,
    map_batches,
    map_texts,
    to_struct_array,
    sanitize_text,
)
from landfall.llm.window_network import Trainer, WindowNetwork
from landfall.operators.joins import salted_join
from landfall.runtime import new_scratch_path
from landfall.storage.filesystem import literal_path
from landfall.storage.interim import materialize

# Parameters per shuffled block of deltas, and tasks per group in the first aggregation stage.
BLOCK_PARAMETERS = 2**13
TASKS_PER_AGGREGATION = 1_024

# Logarithms are summed in fixed point at this resolution, so that sums do not depend on shuffle order.
_LOG_UNIT = 2.0**-28

_DELTA_SCHEMA = "block long, team long, examples long, change binary"
_COUNT_SCHEMA = "word long, uses long"
_SCORE_TYPE = "struct<n_tokens: long, n_rare: long, by_network: double, rare: array<struct<word: long, repeats: long>>>"


@dataclass(frozen=True)
class MaskedModel:
    """A ``network`` over the word hashes in ``vocabulary``, plus a token that rare words share by frequency.

    Attributes:
        counts_location: Path to the Parquet table with the count (``uses``) of every ``word`` in the corpus.
        rare_total: The smoothed total count of rare words, adding one per distinct word and one for unseen words.
    """

    vocabulary: pd.Index
    counts_location: str
    rare_total: int
    network: WindowNetwork

    def tokens(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return a batch's token ids, padded around each text, and the position, row index and hash of each word."""
        words = Texts.lower_case(texts).words()
        context_radius = self.network.reach
        hashes = words.hashes().view(np.int64)
        rows = words.rows
        vocab_ids = self.vocabulary.get_indexer(hashes)
        token_ids = np.full(
            len(vocab_ids) + context_radius * (len(texts) + 1), self.network.padding
        )
        positions = np.arange(len(vocab_ids)) + context_radius * (rows + 1)
        token_ids[positions] = np.where(vocab_ids < 0, len(self.vocabulary), vocab_ids)
        return token_ids, positions, rows, hashes

    def score_tokens(self, text: Column) -> Column:
        """Return a struct of ``n_tokens``, ``n_rare``, the token log-likelihood (``by_network``) and ``rare`` words."""

        def score_batch(texts: pa.Array) -> pa.Array:
            token_ids, positions, rows, hashes = self.tokens(texts)
            is_rare = token_ids[positions] == len(self.vocabulary)
            codes, rare_words = pd.factorize(hashes[is_rare])
            base = max(len(rare_words), 1)
            pairs, counts = np.unique(rows[is_rare] * base + codes, return_counts=True)
            log_probs = self.network.log_probabilities(token_ids, positions)
            return to_struct_array(
                n_tokens=np.bincount(rows, minlength=len(texts)),
                n_rare=np.bincount(rows[is_rare], minlength=len(texts)),
                by_network=np.bincount(rows, log_probs, len(texts)).astype(np.float64),
                rare=to_list_array(
                    to_struct_array(word=rare_words[pairs % base], repeats=counts),
                    pairs // base,
                    len(texts),
                ),
            )

        return map_texts(score_batch, text, _SCORE_TYPE)


def score_documents(
    documents: DataFrame,
    model: MaskedModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_tokens``, ``n_rare``, ``log_likelihood`` and ``pseudo_perplexity``, in input order.

    Tokens are the lowercased words of the full text; ``n_rare`` of them are out of vocabulary and are
    joined to their counts. No text is shuffled, but the network's scores are materialized eagerly, so a
    stream must be scored per micro-batch. A text that is null or has no words gets log-likelihood 0
    and a null perplexity. Null ids and duplicate rows are preserved, and other columns are ignored.
    """
    token_scores = documents.select(
        column(id_column).alias("id"),
        model.score_tokens(column(text_column)).alias("found"),
    )
    scored = materialize(
        token_scores.select(monotonically_increasing_id().alias("row"), "id", "found.*")
    )
    rare_log_prob = coalesce("log_uses", lit(0.0)) - col("n_rare") * log(
        lit(model.rare_total)
    )
    joined = scored.join(_sum_rare_log_counts(scored, model), "row", "left").orderBy(
        "row"
    )
    document_scores = joined.select(
        "id",
        "n_tokens",
        "n_rare",
        (col("by_network") + rare_log_prob).alias("log_likelihood"),
    )
    perplexity = exp(-try_divide("log_likelihood", "n_tokens"))
    return document_scores.withColumn(
        "pseudo_perplexity", perplexity
    ).withColumnRenamed("id", id_column)


def _sum_rare_log_counts(scored: DataFrame, model: MaskedModel) -> DataFrame:
    """Sum ``log(uses + 1)`` over rare word occurrences into ``log_uses``, for each ``row`` that has any."""
    counts = scored.sparkSession.read.schema(_COUNT_SCHEMA).parquet(
        literal_path(model.counts_location)
    )
    joined = salted_join(
        scored.select("row", inline("rare")), counts, ["word"], "left", spread_by="row"
    )
    fixed_point_log = rint(log1p(coalesce("uses", lit(0))) / _LOG_UNIT).cast("long")
    return joined.groupBy("row").agg(
        (F.sum(col("repeats") * fixed_point_log) * _LOG_UNIT).alias("log_uses")
    )


def fit_masked_model(
    documents: DataFrame,
    *,
    vocabulary_size: int = 65_534,
    context_radius: int = 3,
    hidden_size: int = 16,
    mask_rate: float = 0.15,
    epochs: int = 1,
    rounds_per_epoch: int = 3,
    seed: int = 0,
    counts_location: str | None = None,
    text_column: str = "text",
) -> MaskedModel:
    """Train a model on all ``documents``. Null texts have no words; if the corpus has none, all texts score 0.

    Args:
        vocabulary_size: The maximum number of words that get a token; each must occur at least twice. With
            ``hidden_size``, it bounds the network serialized with every task. Other words are scored by their counts.
        context_radius: The number of context words on each side of a position.
        hidden_size: The size of the embeddings and of the hidden layer.
        mask_rate: The fraction of each document's words masked for training in an epoch.
        rounds_per_epoch: How many times replicas are averaged per epoch. Each round uses different documents.
        counts_location: A new directory for the word counts, which must exist for as long as the model is
            used. Defaults to a path in shared scratch space.
    """
    texts = documents.select(column(text_column).alias("text"))
    location = counts_location or new_scratch_path(
        documents.sparkSession, "word-counts"
    )
    words, counts, rare_total = _build_vocabulary(
        materialize(_count_words(texts), location), vocabulary_size
    )
    model = MaskedModel(
        pd.Index(words),
        location,
        rare_total,
        WindowNetwork.untrained(counts, context_radius, hidden_size, seed),
    )
    for step in range(epochs * rounds_per_epoch if len(words) else 0):
        epoch, round_index = divmod(step, rounds_per_epoch)
        round_texts = texts.where(
            pmod(xxhash64("text", lit(seed + epoch)), lit(rounds_per_epoch))
            == round_index
        )
        delta = _compute_mean_delta(
            _train_replicas(round_texts, model, mask_rate, (seed, step)),
            len(model.network.parameters),
        )
        model = replace(
            model,
            network=replace(model.network, parameters=model.network.parameters + delta),
        )
    return model


def _count_words(texts: DataFrame) -> DataFrame:
    """Return the hash (``word``) and occurrence count (``uses``) of each distinct word."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in balanced_slices(batch[0], 4 * BATCH_BYTES):
                words, counts = np.unique(
                    Texts.lower_case(batch[0][rows]).words().hashes(),
                    return_counts=True,
                )
                yield pa.record_batch({"word": words.view(np.int64), "uses": counts})

    partial_counts = map_batches(
        texts.select(sanitize_text(col("text"))), count_partition, _COUNT_SCHEMA
    )
    return partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def _build_vocabulary(
    counts: DataFrame, vocabulary_size: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the most frequent word hashes, their counts followed by the rare token's count, and ``rare_total``."""
    top_words = (
        counts.where("uses > 1")
        .orderBy(desc("uses"), "word")
        .limit(vocabulary_size)
        .toArrow()
    )
    num_distinct, total_count = counts.agg(
        count("*"), coalesce(F.sum("uses"), lit(0))
    ).first()
    top_counts = top_words["uses"].to_numpy()
    num_rare_words = num_distinct - len(top_counts)
    rare_occurrences = total_count - int(top_counts.sum())
    return (
        top_words["word"].to_numpy(),
        np.append(top_counts, max(rare_occurrences, 1)),
        rare_occurrences + num_rare_words + 1,
    )


def _train_replicas(
    texts: DataFrame, model: MaskedModel, mask_rate: float, seed: tuple[int, int]
) -> DataFrame:
    """Train one replica per partition and return its parameter deltas in blocks, with its example count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        trainer, rng, num_examples = (
            Trainer(model.network),
            np.random.default_rng([*seed, partition_id]),
            0,
        )
        for batch in batches:
            for rows in balanced_slices(batch[0], 2 * BATCH_BYTES):
                token_ids, positions, *_ = model.tokens(batch[0][rows])
                masked_positions = rng.permutation(
                    positions[rng.random(len(positions)) < mask_rate]
                )
                trainer.learn(token_ids, masked_positions)
                num_examples += len(masked_positions)
        if num_examples:
            delta = trainer.network.parameters - model.network.parameters
            group_id = partition_id // TASKS_PER_AGGREGATION
            num_blocks = _block_count(len(delta))
            yield _build_delta_batch(
                [
                    (block, group_id, num_examples, delta[block::num_blocks])
                    for block in range(num_blocks)
                ]
            )

    return map_batches(
        texts.select(sanitize_text(col("text"))), train_partition, _DELTA_SCHEMA
    )


def _block_count(num_parameters: int) -> int:
    """Return the block count. Parameters are assigned round-robin, since frequent words come first and change most."""
    return -(-num_parameters // BLOCK_PARAMETERS)


def _build_delta_batch(rows: list[tuple[int, int, int, np.ndarray]]) -> pa.RecordBatch:
    blocks, group_ids, example_counts, deltas = zip(*rows)
    serialized = [delta.astype(np.float16).tobytes() for delta in deltas]
    return pa.record_batch(
        {
            "block": blocks,
            "team": group_ids,
            "examples": example_counts,
            "change": serialized,
        }
    )


def _average_partition_deltas(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Average a partition's deltas per block, weighted by example count. Holds at most one model in memory."""
    weighted_sums, example_counts = {}, {}
    for batch in batches:
        for row in batch.to_pylist():
            block, delta = row["block"], np.frombuffer(
                row["change"], np.float16
            ).astype(np.float64)
            weighted_sums[block] = weighted_sums.get(block, 0) + row["examples"] * delta
            example_counts[block] = example_counts.get(block, 0) + row["examples"]
    if weighted_sums:
        yield _build_delta_batch(
            [
                (block, 0, example_counts[block], total / example_counts[block])
                for block, total in weighted_sums.items()
            ]
        )


def _compute_mean_delta(deltas: DataFrame, num_parameters: int) -> np.ndarray:
    group_means = deltas.repartition("block", "team").mapInArrow(
        _average_partition_deltas, _DELTA_SCHEMA
    )
    mean_delta = np.zeros(num_parameters, np.float32)
    for row in (
        group_means.repartition("block")
        .mapInArrow(_average_partition_deltas, _DELTA_SCHEMA)
        .collect()
    ):
        mean_delta[row.block :: _block_count(num_parameters)] = np.frombuffer(
            row.change, np.float16
        )
    return mean_delta
