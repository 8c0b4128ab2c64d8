"""Identify the language of documents in two stages: first the family, then the language within that family.

Both stages use one-vs-one classification, with a linear support vector machine (SVM) over hashed byte
n-grams for each pair of classes. The classifier for two closely related languages is trained on those two
alone, so it learns the features that distinguish them. The class with the highest minimum margin is predicted.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, row_number

from landfall.functions.text import column
from landfall.llm.frames import OVERSAMPLING_FACTOR, draw
from landfall.llm.texts import (
    Texts,
    to_list_array,
    map_texts,
    sizes_to_group_ids,
    to_struct_array,
)
from landfall.storage.interim import interim_tables

UNDETERMINED = "und"

# ISO 639-1 codes by family or branch. Unlisted labels are grouped into one additional family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

# Limit the model size, since the model is serialized with every task.
MAX_CLASSIFIERS = 2_000

# Sigmoid slope for converting a margin to a probability: 0 maps to 0.5, and the training target of 1 to 0.98.
MARGIN_SLOPE = 4.0

_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else 32
    for byte in range(256)
)
# An odd 32-bit multiplier for each n-gram length from 1 to 4; these are the xxHash32 primes.
_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)


@dataclass(frozen=True)
class LanguageModel:
    """The languages of each family, and one row of ``weights`` per classifier, in `_build_class_pairs` order."""

    families: tuple[tuple[str, ...], ...]
    weights: np.ndarray
    feature_bits: int

    def predict(self, text: Column) -> Column:
        """Return a struct of the predicted ``language`` and its ``score``; see `identify_languages`."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            languages = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            rows_with_letters = np.flatnonzero(
                pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
            )
            if self.families and len(rows_with_letters):
                profiles = _build_ngram_profiles(
                    texts.take(rows_with_letters), self.feature_bits
                )
                languages[rows_with_letters], scores[rows_with_letters] = self._descend(
                    profiles
                )
            return to_struct_array(
                language=pa.array(languages, pa.string()), score=scores
            )

        return map_texts(
            predict_batch,
            text,
            "struct<language: string, score: double>",
            row_bytes=2**self.feature_bits // 2,
        )

    def _descend(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        class_counts = [len(self.families), *map(len, self.families)]
        family_weights, *language_weights = np.split(
            self.weights, np.cumsum([n * (n - 1) // 2 for n in class_counts])[:-1]
        )
        families, scores = _predict_one_vs_one(
            profiles @ family_weights.T, len(self.families)
        )
        languages = np.empty(len(profiles), object)
        for family in np.unique(families):
            in_family = families == family
            family_labels = self.families[family]
            predictions, probabilities = _predict_one_vs_one(
                profiles[in_family] @ language_weights[family].T, len(family_labels)
            )
            languages[in_family] = np.array(family_labels, object)[predictions]
            scores[in_family] *= probabilities
        return languages, scores


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per input row with its id, predicted ``language``, and a confidence ``score`` from 0 to 1.

    Texts are not truncated, and no shuffle is needed. A text that is null or has no letters gets ``und``
    with score 0. Ties are broken by label order. Null ids and duplicate rows are preserved, and other
    columns are ignored.
    """
    predictions = documents.select(
        column(id_column).alias("id"), model.predict(column(text_column)).alias("found")
    )
    return predictions.select(col("id").alias(id_column), "found.*")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    *,
    languages: Sequence[str] | None = None,
    min_score: float = 0.4,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows in one of ``languages`` (default: any) that score at least ``min_score``, keeping all columns."""
    prediction = model.predict(column(text_column))
    is_allowed = (
        prediction["language"] != UNDETERMINED
        if languages is None
        else prediction["language"].isin(*languages)
    )
    return documents.filter(is_allowed & (prediction["score"] >= min_score))


def fit_language_model(
    documents: DataFrame,
    *,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    max_examples: int = 2_000,
    feature_bits: int = 13,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model on labelled texts, training each binary classifier in its own task.

    Rows with no label or no letters are ignored, and texts are deduplicated. If there are no examples,
    the model predicts ``und`` for every text.

    Args:
        max_examples: The maximum number of full texts sampled per class (language or family) for each classifier.
        feature_bits: N-grams are hashed to 2 ** ``feature_bits`` features, which bounds an example's size.
    """
    labelled = documents.select(
        column(label_column).cast("string").alias("label"),
        column(text_column).alias("text"),
    )
    with interim_tables(documents.sparkSession) as store:
        examples = store(
            _sample_training_examples(
                labelled.filter("label is not null"), max_examples, feature_bits
            )
        )
        labels = sorted(
            row.label for row in examples.select("label").distinct().collect()
        )
        family_by_label = {
            label: family for family, members in families.items() for label in members
        }
        members = {}
        for label in labels:
            members.setdefault(family_by_label.get(label), []).append(label)
        observed_families = tuple(map(tuple, members.values()))
        weights = _train_classifiers(
            examples, _build_class_pairs(observed_families), max_examples, feature_bits
        )
    return LanguageModel(observed_families, weights, feature_bits)


def _build_ngram_profiles(texts: pa.Array, feature_bits: int) -> np.ndarray:
    """Return a unit vector per text: the square roots of the relative frequencies of hashed 1- to 4-byte n-grams."""
    empty = pa.scalar("", texts.type)
    separator = pa.scalar("   ", texts.type)
    padded = Texts.lower_case(
        pc.binary_join_element_wise(empty, texts, empty, separator)
    )
    letters = padded.data.translate(_LETTERS_ONLY) + b"   "
    ngrams = np.ndarray(len(padded.data), "<u4", letters, strides=1).copy()
    positions = np.flatnonzero((ngrams & 0xFFFF) != 0x2020)
    ngrams = ngrams[positions]
    row_offsets = (
        sizes_to_group_ids(np.diff(positions.searchsorted(padded.edges)))
        << feature_bits
    )
    counts = np.zeros(len(texts) << feature_bits, np.float32)
    for length, multiplier in enumerate(_HASH_MULTIPLIERS, 1):
        feature_ids = (
            (ngrams & np.uint32(256**length - 1)) * np.uint32(multiplier)
        ) >> (32 - feature_bits)
        np.add.at(counts, row_offsets + feature_ids, np.float32(1))
    counts = counts.reshape(len(texts), -1)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


def _predict_one_vs_one(
    margins: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the predicted class and its probability for each row of pairwise margins."""
    min_margins = np.full((len(margins), num_classes), np.inf)
    for margin, (positive, negative) in zip(
        margins.T, combinations(range(num_classes), 2)
    ):
        min_margins[:, positive] = np.minimum(min_margins[:, positive], margin)
        min_margins[:, negative] = np.minimum(min_margins[:, negative], -margin)
    return (
        min_margins.argmax(1),
        (1 + np.tanh(MARGIN_SLOPE / 2 * min_margins.max(1))) / 2,
    )


def _build_class_pairs(
    families: Sequence[Sequence[str]],
) -> list[tuple[Sequence[str], Sequence[str]]]:
    """Return the two label groups of each classifier: family pairs first, then language pairs within each family."""
    class_pairs = list(combinations(families, 2))
    for members in families:
        class_pairs += combinations([(label,) for label in members], 2)
    if len(class_pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            f"{len(class_pairs)} contests are more than {MAX_CLASSIFIERS}; sort the labels into more families"
        )
    return class_pairs


def _sample_training_examples(
    labelled: DataFrame, max_examples: int, feature_bits: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct texts per label and return their sparse n-gram profiles."""

    def extract_features(texts: pa.Array) -> pa.Array:
        profiles = _build_ngram_profiles(texts, feature_bits)
        rows, feature_ids = np.nonzero(profiles)
        return to_struct_array(
            slots=to_list_array(feature_ids.astype(np.int32), rows, len(texts)),
            values=to_list_array(profiles[rows, feature_ids], rows, len(texts)),
        )

    label_counts = (
        labelled.groupBy("label").count().limit(MAX_CLASSIFIERS + 1).toArrow()
    )
    if len(label_counts) > MAX_CLASSIFIERS:
        raise ValueError(f"there are more than {MAX_CLASSIFIERS} language labels")
    sampled = labelled.join(
        broadcast(labelled.sparkSession.createDataFrame(label_counts)), "label"
    )
    sampled = sampled.withColumn("draw", draw("text")).filter(
        col("draw") * col("count") < OVERSAMPLING_FACTOR * max_examples
    )
    profile_type = "struct<slots: array<int>, values: array<float>>"
    profile = map_texts(
        extract_features, col("text"), profile_type, row_bytes=2**feature_bits // 2
    )
    deduplicated = sampled.filter(col("text").rlike(r"\p{L}")).dropDuplicates(
        ["label", "draw"]
    )
    featurized = deduplicated.select("label", "draw", profile.alias("profile")).select(
        "label", "draw", "profile.*"
    )
    rank = row_number().over(Window.partitionBy("label").orderBy("draw"))
    return featurized.withColumn("rank", rank).filter(col("rank") <= max_examples)


def _train_classifiers(
    examples: DataFrame,
    class_pairs: Sequence[tuple],
    max_examples: int,
    feature_bits: int,
) -> np.ndarray:
    def train_classifier(group: pa.Table) -> pa.Table:
        weights = _fit_svm(group, 2**feature_bits)
        return pa.table(
            {"contest": group["contest"][:1], "weights": [weights.tobytes()]}
        )

    weights = np.zeros((len(class_pairs), 2**feature_bits), np.float32)
    assignments = [
        {
            "contest": pair_id,
            "label": label,
            "side": target,
            "quota": max(max_examples // len(labels), 1),
        }
        for pair_id, class_pair in enumerate(class_pairs)
        for target, labels in zip((1, -1), class_pair)
        for label in labels
    ]
    if assignments:
        assignments_df = examples.sparkSession.createDataFrame(
            pa.Table.from_pylist(assignments)
        )
        training_data = examples.join(broadcast(assignments_df), "label").filter(
            "rank <= quota"
        )
        by_class_pair = training_data.repartition(
            4 * len(class_pairs), "contest"
        ).groupBy("contest")
        for row in by_class_pair.applyInArrow(
            train_classifier, "contest long, weights binary"
        ).collect():
            weights[row.contest] = np.frombuffer(row.weights, np.float32)
    return weights


def _fit_svm(
    examples: pa.Table, num_features: int, cost: float = 1.0, max_epochs: int = 20
) -> np.ndarray:
    """Minimize the regularized hinge loss by dual coordinate descent (Hsieh et al., ICML 2008)."""
    targets = examples["side"].to_pylist()
    feature_ids = examples["slots"].to_numpy()
    values = examples["values"].to_numpy()
    order = np.lexsort([targets, examples["draw"].to_numpy()])
    weights = np.zeros(num_features, np.float32)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_delta = 0.0
        for row in rng.permutation(order).tolist():
            margin_violation = 1 - targets[row] * float(
                weights.take(feature_ids[row]) @ values[row]
            )
            delta = min(max(duals[row] + margin_violation, 0.0), cost) - duals[row]
            if delta:
                duals[row] += delta
                weights[feature_ids[row]] += delta * targets[row] * values[row]
                max_delta = max(max_delta, abs(delta))
        if max_delta < 0.05:
            break
    return weights
