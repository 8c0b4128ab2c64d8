"""Find and redact e-mail addresses, IP addresses, card numbers and phone numbers.

Strict rules report the unmistakable cases. Loose generators propose many more spans, which overlap:
spelled-out addresses, national phone formats, cards with odd separators, but also dates and order
numbers. Gradient-boosted trees judge each proposal by its format and context, and those whose
calibrated probability reaches the threshold of their kind are added.

Finding is a single SQL projection, the trees included. It runs no Python and shuffles nothing.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    make_valid_utf8,
    struct,
)

from landfall.functions.text import column
from landfall.llm.boosting import (
    BoostedTrees,
    fit_calibration,
    find_precision_threshold,
    logistic,
)
from landfall.llm.frames import bounded_sample, draw
from landfall.llm.personal_data_rules import (
    FEATURES,
    CANDIDATE_PATTERNS,
    ENTITY_TYPES,
    RULES,
    PREFILTER_FLAGS,
    Pattern,
)
from landfall.llm.spans import let, replace_spans, running_maxima, running_sums

CONTEXT_BEFORE, CONTEXT_AFTER = 24, 12
CALIBRATION_SHARE = 0.25

_ENTITY_TYPE_NAMES = f"array{ENTITY_TYPES}"
_FEATURE_VECTOR = (
    f"array({', '.join(f'double({feature})' for feature in FEATURES.values())})"
)


@dataclass(frozen=True)
class PersonalDataModel:
    """The ``trees``, the ``slope`` and ``offset`` that calibrate them, and a threshold for each of `KINDS`."""

    trees: BoostedTrees
    slope: float
    offset: float
    thresholds: tuple[float, ...]

    def probability(self) -> str:
        """The chance that the match ``found`` is personal data, as SQL."""
        margin = let("features", _FEATURE_VECTOR, self.trees.sql("features"))
        return f"1D / (1D + exp(-({self.slope!r}D * {margin} + {self.offset!r}D)))"


def fit_personal_data_model(
    annotated: DataFrame,
    *,
    precision: float = 0.97,
    max_texts: int = 50_000,
    max_candidates: int = 200_000,
) -> PersonalDataModel:
    """Learn which proposals are right, and calibrate on a quarter of the texts that the trees did not see.

    Args:
        annotated: ``text`` and its true ``spans``, each with ``kind``, ``start`` and ``end``. Null means none.
        precision: The share of right ones that the added spans of each kind must reach in calibration.
            A kind that does not, as without examples, is left to the strict rules.
        max_texts: The bound on the sample of annotated texts.
        max_candidates: The bound on the sample of their proposals.
    """
    sample = bounded_sample(
        annotated.select(struct("text", "spans").alias("id"), "text"), "text", max_texts
    )
    candidates = _add_prefilter_flags(sample).select(
        "id", explode(expr(_all_matches_sql(CANDIDATE_PATTERNS))).alias("found")
    )
    is_annotated = f"span.kind = {_ENTITY_TYPE_NAMES}[found.kind] and span.start = found.start and span.end = found.end"
    examples = candidates.select(
        expr(_FEATURE_VECTOR).alias("features"),
        expr(f"exists(id.spans, span -> {is_annotated}) is true").alias("label"),
        "found.kind",
        (draw("id.text", lit("calibration")) < CALIBRATION_SHARE).alias("held_out"),
        draw("id.text", "found").alias("draw"),
    )
    rows = examples.orderBy("draw").take(max_candidates)
    features = np.array([row.features for row in rows]).reshape(
        len(rows), len(FEATURES)
    )
    labels, kinds, held_out = (
        np.array([row[name] for row in rows], int)
        for name in ("label", "kind", "held_out")
    )
    trees = BoostedTrees.fit(features[held_out == 0], labels[held_out == 0])
    margins, labels, kinds = (
        trees.margins(features[held_out == 1]),
        labels[held_out == 1],
        kinds[held_out == 1],
    )
    slope, offset = fit_calibration(margins, labels)
    chances = logistic(slope * margins + offset)
    of_kind = [kinds == kind for kind in range(len(ENTITY_TYPES))]
    thresholds = (
        find_precision_threshold(chances[rows], labels[rows], precision)
        for rows in of_kind
    )
    return PersonalDataModel(trees, slope, offset, tuple(thresholds))


def find_personal_data(
    documents: DataFrame,
    model: PersonalDataModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per input row: its id, the ``spans`` of personal data, and the text with these ``redacted``.

    A span has ``kind``, ``start`` and ``end`` in code points, ``by_rule`` and a ``score``. Spans are
    sorted by start, then by kind as in `KINDS`. Those of the rules are all kept; a proposal is dropped
    if it lies within another span. Redaction writes the kind, as in ``[EMAIL]``.

    Whole texts are read, however long. Null counts as the empty text, which has no spans. Null ids and
    repeated rows pass through, and other columns are ignored.
    """
    texts = _add_prefilter_flags(
        documents.select(
            column(id_column).alias("id"), column(text_column).alias("text")
        )
    )
    thresholds = (
        f"array({', '.join(f'{threshold!r}D' for threshold in model.thresholds)})"
    )
    judged = texts.selectExpr(
        "id",
        "original",
        f"transform({_all_matches_sql(RULES)}, found -> {_sortable_span_sql('false', '1D')}) as certain",
        f"transform({_all_matches_sql(CANDIDATE_PATTERNS)}, found -> {_sortable_span_sql('true', model.probability())}) as proposed",
    )
    accepted = f"filter(proposed, span -> -span.minus_score >= {thresholds}[span.kind])"
    contenders = judged.selectExpr(
        "id", "original", f"sort_array(concat(certain, {accepted})) as spans"
    )
    uncovered = (
        "filter(spans, (span, at) -> not span.is_proposal or span.end > reach[at])"
    )
    winners = contenders.withColumn(
        "spans", expr(let("reach", running_maxima("spans.end"), uncovered))
    )
    in_order = "sort_array(transform(spans, span -> struct(span.start, span.kind, span.end, span as contender)))"
    described = (
        f"struct({_ENTITY_TYPE_NAMES}[span.kind] as kind, span.start, span.end, "
        "not span.contender.is_proposal as by_rule, -span.contender.minus_score as score)"
    )
    found = winners.withColumn(
        "spans", expr(f"transform({in_order}, span -> {described})")
    )
    redacted = expr(
        replace_spans("original", "spans", "concat('[', upper(span.kind), ']')")
    )
    return found.select(col("id").alias(id_column), "spans", redacted.alias("redacted"))


def _add_prefilter_flags(texts: DataFrame) -> DataFrame:
    """Add `SIGNS`. In ``text``, the character with which `_pattern_matches` marks matches gives way to another."""
    original = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    prepared = texts.select("id", original.alias("original"))
    prepared = prepared.withColumn("text", expr("replace(original, chr(1), chr(2))"))
    return prepared.withColumns(
        {name: expr(test) for name, test in PREFILTER_FLAGS.items()}
    )


def _sortable_span_sql(is_proposal: str, score: str) -> str:
    """A span whose fields sort it after all spans that cover it, or that have its place and more right to it."""
    return (
        f"struct(found.start, -found.end as minus_end, {is_proposal} as is_proposal, "
        f"-({score}) as minus_score, found.kind, found.end)"
    )


def _all_matches_sql(patterns: Sequence[Pattern]) -> str:
    return f"concat({', '.join(map(_pattern_matches_sql, patterns))})"


def _pattern_matches_sql(pattern: Pattern) -> str:
    """All matches in ``text``, each as the struct that conditions and features know as ``found``.

    SQL tells no positions of matches. But with marks around them the text splits into gaps and matches
    in turn, whose lengths add up to the positions.
    """
    pieces = f"split(regexp_replace(text, r'{pattern.regex}', concat(chr(1), '$0', chr(1))), chr(1))"
    found = f"""struct({ENTITY_TYPES.index(pattern.kind)} as kind, places[at] as start, places[at + 1] as end,
        pieces[at] as value, regexp_replace(pieces[at], '[^0-9]+', '') as digits,
        right(pieces[at - 1], {CONTEXT_BEFORE}) as before, left(pieces[at + 1], {CONTEXT_AFTER}) as after)"""
    matches = f"filter(transform(sequence(1, size(pieces) - 2, 2), at -> {found}), found -> {pattern.condition})"
    placed = let(
        "places", running_sums("transform(pieces, piece -> length(piece))"), matches
    )
    return f"if({pattern.needs}, {let('pieces', pieces, f'if(size(pieces) > 1, {placed}, array())')}, array())"
