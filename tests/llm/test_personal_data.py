"""Test the PII rules against reference regexes and the model on unseen text. All data is synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm.boosting import BoostedTrees
from landfall.llm.personal_data import find_personal_data, fit_personal_data_model
from landfall.llm.personal_data_examples import generate_synthetic_annotations
from landfall.llm.personal_data_rules import CANDIDATE_PATTERNS, PREFILTER_FLAGS
from tests.llm.corpus import create_documents_df


def _extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
    ),
}


def find_rule_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_personal_data_model(generate_synthetic_annotations(spark))


def test_rule_spans_match_reference_regexes(spark, model):
    rng = random.Random(0)
    fragments = [
        *" ..@@-+_()\n\x01é😀a0",
        "a@b.c",
        "10.0.0.255",
        ".256",
        "007",
        "4111 1111 1111 1111",
    ]
    fragments.append("+1 (555) 010-0199")
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1_500)]
    for row in find_personal_data(
        create_documents_df(spark, enumerate(texts)), model
    ).collect():
        assert [span[:3] for span in row.spans if span.by_rule] == find_rule_spans(
            texts[row.doc_id]
        )


def test_model_redacts_nonstandard_formats_without_false_positives(spark, model):
    cases = {
        "Né: write to kim [at] example [dot] org today": "Né: write to [EMAIL] today",
        "kim@example.org or (555) 310-0199": "[EMAIL] or [PHONE]",
        "login from 2001:db8::8a2e:370 failed": "login from [IP] failed",
        "my card 4111.1111.1111.1111 expired": "my card [CARD] expired",
        "please call 555-310-0199 now": "please call [PHONE] now",
        "your order 555-310-0199 left": "your order 555-310-0199 left",
        "on 2021-03-14 at 12:30:45 we sold 1 250 000 copies": "on 2021-03-14 at 12:30:45 we sold 1 250 000 copies",
        "install parser@latest first": "install parser@latest first",
    }
    result_df = find_personal_data(create_documents_df(spark, enumerate(cases)), model)
    assert [row.redacted for row in result_df.collect()] == list(cases.values())


def test_prefilters_do_not_change_candidate_matches(spark):
    at_variants = (" at ", " At ", " [At] ", "(aT)", "[at)", "@", " @ ", "[@]")
    dot_variants = (".", " [dot] ", "(Dot)", " Dot ")
    addresses = [
        f"kim{at}example{dot}com" for at in at_variants for dot in dot_variants
    ]
    numbers = [
        "10[.]0[.]0[.]1",
        "fdab::cafe:beef",
        "4111111111111111",
        "4111.1111.1111.1111",
        "555-310-0199",
    ]
    df = create_documents_df(spark, enumerate(addresses + numbers))
    for pattern in CANDIDATE_PATTERNS:
        matches_expr = f"regexp_extract_all(text, r'{pattern.regex}', 0)"
        unfiltered, prefiltered = zip(
            *df.selectExpr(
                matches_expr,
                f"if({PREFILTER_FLAGS[pattern.needs]}, {matches_expr}, array())",
            ).collect()
        )
        assert any(unfiltered) and prefiltered == unfiltered


def test_obfuscated_email_redaction_is_case_insensitive(spark, model):
    result_df = find_personal_data(
        create_documents_df(spark, [(1, "write to kim [At] example [Dot] org")]), model
    )
    assert result_df.first().redacted == "write to [EMAIL]"


def test_precision_and_recall_on_unseen_snippets(spark, model):
    test_df = generate_synthetic_annotations(spark, 1_000, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = find_personal_data(test_df, model, id_column="truth").collect()
    is_correct = [
        span[:3] in row.truth for row in rows for span in row.spans if not span.by_rule
    ]
    is_detected = [
        span in [predicted[:3] for predicted in row.spans]
        for row in rows
        for span in row.truth
    ]
    assert (
        len(is_correct) > 300
        and np.mean(is_correct) >= 0.95
        and np.mean(is_detected) >= 0.95
    )


def test_handles_edge_case_and_long_texts_without_udfs_or_shuffles(spark, model):
    texts = [
        None,
        "",
        "a" * 500_000 + "@",
        "1 " * 20_000,
        "7" * 300_000,
        "a@b" + ".c" * 100_000,
        "é x@y.z" * 20_000,
    ]
    result_df = find_personal_data(
        create_documents_df(
            spark, [(None, text) for text in [*texts, "x@y.z", "x@y.z"]]
        ),
        model,
    )
    assert not re.search(
        "Python|Pandas|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    rows = result_df.collect()
    assert [sum(span.by_rule for span in row.spans) for row in rows] == [
        0,
        0,
        0,
        0,
        0,
        1,
        20_000,
        1,
        1,
    ]
    assert rows[0].redacted == "" and rows[6].redacted == "é [EMAIL]" * 20_000


def test_boosted_tree_sql_margins_match_python(spark):
    features = np.random.default_rng(0).integers(0, 5, (300, 3)).astype(float)
    labels = ((features[:, 0] > 1) ^ (features[:, 2] > 2)).astype(int)
    trees = BoostedTrees.fit(features, labels, rounds=10)
    sql_rows = (
        spark.createDataFrame(pa.table({"values": features.tolist()}))
        .selectExpr(trees.sql("values"))
        .collect()
    )
    assert [row[0] for row in sql_rows] == pytest.approx(trees.margins(features))
    assert ((trees.margins(features) > 0) == labels).all()


def test_handles_empty_input_and_training_set(spark):
    untrained_model = fit_personal_data_model(generate_synthetic_annotations(spark, 0))
    assert (
        find_personal_data(create_documents_df(spark, []), untrained_model).collect()
        == []
    )
    result_df = find_personal_data(
        create_documents_df(spark, [(1, "x@y.z, call 555-310-0199")]), untrained_model
    )
    assert result_df.first().redacted == "[EMAIL], call 555-310-0199"
