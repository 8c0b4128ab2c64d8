"""Cast raw insurance rows to their target types and reject rows that fail validation."""

import operator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, isnotnull, lower, trim, when

from landfall.functions.text import fully_matches
from landfall.runtime import run_concurrently
from landfall.storage import Table

_COUNT_RULE = ("[0-9]{1,3}", "int")
_AMOUNT_RULE = (r"[0-9]{1,9}(\.[0-9]{1,5})?", "decimal(14,5)")

# Maps each column to the regex its trimmed, lowercased value must match, and to its target type.
VALIDATION_RULES = {
    "age": _COUNT_RULE,
    "sex": ("female|male", "string"),
    "bmi": _AMOUNT_RULE,
    "children": _COUNT_RULE,
    "smoker": ("yes|no", "boolean"),
    "region": ("northeast|northwest|southeast|southwest", "string"),
    "charges": _AMOUNT_RULE,
}

TYPED_SCHEMA = ", ".join(
    [
        "_source_row_uuid string",
        *(f"{name} {sql_type}" for name, (_, sql_type) in VALIDATION_RULES.items()),
    ]
)
REJECTED_SCHEMA = ", ".join(
    f"{name} string"
    for name in ("_source_row_uuid", *VALIDATION_RULES, "faulty_columns")
)


def normalise_column(name: str) -> Column:
    """Trim and lowercase a raw column."""
    return lower(trim(name))


def cast_valid_columns() -> list[Column]:
    """Cast each raw column to its target type, returning null for invalid values."""
    return [
        when(_is_valid(name), _try_cast_column(name)).alias(name)
        for name in VALIDATION_RULES
    ]


def publish_typed(raw_df: DataFrame, typed_table: Table, rejected_table: Table) -> None:
    """Overwrite ``typed_table`` with the valid rows and ``rejected_table`` with the raw values of invalid rows.

    The input is scanned once per table, which is cheaper than caching all rows on the executors.
    """
    all_valid = reduce(operator.and_, map(_is_valid, VALIDATION_RULES))
    invalid_columns = concat_ws(
        ",", *(when(~_is_valid(name), name) for name in sorted(VALIDATION_RULES))
    )
    valid_df = raw_df.filter(all_valid).select(
        "_source_row_uuid",
        *(_try_cast_column(name).alias(name) for name in VALIDATION_RULES),
    )
    rejected_df = raw_df.filter(~all_valid).select(
        "_source_row_uuid", *VALIDATION_RULES, invalid_columns.alias("faulty_columns")
    )
    run_concurrently(
        raw_df.sparkSession,
        [
            partial(typed_table.overwrite, valid_df),
            partial(rejected_table.overwrite, rejected_df),
        ],
    )


def _is_valid(name: str) -> Column:
    """Check a column against its pattern. Case folding is ASCII-only, so non-ASCII letters cannot match A-Z."""
    return isnotnull(name) & fully_matches(
        name, f"(?i) *+(?:{VALIDATION_RULES[name][0]}) *+"
    )


def _try_cast_column(name: str) -> Column:
    return normalise_column(name).try_cast(VALIDATION_RULES[name][1])
