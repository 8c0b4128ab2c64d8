"""Column expressions that split and join CSV text.

``from_csv`` needs the field count at planning time, but here every file has its own header and
the count determines whether a record is well-formed. ``"`` quotes a field, ``""`` is an escaped quote,
and a backslash is not an escape character. Misplaced or unclosed quotes are treated as literal text.
"""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    concat,
    from_json,
    isnull,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

from landfall.functions.files import escape_regex
from landfall.functions.text import has_text, split_lines

DIALECT_TYPE = "struct<delimiter string, separator string, field string, record string>"

# Possessive quantifiers avoid backtracking and stack growth, regardless of value length.
QUOTED_FIELD = r'"(?:[^"]++|"")*+"'


def csv_dialect(delimiter: str, multiline: bool = False) -> Column:
    """Build a CSV dialect's regex patterns as a struct column, so files of different dialects can share one scan."""
    separator = escape_regex(delimiter)
    patterns = {
        "delimiter": delimiter,
        "separator": separator,
        "field": rf"(?s)({QUOTED_FIELD}|.*?){separator}",
    }
    if multiline:
        patterns["record"] = (
            rf'(?:[^"\r\n]++|(?<=\A|\n|{separator}){QUOTED_FIELD}|"|\r(?!\n))++'
        )
    return from_json(lit(json.dumps(patterns)), DIALECT_TYPE)


def split_records(text: Column, dialect: Column) -> Column:
    """Split a file's text into raw records, dropping line terminators and blank lines."""
    pattern = dialect["record"]
    records = when(isnull(pattern), split_lines(text)).otherwise(
        regexp_extract_all(text, pattern, 0)
    )
    return F.filter(records, has_text)


def first_record(text: Column, dialect: Column) -> Column:
    """Return the first record of `split_records` without scanning the rest, or a blank string if there is none."""
    record_pattern = coalesce(dialect["record"], lit(r"(?:[^\r\n]++|\r(?!\n))++"))
    pattern = concat(lit(r"\A(?:[^\S\n]*+\n)*+("), record_pattern, lit(")"))
    return call_function("regexp_extract", text, pattern)


def split_fields(record: Column, dialect: Column) -> Column:
    """Split a record into unquoted fields, without trimming whitespace."""
    unquoted = transform(_split_quoted_record(record, dialect), _unquote)
    return when(record.contains('"'), unquoted).otherwise(
        split(record, dialect["separator"])
    )


def count_fields(record: Column, dialect: Column) -> Column:
    """Count the fields that `split_fields` would return. Only records containing quotes need to be split."""
    delimiter = dialect["delimiter"]
    num_delimiters = (
        octet_length(record) - octet_length(replace(record, delimiter))
    ) / octet_length(delimiter)
    return when(
        record.contains('"'), size(_split_quoted_record(record, dialect))
    ).otherwise(num_delimiters.cast("int") + 1)


def join_fields(values: Column) -> Column:
    """Join a string array into a comma-separated record. All values except empty strings round-trip."""
    record = array_join(transform(values, _quote_if_needed), ",", "")
    # Quote a single blank value, since a blank line would be skipped on read.
    return when((size(values) > 1) | has_text(record), record).otherwise(_quote(record))


def _split_quoted_record(record: Column, dialect: Column) -> Column:
    return regexp_extract_all(concat(record, dialect["delimiter"]), dialect["field"])


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def _quote(value: Column) -> Column:
    return concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))


def _quote_if_needed(value: Column) -> Column:
    needs_quoting = (
        value.contains(",")
        | value.contains('"')
        | value.contains("\n")
        | value.contains("\r")
    )
    return when(needs_quoting, _quote(value)).otherwise(value)
