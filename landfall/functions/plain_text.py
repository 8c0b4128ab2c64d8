"""Convert typed columns to the string representation stored in the raw layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    format_string,
    make_valid_utf8,
    regexp_replace,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    MapType,
    StructType,
    TimestampType,
)

from landfall.functions.text import column
from landfall.functions.times import to_utc_ntz


def to_plain_text(value: Column, data_type: DataType) -> Column:
    """Convert to string, preserving nulls: scalars in Spark's format, nested values as JSON, timestamps in UTC."""
    if isinstance(data_type, (StructType, ArrayType, MapType)):
        return to_json(value, {"ignoreNullFields": "true", "timeZone": "UTC"})
    if isinstance(data_type, BinaryType):
        return make_valid_utf8(value.cast("string"))
    if isinstance(data_type, TimestampType):
        return to_utc_ntz(value).cast("string")
    if isinstance(data_type, DoubleType):
        return _format_shortest_double(value)
    return value.cast("string")


def plain_text_columns(df: DataFrame) -> list[Column]:
    """Return expressions that convert every column of ``df`` to plain text, preserving column names."""
    return [
        to_plain_text(column(field.name), field.dataType).alias(field.name)
        for field in df.schema
    ]


def _format_shortest_double(value: Column) -> Column:
    """Format a double with the fewest digits that round-trip.

    Before version 19, Java prints some doubles with extra digits (2e23 as 1.9999999999999998E23). Long
    values in scientific notation are therefore retried with 15, 16 and 17 significant digits.
    """
    text = value.cast("string")
    candidates = [format_string(f"%.{decimals}E", value) for decimals in (14, 15, 16)]
    shortest = coalesce(
        *(
            when(candidate.cast("double") == value, candidate)
            for candidate in candidates
        ),
        text,
    )
    normalized = regexp_replace(shortest, r"(\.\d+?)0*E\+?(-?)0*(?=\d)", "$1E$2")
    return when(text.rlike(r"\d{15}E"), normalized).otherwise(text)
