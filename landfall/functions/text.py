"""Column expressions that decode bytes and split text into lines."""

import codecs

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    pandas_udf,
    replace,
    rlike,
    split,
    substring,
    when,
)

from landfall.functions.files import starts_with

_MAX_LENGTH = 2**31 - 1


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, allowing dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return col(quoted(name))


def decode(content: Column, encoding: str = "utf-8") -> Column:
    """Decode bytes to text, stripping a leading UTF-8 BOM and replacing invalid bytes with U+FFFD."""
    without_bom = substring(content, len(codecs.BOM_UTF8) + 1, _MAX_LENGTH)
    body = when(starts_with(content, codecs.BOM_UTF8), without_bom).otherwise(content)
    codec = codecs.lookup(encoding).name
    if codec in ("utf-8", "utf-8-sig"):
        return make_valid_utf8(body.cast("string"))
    if codec == "iso8859-1":
        return F.decode(body, "ISO-8859-1")

    # Fall back to a UDF: Spark supports few other charsets and fails on invalid bytes in those it does.
    @pandas_udf("string")
    def decode_udf(contents: pd.Series) -> pd.Series:
        return contents.map(
            lambda data: data.decode(resolve_byte_order(codec, data), "replace"),
            na_action="ignore",
        )

    return decode_udf(body)


def resolve_byte_order(encoding: str, head: bytes) -> str:
    """Return the codec for content starting with ``head``. UTF-16 and UTF-32 default to big-endian without a BOM."""
    codec = codecs.lookup(encoding).name
    if codec not in ("utf-16", "utf-32"):
        return codec
    boms = tuple("\ufeff".encode(f"{codec}-{order}") for order in ("le", "be"))
    return codec if head.startswith(boms) else f"{codec}-be"


def has_text(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return rlike(text, lit(r"\S"))


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF. A lone CR is not a line terminator."""
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")


def lines(text: Column) -> Column:
    """Return the non-blank lines."""
    return F.filter(split_lines(text), has_text)


def fully_matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches a Java regex. Unlike ``$``, this does not ignore a trailing newline."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))
