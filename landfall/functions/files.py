"""Column expressions for file URIs and binary content."""

import hashlib
import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    decode,
    lit,
    regexp_replace,
    regexp_substr,
    replace,
    rlike,
    sha2,
    substring,
    substring_index,
    url_decode,
    when,
)

from landfall.config.job import OBJECT_STORE_SCHEMES

EMPTY_CONTENT_HASH = hashlib.sha256(b"").hexdigest()

# Recognized file extensions for each format.
FORMAT_EXTENSIONS = {
    "csv": ("csv", "tsv"),
    "json": ("json", "jsonl", "ndjson"),
    "parquet": ("parquet", "pq"),
}

# Magic bytes at the start of a file.
PARQUET_MAGIC = b"PAR1"
GZIP_MAGIC = b"\x1f\x8b"
MAGIC_LENGTH = 4

# Extension and magic bytes of each compression codec, keyed by Arrow codec name.
CODECS = {
    "gzip": ("gz", GZIP_MAGIC),
    "bz2": ("bz2", b"BZh"),
    "zstd": ("zst", b"\x28\xb5\x2f\xfd"),
}

_GLOB_TOKEN = re.compile(r"\*+|\[!?+\]?+[^\]]*\]|.", re.DOTALL)


def file_name(uri: Column | str) -> Column:
    """Return the last path segment of a URI, without decoding it."""
    return substring_index(uri, "/", -1)


def decode_file_uri(uri: Column | str) -> Column:
    """Decode a percent-encoded file URI reported by Spark, such as ``_metadata.file_path``."""
    return regexp_replace(
        url_decode(replace(uri, lit("+"), lit("%2B"))), r"\A(\w+):///", "$1:/"
    )


def is_hidden(name: Column | str) -> Column:
    """Check whether a name denotes a hidden, non-data file such as ``_SUCCESS`` or ``.part.crc``."""
    return rlike(name, lit(r"\A[._]"))


def storage_scheme(uri: Column | str) -> Column:
    """Return the URI's object store scheme, defaulting to ``file``."""
    scheme_pattern = rf"\A(?:{'|'.join(OBJECT_STORE_SCHEMES)})(?=:)"
    return coalesce(regexp_substr(uri, lit(scheme_pattern)), lit("file"))


def content_hash(content: Column | str) -> Column:
    """Return the lowercase hex SHA-256 of the content, which identifies a file."""
    return sha2(content, 256)


def starts_with(content: Column | str, prefix: bytes) -> Column:
    """Check whether binary content starts with the given bytes."""
    return substring(content, 1, len(prefix)) == lit(prefix)


def has_extension(name: Column | str, *extensions: str) -> Column:
    """Check whether the last extension is in ``extensions``, ignoring case. A leading dot does not start one."""
    return rlike(name, lit(rf"(?is).\.(?:{'|'.join(extensions)})\z"))


def detect_codec(name: Column | str, content: Column | str) -> Column:
    """Return the compression codec that matches both the file's extension and its magic bytes, or null."""
    return coalesce(
        *(
            when(has_extension(name, extension) & starts_with(content, magic), codec)
            for codec, (extension, magic) in CODECS.items()
        )
    )


def strip_compression_extension(name: Column | str) -> Column:
    """Remove the compression extension from a file name."""
    return regexp_replace(
        name,
        rf"(?i)\.(?:{'|'.join(extension for extension, _ in CODECS.values())})\z",
        "",
    )


def format_by_extension(name: Column | str) -> Column:
    """Return the file format implied by the extension, or null."""
    return coalesce(
        *(
            when(has_extension(name, *extensions), fmt)
            for fmt, extensions in FORMAT_EXTENSIONS.items()
        )
    )


def format_by_magic(content: Column | str) -> Column:
    """Detect the file format from the first four bytes, defaulting to CSV if it is neither Parquet nor JSON."""
    head = decode(substring(content, 1, MAGIC_LENGTH), "ISO-8859-1")
    return (
        when(head == PARQUET_MAGIC.decode(), "parquet")
        .when(head.rlike(r"\A\s*[{\[]"), "json")
        .otherwise("csv")
    )


def escape_regex(text: str) -> str:
    """Escape ``text`` for use as a literal in a Java regex."""
    return re.sub(r"[^A-Za-z0-9\x80-\U0010ffff]", r"\\\g<0>", text)


def glob_regex(pattern: str) -> str:
    """Translate a file name glob into a Java regex that never matches a slash."""
    return "".join(map(_glob_token_to_regex, _GLOB_TOKEN.findall(pattern)))


def _glob_token_to_regex(token: str) -> str:
    if token[0] == "*":
        return "[^/]*"
    if token == "?":
        return "[^/]"
    if len(token) == 1:
        return "(?!)" if token == "/" else escape_regex(token)
    negated = token[1] == "!"
    ranges = re.findall(r"(.)(?:-(.))?", token[1 + negated : -1], re.DOTALL)
    char_class = "".join(
        f"{escape_regex(low)}-{escape_regex(high or low)}"
        for low, high in ranges
        if low <= (high or low)
    )
    return f"[^/{char_class}]" if negated else f"(?!/)[/{char_class}]"
