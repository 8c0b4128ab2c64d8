"""Infer job reader options from file content, since file names are often misleading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    exists,
    expr,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    split,
    struct,
    try_divide,
    when,
)

from landfall.discovery.preflight import (
    is_compressed,
    is_truncated_parquet,
    is_utf8,
    is_utf16,
)
from landfall.functions.csv_text import QUOTED_FIELD
from landfall.functions.files import PARQUET_MAGIC, detect_codec, starts_with
from landfall.functions.text import decode, lines
from landfall.sources import visible_files
from landfall.sources.packed import try_decompress

# In priority order: ties resolve to the earlier delimiter.
DELIMITERS = (",", ";", "\t", "|")

_ANY_DELIMITER = f"[{''.join(DELIMITERS)}]"
_QUOTED_VALUE = rf"(?<=\A|\n|{_ANY_DELIMITER}){QUOTED_FIELD}"
_WHOLE_DOCUMENT_LINE = r"\A\s*(?:\{.*\}|\[\s*\{.*\}\s*\])\s*\z"

# Numbers, dates, codes such as K0193 and email addresses indicate data rather than column names.
_DATA_LIKE = r'(?s)\A"?\s*(?:[-+.$]?\d.*|\p{L}{1,3}[-_]?\d{3,}|.*@.*|.{65,})\s*"?\z'


def infer_options(files: DataFrame) -> DataFrame:
    """Infer reader options for each visible, non-empty file, using the field names of `landfall.config.Job`.

    Options that do not apply to the file's format are null. ``consistency`` is the fraction of CSV
    records with the same field count as the first, and ``obstacle`` is the reason no job can load the file.
    Compression only blocks loading if the file is corrupt or its extension does not match the codec.
    """
    encoding = (
        when(is_utf16("content"), "utf-16")
        .when(is_utf8("content"), "utf-8")
        .otherwise("iso-8859-1")
    )
    load_blocker = when(is_compressed("content"), "compressed").when(
        is_truncated_parquet("content"), "cut_parquet"
    )
    decoded_df = (
        visible_files(files)
        .filter("size_bytes > 0")
        .withColumn(
            "unpacked",
            try_decompress(col("content"), detect_codec("file_name", "content")),
        )
        .withColumn("content", coalesce("unpacked", "content"))
        .withColumns(
            {
                "encoding": encoding,
                "obstacle": load_blocker,
                "is_parquet": starts_with("content", PARQUET_MAGIC),
            }
        )
        .withColumn(
            "text", when(expr("obstacle is null and not is_parquet"), _decode_content())
        )
    )
    source_format = when(col("is_parquet"), "parquet").when(
        col("text").rlike(r"\A\s*[{\[]"), "json"
    )
    is_csv = col("source_format") == "csv"
    is_json = col("source_format") == "json"
    return (
        decoded_df.withColumn(
            "source_format", source_format.when(isnotnull("text"), "csv")
        )
        .withColumn(
            "records",
            when(is_csv, lines(regexp_replace("text", _QUOTED_VALUE, "quoted"))),
        )
        .withColumn("best", when(is_csv, _detect_delimiter(col("records"))))
        .select(
            "uri",
            "source_format",
            isnotnull("unpacked").alias("decompress"),
            when(is_csv, col("encoding")).alias("csv_encoding"),
            expr("best.delimiter as csv_delimiter"),
            when(is_csv, _has_header(col("text"), col("best.delimiter"))).alias(
                "csv_header"
            ),
            when(is_csv, _has_quoted_newline(col("text"))).alias("csv_multiline"),
            when(is_json, _is_single_json_document(col("text"))).alias(
                "json_multiline"
            ),
            expr("best.consistency as consistency"),
            coalesce(
                "obstacle",
                when(is_json & (col("encoding") != "utf-8"), "json_not_utf8"),
            ).alias("obstacle"),
        )
    )


def _decode_content() -> Column:
    encodings = ("utf-8", "iso-8859-1", "utf-16")
    return coalesce(
        *(
            decode(when(col("encoding") == name, col("content")), name)
            for name in encodings
        )
    )


def _detect_delimiter(records: Column) -> Column:
    """Select the delimiter that splits the first record and gives most other records the same field count."""

    def score_delimiter(rank: int, delimiter: str) -> Column:
        def count_delimiters(record: Column) -> Column:
            return length(record) - length(replace(record, lit(delimiter)))

        expected_count = count_delimiters(get(records, 0))
        num_matching = size(
            F.filter(records, lambda record: count_delimiters(record) == expected_count)
        )
        return struct(
            (expected_count * num_matching).alias("separators"),
            lit(-rank).alias("preference"),
            lit(delimiter).alias("delimiter"),
            try_divide(num_matching, size(records)).alias("consistency"),
        )

    return greatest(
        *(score_delimiter(rank, delimiter) for rank, delimiter in enumerate(DELIMITERS))
    )


def _has_header(text: Column, delimiter: Column) -> Column:
    """Check whether the first line's fields are distinct and none of them looks like data."""
    first_line = regexp_substr(text, lit(r"\S[^\r\n]*"))
    fields = split(first_line, concat(lit("\\"), delimiter))
    all_distinct = size(array_distinct(fields)) == size(fields)
    return coalesce(
        all_distinct & ~exists(fields, lambda field: field.rlike(_DATA_LIKE)), lit(True)
    )


def _has_quoted_newline(text: Column) -> Column:
    return exists(
        regexp_extract_all(text, lit(_QUOTED_VALUE), 0),
        lambda value: value.contains("\n"),
    )


def _is_single_json_document(text: Column) -> Column:
    """Check whether the file is a single array, or most of its lines are not standalone JSON documents."""
    all_lines = lines(text)
    num_document_lines = size(
        F.filter(all_lines, lambda line: line.rlike(_WHOLE_DOCUMENT_LINE))
    )
    return when(text.rlike(r"\A\s*\["), num_document_lines < 2).otherwise(
        4 * num_document_lines < size(all_lines) - 1
    )
