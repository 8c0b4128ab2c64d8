"""Read CSV files with per-file headers, entirely in the JVM and without a shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from landfall.config import Job
from landfall.functions.csv_text import (
    count_fields,
    csv_dialect,
    first_record,
    split_fields,
    split_records,
)
from landfall.functions.files import has_extension, strip_compression_extension
from landfall.functions.jobs import per_job
from landfall.functions.text import decode, has_text


def read_csv(files: DataFrame, jobs: Sequence[Job]) -> DataFrame:
    """Read each CSV file as one block. A record is malformed if its field count differs from the first record's.

    Every ``piece`` of a file after the first starts with a copy of the file's first record.
    """
    has_header = per_job(jobs, lambda job: job.csv_header)
    default_column_names = expr(
        "transform(first_fields, (value, place) -> concat('_c', place))"
    )
    malformed = F.filter(
        "records",
        lambda record: count_fields(record, col("dialect")) != size("first_fields"),
    )
    validated_df = with_records(files, jobs).withColumns(
        {
            "columns": when(has_header, col("first_fields")).otherwise(
                default_column_names
            ),
            "corrupt_records": when(
                per_job(jobs, lambda job: job.csv_lenient), array()
            ).otherwise(malformed),
            "skipped": (has_header | expr("piece > 0")).cast("int"),
        }
    )
    well_formed = F.filter(
        "body", lambda record: count_fields(record, col("dialect")) == size("columns")
    )
    return (
        validated_df.selectExpr(
            "*", "slice(records, skipped + 1, size(records)) as body"
        )
        .withColumn(
            "lines",
            when(expr("size(corrupt_records) > 0"), well_formed).otherwise(col("body")),
        )
        .selectExpr(
            "* except (records, first_fields, skipped, body)",
            "0L as first_seq",
            "cast(array() as array<array<string>>) as rows",
            "size(body) - size(corrupt_records) as well_formed",
            "size(corrupt_records) as malformed",
        )
    )


def with_records(files: DataFrame, jobs: Sequence[Job]) -> DataFrame:
    """Replace ``content`` with the file's ``dialect``, unparsed ``records`` and ``first_fields``.

    The columns come from a generator expression to block predicate pushdown. Otherwise the optimizer
    would inline the whole-file split into each record's validation, which takes quadratic time.
    """
    text, dialect = _get_text_and_dialect(jobs)

    def to_struct(records: Column) -> Column:
        first_fields = split_fields(get(records, 0), dialect)
        return struct(
            dialect.alias("dialect"),
            records.alias("records"),
            first_fields.alias("first_fields"),
        )

    return files.select(
        "*", inline(transform(array(split_records(text, dialect)), to_struct))
    ).drop("content")


def get_header_fields(jobs: Sequence[Job]) -> Column:
    """Return the fields of a file's first record, or null if the file has no records."""
    text, dialect = _get_text_and_dialect(jobs)
    header_records = F.filter(array(first_record(text, dialect)), has_text)
    return get(
        transform(header_records, lambda record: split_fields(record, dialect)), 0
    )


def get_delimiter_bytes(jobs: Sequence[Job]) -> Column:
    """Return a file's delimiter as bytes in the file's encoding, which must be ASCII-compatible."""

    def encode_delimiter(options: tuple[str | None, str]) -> Column:
        delimiter, encoding = options
        bom = "".encode(encoding)
        return _build_for_delimiter(
            delimiter, lambda text: lit(text.encode(encoding).removeprefix(bom))
        )

    return per_job(
        jobs, lambda job: (job.csv_delimiter, job.csv_encoding), encode_delimiter
    )


def _get_text_and_dialect(jobs: Sequence[Job]) -> tuple[Column, Column]:
    text = per_job(
        jobs,
        lambda job: job.csv_encoding,
        lambda encoding: decode(col("content"), encoding),
    )
    return text, per_job(
        jobs,
        lambda job: (job.csv_delimiter, job.csv_multiline),
        lambda options: _build_dialect(*options),
    )


def _build_dialect(delimiter: str | None, multiline: bool) -> Column:
    return _build_for_delimiter(delimiter, lambda text: csv_dialect(text, multiline))


def _build_for_delimiter(
    delimiter: str | None, build_expr: Callable[[str], Column]
) -> Column:
    if delimiter is not None:
        return build_expr(delimiter)
    return when(
        has_extension(strip_compression_extension("file_name"), "tsv"), build_expr("\t")
    ).otherwise(build_expr(","))
