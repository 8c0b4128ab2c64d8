"""Blocks, the common output format of all file readers.

A block is one row that holds consecutive records from one file:

* ``columns``: the column names, matched to each record's values by position;
* ``rows``: the values of the well-formed records. CSV files use ``lines`` and a ``dialect``
  instead, because unparsed text takes a third of the space and many jobs never need individual fields;
* ``first_seq``: the index of the block's first well-formed record among those of the file;
* ``corrupt_records``: the original text of the malformed records;
* ``well_formed`` and ``malformed``: the number of records of each kind.

Each block carries its own column names, so one scan can read files with different schemas. Counting
records and resolving columns by name are done once per block rather than once per record.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, col, get, isnull, when
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from landfall.functions.csv_text import DIALECT_TYPE, split_fields

RECORDS_PER_BLOCK = 2_000
BYTES_PER_BATCH = 4 * 2**20

BLOCK_TYPES = {
    "first_seq": "bigint",
    "columns": "array<string>",
    "rows": "array<array<string>>",
    "corrupt_records": "array<string>",
    "lines": "array<string>",
    "dialect": DIALECT_TYPE,
    "well_formed": "int",
    "malformed": "int",
}

STRING_LIST_TYPE = pa.list_(pa.string())

_PARSED_FIELDS = [
    StructField("first_seq", LongType()),
    StructField("columns", ArrayType(StringType())),
    StructField("rows", ArrayType(ArrayType(StringType()))),
    StructField("corrupt_records", ArrayType(StringType())),
]


class Block(NamedTuple):
    """A block of records yielded by a Python parser. ``rows`` is an Arrow array of type `STRING_LIST_TYPE`."""

    columns: Sequence[str]
    rows: pa.Array
    corrupt_records: Sequence[str] = ()


def explode_valid_records(blocks: DataFrame) -> DataFrame:
    """Return one row per well-formed record, with its ``record_seq`` and the other columns of its block.

    Use `get_value_at` and `get_value_by_name` to access the record's values.
    """
    fields = coalesce("record.rows", split_fields(col("record.lines"), col("dialect")))
    return (
        blocks.selectExpr(
            "*", "posexplode(arrays_zip(rows, lines)) as (record_no, record)"
        )
        .withColumn("fields", fields)
        .selectExpr(
            "* except (rows, lines, corrupt_records, record)",
            "first_seq + record_no as record_seq",
        )
    )


def get_value_at(index: Column) -> Column:
    """Return a record's value at a 0-based index into ``columns``, or null if it is missing or an empty CSV field."""
    field = get("fields", index)
    return when(isnull("dialect") | (field != ""), field)


def get_column_index(name: str) -> Column:
    """Return the 0-based index of an exact match for ``name`` in a block's ``columns``, or -1 if there is none."""
    return array_position("columns", name) - 1


def get_value_by_name(name: str) -> Column:
    """Return a record's value by exact column name, or null if the column is missing."""
    return get_value_at(get_column_index(name)).alias(name)


def explode_malformed_records(blocks: DataFrame) -> DataFrame:
    """Return one row per malformed record, with its text as ``corrupt_record`` and the other columns of its block."""
    # A plain explode would add a filter for empty arrays, which would validate every record a second time.
    explode_expr = "explode_outer(corrupt_records) as corrupt_record"
    return blocks.selectExpr(
        "* except (rows, lines, corrupt_records)", explode_expr
    ).filter("corrupt_record is not null")


def as_blocks(parsed_df: DataFrame) -> DataFrame:
    """Add the other block columns to a DataFrame with ``first_seq``, ``columns``, ``rows`` and ``corrupt_records``."""
    csv_defaults = (
        "cast(array() as array<string>) as lines",
        f"cast(null as {DIALECT_TYPE}) as dialect",
    )
    return parsed_df.selectExpr(
        "*",
        *csv_defaults,
        "size(rows) as well_formed",
        "size(corrupt_records) as malformed",
    )


def parse_in_python(
    files: DataFrame, payload: Column, parse: Callable[..., Iterable[Block]]
) -> DataFrame:
    """Parse each file's ``payload`` into blocks with ``parse``, for formats that no Spark function reads exactly."""
    metadata_df = files.drop("content")

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indexed_blocks in _batch_blocks(
                _enumerate_blocks(batch["_payload"], parse)
            ):
                yield _to_record_batch(
                    batch.drop_columns("_payload"), *zip(*indexed_blocks)
                )

    schema = StructType(metadata_df.schema.fields + _PARSED_FIELDS)
    return as_blocks(
        files.withColumn("_payload", payload)
        .drop("content")
        .mapInArrow(parse_batches, schema)
    )


def _enumerate_blocks(
    payloads: pa.Array, parse: Callable[..., Iterable[Block]]
) -> Iterator[tuple[int, int, Block]]:
    for file_index, payload in enumerate(payloads):
        first_seq = 0
        for block in parse(payload.as_py()):
            yield file_index, first_seq, block
            first_seq += len(block.rows)


def _batch_blocks(
    indexed_blocks: Iterable[tuple[int, int, Block]],
) -> Iterator[list[tuple[int, int, Block]]]:
    batch, size_bytes = [], 0
    for file_index, first_seq, block in indexed_blocks:
        batch.append((file_index, first_seq, block))
        size_bytes += block.rows.get_total_buffer_size()
        if size_bytes >= BYTES_PER_BATCH:
            yield batch
            batch, size_bytes = [], 0
    if batch:
        yield batch


def _to_record_batch(
    files: pa.RecordBatch,
    file_indices: Sequence[int],
    first_seqs: Sequence[int],
    blocks: Sequence[Block],
) -> pa.RecordBatch:
    columns, rows, corrupt_records = zip(*blocks)
    parsed_arrays = [
        pa.array(first_seqs, pa.int64()),
        pa.array(columns, STRING_LIST_TYPE),
        pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, rows)]), pa.concat_arrays(rows)
        ),
        pa.array(corrupt_records, STRING_LIST_TYPE),
    ]
    names = files.schema.names + [field.name for field in _PARSED_FIELDS]
    return pa.record_batch(
        files.take(pa.array(file_indices)).columns + parsed_arrays, names
    )
