"""Read JSON files without a declared schema or type inference."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, left, length, transform, when

from landfall.config import Job
from landfall.functions.jobs import per_job
from landfall.functions.json_text import make_decoder, parse_records, member_texts
from landfall.functions.text import decode, has_text, lines
from landfall.sources.blocks import (
    RECORDS_PER_BLOCK,
    STRING_LIST_TYPE,
    Block,
    parse_in_python,
)

# Maximum ratio of total cells to populated cells before a block is split.
MAX_SPARSITY = 8


def read_json(files_df: DataFrame, jobs: Sequence[Job]) -> DataFrame:
    """Parse JSON files into blocks.

    An object yields one record and an array of objects yields one per element. Anything else is malformed.
    """
    return parse_in_python(files_df, documents(col("content"), jobs), document_blocks)


def documents(content: Column, jobs: Sequence[Job]) -> Column:
    """Split content into non-blank documents: one per line, or the whole file if the job sets ``json_multiline``."""
    text = decode(content)

    def split_documents(multiline: bool) -> Column:
        if multiline:
            return transform(F.filter(array(text), has_text), _strip_trailing_newline)
        return lines(text)

    return per_job(jobs, lambda job: job.json_multiline, split_documents)


def document_blocks(texts: Iterable[str]) -> Iterator[Block]:
    """Parse one file's documents into blocks, preserving order."""
    for records in batched(_parse_records(texts), RECORDS_PER_BLOCK):
        objects = [record for record in records if type(record) is dict]
        yield from objects_to_blocks(
            objects, [record for record in records if type(record) is str]
        )


def objects_to_blocks(
    objects: Sequence[dict], corrupt_records: Sequence[str] = ()
) -> Iterator[Block]:
    """Convert string-valued objects to blocks with one column per key, splitting blocks that are too sparse."""
    columns = list(dict.fromkeys(chain.from_iterable(objects)))
    if len(columns) * len(objects) <= MAX_SPARSITY * sum(map(len, objects)):
        rows = [list(map(obj.get, columns)) for obj in objects]
        yield Block(columns, pa.array(rows, STRING_LIST_TYPE), corrupt_records)
    else:
        midpoint = len(objects) // 2
        yield from objects_to_blocks(objects[:midpoint], corrupt_records)
        yield from objects_to_blocks(objects[midpoint:])


def _parse_records(texts: Iterable[str]) -> Iterator[dict | str]:
    decoder = make_decoder()
    for text in texts:
        objects = parse_records(text, decoder)
        yield from [text] if objects is None else map(member_texts, objects)


def _strip_trailing_newline(text: Column) -> Column:
    newline_length = (
        when(text.endswith("\r\n"), 2).when(text.endswith("\n"), 1).otherwise(0)
    )
    return left(text, length(text) - newline_length)
