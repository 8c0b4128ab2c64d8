"""Shared helpers for splitting a single file across multiple tasks.

A *piece* is a file split that contains only complete records and can be parsed as a standalone file.
The DataFrames here have one row per file or piece, with its ``uri``, ``size_bytes`` and the modification
time from the listing (``listed_with``). Every read fails if the file no longer matches this metadata.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, expr, lead, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from landfall.operators.joins import lookup_join
from landfall.storage.task_files import TaskFiles

# Callback that receives an open file and its metadata row.
FileWork = Callable[[pa.NativeFile, dict], object]


def with_file_result(
    files_df: DataFrame, column_name: str, result_type: str, file_func: FileWork
) -> DataFrame:
    """Add a column with the result of applying ``file_func`` to each row's file."""
    storage = TaskFiles.of(files_df.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def process_files(rows: pa.Array) -> pa.Array:
        return pa.array(
            [apply_to_file(storage, row, file_func) for row in rows.to_pylist()],
            arrow_type,
        )

    # Spark never duplicates a nondeterministic expression into a filter or join, so each file is opened once.
    return files_df.withColumn(
        column_name, process_files.asNondeterministic()(struct(*files_df.columns))
    )


def with_fetched_content(
    pieces_df: DataFrame, columns: list[str], read_func: FileWork
) -> DataFrame:
    """Return ``columns`` plus each row's ``content``, read by ``read_func``. A task holds one piece at a time."""
    storage = TaskFiles.of(pieces_df.sparkSession)

    def fetch_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, piece in enumerate(batch.to_pylist()):
                content = pa.array(
                    [apply_to_file(storage, piece, read_func)], pa.binary()
                )
                yield batch.select(columns).slice(index, 1).append_column(
                    "content", content
                )

    return pieces_df.mapInArrow(
        fetch_content, pieces_df.select(*columns).schema.add("content", "binary")
    )


def apply_to_file(storage: TaskFiles, row: dict, file_func: FileWork) -> object:
    """Open the file described by ``row`` and apply ``file_func`` to it. Runs inside a task."""
    with storage.open_unchanged(
        row["uri"], row["size_bytes"], row["listed_with"]
    ) as file:
        return file_func(file, row)


def verify_files_unchanged(files_df: DataFrame) -> None:
    """Raise if any file has changed since it was listed."""
    with_file_result(
        files_df, "is_unchanged", "boolean", lambda file, row: True
    ).write.format("noop").mode("append").save()


def split_into_byte_ranges(
    listing_df: DataFrame, piece_bytes: int, num_partitions: int
) -> DataFrame:
    """Explode each listed file into one row per ``piece`` of ``_length`` bytes and repartition the result."""
    piece_index = expr("explode(sequence(0L, greatest(size_bytes - 1, 0) div _length))")
    return repartition_round_robin(
        listing_df.withColumn("_length", lit(piece_bytes)).withColumn(
            "piece", piece_index
        ),
        num_partitions,
    )


def repartition_round_robin(pieces_df: DataFrame, num_partitions: int) -> DataFrame:
    """Assign each file's pieces to partitions round-robin, which balances better than hash partitioning."""
    return pieces_df.repartitionById(
        num_partitions, expr(f"int(pmod(bigint(hash(uri)) + piece, {num_partitions}))")
    )


def aggregate_preceding_pieces(
    value_col: Column | str, agg_func: Callable[..., Column] = F.sum
) -> Column:
    """Aggregate ``value_col`` over a file's preceding pieces, defaulting to 0. Expects one row per piece."""
    window = (
        Window.partitionBy("job_id", "uri")
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(agg_func(value_col).over(window), lit(0))


def with_end_offsets(pieces_df: DataFrame) -> DataFrame:
    """Drop pieces with a null ``_start`` and set ``_end`` to the next piece's start, or the file size for the last."""
    next_start = lead("_start").over(
        Window.partitionBy("job_id", "uri").orderBy("piece")
    )
    return pieces_df.where("_start is not null").withColumn(
        "_end", coalesce(next_start, "size_bytes")
    )


def renumber_across_pieces(blocks_df: DataFrame) -> DataFrame:
    """Offset each block's ``first_seq`` by the number of well-formed records in the file's preceding pieces."""
    piece_keys = ["job_id", "uri", "piece"]
    offsets_df = blocks_df.groupBy(*piece_keys).agg(
        aggregate_preceding_pieces(F.sum("well_formed")).alias("records_before")
    )
    joined_df = lookup_join(
        blocks_df, offsets_df, piece_keys, "inner", spread_by="first_seq"
    )
    return joined_df.withColumn("first_seq", expr("first_seq + records_before"))
