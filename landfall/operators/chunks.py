"""Split a table into a given number of contiguous CSV files."""

import re
import shutil
import uuid
from collections.abc import Sequence
from pathlib import PurePosixPath

import pandas as pd
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pandas_udf,
)

from landfall.functions.csv_text import join_fields
from landfall.functions.plain_text import plain_text_columns
from landfall.functions.text import column
from landfall.operators.ordered import with_global_position
from landfall.runtime import new_scratch_path
from landfall.storage.filesystem import FileSystem, literal_path
from landfall.storage.task_files import COPY_BUFFER_BYTES, TaskFiles


def split_csv_file(
    spark: SparkSession,
    path: str,
    output_dir: str,
    chunks: int,
    multiline: bool = False,
) -> list[str]:
    """Split one CSV file with `write_csv_chunks`, preserving record order. Fails on malformed records."""
    df = spark.read.csv(
        literal_path(path),
        header=True,
        escape='"',
        multiLine=multiline,
        mode="FAILFAST",
    )
    order_cols = {
        "_block": col("_metadata.file_block_start"),
        "_row": monotonically_increasing_id(),
    }
    stem = PurePosixPath(path).stem
    return write_csv_chunks(
        df.withColumns(order_cols),
        df.columns,
        list(order_cols),
        output_dir,
        stem,
        chunks,
    )


def write_csv_chunks(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    output_dir: str,
    stem: str,
    chunks: int,
) -> list[str]:
    """Write ``columns``, sorted by ``order_by``, to ``<stem>_chunk_1.csv`` ... ``<stem>_chunk_<chunks>.csv``.

    Every file has a header and ``ceil(rows / chunks)`` rows; trailing files may have fewer or none. Sorting
    and formatting are distributed, so the task that writes a file only concatenates part files.

    Returns:
        The URIs of the output files.
    """
    if chunks < 1:
        raise ValueError("a table is split into at least one chunk")
    spark = df.sparkSession
    staging_dir = new_scratch_path(spark, "chunk-parts")
    scratch_fs = FileSystem(spark, staging_dir)
    output_fs = FileSystem(spark, output_dir)
    if output_fs.first_match(output_dir, f"{literal_path(stem)}_chunk_*.csv"):
        raise FileExistsError(f"{output_dir} already holds chunks of {stem}")

    values = array(*plain_text_columns(df.select(*map(column, columns))))
    (
        with_global_position(df.select(*order_by, values.alias("_values")), order_by)
        .withColumn(
            "chunk",
            expr(f"position div ((total_rows + {chunks} - 1) div {chunks}) + 1"),
        )
        .sortWithinPartitions("chunk", "position")
        .select("chunk", join_fields(col("_values")))
        .write.partitionBy("chunk")
        .text(staging_dir, lineSep="\n")
    )
    output_fs.make_folder(output_dir)
    storage = TaskFiles.of(spark)

    @pandas_udf("string")
    def concat_part_files(
        headers: pd.Series, partition_dirs: pd.Series, uris: pd.Series
    ) -> pd.Series:
        for header, partition_dir, uri in zip(headers, partition_dirs, uris):
            _write_chunk(storage, header, partition_dir, uri)
        return uris

    written_uri = concat_part_files(
        join_fields(lit(list(columns))),
        concat(lit(f"{scratch_fs.qualify(staging_dir)}/chunk="), "id"),
        concat(
            lit(f"{output_fs.qualify(output_dir)}/{stem}_chunk_"), "id", lit(".csv")
        ),
    )
    uris = [
        uri
        for (uri,) in spark.range(1, chunks + 1, numPartitions=chunks)
        .select(written_uri)
        .collect()
    ]
    scratch_fs.remove_own(staging_dir)
    return uris


def _write_chunk(storage: TaskFiles, header: str, partition_dir: str, uri: str) -> None:
    """Write one chunk to a hidden temporary file, then rename it so that loaders never see a partial file."""
    scratch_fs, partition_path = storage.locate(partition_dir)
    output_fs, target_path = storage.locate(uri)
    file_infos = scratch_fs.get_file_info(
        FileSelector(partition_path, allow_not_found=True)
    )
    matches = [
        (re.fullmatch(r"part-(\d+)-.*c(\d+)\.txt", info.base_name), info.path)
        for info in file_infos
    ]
    temp_path = f"{target_path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    with output_fs.open_output_stream(temp_path) as output_file:
        output_file.write(f"{header}\n".encode())
        for _, _, path in sorted(
            (int(match[1]), int(match[2]), path) for match, path in matches if match
        ):
            with scratch_fs.open_input_stream(path) as part_file:
                shutil.copyfileobj(part_file, output_file, COPY_BUFFER_BYTES)
    output_fs.move(temp_path, target_path)
