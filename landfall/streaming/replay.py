"""Replay static tables through a streaming job in batches."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import DataStreamWriter

from landfall.runtime import run_concurrently, new_scratch_path
from landfall.storage.filesystem import FileSystem


def replay(
    source_dfs: Sequence[DataFrame],
    build_writer: Callable[..., DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Stream all rows of ``source_dfs`` through the query from ``build_writer``, which takes one stream per source.

    Rows are assigned to batches round-robin, so adjacent rows and duplicates arrive separately. The
    query stops after each batch and restarts from its checkpoint for the next.
    """
    spark = source_dfs[0].sparkSession
    root = new_scratch_path(spark, "replay")
    filesystem = FileSystem(spark, root)

    def stage_source(source_index: int, df: DataFrame) -> DataFrame:
        batched_df = df.withColumn(
            "_portion", monotonically_increasing_id() % num_batches
        )
        batched_df.write.partitionBy("_portion").parquet(f"{root}/dealt/{source_index}")
        input_dir = f"{root}/inbox/{source_index}"
        filesystem.make_folder(input_dir)
        return (
            spark.readStream.schema(df.schema)
            .option("recursiveFileLookup", True)
            .parquet(input_dir)
        )

    streams = run_concurrently(
        spark,
        [
            partial(stage_source, *indexed_source)
            for indexed_source in enumerate(source_dfs)
        ],
    )
    writer = (
        build_writer(*streams)
        .option("checkpointLocation", f"{root}/progress")
        .trigger(availableNow=True)
    )
    for batch_index in range(num_batches):
        for source_index in range(len(source_dfs)):
            if filesystem.exists(
                batch_dir := f"{root}/dealt/{source_index}/_portion={batch_index}"
            ):
                filesystem.move(batch_dir, f"{root}/inbox/{source_index}/{batch_index}")
        writer.start().awaitTermination()
    filesystem.remove_own(root)
