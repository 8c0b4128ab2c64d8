"""Materialize intermediate results as Parquet tables in shared scratch space."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from landfall.runtime import new_scratch_path
from landfall.storage.filesystem import FileSystem, literal_path

Materializer = Callable[[DataFrame], DataFrame]


def materialize(df: DataFrame, location: str | None = None) -> DataFrame:
    """Write a DataFrame as Parquet, by default to shared scratch space, and read it back.

    Like a checkpoint, the table survives executor loss. It also supports column pruning and gives the planner
    its actual size, whereas a checkpoint inherits a size estimate that every join in a loop multiplies.
    """
    location = location or new_scratch_path(df.sparkSession, "table")
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(location))


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of `materialize` whose tables are deleted when the context exits."""
    scratch_folder = new_scratch_path(spark, "interim")
    try:
        yield lambda df: materialize(df, f"{scratch_folder}/{uuid.uuid4().hex}")
    finally:
        FileSystem(spark, scratch_folder).remove_own(scratch_folder)
