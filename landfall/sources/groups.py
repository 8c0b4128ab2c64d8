"""Group the selected files by format, compression and size so that each group is read in one scan."""

import math
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnotnull, lit, struct

from landfall.config import Job
from landfall.operators.joins import salted_join
from landfall.operators.skew import fits_broadcast, estimate_row_bytes
from landfall.runtime import cached
from landfall.sources.csv_files import read_csv
from landfall.sources.json_files import read_json
from landfall.sources.packed import DECOMPRESSION_RATIO
from landfall.sources.parquet_files import read_parquet
from landfall.sources.sieve import build_file_summary

MIN_BYTES_PER_TASK = 4 * 2**20
MAX_BYTES_PER_TASK = 128 * 2**20
TASKS_PER_CORE = 3

# Opening a file takes about as long as reading this many bytes.
FILE_OPEN_COST_BYTES = 64 * 2**10
PARQUET_EXPANSION_RATIO = 4


@dataclass(frozen=True)
class FileGroup:
    """Files that share a read strategy, with the statistics used to size their scan.

    Attributes:
        listing: One inventory row per file.
        kind: The file format.
        is_packed: Whether the files are compressed.
        is_large: Whether each file is too large for a single task.
        size_bytes: Estimated total size of the files as uncompressed text.
        listing_bytes: Estimated in-memory size of the listing.
        summary: File statistics used to build a `landfall.sources.sieve` prefilter.
    """

    listing: DataFrame
    jobs: Sequence[Job]
    kind: str
    is_packed: bool
    is_large: bool
    files: int
    size_bytes: int
    listing_bytes: int
    summary: Row

    @property
    def tasks(self) -> int:
        """The task count: a few per core, bounded by the minimum and maximum bytes per task."""
        cost_bytes = self.size_bytes + self.files * FILE_OPEN_COST_BYTES
        target_tasks = (
            TASKS_PER_CORE * self.listing.sparkSession.sparkContext.defaultParallelism
        )
        return math.ceil(
            max(
                cost_bytes / MAX_BYTES_PER_TASK,
                min(cost_bytes / MIN_BYTES_PER_TASK, target_tasks),
            )
        )

    @property
    def is_fragmented(self) -> bool:
        """Whether the files take longer to open than to read."""
        return self.size_bytes < self.files * FILE_OPEN_COST_BYTES

    @property
    def dealt(self) -> DataFrame:
        """The listing repartitioned across tasks, for operations that open each file."""
        return self.listing.repartition(min(self.files, self.tasks))

    def addresses(self) -> list[str]:
        """Return the sorted, distinct file URIs to pass to a Spark data source."""
        return sorted({uri for (uri,) in self.listing.select("uri").collect()})

    def described(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Join ``df`` to the listing on ``uri`` to add the listing columns it lacks."""
        listing_df = self.listing.drop(*set(df.columns) - {"uri"})
        if fits_broadcast(df.sparkSession, self.listing_bytes):
            return df.join(broadcast(listing_df), "uri")
        return salted_join(df, listing_df, ["uri"], "inner", spread_by=spread_by)

    def parse(self, files_df: DataFrame) -> DataFrame:
        """Parse the ``content`` of the group's files, or of their pieces, into blocks."""
        if self.kind == "parquet":
            return read_parquet(files_df)
        return (
            read_csv(files_df, self.jobs)
            if self.kind == "csv"
            else read_json(files_df, self.jobs)
        )


def persist_blocks(blocks_df: DataFrame, exit_stack: ExitStack | None) -> DataFrame:
    """Cache blocks on the executors until ``exit_stack`` closes. Without a stack, every action reparses them."""
    return (
        blocks_df if exit_stack is None else exit_stack.enter_context(cached(blocks_df))
    )


def estimate_text_bytes() -> Column:
    """Estimate the size of an inventory row's file as uncompressed text."""
    return _estimate_decompressed_bytes() * expr(
        f"if(detected_format = 'parquet', {PARQUET_EXPANSION_RATIO}, 1)"
    )


def group_files(
    inventory_df: DataFrame, jobs: Sequence[Job], piece_bytes: float
) -> list[FileGroup]:
    """Group non-empty files by format, compression and whether their estimated size exceeds ``piece_bytes``."""
    group_keys = {
        "kind": col("detected_format"),
        "is_packed": isnotnull("codec"),
        "is_large": _estimate_decompressed_bytes() > piece_bytes,
    }
    non_empty_df = inventory_df.selectExpr(
        "*", "0L as piece", "modified_at as listed_with"
    ).filter("size_bytes > 0")
    stats_df = non_empty_df.groupBy(
        *(key.alias(name) for name, key in group_keys.items())
    ).agg(
        expr("count(*) as files"),
        F.sum(estimate_text_bytes()).alias("size_bytes"),
        F.sum(estimate_row_bytes(inventory_df.columns)).alias("listing_bytes"),
        build_file_summary().alias("summary"),
    )

    def filter_to_group(group: Row) -> DataFrame:
        return non_empty_df.filter(
            struct(*group_keys.values())
            == struct(*(lit(group[name]) for name in group_keys))
        )

    return [
        FileGroup(filter_to_group(group), jobs, **group.asDict())
        for group in sorted(stats_df.collect())
    ]


def _estimate_decompressed_bytes() -> Column:
    return expr(f"size_bytes * nvl2(codec, {DECOMPRESSION_RATIO}, 1)")
