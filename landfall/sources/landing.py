"""Read landing files supplied as DataFrame rows with ``uri``, ``modified_at`` and the full ``content``."""

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, length, lit

from landfall.config import Job
from landfall.functions.files import content_hash, file_name, is_hidden
from landfall.functions.jobs import (
    matches_any_job,
    matching_job_ids,
    detect_job_codec,
    detected_format,
)
from landfall.operators.skew import fits_broadcast
from landfall.operators.union import union_all
from landfall.runtime import create_empty_df
from landfall.sources.blocks import BLOCK_TYPES
from landfall.sources.groups import FileGroup, group_files, persist_blocks
from landfall.sources.packed import with_decompressed_content
from landfall.sources.sieve import build_file_prefilter

INVENTORY_COLUMNS = (
    "job_id",
    "uri",
    "file_name",
    "modified_at",
    "size_bytes",
    "content_hash",
    "codec",
    "detected_format",
)

_FILE_TYPES = {
    "job_id": "string",
    "file_name": "string",
    "modified_at": "timestamp_ntz",
    "content_hash": "string",
}
_RESULT_TYPES = _FILE_TYPES | BLOCK_TYPES


def describe_files(files: DataFrame) -> DataFrame:
    """Add ``file_name``, ``size_bytes`` and ``content_hash``."""
    return files.withColumns(
        {
            "file_name": file_name("uri"),
            "size_bytes": length("content").cast("bigint"),
            "content_hash": content_hash("content"),
        }
    )


def visible_files(files: DataFrame) -> DataFrame:
    """Add file metadata and filter out hidden files."""
    return describe_files(files).filter(~is_hidden("file_name"))


def job_files(files: DataFrame, jobs: Sequence[Job]) -> DataFrame:
    """Return one row per job and matching file, with file metadata, ``job_id``, ``codec`` and ``detected_format``."""
    return assign_jobs(describe_files(files), jobs, "content")


def assign_jobs(
    files: DataFrame, jobs: Sequence[Job], leading_bytes_col: str
) -> DataFrame:
    """Explode each file into one row per matching job, and detect its codec and format for that job."""
    job_id = (
        lit(jobs[0].job_id)
        if len(jobs) == 1
        else explode(matching_job_ids(jobs, "uri"))
    )
    return (
        files.filter(matches_any_job(jobs, "uri"))
        .withColumn("job_id", job_id)
        .withColumn("codec", detect_job_codec(jobs, "file_name", leading_bytes_col))
        .withColumn(
            "detected_format", detected_format(jobs, "file_name", leading_bytes_col)
        )
    )


class Landing:
    """The landing files available to a set of jobs.

    Reading takes two passes. `inventory` hashes every file and drops its content, so selecting files
    shuffles only metadata. `read` then parses the selected files in the tasks that scan them.
    """

    # A file that fits in a row always fits in a single task.
    piece_bytes = math.inf

    def __init__(self, files: DataFrame, jobs: Sequence[Job]):
        self.spark = files.sparkSession
        self.jobs = list(jobs)
        self._files = files

    def inventory(self) -> DataFrame:
        """Return one row per job and matching file, with the `INVENTORY_COLUMNS`."""
        return job_files(self._files, self.jobs).select(*INVENTORY_COLUMNS)

    def read(self, selected_df: DataFrame) -> DataFrame:
        """Parse the selected files into blocks, for a single pass.

        ``selected_df`` should be checkpointed and contain at most one inventory row per job and hash.
        When a file is read in pieces, ``first_seq`` restarts in each piece.
        """
        return self._read_groups(selected_df, None)

    @contextmanager
    def parsed(self, selected_df: DataFrame) -> Iterator[DataFrame]:
        """Like `read`, but parse only once for the ``with`` block and number records consecutively across each file."""
        with ExitStack() as exit_stack:
            yield self._read_groups(selected_df, exit_stack)

    def _read_groups(
        self, selected_df: DataFrame, exit_stack: ExitStack | None
    ) -> DataFrame:
        groups = group_files(
            selected_df.select(*INVENTORY_COLUMNS), self.jobs, self.piece_bytes
        )
        if not groups:
            return create_empty_df(
                self.spark, ", ".join(map(" ".join, _RESULT_TYPES.items()))
            )
        return union_all(
            self._read_group(group, exit_stack).selectExpr(*_RESULT_TYPES)
            for group in groups
        )

    def _read_group(self, group: FileGroup, exit_stack: ExitStack | None) -> DataFrame:
        files = self._with_content(group)
        return persist_blocks(
            group.parse(with_decompressed_content(files) if group.is_packed else files),
            exit_stack,
        )

    def _with_content(self, group: FileGroup) -> DataFrame:
        """Join the group's listing to the file content, broadcasting a small listing to avoid shuffling the content."""
        is_candidate = matches_any_job(self.jobs, "uri") & build_file_prefilter(
            group.listing, group.summary
        )
        candidates_df = self._files.filter(is_candidate).select("uri", "content")
        if fits_broadcast(self.spark, group.listing_bytes):
            # Coalesce before joining, or each task is charged for the whole broadcast once per merged scan partition.
            return candidates_df.coalesce(group.tasks).join(
                broadcast(group.listing), "uri"
            )
        return candidates_df.repartition(group.tasks, "uri").join(
            group.listing.hint("shuffle_hash"), "uri"
        )
