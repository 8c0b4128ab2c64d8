"""Read landing files from job source folders on any Spark-accessible storage."""

import hashlib
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import replace
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    isnull,
    lit,
    raise_error,
    struct,
    substring,
    when,
)

from landfall.config import Job
from landfall.functions.files import (
    EMPTY_CONTENT_HASH,
    MAGIC_LENGTH,
    content_hash,
    file_name,
    decode_file_uri,
)
from landfall.functions.jobs import matches_any_job
from landfall.functions.times import to_utc_ntz
from landfall.runtime import checkpoint
from landfall.sources.groups import FileGroup
from landfall.sources.landing import INVENTORY_COLUMNS, Landing, assign_jobs
from landfall.sources.large_files import read_in_parts
from landfall.sources.packed import DECOMPRESSION_RATIO, decompressed_size_exceeds
from landfall.sources.pieces import with_file_result
from landfall.sources.sieve import build_file_prefilter, build_file_summary
from landfall.storage import Table
from landfall.storage.filesystem import FileSystem, scan_files
from landfall.storage.task_files import COPY_BUFFER_BYTES

PIECE_BYTES_SETTING = "spark.landfall.pieceBytes"
DEFAULT_PIECE_BYTES = 8 * 2**20

# Metadata that is available without opening the file.
_FILE_VERSION_COLUMNS = ["uri", "modified_at", "size_bytes"]


class StoredLanding(Landing):
    """A landing source over `select_file_columns` rows whose files tasks can open directly.

    Files larger than `piece_bytes` need no ``content``: they are hashed as a stream and read by multiple tasks.
    """

    def __init__(self, files_df: DataFrame, jobs: Sequence[Job]):
        self.piece_bytes = piece_bytes(files_df.sparkSession)
        self._stored = files_df.filter(matches_any_job(jobs, "uri"))
        super().__init__(self._stored.filter(f"size_bytes <= {self.piece_bytes}"), jobs)

    def inventory(self) -> DataFrame:
        """Return one row per job and matching file."""
        files_df = self.hashed.withColumn("file_name", file_name("uri"))
        return assign_jobs(files_df, self.jobs, "head").selectExpr(*INVENTORY_COLUMNS)

    @cached_property
    def hashed(self) -> DataFrame:
        """The URI, modification time, size, ``content_hash`` and ``head`` of every file."""
        return self._fingerprints(self._files, self._stored)

    def _fingerprints(
        self, small_files_df: DataFrame, listing_df: DataFrame
    ) -> DataFrame:
        """Compute fingerprints for ``small_files_df`` and for the large files in ``listing_df``."""
        head = substring("content", 1, MAGIC_LENGTH)
        hashed_df = small_files_df.select(
            *_FILE_VERSION_COLUMNS,
            content_hash("content").alias("content_hash"),
            head.alias("head"),
        )
        return hashed_df.unionByName(
            compute_fingerprints(listing_df.filter(f"size_bytes > {self.piece_bytes}"))
        )

    def _read_group(self, group: FileGroup, exit_stack: ExitStack | None) -> DataFrame:
        if group.is_large or (group.kind == "parquet" and not group.is_packed):
            return read_in_parts(group, self.piece_bytes, exit_stack)
        if group.is_packed:
            is_oversized = decompressed_size_exceeds(
                DECOMPRESSION_RATIO * self.piece_bytes
            )
            oversized_df = checkpoint(
                self._with_content(group).filter(is_oversized).drop("content")
            )
            if not oversized_df.isEmpty():
                remaining_group = replace(
                    group,
                    listing=group.listing.join(
                        oversized_df, ["job_id", "uri"], "left_anti"
                    ),
                )
                blocks_df = read_in_parts(
                    replace(group, listing=oversized_df), self.piece_bytes, exit_stack
                )
                return blocks_df.unionByName(
                    super()._read_group(remaining_group, exit_stack),
                    allowMissingColumns=True,
                )
        return super()._read_group(group, exit_stack)

    def _with_content(self, group: FileGroup) -> DataFrame:
        is_unchanged = content_hash("content") == col("content_hash")
        error = raise_error(concat("uri", lit(" changed while it was being loaded")))
        return (
            super()
            ._with_content(group)
            .withColumn("content", when(is_unchanged, col("content")).otherwise(error))
        )


class FolderLanding(StoredLanding):
    """A point-in-time listing of the jobs' landing folders. Raises an error if a folder is missing.

    Args:
        catalog: A `landfall.storage.catalog_table` used to cache hashes. If given, a file is only
            rehashed when its size or modification time has changed.
    """

    def __init__(
        self, spark: SparkSession, jobs: Sequence[Job], catalog: Table | None = None
    ):
        jobs = [resolve_source_uri(spark, job) for job in jobs]
        roots, empty_files_df = _find_scan_roots_and_empty_files(spark, jobs)
        self._empty = empty_files_df.filter(matches_any_job(jobs, "uri"))
        self._catalog = catalog
        super().__init__(
            select_file_columns(scan_files(spark, roots, "binaryFile")), jobs
        )

    @cached_property
    def hashed(self) -> DataFrame:
        """File fingerprints with a ``state`` relative to the catalog: ``new``, ``changed`` or ``unchanged``."""
        if self._catalog is None:
            return self._hash_all()
        with self._catalog.locked():
            if self._catalog.has_data():
                return self._hash_what_changed()
            hashed_df = _checkpoint_file_metadata(self._hash_all())
            self._catalog.append(hashed_df.drop("state"))
            return hashed_df

    def _hash_all(self) -> DataFrame:
        return self._with_empty(
            self._fingerprints(self._files, self._stored)
        ).withColumn("state", lit("new"))

    def _with_empty(self, hashed_df: DataFrame) -> DataFrame:
        empty_files_df = self._empty.withColumns(
            {"content_hash": lit(EMPTY_CONTENT_HASH), "head": lit(b"")}
        )
        return hashed_df.unionByName(empty_files_df)

    def _hash_what_changed(self) -> DataFrame:
        catalog_df = self._catalog.read().select("uri", struct("*").alias("entry"))
        state = (
            when(isnull("entry"), "new")
            .when(
                expr(
                    "entry.modified_at = modified_at and entry.size_bytes = size_bytes"
                ),
                "unchanged",
            )
            .otherwise("changed")
        )
        listing_df = (
            self._stored.select(*_FILE_VERSION_COLUMNS)
            .unionByName(self._empty)
            .join(catalog_df, "uri", "left")
        )
        states_df = _checkpoint_file_metadata(
            listing_df.select(
                *_FILE_VERSION_COLUMNS,
                "entry.content_hash",
                "entry.head",
                state.alias("state"),
            )
        )
        to_hash_df = states_df.filter("state != 'unchanged'")
        summary, changed_count = to_hash_df.agg(
            build_file_summary(), expr("count_if(state = 'changed')")
        ).collect()[0]
        if not summary.files:
            return states_df
        # Repartition because each large file is expensive to hash, even though its row is tiny.
        repartitioned_df = to_hash_df.repartition(
            self.spark.sparkContext.defaultParallelism
        )
        hashed_df = _checkpoint_file_metadata(
            self._with_empty(
                self._fingerprints(
                    self._files.filter(build_file_prefilter(to_hash_df, summary)),
                    repartitioned_df,
                )
            )
        )
        updates_df = hashed_df.join(to_hash_df.select("uri", "state"), "uri")
        if changed_count:
            self._catalog.delete(to_hash_df.filter("state = 'changed'").select("uri"))
        self._catalog.append(updates_df.drop("state").hint("rebalance"))
        return states_df.filter("state = 'unchanged'").unionByName(updates_df)


def piece_bytes(spark: SparkSession) -> int:
    """Return the approximate maximum number of bytes of a file that one task may hold."""
    return int(spark.conf.get(PIECE_BYTES_SETTING, str(DEFAULT_PIECE_BYTES)))


def resolve_source_uri(spark: SparkSession, job: Job) -> Job:
    """Return the job with its landing folder URI fully qualified, as scans report it. Raise if the source is missing."""
    filesystem = FileSystem(spark, job.source_uri)
    if not filesystem.exists(job.source_uri):
        raise FileNotFoundError(f"the landing folder {job.source_uri} does not exist")
    if filesystem.is_folder(job.source_uri):
        return job.reading_from(filesystem.qualify(job.source_uri))
    folder, _, name = filesystem.qualify(job.source_uri).rpartition("/")
    return replace(job.reading_from(f"{folder}/"), source_object=name)


def select_file_columns(scan_df: DataFrame) -> DataFrame:
    """Select ``uri``, ``modified_at``, ``size_bytes`` and ``content`` from a ``binaryFile`` scan or stream."""
    return scan_df.select(
        decode_file_uri("_metadata.file_path").alias("uri"),
        to_utc_ntz(col("_metadata.file_modification_time")).alias("modified_at"),
        expr("_metadata.file_size as size_bytes"),
        "content",
    )


def compute_fingerprints(files_df: DataFrame) -> DataFrame:
    """Return the URI, modification time, size, ``content_hash`` and ``head`` for `select_file_columns` rows.

    Each file is streamed, so it can be of any size.
    """
    listing_df = files_df.selectExpr(
        *_FILE_VERSION_COLUMNS, "modified_at as listed_with"
    )
    hashed_df = with_file_result(
        listing_df,
        "fingerprint",
        "struct<content_hash string, head binary>",
        _fingerprint_file,
    )
    return hashed_df.select(*_FILE_VERSION_COLUMNS, "fingerprint.*")


def _checkpoint_file_metadata(files_df: DataFrame) -> DataFrame:
    """Checkpoint file metadata, rebalancing first because a scan creates a partition for every few dozen files."""
    return checkpoint(files_df.hint("rebalance"))


def _fingerprint_file(file: pa.NativeFile, row: dict) -> dict:
    head = file.read(MAGIC_LENGTH)
    digest = hashlib.sha256(head)
    while chunk := file.read(COPY_BUFFER_BYTES):
        digest.update(chunk)
    return {"content_hash": digest.hexdigest(), "head": head}


def _find_scan_roots_and_empty_files(
    spark: SparkSession, jobs: Sequence[Job]
) -> tuple[list[str], DataFrame]:
    """Return the scan roots that cover all of the jobs' files, and the empty files, which a scan omits.

    A scan skips subfolders whose names start with a dot or an underscore unless they are passed as roots.
    """
    roots, empty_file_mtimes = set(), {}
    for job in jobs:
        filesystem, job_roots = FileSystem(spark, job.source_uri), [job.source_uri]
        if job.source_object:
            prefix = job.source_folder + job.source_object
            job_roots = [
                entry.address
                for entry in filesystem.entries(job_roots)
                if entry.address.startswith(prefix)
            ]
        roots.update(job_roots)
        for entry in (
            filesystem.walk(job_roots)
            if job.takes_subfolders
            else filesystem.entries(job_roots)
        ):
            if (
                entry.is_folder
                and job.takes_subfolders
                and entry.name.startswith((".", "_"))
            ):
                roots.add(entry.address)
            elif not entry.is_folder and not entry.size_bytes:
                empty_file_mtimes[entry.address] = entry.modified_millis
    mtimes = pa.array(empty_file_mtimes.values(), pa.timestamp("ms")).cast(
        pa.timestamp("us")
    )
    listing = pa.table(
        [pa.array(empty_file_mtimes.keys(), pa.string()), mtimes],
        _FILE_VERSION_COLUMNS[:2],
    )
    empty_files_df = spark.createDataFrame(
        listing, "uri string, modified_at timestamp_ntz"
    )
    return sorted(roots), empty_files_df.selectExpr("*", "0L as size_bytes")
