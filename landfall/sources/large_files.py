"""Split file reads across tasks, for text files too large for one task and Parquet files of any size."""

from contextlib import ExitStack
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from landfall.config import Job
from landfall.functions.jobs import per_job
from landfall.operators.joins import lookup_join
from landfall.operators.union import union_all
from landfall.runtime import checkpoint, new_scratch_path
from landfall.sources.array_pieces import fetch_array_pieces
from landfall.sources.csv_files import get_delimiter_bytes
from landfall.sources.groups import FileGroup, persist_blocks
from landfall.sources.line_pieces import AUTO_DECOMPRESSED_EXTENSIONS, scan_line_pieces
from landfall.sources.packed import plain_copies
from landfall.sources.parquet_files import read_row_groups
from landfall.sources.parquet_scans import scan_by_schema
from landfall.sources.pieces import (
    verify_files_unchanged,
    renumber_across_pieces,
    with_fetched_content,
    with_file_result,
)
from landfall.sources.quoted_pieces import fetch_quoted_pieces
from landfall.storage.filesystem import FileSystem

_LOOK_AHEAD_BYTES = 2**20


def read_in_parts(
    group: FileGroup, piece_bytes: int, held: ExitStack | None
) -> DataFrame:
    """Read a file group into blocks. If ``held`` is given, records are numbered consecutively across each file.

    No task reads enough of a file to verify its hash. Instead, the ``held`` stack raises on exit if
    a file's size or modification time has changed since it was hashed.
    """
    if held is not None:
        held.push(
            lambda exc_type, *_: (
                None if exc_type else verify_files_unchanged(group.dealt)
            )
        )
    if group.is_packed or (
        group.kind == "csv" and any(map(_get_ascii_incompatible_encoding, group.jobs))
    ):
        return _read_splittable_copies(group, piece_bytes, held)
    return _read_plain(group, piece_bytes, held)


def _read_plain(
    group: FileGroup, piece_bytes: int, held: ExitStack | None
) -> DataFrame:
    if group.kind == "parquet":
        return _read_parquet(group, piece_bytes, held)
    is_multiline = per_job(
        group.jobs,
        lambda job: job.csv_multiline if group.kind == "csv" else job.json_multiline,
    )
    files_df = checkpoint(
        with_file_result(
            group.dealt.withColumn("_spans_lines", is_multiline),
            "_way",
            "string",
            _choose_split_strategy,
        )
    )
    readers = {
        "lines": _read_line_delimited,
        "quoted": _read_quoted_csv,
        "document": _read_documents,
        "copy": _read_splittable_copies,
    }
    block_dfs = []
    for (strategy,) in files_df.select("_way").distinct().collect():
        subgroup = replace(
            group,
            listing=files_df.filter(col("_way") == strategy).drop(
                "_spans_lines", "_way"
            ),
        )
        block_dfs.append(readers[strategy](subgroup, piece_bytes, held))
    return union_all(block_dfs)


def _read_parquet(
    group: FileGroup, piece_bytes: int, held: ExitStack | None
) -> DataFrame:
    native_blocks_df, fallback_files_df = scan_by_schema(group)
    if native_blocks_df is not None and group.is_fragmented:
        # A small row count gets few write tasks, which would otherwise reopen all the files sequentially.
        native_blocks_df = persist_blocks(native_blocks_df, held)
    if fallback_files_df is None:
        return native_blocks_df
    arrow_blocks_df = _renumber_if_persisted(
        persist_blocks(
            read_row_groups(fallback_files_df, piece_bytes, group.tasks), held
        ),
        held,
    )
    if group.is_fragmented:
        # Those write tasks would also be charged for the renumbering broadcast once per merged partition.
        arrow_blocks_df = persist_blocks(arrow_blocks_df, held)
    return (
        arrow_blocks_df
        if native_blocks_df is None
        else native_blocks_df.unionByName(
            arrow_blocks_df.select(*native_blocks_df.columns)
        )
    )


def _read_line_delimited(
    group: FileGroup, piece_bytes: int, held: ExitStack | None
) -> DataFrame:
    return _renumber_if_persisted(
        persist_blocks(group.parse(scan_line_pieces(group, piece_bytes)), held), held
    )


def _read_quoted_csv(
    group: FileGroup, piece_bytes: int, held: ExitStack | None
) -> DataFrame:
    pieces_df = fetch_quoted_pieces(
        group.listing, get_delimiter_bytes(group.jobs), piece_bytes, group.tasks
    )
    return _renumber_if_persisted(persist_blocks(group.parse(pieces_df), held), held)


def _read_documents(
    group: FileGroup, piece_bytes: int, held: ExitStack | None
) -> DataFrame:
    """Read JSON arrays of objects in pieces. Any other document is a single record and is read whole by one task."""
    join_keys = ["job_id", "uri"]
    blocks_df = persist_blocks(
        group.parse(fetch_array_pieces(group.listing, piece_bytes, group.tasks)), held
    )
    unsplittable_df = checkpoint(
        blocks_df.filter("malformed > 0").select(*join_keys).distinct()
    )
    if not unsplittable_df.isEmpty():
        listing_df = replace(
            group, listing=group.listing.join(unsplittable_df, join_keys, "left_semi")
        ).dealt
        whole_file_blocks_df = persist_blocks(
            group.parse(
                with_fetched_content(
                    listing_df, listing_df.columns, lambda stream, _: stream.read()
                )
            ),
            held,
        )
        blocks_df = lookup_join(
            blocks_df, unsplittable_df, join_keys, "left_anti", spread_by="piece"
        ).unionByName(whole_file_blocks_df)
    return _renumber_if_persisted(blocks_df, held)


def _read_splittable_copies(
    group: FileGroup, piece_bytes: int, held: ExitStack | None
) -> DataFrame:
    """Read temporary copies that can be split at any line feed. The copies are deleted when ``held`` closes."""
    spark = group.listing.sparkSession
    scratch_dir = new_scratch_path(spark, "plain-copies")
    filesystem = FileSystem(spark, scratch_dir)
    filesystem.make_folder(scratch_dir)
    if held is not None:
        held.callback(filesystem.remove_own, scratch_dir)
    encoding = per_job(
        group.jobs,
        lambda job: (
            _get_ascii_incompatible_encoding(job) if group.kind == "csv" else None
        ),
    ).cast("string")
    copies_df = plain_copies(group.dealt, encoding, filesystem.qualify(scratch_dir))
    jobs = [
        (
            replace(job, csv_encoding="utf-8")
            if _get_ascii_incompatible_encoding(job)
            else job
        )
        for job in group.jobs
    ]
    return _read_plain(
        replace(group, listing=copies_df, jobs=jobs, is_packed=False), piece_bytes, held
    )


def _renumber_if_persisted(blocks_df: DataFrame, held: ExitStack | None) -> DataFrame:
    return blocks_df if held is None else renumber_across_pieces(blocks_df)


def _get_ascii_incompatible_encoding(job: Job) -> str | None:
    """Return the job's CSV encoding if bytes below 128 are not always ASCII characters, as in UTF-16 or Shift JIS."""
    special_chars = '\n",|'
    probes = (
        bytes([lead_byte]) + char.encode()
        for lead_byte in range(128, 256)
        for char in special_chars
    )
    is_ascii_compatible = all(
        probe.decode(job.csv_encoding, "replace").endswith(chr(probe[1]))
        for probe in probes
    )
    return None if is_ascii_compatible else job.csv_encoding


def _choose_split_strategy(file: pa.NativeFile, row: dict) -> str:
    is_json = row["detected_format"] == "json"
    size = file.size()
    if row["_spans_lines"] or (is_json and _is_single_line(file)):
        return "document" if is_json else "quoted"
    # Spark's text source does not reveal whether a trailing carriage return is part of a line ending.
    needs_copy = row["uri"].lower().endswith(AUTO_DECOMPRESSED_EXTENSIONS) or (
        size and file.read_at(1, size - 1) == b"\r"
    )
    return "copy" if needs_copy else "lines"


def _is_single_line(file: pa.NativeFile) -> bool:
    last_byte_offset = max(file.size() - 1, 0)
    while chunk := file.read(min(_LOOK_AHEAD_BYTES, last_byte_offset - file.tell())):
        if b"\n" in chunk:
            return False
    return True
