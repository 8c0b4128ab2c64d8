"""Recover records that were quarantined because of repairable corruption."""

import json
import re
from collections.abc import Iterator
from dataclasses import replace
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    sha2,
    struct,
    to_json,
)

from landfall.config import Job
from landfall.functions.json_text import (
    make_decoder,
    member_texts,
    replace_lone_surrogates,
)
from landfall.functions.lineage import BATCH_SEPARATOR, REPLAY_SUFFIX, Run, raw_lineage
from landfall.functions.text import decode
from landfall.ingest.columns import blocks_to_table
from landfall.operators.commits import filter_committed_rows
from landfall.operators.ordered import row_count, with_running
from landfall.runtime import checkpoint
from landfall.sources import job_files
from landfall.sources.blocks import (
    RECORDS_PER_BLOCK,
    Block,
    parse_in_python,
    explode_valid_records,
)
from landfall.sources.json_files import document_blocks, objects_to_blocks
from landfall.storage import Stores, locked, taking_turn

_FIRST_ELEMENT = re.compile(r"\s*\[[ \t\r\n]*(?=\{)", re.ASCII)
_NEXT_ELEMENT = re.compile(r"[ \t\r\n]*,[ \t\r\n]*(?=\{)")


def replay_json_lines(stores: Stores, job_id: str, run: Run | None = None) -> DataFrame:
    """Move a job's committed quarantine rows to its raw table if their only defect is a log prefix or trailing comma.

    The new rows derive their ids from the quarantined text and are written before the quarantine rows are
    deleted. Rerunning an interrupted replay therefore replaces them instead of creating duplicates.

    Returns:
        All quarantine rows considered, with a ``repaired`` flag. Use
        `landfall.sources.blocks.get_value_by_name` to read their values.
    """
    with taking_turn(stores.ledger), locked(stores.raw, stores.quarantine):
        quarantined = stores.quarantine.read().filter(
            col("_batch_id").startswith(job_id + BATCH_SEPARATOR)
        )
        # Give duplicate records distinct ids so that a heavily duplicated record can be spread across tasks.
        numbered = quarantined.withColumn("copy_no", monotonically_increasing_id())
        committed = filter_committed_rows(
            numbered, stores.ledger.read(), spread_by="copy_no"
        )
        parsed = checkpoint(
            parse_in_python(
                committed,
                array(_repair_json_line(col("_corrupt_record"))),
                document_blocks,
            )
        )
        repaired = parsed.filter("well_formed = 1")
        if not repaired.isEmpty():
            replayed = checkpoint(_build_replayed_rows(repaired, job_id, run or Run()))
            stores.raw.replace(
                replayed.select("_source_file_hash", "_source_row_uuid"), replayed
            )
            stores.quarantine.delete(
                repaired.select(
                    "_source_file_hash", "_batch_id", "_corrupt_record"
                ).distinct()
            )
    return parsed.selectExpr(
        "*", "well_formed = 1 as repaired", "get(rows, 0) as fields"
    )


def salvage_arrays(files: DataFrame, job: Job) -> DataFrame:
    """Recover the complete leading objects from the job's truncated or otherwise malformed JSON arrays.

    Returns:
        The output of `landfall.sources.blocks.explode_valid_records` with ``content_hash``, once per distinct content.
    """
    json_files = (
        job_files(files, [job])
        .filter("detected_format = 'json'")
        .select("content_hash", "content")
    )
    blocks = parse_in_python(json_files, decode(col("content")), _iter_salvaged_blocks)
    return explode_valid_records(blocks.dropDuplicates(["content_hash", "first_seq"]))


def _repair_json_line(text: Column) -> Column:
    """Strip any prefix before the first opening brace and a trailing comma before the final closing brace.

    A line without an opening brace becomes empty, so it is still malformed.
    """
    return regexp_replace(regexp_extract(text, r"(?s)\{.*", 0), r",\}\z", "}")


def _build_replayed_rows(repaired: DataFrame, job_id: str, run: Run) -> DataFrame:
    source_columns = [
        "_run_id",
        "_batch_id",
        "_ingestion_timestamp",
        "_source_file_name",
        "_corrupt_record",
    ]
    sort_columns = [*source_columns, "copy_no"]
    blocks = with_running(
        repaired.drop("first_seq"),
        ["_source_file_hash"],
        sort_columns,
        {"first_seq": row_count()},
    )
    blocks = blocks.withColumns(
        {
            "job_id": lit(job_id),
            "file_name": col("_source_file_name"),
            "content_hash": col("_source_file_hash"),
        }
    )
    row_id = sha2(to_json(struct("content_hash", "record_seq", *source_columns)), 256)
    return blocks_to_table(
        blocks, raw_lineage(replace(run, run_id=run.run_id + REPLAY_SUFFIX), row_id)
    )


def _iter_salvaged_blocks(text: str) -> Iterator[Block]:
    for objects in batched(
        _iter_leading_objects(replace_lone_surrogates(text)), RECORDS_PER_BLOCK
    ):
        yield from objects_to_blocks(objects)


def _iter_leading_objects(text: str) -> Iterator[dict]:
    decoder = make_decoder()
    element_match = _FIRST_ELEMENT.match(text)
    if not element_match or _is_valid_json(text, decoder):
        return
    while element_match:
        try:
            members, end = decoder.raw_decode(text, element_match.end())
            yield member_texts(members)
        except ValueError:
            return
        element_match = _NEXT_ELEMENT.match(text, end)


def _is_valid_json(text: str, decoder: json.JSONDecoder) -> bool:
    try:
        decoder.decode(text)
    except ValueError:
        return False
    return True
