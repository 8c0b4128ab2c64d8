"""Summarise the backlog of pending files and split it into runs of bounded size."""

import json
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, from_json, get, lit, size

from landfall.config import Job
from landfall.plans.contents import deduplicate_by_content, build_pending_queue
from landfall.runtime import checkpoint


class _QueueOffset(NamedTuple):
    """The number of files and bytes before a split point in a job's queue."""

    files: int
    size_bytes: int


def summarise_backlog(
    inventory: DataFrame, jobs: Sequence[Job], ledger: DataFrame, run_log: DataFrame
) -> DataFrame:
    """Report each job's backlog size, oldest pending time, and how many pending files predate its last finish."""
    last_runs = (
        run_log.filter("event = 'finished'")
        .groupBy("job_id")
        .agg(F.max("logged_at").alias("last_finished_at"))
    )
    job_ids = lit([job.job_id for job in jobs]).cast("array<string>")
    # One row per configured job, so it is safe to broadcast.
    all_jobs = (
        inventory.sparkSession.tvf.explode(job_ids)
        .toDF("job_id")
        .join(last_runs, "job_id", "left")
    )
    backlog_stats = (
        deduplicate_by_content(inventory, ledger)
        .join(broadcast(all_jobs), "job_id")
        .groupBy("job_id")
        .agg(
            expr("sum(copies) as files_found"),
            expr("count_if(not is_loaded) as pending_files"),
            expr("sum(size_bytes) filter (where not is_loaded) as pending_bytes"),
            expr("min(modified_at) filter (where not is_loaded) as oldest_pending_at"),
            expr(
                "count_if(not is_loaded and modified_at < last_finished_at) as missed_files"
            ),
        )
    )
    timestamp_cols = ("oldest_pending_at", "last_finished_at")
    return (
        all_jobs.join(backlog_stats, "job_id", "left")
        .fillna(0)
        .select(
            "job_id",
            "files_found",
            "pending_files",
            "pending_bytes",
            *timestamp_cols,
            "missed_files",
        )
    )


def split_backlog(pending: DataFrame, target_runs: int = 10) -> DataFrame:
    """Assign each pending file the ``round_no`` of the run that should load it, oldest files first.

    A run's budget is its job's pending bytes divided by ``target_runs``. Each run takes one file regardless
    of size, then as many more as fit. Any two consecutive runs together exceed the budget, so a job needs
    at most ``2 * target_runs`` runs, regardless of its file count.
    """
    queue = build_pending_queue(
        checkpoint(pending.select("job_id", "uri", "modified_at", "size_bytes"))
    )
    splits = _find_split_offsets(queue, target_runs)
    file_offsets = _lookup_by_job(
        {
            job_id: [offset.files for offset in offsets]
            for job_id, offsets in splits.items()
        }
    )
    byte_offsets = _lookup_by_job(
        {
            job_id: [offset.size_bytes for offset in offsets]
            for job_id, offsets in splits.items()
        }
    )
    round_no = size(
        F.filter(file_offsets, lambda offset: offset <= col("files_before"))
    )
    return queue.withColumn("round_no", round_no).select(
        "job_id",
        "uri",
        "size_bytes",
        "round_no",
        (get(byte_offsets, "round_no") - get(byte_offsets, col("round_no") - 1)).alias(
            "round_bytes"
        ),
    )


def _find_split_offsets(
    queue: DataFrame, target_runs: int
) -> dict[str, list[_QueueOffset]]:
    """Find the offsets that split each job's queue into runs.

    Each offset depends on the previous one, so each iteration finds the next offset for all jobs in one aggregation.
    """
    ends = _get_end_offsets(queue)
    budgets = {
        job_id: -(-end.size_bytes // target_runs) for job_id, end in ends.items()
    }
    splits = defaultdict(lambda: [_QueueOffset(0, 0)])
    while starts := {
        job_id: splits[job_id][-1]
        for job_id, end in ends.items()
        if splits[job_id][-1] != end
    }:
        bounds = _lookup_by_job(
            {
                job_id: [start.files, start.size_bytes + budgets[job_id]]
                for job_id, start in starts.items()
            }
        )
        assigned = queue.filter(
            (col("files_before") == bounds[0])
            | (expr("bytes_before + size_bytes") <= bounds[1])
        )
        for job_id, offset in _get_end_offsets(assigned).items():
            splits[job_id].append(offset)
    return splits


def _get_end_offsets(queue: DataFrame) -> dict[str, _QueueOffset]:
    """Return the offset just past each job's last file in ``queue``."""
    end_offsets = queue.groupBy("job_id").agg(
        expr("max(files_before) + 1"), expr("max(bytes_before + size_bytes)")
    )
    return {job_id: _QueueOffset(*offset) for job_id, *offset in end_offsets.collect()}


def _lookup_by_job(values_by_job: dict[str, list[int]]) -> Column:
    """Look up the values for each row's ``job_id``, returning null if the job is missing."""
    return from_json(lit(json.dumps(values_by_job)), "map<string, array<bigint>>")[
        col("job_id")
    ]
