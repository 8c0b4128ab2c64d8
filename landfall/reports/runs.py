"""Reports on the run log. Log lines may have been shipped twice, so duplicates are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct, substring_index

from landfall.operators.ordered import NearestNonNull, RunningSum, with_running
from landfall.runtime import checkpoint

FILE_EVENTS = ("loaded", "skipped", "recovered")


def summarise_runs(run_log: DataFrame) -> DataFrame:
    """Return each run's time span, file counts by event and outcome: ``failed``, ``finished`` or ``unfinished``."""
    outcome = expr(
        "case when bool_or(event = 'failed') then 'failed' "
        "when bool_or(event = 'finished') then 'finished' else 'unfinished' end"
    )
    file_counts = [
        count_if(col("event") == event).alias(f"files_{event}") for event in FILE_EVENTS
    ]
    deduplicated_df = run_log.select(
        "run_id", "line_no", "job_id", "logged_at", "event"
    ).distinct()
    return deduplicated_df.groupBy("run_id").agg(
        F.min("job_id").alias("job_id"),
        F.min("logged_at").alias("started_at"),
        F.max("logged_at").alias("ended_at"),
        *file_counts,
        outcome.alias("outcome"),
    )


def find_overlapping_runs(run_log: DataFrame) -> DataFrame:
    """Return the runs that overlap in time with ``other_runs`` of the same job, which causes duplicate loads.

    To avoid a self-join, a run's overlaps are counted as the runs started by its end minus those ended before its start.
    """
    spans_df = run_log.groupBy("run_id").agg(
        F.min("job_id").alias("job_id"),
        F.min("logged_at").alias("started_at"),
        F.max("logged_at").alias("ended_at"),
    )
    timeline_df = with_running(
        checkpoint(spans_df).selectExpr(
            "*", "stack(2, started_at, 0, ended_at, 1) as (moment, is_end)"
        ),
        ["job_id"],
        ["moment", "is_end", "run_id"],
        {"starts": RunningSum(expr("1 - is_end")), "ends": RunningSum(col("is_end"))},
    )
    overlap_count = expr("sum(if(is_end = 1, starts, -ends)) - 1 as other_runs")
    return (
        timeline_df.groupBy(*spans_df.columns)
        .agg(overlap_count)
        .filter("other_runs > 0")
    )


def find_failure_recoveries(run_log: DataFrame) -> DataFrame:
    """For each failure, find when its job next finished and when the job next loaded the failed file.

    To avoid joining failures to all later log lines, each failure is added to two timelines: its job's
    ``finished`` events and its file's ``loaded`` events. The next timestamp is then taken from each.
    """
    failure_fields = [
        "run_id",
        "line_no",
        "file_name",
        substring_index("detail", "\n", 1).alias("reason"),
    ]
    failures_df = (
        run_log.filter("event = 'failed'")
        .select("job_id", "logged_at", struct(*failure_fields).alias("failure"))
        .distinct()
        .selectExpr(
            "*",
            "stack(2, 'finished', '', 'loaded', failure.file_name) as (event, subject)",
        )
    )
    successes_df = run_log.filter(
        "event = 'finished' or event = 'loaded' and file_name is not null"
    ).selectExpr(
        "job_id", "logged_at", "event", "if(event = 'loaded', file_name, '') as subject"
    )
    # On equal timestamps, a failure sorts after the success events because their `failure` is null.
    timelines_df = with_running(
        failures_df.unionByName(successes_df, allowMissingColumns=True),
        ["job_id", "event", "subject"],
        ["logged_at", "failure"],
        {
            "next_at": NearestNonNull(
                expr("if(failure is null, logged_at, null)"), later=True
            )
        },
    )
    return (
        timelines_df.filter("failure is not null")
        .selectExpr("failure.*", "job_id", "logged_at as failed_at", "event", "next_at")
        .groupBy("run_id", "line_no", "job_id", "file_name", "failed_at", "reason")
        .agg(
            expr("max(next_at) filter (where event = 'finished') as next_finished_at"),
            expr("max(next_at) filter (where event = 'loaded') as reloaded_at"),
        )
    )
