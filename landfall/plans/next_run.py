"""Dry-run planning: report the action each job's next run would take for each file."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, when

from landfall.config import Job
from landfall.functions.jobs import per_job
from landfall.operators.joins import lookup_join
from landfall.operators.union import select_lineage
from landfall.plans.contents import deduplicate_by_content
from landfall.runtime import checkpoint


def plan_next_run(
    inventory: DataFrame,
    jobs: Sequence[Job],
    ledger: DataFrame,
    raw_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Return each file's ``action`` and the number of ``stale_rows`` that a recovery would delete.

    Jobs are evaluated independently. The action is ``skip`` for loaded content, ``duplicate`` if another copy
    was selected, ``recover`` if a crashed run left its rows in the job's raw table, and ``load`` otherwise.
    """
    inventory = checkpoint(inventory)
    stored_counts = (
        select_lineage(raw_tables)
        .groupBy("dataset", expr("_source_file_hash as content_hash"))
        .count()
    )
    load_status = (
        deduplicate_by_content(inventory, ledger)
        .withColumn("dataset", per_job(jobs, lambda job: job.dataset))
        .join(stored_counts, ["dataset", "content_hash"], "left")
        .selectExpr(
            "job_id",
            "content_hash",
            "is_loaded",
            "uri as chosen_uri",
            "count as stored_rows",
        )
    )
    action = (
        when(col("is_loaded"), "skip")
        .when(expr("uri != chosen_uri"), "duplicate")
        .when(isnotnull("stored_rows"), "recover")
        .otherwise("load")
    )
    return (
        lookup_join(
            inventory, load_status, ["job_id", "content_hash"], "inner", spread_by="uri"
        )
        .withColumn("action", action)
        .selectExpr(
            "job_id",
            "uri",
            "content_hash",
            "action",
            "if(action = 'recover', stored_rows, 0) as stale_rows",
        )
    )
