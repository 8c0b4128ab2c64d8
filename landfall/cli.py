"""Run, preview, check and maintain the jobs of a job file."""

import argparse
import json
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict
from datetime import date
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from landfall.audit.completeness import reconcile
from landfall.config import Job, JobError, read_job_file, select_jobs
from landfall.ingest import run_jobs
from landfall.maintenance.compaction import compact_date_partitions
from landfall.maintenance.ledger import deduplicate_ledger
from landfall.maintenance.repair import keep_latest_loads, purge_uncommitted
from landfall.maintenance.rescue import replay_json_lines
from landfall.maintenance.retention import archive_dates
from landfall.operators.chunks import split_csv_file
from landfall.plans.next_run import plan_next_run
from landfall.reports.live import REPORTS, LiveLake
from landfall.runtime import build_session
from landfall.sources import FolderLanding
from landfall.storage import Stores, raw_table

Options = argparse.Namespace
Command = Callable[[Options], Iterator[dict]]


def main(arguments: Sequence[str] | None = None) -> int:
    """Carry out one command and print its results as lines of JSON. Faulty settings give the exit code 2."""
    options = _build_parser().parse_args(arguments)
    try:
        for result in options.command(options):
            print(json.dumps(result), flush=True)
    except (JobError, FileNotFoundError, FileExistsError) as error:
        print(f"landfall: {error}", file=sys.stderr)
        return 2
    return 0


def _for_each_job(
    action: Callable[[SparkSession, Job, Stores, Options], dict],
) -> Command:
    @wraps(action)
    def command(options: Options) -> Iterator[dict]:
        jobs = select_jobs(read_job_file(options.config), options.job_id)
        spark = build_session()
        for job, stores in [
            (job, Stores.of(spark, job, **_get_store_locations(options)))
            for job in jobs
        ]:
            yield {"job_id": job.job_id} | action(spark, job, stores, options)

    return command


def _run(options: Options) -> Iterator[dict]:
    """Load the files that are not loaded yet."""
    jobs = select_jobs(read_job_file(options.config), options.job_id)
    results = run_jobs(
        build_session(),
        jobs,
        options.job_id,
        force=options.force,
        **_get_store_locations(options),
    )
    for job_id, stats in results.items():
        yield {"job_id": job_id} | asdict(stats)


@_for_each_job
def _plan(spark: SparkSession, job: Job, stores: Stores, options: Options) -> dict:
    """Count what a run would do with the files, without loading any."""
    inventory = FolderLanding(spark, [job], stores.catalog).inventory()
    plan = plan_next_run(
        inventory, [job], stores.ledger.read(), {job.dataset: stores.raw.read_columns()}
    )
    return _count_by(plan, "action")


@_for_each_job
def _check(spark: SparkSession, job: Job, stores: Stores, options: Options) -> dict:
    """Count the loaded files again and tell how many agree with their stored rows."""
    landing = FolderLanding(spark, [job], stores.catalog)
    raw_tables = {job.dataset: stores.raw.read_columns()}
    return _count_by(
        reconcile(landing, stores.ledger.read(), raw_tables, stores.quarantine.read()),
        "verdict",
    )


@_for_each_job
def _repair(spark: SparkSession, job: Job, stores: Stores, options: Options) -> dict:
    """Delete the rows of crashed runs and of double loads."""
    return {
        "uncommitted": asdict(purge_uncommitted(stores)),
        "double_loads": asdict(keep_latest_loads(stores)),
    }


@_for_each_job
def _replay(spark: SparkSession, job: Job, stores: Stores, options: Options) -> dict:
    """Move quarantined JSON lines that can be mended into the raw table."""
    return {
        "rows_moved": replay_json_lines(stores, job.job_id).filter("repaired").count()
    }


@_for_each_job
def _compact(spark: SparkSession, job: Job, stores: Stores, options: Options) -> dict:
    """Merge the small files of the raw table and shrink the ledger."""
    deduplicate_ledger(stores.ledger)
    return {"files_merged": compact_date_partitions(stores.raw)}


@_for_each_job
def _expire(spark: SparkSession, job: Job, stores: Stores, options: Options) -> dict:
    """Move old dates of the raw table to <archive>/<dataset>."""
    archive = raw_table(spark, f"{options.archive}/{job.dataset}")
    return {
        "dates_archived": [
            day.isoformat()
            for day in archive_dates(stores.raw, archive, options.keep_from)
        ]
    }


def _report(options: Options) -> Iterator[dict]:
    """Show the start of a dashboard table on the jobs' stores, or write all of it."""
    jobs = select_jobs(read_job_file(options.config), options.job_id)
    spark = build_session()
    lake = LiveLake(
        {
            job.dataset: Stores.of(spark, job, **_get_store_locations(options))
            for job in jobs
        }
    )
    report = REPORTS[options.name](lake)
    if options.output:
        report.write.parquet(options.output)
        yield {"report": options.name, "output": options.output}
    else:
        report.show(truncate=False)


def _split(options: Options) -> Iterator[dict]:
    """Split a CSV file into contiguous chunks that each have its header."""
    yield {
        "chunks": split_csv_file(
            build_session(),
            options.input,
            options.output,
            options.chunks,
            options.multiline,
        )
    }


def _count_by(frame: DataFrame, column: str) -> dict[str, int]:
    return dict(sorted(frame.groupBy(column).count().collect()))


def _get_store_locations(options: Options) -> dict[str, str | None]:
    return {
        f"{store}_location": getattr(options, store)
        for store in ("ledger", "quarantine", "run_log", "catalog")
    }


def _build_parser() -> argparse.ArgumentParser:
    on_jobs = argparse.ArgumentParser(add_help=False)
    on_jobs.add_argument(
        "--config", required=True, help="YAML or JSON file with the list of jobs"
    )
    on_jobs.add_argument(
        "--job-id",
        action="append",
        help="a job to work on; may be repeated (default: all)",
    )
    on_jobs.add_argument(
        "--ledger",
        "--watermark",
        help="ledger folder (default: 'watermark' beside the raw table)",
    )
    on_jobs.add_argument(
        "--quarantine",
        help="quarantine folder (default: 'bronze_corrupt' beside the raw table)",
    )
    on_jobs.add_argument("--run-log", help="folder of the run log (default: keep none)")
    on_jobs.add_argument(
        "--catalog",
        help="folder of file hashes (default: 'landing_catalog' beside the raw table)",
    )

    parser = argparse.ArgumentParser(prog="landfall", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(
        command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.lstrip("_"), parents=parents, help=command.__doc__
        )
        added.set_defaults(command=command)
        return added

    add(_run, on_jobs).add_argument(
        "--force", action="store_true", help="reload all files despite the ledger"
    )
    for command in (_plan, _check, _repair, _replay, _compact):
        add(command, on_jobs)
    expire = add(_expire, on_jobs)
    expire.add_argument("--archive", required=True, help="folder of the archive tables")
    expire.add_argument(
        "--keep-from", required=True, type=date.fromisoformat, help="first date to keep"
    )
    report = add(_report, on_jobs)
    report.add_argument("name", choices=REPORTS)
    report.add_argument(
        "--output", help="a new folder for the whole report, as Parquet"
    )
    split = add(_split)
    split.add_argument("--input", required=True, help="the CSV file, with a header")
    split.add_argument("--output", required=True, help="folder for the chunks")
    split.add_argument(
        "--chunks", type=int, default=5, help="how many chunks to make (default: 5)"
    )
    split.add_argument(
        "--multiline", action="store_true", help="quoted values may span lines"
    )
    return parser
