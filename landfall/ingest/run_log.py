"""Log run events for dashboards and for repairs that need a run's final status."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from landfall.config import Job
from landfall.functions.lineage import Run
from landfall.functions.times import moment, utc_now
from landfall.ingest.recovery import Recovery
from landfall.operators.ordered import with_global_position
from landfall.storage import Table


class RunLog:
    """Writes numbered log lines for one run; a no-op if ``table`` is ``None``. Duplicate files share one line."""

    def __init__(self, table: Table | None, job: Job, run: Run):
        self.run = run
        self._table = table
        self._job = job
        self._opened_at = utc_now()
        self._next_line = 1

    def note_run(self, event: str, detail: str | None = None) -> None:
        """Log that the run has ``started``, ``finished`` or ``failed``."""
        if self._table is not None:
            self._append(
                self._table.spark.range(0, 1, 1, 1).toDF("position"),
                1,
                event,
                lit(None),
                detail,
            )

    @contextmanager
    def noting_failure(self) -> Iterator[None]:
        """Log a ``failed`` event if the block raises, then re-raise the exception."""
        try:
            yield
        except Exception as error:
            self.note_run("failed", f"{type(error).__name__}: {str(error).strip()}")
            raise

    def note_plan(
        self, contents: DataFrame, raw: Table, recovery: Recovery | None
    ) -> None:
        """Log already loaded files as ``skipped``, and pending files with existing rows in ``raw`` as ``recovered``.

        If ``recovery`` is ``None``, as when committed rows are also replaced, the whole table is scanned for those rows.
        """
        if self._table is None:
            return
        pending = contents.filter("not is_loaded")
        paths = recovery and recovery.places(
            pending.selectExpr("content_hash as _source_file_hash")
        )
        stored_hashes = (
            raw.read_columns(paths=paths)
            .selectExpr("_source_file_hash as content_hash")
            .distinct()
        )
        self.note_files("skipped", contents.filter("is_loaded"))
        self.note_files(
            "recovered", pending.join(stored_hashes, "content_hash", "left_semi")
        )

    def note_files(self, event: str, files: DataFrame) -> None:
        """Log one event per file."""
        if self._table is None:
            return
        numbered = with_global_position(files.select("uri", "file_name"), ["uri"])
        if line_count := numbered.count():
            self._append(
                numbered.hint("rebalance"), line_count, event, col("file_name"), None
            )

    def _append(
        self,
        numbered: DataFrame,
        line_count: int,
        event: str,
        file_name: Column,
        detail: str | None,
    ) -> None:
        lines = numbered.select(
            lit(self.run.run_id).alias("run_id"),
            (col("position") + self._next_line).cast("int").alias("line_no"),
            lit(self._job.job_id).alias("job_id"),
            moment(self.run.started_at + (utc_now() - self._opened_at)).alias(
                "logged_at"
            ),
            lit(event).alias("event"),
            file_name.cast("string").alias("file_name"),
            lit(detail).cast("string").alias("detail"),
        )
        self._table.append(lines)
        self._next_line += line_count
