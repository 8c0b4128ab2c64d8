"""Find uncommitted rows left by interrupted runs, without a full table scan on every load.

A run creates a marker file before writing to a table and removes it once its files are in the ledger. A marker
that still exists when the next run acquires the lock indicates a crash: only that run's date partition is
scanned, and its uncommitted hashes are recorded for cleanup when those files are next loaded.

A full table scan runs only once, and again after a ledger rewrite, which may have made files pending
again. Rows added later by external writers are not detected; `landfall.maintenance.repair` finds those.
"""

import hashlib
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from landfall.functions.lineage import Run
from landfall.operators.commits import get_loaded_hashes
from landfall.storage import Table
from landfall.storage.table import DeleteCounts

_HASH_COLUMN = "_source_file_hash"


class Recovery:
    """Tracks uncommitted rows in one ``table``. Create it after acquiring the ledger lock, before any job writes."""

    def __init__(self, table: Table, ledger: Table):
        self._table = table
        self._ledger = ledger
        self._files = ledger.files
        state_key = hashlib.sha256(
            json.dumps([table.location, ledger.last_rewrite()]).encode()
        ).hexdigest()[:32]
        self._folder = f"{ledger.location}/_recovery/{state_key}"
        self._leftovers = Table(
            ledger.spark,
            f"{self._folder}/leftovers",
            f"{_HASH_COLUMN} string, partition string",
        )
        self._crashed = self._files.visible_names(f"{self._folder}/open")
        self._ledger_was_empty = not ledger.has_data()

    @contextmanager
    def writing(self, run: Run) -> Iterator[None]:
        """Create an in-progress marker that is removed only if the block, including its ledger write, succeeds."""
        marker_path = f"{self._folder}/open/{uuid.uuid4().hex}"
        self._files.publish_text(
            marker_path,
            json.dumps({"run_id": run.run_id, "date": run.ingestion_date.isoformat()}),
        )
        yield
        self._files.remove_own(marker_path)

    def places(self, hashes: DataFrame) -> list[str]:
        """Return the folders that may contain rows for the given uncommitted ``hashes``."""
        with self._table.locked():
            self._survey()
            if not self._leftovers.has_data():
                return []
            partitions = (
                self._leftovers.read()
                .join(hashes, _HASH_COLUMN, "left_semi")
                .select("partition")
                .distinct()
                .collect()
            )
        if self._table.partition_by:
            return self._table.partition_folders(
                *sorted(value for (value,) in partitions)
            )
        return [self._table.location] if partitions else []

    def purge(self, hashes: DataFrame) -> DeleteCounts:
        """Delete the rows for the given uncommitted ``hashes``."""
        return self._table.delete(hashes, self.places(hashes))

    def _survey(self) -> None:
        table = self._table
        fs = self._files
        full_scan_marker = f"{self._folder}/searched"
        stale_marker_names = self._crashed & fs.visible_names(f"{self._folder}/open")
        if self._ledger_was_empty or not fs.exists(full_scan_marker):
            if table.has_data():
                self._remember(table.read_columns())
            fs.write_text(full_scan_marker, "")
            self._ledger_was_empty = False
        elif stale_marker_names:
            markers = [
                json.loads(fs.read_text(f"{self._folder}/open/{name}"))
                for name in stale_marker_names
            ]
            partition_paths = (
                table.partition_folders(*{marker["date"] for marker in markers})
                if table.partition_by
                else None
            )
            run_ids = [marker["run_id"] for marker in markers]
            self._remember(
                table.read_columns(paths=partition_paths).filter(
                    col("_run_id").isin(run_ids)
                )
            )
        for name in stale_marker_names:
            fs.make_folder(f"{self._folder}/closed")
            fs.move(
                f"{self._folder}/open/{name}",
                f"{self._folder}/closed/{uuid.uuid4().hex}",
            )

    def _remember(self, rows: DataFrame) -> None:
        stored_hashes = rows.selectExpr(
            _HASH_COLUMN, f"string({self._table.partition_by or 'null'}) as partition"
        ).distinct()
        self._leftovers.append(
            stored_hashes.join(
                get_loaded_hashes(self._ledger.read(), _HASH_COLUMN),
                _HASH_COLUMN,
                "left_anti",
            )
        )
