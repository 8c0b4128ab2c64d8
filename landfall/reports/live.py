"""Registry of named reports over the live stores that jobs write to."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from landfall.config import JobError
from landfall.operators.union import union_all
from landfall.reports.ledger import get_latest_status
from landfall.reports.malformed import (
    compute_daily_corruption_rate,
    count_corruption_by_type,
)
from landfall.reports.runs import (
    find_failure_recoveries,
    summarise_runs,
    find_overlapping_runs,
)
from landfall.reports.volumes import (
    compute_batch_volumes,
    compute_file_volumes,
    summarise_tables,
    detect_volume_anomalies,
)
from landfall.storage import Stores


@dataclass(frozen=True)
class LiveLake:
    """Read access to the current state of multiple datasets' stores."""

    stores: Mapping[str, Stores]

    def raw_tables(self) -> dict[str, DataFrame]:
        """Read all raw tables, keyed by dataset."""
        return {dataset: stores.raw.read() for dataset, stores in self.stores.items()}

    def raw_lineage(self) -> dict[str, DataFrame]:
        """Read only the lineage columns of each raw table, which avoids inferring a schema from its files."""
        return {
            dataset: stores.raw.read_columns()
            for dataset, stores in self.stores.items()
        }

    def shared(self, store_name: str) -> DataFrame:
        """Union the ``ledger``, ``quarantine`` or ``run_log`` tables across datasets, reading each location once."""
        tables = [getattr(stores, store_name) for stores in self.stores.values()]
        if None in tables:
            raise JobError(
                f"this report needs the location of the {store_name.replace('_', ' ')}"
            )
        return union_all(
            table.read()
            for table in {table.location: table for table in tables}.values()
        )


REPORTS: dict[str, Callable[[LiveLake], DataFrame]] = {
    "tables": lambda lake: summarise_tables(lake.raw_tables()),
    "files": lambda lake: compute_file_volumes(lake.raw_lineage()),
    "batches": lambda lake: compute_batch_volumes(lake.raw_lineage()),
    "days": lambda lake: detect_volume_anomalies(lake.raw_lineage()),
    "corrupt": lambda lake: compute_daily_corruption_rate(
        lake.raw_lineage().values(), lake.shared("quarantine")
    ),
    "damage": lambda lake: count_corruption_by_type(lake.shared("quarantine")),
    "ledger": lambda lake: get_latest_status(lake.shared("ledger")),
    "runs": lambda lake: summarise_runs(lake.shared("run_log")),
    "overlaps": lambda lake: find_overlapping_runs(lake.shared("run_log")),
    "failures": lambda lake: find_failure_recoveries(lake.shared("run_log")),
}
