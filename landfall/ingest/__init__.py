"""Load landing files into raw tables, with quarantine, a file ledger and crash recovery."""

from landfall.functions.lineage import Run
from landfall.ingest.loader import RunStats, load_job

__all__ = ["Run", "RunStats", "load_job"]
