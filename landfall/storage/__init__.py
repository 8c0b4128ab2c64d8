"""Plain Parquet tables that support appends and crash-safe rewrites."""

from landfall.storage.stores import (
    Stores,
    catalog_table,
    ledger_table,
    quarantine_table,
    raw_table,
    run_log_table,
    taking_turn,
)
from landfall.storage.table import Table, locked

__all__ = [
    "Stores",
    "Table",
    "catalog_table",
    "ledger_table",
    "locked",
    "quarantine_table",
    "raw_table",
    "run_log_table",
    "taking_turn",
]
