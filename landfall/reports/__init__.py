"""Dashboard metrics for the raw tables, quarantine, ledger and run log."""
