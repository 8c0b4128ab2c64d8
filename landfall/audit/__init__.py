"""Audit stored rows against their lineage columns, the ledger and their source files."""
