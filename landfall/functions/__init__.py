"""Column expressions for files, text, CSV, JSON, timestamps and lineage."""
