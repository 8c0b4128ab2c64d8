"""Structured Streaming versions of the loader and its dashboards.

Each function takes streaming DataFrames and returns a ``DataStreamWriter``; the caller sets the trigger
and checkpoint location and starts the query. No watermarks are used, so late data is never dropped, and
every sink is idempotent when a micro-batch is replayed after a restart.

Spark's file source detects only new files. A stream that reads a raw table or the quarantine therefore
receives rows again when a repair or compaction rewrites them, and never sees deletes.
"""
