"""In-place repair and cleanup of stored tables. Every job is safe to interrupt at any point and rerun."""
