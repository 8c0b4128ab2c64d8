"""Inspect landing storage before ingestion: list files, match them to jobs and check that they are readable."""
