"""Screen files against a Bloom filter of the ledger, so that only likely duplicates need an exact check."""

from pyspark.sql import DataFrame

from landfall.operators.bloom import build_filter, with_might_contain
from landfall.operators.commits import get_loaded_hashes
from landfall.runtime import checkpoint
from landfall.sources import describe_files
from landfall.storage import Table


def store_ledger_summary(ledger: DataFrame, bloom_table: Table) -> None:
    """Write a Bloom filter of the loaded hashes to a table with schema `landfall.operators.bloom.FILTER_SCHEMA`."""
    bloom_table.overwrite(build_filter(get_loaded_hashes(ledger), "content_hash"))


def screen_files(files: DataFrame, bloom_table: Table) -> DataFrame:
    """Return each file's hash with a ``maybe_loaded`` flag.

    False positives are rare, and there are no false negatives as of when the filter was built.
    """
    file_hashes = checkpoint(describe_files(files).select("uri", "content_hash"))
    return with_might_contain(
        file_hashes, "content_hash", bloom_table.read(), "maybe_loaded", spread_by="uri"
    )
