"""Read stored Parquet files with Spark's native reader, using one scan per distinct footer schema."""

import hashlib
from collections import defaultdict
from collections.abc import Iterable
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import types
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from landfall.functions.files import decode_file_uri
from landfall.functions.plain_text import plain_text_columns
from landfall.operators.union import union_all
from landfall.runtime import run_concurrently
from landfall.sources.blocks import as_blocks
from landfall.sources.groups import FileGroup
from landfall.sources.pieces import with_file_result
from landfall.storage.filesystem import scan_files

# Each scan grows the query plan. Schemas beyond this limit fall back to the Arrow reader, which handles mixed schemas.
MAX_SCANS = 64

_PRIMITIVE_TYPES = {pa.bool_(), pa.float32(), pa.float64(), pa.date32()}
_PRIMITIVE_TYPES |= {pa.string(), pa.large_string(), pa.binary(), pa.large_binary()}


def scan_by_schema(group: FileGroup) -> tuple[DataFrame | None, DataFrame | None]:
    """Return one block per row of the files Spark can scan, and a listing of the remaining files.

    Either result is ``None`` if it covers no files.
    """
    spark = group.listing.sparkSession
    uris_by_schema = defaultdict(set)
    for uri, schema_hash in (
        with_file_result(group.dealt, "layout", "string", _hash_schema)
        .select("uri", "layout")
        .collect()
    ):
        uris_by_schema[schema_hash].add(uri)
    unsupported_uris = uris_by_schema.pop(None, set())
    uri_groups = sorted(map(sorted, uris_by_schema.values()), key=len, reverse=True)
    blocks_df = fallback_files_df = None
    if uri_groups:
        scan_dfs = run_concurrently(
            spark, [partial(_scan, spark, uris) for uris in uri_groups[:MAX_SCANS]]
        )
        blocks_df = as_blocks(
            group.described(union_all(scan_dfs), spread_by="first_seq")
        )
    if fallback_uris := unsupported_uris.union(*uri_groups[MAX_SCANS:]):
        fallback_files_df = group.listing.join(
            spark.createDataFrame(pa.table({"uri": list(fallback_uris)})),
            "uri",
            "left_semi",
        )
    return blocks_df, fallback_files_df


def _scan(spark: SparkSession, uris: list[str]) -> DataFrame:
    """Scan files that share a schema.

    Column names are a literal, so Spark can prune the values when a query needs only names or counts.
    """
    scan_df = scan_files(spark, uris, "parquet", mergeSchema=False)
    metadata = scan_df.metadataColumn("_metadata")
    return scan_df.select(
        decode_file_uri(metadata["file_path"]).alias("uri"),
        metadata["row_index"].alias("first_seq"),
        array(array(*plain_text_columns(scan_df))).alias("rows"),
        lit(scan_df.columns).alias("columns"),
        array().cast("array<string>").alias("corrupt_records"),
    )


def _hash_schema(file: pa.NativeFile, row: dict) -> str | None:
    """Hash the file's schema, or return ``None`` if it has types Spark does not support or ambiguous field names."""
    parquet_file = pq.ParquetFile(file, coerce_int96_timestamp_unit="us")
    if not _are_readable(parquet_file.schema_arrow):
        return None
    leaf_columns = [
        (leaf.path, leaf.physical_type, str(leaf.logical_type))
        for leaf in parquet_file.schema
    ]
    fields = [(field.name, str(field.type)) for field in parquet_file.schema_arrow]
    return hashlib.sha256(repr((leaf_columns, fields)).encode()).hexdigest()


def _are_readable(fields: Iterable[pa.Field]) -> bool:
    names = [field.name.lower() for field in fields]
    return 0 < len(names) == len(set(names) - {""}) and all(
        _is_readable(field.type) for field in fields
    )


def _is_readable(data_type: pa.DataType) -> bool:
    if types.is_struct(data_type):
        return _are_readable(data_type)
    if types.is_map(data_type):
        return (
            types.is_string(data_type.key_type) or types.is_integer(data_type.key_type)
        ) and _is_readable(data_type.item_type)
    if (
        types.is_list(data_type)
        or types.is_large_list(data_type)
        or types.is_dictionary(data_type)
    ):
        return _is_readable(data_type.value_type)
    if types.is_timestamp(data_type):
        return data_type.unit != "ns"
    return (
        data_type in _PRIMITIVE_TYPES
        or types.is_integer(data_type)
        or types.is_decimal128(data_type)
    )
