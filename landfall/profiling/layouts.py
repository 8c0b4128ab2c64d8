"""Profile source file schemas: CSV headers, JSON structure and schema drift."""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    col,
    count_distinct,
    explode,
    expr,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    pandas_udf,
    sort_array,
    when,
)

from landfall.config import Job
from landfall.functions.json_text import RawNumber, make_decoder, parse_records
from landfall.functions.text import column
from landfall.operators.union import union_all
from landfall.plans.contents import pending_files
from landfall.profiling.columns import unpivot_columns
from landfall.runtime import checkpoint
from landfall.schemas import source_columns
from landfall.sources import Landing, job_files
from landfall.sources.blocks import get_value_at, explode_valid_records
from landfall.sources.csv_files import get_header_fields
from landfall.sources.json_files import documents

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    RawNumber: "number",
    bool: "boolean",
    type(None): "null",
}


def profile_csv_headers(files: DataFrame, jobs: Sequence[Job]) -> DataFrame:
    """Return the distinct CSV headers for each job.

    ``relation`` is ``main`` for the most common header, ``reordered`` for other headers with the same set of
    column names, and ``different`` otherwise.
    """
    jobs = [job for job in jobs if job.csv_header]
    signatures = checkpoint(
        job_files(files, jobs)
        .where("detected_format = 'csv'")
        .withColumn("first_fields", get_header_fields(jobs))
        .groupBy("job_id", array_join("first_fields", "|").alias("signature"))
        .agg(
            F.count("*").alias("files"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
            F.min(sort_array(array_distinct("first_fields"))).alias("name_set"),
        )
    ).where("signature is not null")
    # One row per configured job, so it is safe to broadcast.
    main_headers = signatures.groupBy("job_id").agg(
        expr("min(struct(-files, signature, name_set)) as main")
    )
    relation = (
        when(expr("signature = main.signature"), "main")
        .when(expr("name_set = main.name_set"), "reordered")
        .otherwise("different")
    )
    return (
        signatures.join(broadcast(main_headers), "job_id")
        .withColumn("relation", relation)
        .drop("name_set", "main")
    )


def profile_json_structure(files: DataFrame, jobs: Sequence[Job]) -> DataFrame:
    """Count occurrences and distinct files (by content hash) for each job, JSON path and JSON type.

    Files are summarised map-side. Duplicate files produce identical summaries and are deduplicated afterwards,
    so only a few counts per file are shuffled instead of its content.
    """
    summarise_udf = pandas_udf(
        _summarise_paths,
        "array<struct<path string, json_type string, occurrences bigint>>",
    )
    group_keys = ["job_id", "path", "json_type"]
    return (
        job_files(files, jobs)
        .where("detected_format = 'json'")
        .select(
            "job_id",
            "content_hash",
            inline_outer(summarise_udf(documents(col("content"), jobs))),
        )
        .groupBy(*group_keys, "content_hash")
        .agg(F.max("occurrences").alias("occurrences"))
        .groupBy(*group_keys)
        .agg(F.sum("occurrences").alias("occurrences"), F.count("*").alias("files"))
        .where("occurrences > 0")
    )


def detect_schema_drift(
    landing: Landing, ledger: DataFrame, raw_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare each job's pending files with its raw table, marking columns as ``added``, ``absent`` or ``kept``."""

    def count_stored_values(job: Job) -> DataFrame:
        raw_df = raw_tables[job.dataset]
        column_names = source_columns(raw_df.columns)
        counts = unpivot_columns(
            column_names,
            [F.count(column(name)) for name in column_names],
            "stored_values",
        )
        return raw_df.agg(lit(job.job_id).alias("job_id"), counts)

    blocks = landing.read(checkpoint(pending_files(landing.inventory(), ledger)))
    # Records in a file usually populate the same columns, so aggregate before exploding.
    non_null_columns = F.filter(
        "columns", lambda name, index: isnotnull(get_value_at(index))
    )
    incoming_counts = (
        explode_valid_records(blocks)
        .groupBy(
            "job_id", "content_hash", "modified_at", non_null_columns.alias("filled")
        )
        .agg(F.count("*").alias("records"))
        .withColumn("column_name", explode("filled"))
        .groupBy("job_id", "column_name")
        .agg(
            F.sum("records").alias("incoming_values"),
            count_distinct("content_hash").alias("incoming_files"),
            F.min("modified_at").alias("first_arrival"),
        )
    )
    change = (
        when(isnull("stored_values"), "added")
        .when(isnull("incoming_values"), "absent")
        .otherwise("kept")
    )
    count_columns = ("stored_values", "incoming_values", "incoming_files")
    return (
        union_all(map(count_stored_values, landing.jobs))
        .join(incoming_counts, ["job_id", "column_name"], "full")
        .select(
            "job_id",
            "column_name",
            change.alias("change"),
            *count_columns,
            "first_arrival",
        )
        .fillna(0)
    )


def _summarise_paths(files: pd.Series) -> pd.Series:
    decoder = make_decoder()

    def summarise_file(json_texts: Sequence[str]) -> list[dict]:
        counts = _count_paths(
            [
                record
                for text in json_texts
                for record in parse_records(text, decoder) or ()
            ]
        )
        return [
            {"path": path, "json_type": json_type, "occurrences": count}
            for (path, json_type), count in counts.items()
        ]

    return files.map(summarise_file)


def _count_paths(records: list[dict]) -> Counter:
    """Count values by JSON path and type, processing all values at a path in one batch."""
    counts, stack = Counter(), [("$", records)]
    while stack:
        path, values = stack.pop()
        values_by_key, array_elements = defaultdict(list), []
        for value in values:
            if type(value) is dict:
                for key, field_value in value.items():
                    values_by_key[key].append(field_value)
            elif type(value) is list:
                array_elements += value
        counts.update(
            {
                (path, _JSON_TYPES[py_type]): count
                for py_type, count in Counter(map(type, values)).items()
            }
        )
        stack += [
            (f"{path}.{key}", field_values)
            for key, field_values in values_by_key.items()
        ]
        stack += [(f"{path}[]", array_elements)] if array_elements else []
    del counts["$", "object"]
    return counts
