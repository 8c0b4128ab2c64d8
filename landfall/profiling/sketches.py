"""Approximate profiling with bounded-size sketches, in a single scan and without shuffling raw values.

Each scan task produces a partial sketch. A single task cannot merge the output of a million tasks, so
the sketches are first pre-aggregated into `MERGE_BUCKETS` buckets.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    spark_partition_id,
    trunc,
    when,
    xxhash64,
)

from landfall.functions.text import column
from landfall.operators.union import transform_datasets
from landfall.profiling.columns import unpivot_columns
from landfall.schemas import source_columns

SKETCH_SCHEMA = "dataset string, month string, column_name string, sketch binary"

# 2^14 HyperLogLog registers take 16 kB and give a standard error of 0.8%.
HLL_PRECISION = 14

# This many counters keeps the error of a frequent-items sketch below 0.35% of the row count.
TRACKED_VALUES = 750

MERGE_BUCKETS = 1_000


def build_monthly_sketches(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build one HyperLogLog sketch per source column and ingestion month, with schema `SKETCH_SCHEMA`."""

    def hll_sketch(value: Column) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        return hll_sketch_agg(when(isnotnull(value), xxhash64(value)), HLL_PRECISION)

    def build_partial_sketches(raw_df: DataFrame) -> DataFrame:
        column_names = source_columns(raw_df.columns)
        by_month = raw_df.groupBy(
            trunc("_ingestion_date", "month").alias("first_day"), _get_merge_bucket()
        )
        return by_month.agg(
            unpivot_columns(
                column_names,
                [hll_sketch(column(name)) for name in column_names],
                "sketch",
            )
        )

    return (
        transform_datasets(raw_tables, build_partial_sketches)
        .groupBy("dataset", expr("left(string(first_day), 7) as month"), "column_name")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per column and ``period``: each month, plus ``all`` from the merged monthly sketches."""
    return (
        sketches.withColumn("period", expr("explode(array(month, 'all'))"))
        .groupBy("dataset", "column_name", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"))
    )


def find_frequent_values(
    raw_tables: Mapping[str, DataFrame], min_support: float = 0.015
) -> DataFrame:
    """Find source column values and file hashes whose estimated fraction of rows is at least ``min_support``."""

    def build_partial_sketches(raw_df: DataFrame) -> DataFrame:
        column_names = [*source_columns(raw_df.columns), "_source_file_hash"]
        sketches = [
            call_function("approx_top_k_accumulate", column(name), lit(TRACKED_VALUES))
            for name in column_names
        ]
        return raw_df.groupBy(_get_merge_bucket()).agg(
            count("*").alias("lane_rows"),
            unpivot_columns(column_names, sketches, "sketch"),
        )

    merged_sketch = expr(f"approx_top_k_combine(sketch, {TRACKED_VALUES})")
    return (
        transform_datasets(raw_tables, build_partial_sketches)
        .groupBy("dataset", "column_name")
        .agg(F.sum("lane_rows").alias("table_rows"), merged_sketch.alias("sketch"))
        .selectExpr(
            "*",
            f"inline(approx_top_k_estimate(sketch, {TRACKED_VALUES})) as (value, approx_rows)",
        )
        .filter(f"value is not null and approx_rows >= {min_support} * table_rows")
        .drop("table_rows", "sketch")
    )


def _get_merge_bucket() -> Column:
    return (spark_partition_id() % MERGE_BUCKETS).alias("lane")
