"""Helpers for unioning DataFrames."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from landfall.schemas import LINEAGE_COLUMNS


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def transform_datasets(
    raw_tables: Mapping[str, DataFrame], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each raw table and union the results, with a leading ``dataset`` column."""
    return union_all(
        transform(df).select(lit(name).alias("dataset"), "*")
        for name, df in raw_tables.items()
    )


def select_lineage(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Select ``dataset`` and the lineage columns from all raw tables."""
    return transform_datasets(raw_tables, lambda df: df.select(*LINEAGE_COLUMNS))
