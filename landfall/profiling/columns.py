"""Exact profiles of the source columns of raw tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    length,
    lit,
    stack,
    trim,
    when,
)

from landfall.functions.text import column, fully_matches
from landfall.operators.union import transform_datasets
from landfall.schemas import source_columns


def unpivot_columns(
    names: Sequence[str], values: Sequence[Column], value_name: str
) -> Column:
    """Return a generator expression that unpivots ``values`` into rows of ``column_name`` and ``value_name``."""
    stack_args = [
        arg for name, value in zip(names, values) for arg in (lit(name), value)
    ]
    return stack(lit(len(names)), *stack_args).alias("column_name", value_name)


def profile_columns(
    raw_tables: Mapping[str, DataFrame], min_match_percent: int = 95
) -> DataFrame:
    """Compute null, blank, distinct and numeric value counts and the maximum length of every source column.

    ``suggested_type`` is ``integer`` or ``decimal`` if at least ``min_match_percent`` of the non-blank values
    parse as that type, otherwise ``string``. Patterns are evaluated once per distinct value, not once per row.
    """

    def unpivot_with_counts(df: DataFrame) -> DataFrame:
        names = source_columns(df.columns)
        # A null placeholder with a count of zero keeps every column in the profile, even if the table is empty.
        nulls = unpivot_columns(names, [lit(None)] * len(names), "value")
        placeholders = df.sparkSession.range(1, numPartitions=1).select(nulls, lit(0))
        values = df.select(
            unpivot_columns(names, [column(name) for name in names], "value"),
            lit(1).alias("uses"),
        )
        return values.union(placeholders)

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("uses")).otherwise(0))

    trimmed = trim("value")
    suggested_type = expr(f"""case when filled = 0 then 'string'
                 when 100 * integer_values >= {min_match_percent} * filled then 'integer'
                 when 100 * (integer_values + decimal_values) >= {min_match_percent} * filled then 'decimal'
                 else 'string' end""")
    return (
        transform_datasets(raw_tables, unpivot_with_counts)
        .groupBy("dataset", "column_name", "value")
        .agg(F.sum("uses").alias("uses"))
        .groupBy("dataset", "column_name")
        .agg(
            count_where(isnull("value")).alias("null_values"),
            count("value").alias("distinct_values"),
            F.max(length("value")).cast("bigint").alias("max_length"),
            count_where(trimmed == "").alias("blank_values"),
            count_where(fully_matches(trimmed, "-?[0-9]+")).alias("integer_values"),
            count_where(fully_matches(trimmed, r"-?[0-9]+\.[0-9]+")).alias(
                "decimal_values"
            ),
            count_where(trimmed != "").alias("filled"),
        )
        .withColumn("suggested_type", suggested_type)
        .drop("filled")
    )
