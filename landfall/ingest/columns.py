"""Map record blocks, each with its own column names, onto a single table schema."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, expr, get, size, transform, when

from landfall.schemas import LINEAGE_COLUMNS
from landfall.sources.blocks import (
    get_column_index,
    get_value_at,
    explode_valid_records,
)

# Prefix for source columns whose names collide with a lineage column.
SOURCE_PREFIX = "src_"
UNNAMED_COLUMN = "unnamed"


class BlockStats(NamedTuple):
    """Record counts for a set of blocks, and the ``names`` used by well-formed records, in column order."""

    well_formed: int
    malformed: int
    names: list[Row]


def collect_block_stats(blocks: DataFrame) -> BlockStats:
    """Count records and column names in one pass. Totals are grouped under a null name appended to every layout."""
    rows = (
        blocks.groupBy("columns")
        .agg(
            F.sum("well_formed").alias("records"), F.sum("malformed").alias("malformed")
        )
        .selectExpr(
            "*",
            "posexplode(array_append(if(records > 0, columns, array()), string(null))) as (place, name)",
        )
        .groupBy("name")
        .agg(
            expr("sum(records) as uses"),
            expr("sum(malformed) as malformed"),
            expr("min(place) as place"),
            expr("bool_or(array_position(columns, name) <= place) as repeats"),
        )
        .collect()
    )
    totals = next(
        ((row.uses, row.malformed) for row in rows if row.name is None), (0, 0)
    )
    column_stats = [row for row in rows if row.name is not None]
    return BlockStats(
        *totals, sorted(column_stats, key=lambda row: (row.place, -row.uses, row.name))
    )


def blocks_to_table(
    blocks: DataFrame, lineage: Sequence[Column], stats: BlockStats | None = None
) -> DataFrame:
    """Return the well-formed records with one string column per source column name, followed by ``lineage``.

    Names are preserved unless they would be ambiguous in Spark: names that differ only in case
    share a column, and duplicate names within a file get the suffixes ``_2``, ``_3`` and so on.
    """
    column_stats = (stats or collect_block_stats(blocks)).names
    used_names = {row.name.lower() for row in column_stats} | set(LINEAGE_COLUMNS)
    positions = _positions_by_column(blocks, column_stats, used_names)
    values = {
        name: get_value_at(get("places", index)) for index, name in enumerate(positions)
    }
    indexed_df = blocks.withColumn(
        "places", F.array(*positions.values()).cast("array<int>")
    )
    return explode_valid_records(indexed_df).select(*wide_projection(values), *lineage)


def assign_column_name(name: str, used_names: set[str]) -> str:
    """Return the target name for a source column. Generated names are added to the lowercase set ``used_names``."""
    if name.lower() in LINEAGE_COLUMNS:
        return _make_unique_name(SOURCE_PREFIX + name, used_names)
    return name or _make_unique_name(UNNAMED_COLUMN, used_names)


def wide_projection(values: Mapping[str, Column]) -> list[Column]:
    """Alias each value with its name, in a form that disables whole-stage codegen for the projection.

    Whole-stage codegen puts all columns in one method, and the JVM never JIT-compiles a method over 8 kB,
    which makes even seven columns five times slower. Including one lambda yields many small methods instead.
    """
    return [
        (value if index else transform(F.array(value), lambda x: x)[0]).alias(name)
        for index, (name, value) in enumerate(values.items())
    ]


def _positions_by_column(
    blocks: DataFrame, column_stats: Sequence[Row], used_names: set[str]
) -> dict[str, Column]:
    """Map each target column to the position of its value in a block's records."""
    case_variants = defaultdict(list)
    for row in column_stats:
        case_variants[row.name.lower()].append(row.name)
    ambiguous = {
        row.name.lower()
        for row in column_stats
        if row.repeats or len(case_variants[row.name.lower()]) > 1
    }
    all_positions = {key: _find_positions(case_variants[key]) for key in ambiguous}
    max_occurrences = _max_array_sizes(blocks.filter("well_formed > 0"), all_positions)

    positions = {}
    for key, (name, *_) in case_variants.items():
        target_name = assign_column_name(name, used_names)
        if key in ambiguous:
            for i in range(max_occurrences[key]):
                positions[
                    _make_unique_name(target_name, used_names) if i else target_name
                ] = get(all_positions[key], i)
        else:
            positions[target_name] = get_column_index(name)
    return positions


def _find_positions(names: Sequence[str]) -> Column:
    return array_compact(
        transform("columns", lambda name, index: when(name.isin(names), index))
    )


def _max_array_sizes(blocks: DataFrame, arrays: dict[str, Column]) -> dict[str, int]:
    if not arrays:
        return {}
    return dict(
        zip(
            arrays,
            blocks.agg(*(F.max(size(array)) for array in arrays.values())).collect()[0],
        )
    )


def _make_unique_name(base_name: str, used_names: set[str]) -> str:
    name, suffix = base_name, 1
    while name.lower() in used_names:
        suffix += 1
        name = f"{base_name}_{suffix}"
    used_names.add(name.lower())
    return name
