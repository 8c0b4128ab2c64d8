"""Compare Spark results with expected rows, ignoring order but counting duplicates."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    actual_counts = Counter(map(_normalize_row, df.collect()))
    expected_counts = Counter(map(_normalize_row, expected))
    unexpected = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (
        not unexpected and not missing
    ), f"{df.columns}\n{len(unexpected)} surplus: {unexpected[:3]}\n{len(missing)} missing: {missing[:3]}"


def assert_matches_sql(df: DataFrame, sql: str, snapshot_folder: str) -> None:
    """Assert that ``df`` has the columns and rows DuckDB returns for ``sql`` over the snapshot's tables."""
    with duckdb.connect() as conn:
        for table_path in Path(snapshot_folder).glob("*.parquet"):
            conn.read_parquet(
                str(table_path / "*.parquet" if table_path.is_dir() else table_path)
            ).create_view(table_path.stem)
        result = conn.sql(sql)
        assert df.columns == result.columns
        assert_rows(df, result.fetchall())


def _normalize_row(row: tuple) -> tuple:
    return tuple(map(_normalize_value, row))


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return f"{value:.12g}"
    return _normalize_row(value) if isinstance(value, list) else value
