"""Compare the core operators with brute-force results on skewed data with a single hot key."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from landfall.operators.bloom import build_filter, with_might_contain
from landfall.operators.chunks import split_csv_file, write_csv_chunks
from landfall.operators.components import find_component_roots
from landfall.operators.joins import lookup_join
from landfall.operators.ordered import (
    NearestNonNull,
    RunningSum,
    row_count,
    with_running,
    with_global_position,
)
from landfall.operators.skew import HOT_ROWS_SETTING
from tests.support.compare import assert_rows
from tests.support.site import create_df

ROW_COUNT = 2_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where two thirds of the rows have key 0 and some have a null key."""
    key_expr = "case when id % 3 > 0 then 0 when id % 7 > 0 then id % 50 end as key"
    return spark.range(ROW_COUNT).selectExpr(
        key_expr, "id", "if(id % 400 < 3, id, null) as value"
    )


def get_max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, skewed, how):
    lookup_df = spark.range(0, 50, 2).selectExpr("id as key", "-id as label")
    joined_df = lookup_join(skewed, lookup_df, ["key"], how, spread_by="id")
    assert_rows(joined_df, skewed.join(lookup_df, "key", how).collect())
    assert get_max_partition_size(joined_df) < ROW_COUNT / 2


@pytest.mark.parametrize("hot_rows", ["2", "1000000"], ids=["in_slices", "in_windows"])
def test_running_aggregates_match_brute_force(as_if_large, settings, skewed, hot_rows):
    settings({HOT_ROWS_SETTING: hot_rows})
    value = col("value")
    aggregates = {
        "place": row_count(),
        "rest": RunningSum(value, True),
        "last": NearestNonNull(value),
        "next": NearestNonNull(value, True),
    }
    rows_by_key, expected = defaultdict(list), []
    for row in skewed.collect():
        rows_by_key[row.key].append(row)
    for rows in rows_by_key.values():
        non_null_rows = [row for row in rows if row.value is not None]
        for position, row in enumerate(rows):
            preceding = [other.value for other in non_null_rows if other.id < row.id]
            following = [other.value for other in non_null_rows if other.id > row.id]
            expected.append(
                (
                    *row,
                    position,
                    sum(following),
                    preceding[-1] if preceding else None,
                    following[0] if following else None,
                )
            )
    assert_rows(with_running(skewed, ["key"], ["id"], aggregates), expected)


def test_hot_key_is_split_across_partitions(as_if_large, skewed):
    numbered_df = with_running(skewed, ["key"], ["id"], {"place": row_count()})
    assert get_max_partition_size(numbered_df.filter("place >= 0")) < ROW_COUNT / 2


def test_global_positions_have_no_gaps(as_if_large, skewed):
    numbered_df = with_global_position(skewed.selectExpr("-id as rank"), ["rank"])
    assert_rows(
        numbered_df,
        [
            (position - ROW_COUNT + 1, position, ROW_COUNT)
            for position in range(ROW_COUNT)
        ],
    )


def test_connected_components_of_chain_star_and_cycle(spark, as_if_large):
    nodes = random.Random(5).sample(range(1000), 300)
    chain = nodes[:40]
    star = nodes[40:297]
    cycle = nodes[297:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_rows(
        find_component_roots(create_df(spark, edges * 2, "a int, b int")), expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).selectExpr("id", "sha2(string(id), 256) as key")
    bloom = build_filter(keys_df.filter("id < 20000"), "key")
    matched_df = with_might_contain(
        keys_df, "key", bloom, "found", spread_by="id"
    ).filter("found")
    true_positives, false_positives = matched_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000 and false_positives < 100


def test_csv_file_is_split_into_contiguous_chunks(
    spark, settings, as_if_large, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    lines = [f'{i * 7919 % 1338},"a, ""b"""' for i in range(1338)]
    (tmp_path / "big.csv").write_text("\n".join(["id,unit.price", *lines]))
    split_csv_file(spark, str(tmp_path / "big.csv"), str(tmp_path / "out"), 5)
    chunks = [
        (tmp_path / f"out/big_chunk_{i}.csv").read_text().splitlines()
        for i in range(1, 6)
    ]
    assert chunks == [
        ["id,unit.price", *lines[start : start + 268]] for start in range(0, 1338, 268)
    ]


def test_csv_chunk_writer_allows_empty_trailing_chunks_and_rejects_overwrite(
    spark, tmp_path
):
    write_csv_chunks(spark.range(2), ["id"], ["id"], str(tmp_path), "few", 3)
    assert [path.read_text() for path in sorted(tmp_path.iterdir())] == [
        "id\n0\n",
        "id\n1\n",
        "id\n",
    ]
    with pytest.raises(FileExistsError):
        write_csv_chunks(spark.range(2), ["id"], ["id"], str(tmp_path), "few", 3)
