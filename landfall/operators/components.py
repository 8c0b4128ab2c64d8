"""Connected components by alternating star contraction.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and the number of iterations is logarithmic in the length of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from landfall.operators.joins import salted_join
from landfall.operators.skew import get_min_hot_key_rows
from landfall.runtime import checkpoint
from landfall.storage.interim import interim_tables


def find_component_roots(raw_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Args:
        raw_edges: A two-column edge list. Column names, edge direction and duplicates are ignored.
    """
    cols = raw_edges.columns
    edges = (
        raw_edges.select(greatest(*cols).alias("high"), least(*cols).alias("low"))
        .filter("high != low")
        .distinct()
    )
    with interim_tables(raw_edges.sparkSession) as materialize:
        while True:
            edges = materialize(edges)
            unconverged_count, max_degree = _get_convergence_stats(edges)
            if not unconverged_count:
                return checkpoint(edges.selectExpr("high as node", "low as root"))
            use_salting = max_degree >= get_min_hot_key_rows(edges.sparkSession)
            edges = _large_star(edges, use_salting)
            edges = _small_star(
                materialize(edges) if use_salting else edges, use_salting
            )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) as (node, neighbour)")


def _get_convergence_stats(edges: DataFrame) -> tuple[int, int]:
    """Return the number of nodes that are neither the centre nor a leaf of a star, and the maximum degree."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return degrees.selectExpr(
        "count_if(least < node and degree > 1)", "max(degree)"
    ).collect()[0]


def _large_star(edges: DataFrame, use_salting: bool) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _get_min_neighbours(edges, "low")
    return _join_min_neighbours(
        edges, min_neighbours, "low", "high", use_salting
    ).selectExpr("high", "coalesce(least, low) as low")


def _small_star(edges: DataFrame, use_salting: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = _join_min_neighbours(
        edges, _get_min_neighbours(edges, "high"), "high", "low", use_salting
    )
    return joined.selectExpr(
        "if(low = least, high, low) as high", "least as low"
    ).distinct()


def _get_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    """Return the smallest neighbour of each ``high`` node.

    The join key is computed as an aggregate, so the join shuffles both sides and AQE can split skewed partitions.
    """
    return edges.groupBy(col("high").alias("node")).agg(
        F.min("high").alias(join_key), F.min("low").alias("least")
    )


def _join_min_neighbours(
    edges: DataFrame,
    min_neighbours: DataFrame,
    join_key: str,
    salt_col: str,
    use_salting: bool,
) -> DataFrame:
    if use_salting:
        return salted_join(
            edges, min_neighbours, [join_key], "left", spread_by=salt_col
        )
    return edges.join(min_neighbours, join_key, "left")
