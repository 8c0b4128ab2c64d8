"""Running aggregates over ordered groups of any size.

A window sorts each group in a single task, which does not scale to hot groups. Those are
range-partitioned into consecutive slices instead. Each slice uses a regular window, and the result is
combined with a carry-over from the group's other slices, joined from a table with at most two rows per slice.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from landfall.operators.skew import find_hot_keys
from landfall.operators.union import union_all
from landfall.runtime import checkpoint


@dataclass(frozen=True)
class RunningSum:
    """The sum of ``value`` over the group's preceding rows (following rows if ``later``), or 0 if there are none."""

    value: Column
    later: bool = False

    def of_slice(self, order_by: Sequence[str]) -> Column:
        """Return the partial aggregate for one slice."""
        return F.sum(self.value)

    def over(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Return the running sum as a window expression."""
        return coalesce(
            F.sum(value).over(_build_one_sided_window(keys, order_by, self.later)),
            lit(0),
        )

    @staticmethod
    def combine(local: Column, carry_over: Column) -> Column:
        """Add the carry-over from other slices to the slice-local sum."""
        return local + coalesce(carry_over, lit(0))


@dataclass(frozen=True)
class NearestNonNull:
    """The nearest non-null ``value`` in the group's preceding rows (following rows if ``later``), or null."""

    value: Column
    later: bool = False

    def of_slice(self, order_by: Sequence[str]) -> Column:
        """Return the partial aggregate for one slice."""
        agg_func = min_by if self.later else max_by
        return agg_func(self.value, when(isnotnull(self.value), struct(*order_by)))

    def over(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Return the nearest non-null value as a window expression."""
        return last(value, ignorenulls=True).over(
            _build_one_sided_window(keys, order_by, self.later)
        )

    @staticmethod
    def combine(local: Column, carry_over: Column) -> Column:
        """Return the slice-local value, falling back to the carry-over from other slices."""
        return coalesce(local, carry_over)


def row_count(later: bool = False) -> RunningSum:
    """Count the group's preceding rows (the row's 0-based position), or its following rows if ``later``."""
    return RunningSum(lit(1), later)


@dataclass(frozen=True)
class GroupSubset:
    """The ``rows`` of a set of complete groups: either regular groups, or hot groups that need range partitioning."""

    rows: DataFrame
    keys: Sequence[str]
    are_hot: bool

    def with_running(
        self,
        order_by: Sequence[str],
        aggregates: Mapping[str, RunningSum | NearestNonNull],
    ) -> DataFrame:
        """Add running ``aggregates`` within each group, ordered by ``order_by``."""
        if self.are_hot:
            return _compute_with_slices(self.rows, self.keys, order_by, aggregates)
        return _compute_with_windows(self.rows, self.keys, order_by, aggregates)


def split_hot_groups(df: DataFrame, keys: Sequence[str]) -> list[GroupSubset]:
    """Split ``df`` into its regular groups and its hot groups, if any."""
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return [GroupSubset(df, keys, are_hot=False)]
    is_hot = xxhash64(*keys).isin(*hot_keys)
    return [
        GroupSubset(df.filter(~is_hot), keys, are_hot=False),
        GroupSubset(df.filter(is_hot), keys, are_hot=True),
    ]


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningSum | NearestNonNull],
) -> DataFrame:
    """Add running ``aggregates``, partitioned by ``keys`` and ordered by ``order_by``.

    ``df`` is read more than once, so checkpoint it if it is expensive to compute.
    """
    return union_all(
        subset.with_running(order_by, aggregates)
        for subset in split_hot_groups(df, keys)
    )


def with_global_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each row's 0-based ``position`` in the global sort order and the ``total_rows`` count, in one shuffle.

    The result is range-partitioned and sorted within partitions. The only unpartitioned window
    runs over the per-partition row counts.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
    indexed = checkpoint(sorted_df.withColumns(id_cols))
    slice_stats = indexed.groupBy("_slice").agg(
        count("*").alias("_rows"), F.max("_id").alias("_last_id")
    )
    running_window = Window.orderBy("_slice")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = slice_stats.select(
        "_slice",
        (F.sum("_rows").over(running_window) - 1 - col("_last_id")).alias("_shift"),
        F.sum("_rows").over(full_window).alias("total_rows"),
    )
    return indexed.join(broadcast(offsets), "_slice").select(
        *df.columns, expr("_id + _shift").alias("position"), "total_rows"
    )


def _build_one_sided_window(
    keys: Sequence[str], order_by: Sequence[str], later: bool
) -> WindowSpec:
    """Build a window over the preceding rows, or the following rows if ``later``.

    Following rows are reached by reversing the sort order, because unbounded-following frames take quadratic time.
    """
    return (
        Window.partitionBy(*keys)
        .orderBy(*map(desc if later else asc, order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _compute_with_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningSum | NearestNonNull],
) -> DataFrame:
    return df.withColumns(
        {name: agg.over(agg.value, keys, order_by) for name, agg in aggregates.items()}
    )


def _compute_with_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningSum | NearestNonNull],
) -> DataFrame:
    """Compute running aggregates over range-partitioned slices.

    The slices are checkpointed because range boundaries are sampled, and both reads must see the same partitioning.
    """
    sliced = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    sliced = sliced.withColumn("_group", struct(*keys))
    carry_over_cols = [
        agg.over(col(name), ["_group"], ["_slice"]).alias(name)
        for name, agg in aggregates.items()
    ]
    carry_over = (
        sliced.groupBy("_slice", "_group")
        .agg(*(agg.of_slice(order_by).alias(name) for name, agg in aggregates.items()))
        .withColumns(
            {
                "_carried": struct(*carry_over_cols),
                "_slices": expr("count(*) over (partition by _group)"),
            }
        )
        # Only the first and last group in a slice can span multiple slices.
        .filter("_slices > 1")
        .select("_slice", "_group", "_carried")
    )
    combined_cols = [
        agg.combine(col(name), col("_carried")[name]).alias(name)
        for name, agg in aggregates.items()
    ]
    local_results = _compute_with_windows(
        sliced, ["_slice", *keys], order_by, aggregates
    )
    return local_results.join(
        broadcast(carry_over), ["_slice", "_group"], "left"
    ).select(*df.columns, *combined_cols)
