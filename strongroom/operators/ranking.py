"""Skew-tolerant row numbers, running totals and exact medians for groups of any size.

A window processes an entire group in one task, so plain windows are used only for small groups.
Large groups are range-partitioned by their sort order, each range is processed independently, and
the totals of the preceding ranges are then added as offsets.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.session import get_rows_per_task, get_shuffle_partitions
from strongroom.sources.scratch import materialize

# Maximum number of groups to split, largest first. Any other group has under 1/10,000 of the rows,
# at most one task's share on a large cluster, and uses a plain window. Both paths are exact.
MAX_SPLIT_GROUPS = 10_000
# Rows sampled per task's worth of data to estimate group sizes. A group twice the per-task limit
# is missed with probability below one in a billion, and a miss only affects run time.
SAMPLES_PER_TASK = 64
# Range partitions are uneven, so each task's worth of rows is split into several.
RANGES_PER_TASK = 4

type Order = Sequence[Column | str]


@dataclass(frozen=True)
class _LargeGroups:
    """A row predicate for groups too large for one task, and the number of range partitions."""

    contain: Column
    ranges: int


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Deduplicate to the first row per key. Spark prunes the rest per task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    name: str,
    *,
    size_bound: int | None = None,
    known_by: Sequence[str] | None = None,
) -> DataFrame:
    """Number each group's rows from 1 in ``order``. Without keys, all rows form one group.

    Tied rows get distinct numbers and are also distributed across tasks. Two hints make skew
    detection cheaper: ``size_bound`` is an upper bound on group size, and ``known_by`` lists
    columns that are constant within each group and cheaper to compute than its keys.
    """
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")
    )
    all_small = size_bound is not None and size_bound <= get_rows_per_task(
        df.sparkSession
    )
    large_groups = None if all_small else _find_large_groups(df, known_by or keys)
    if large_groups is None:
        return df.withColumn(name, row_number)

    partitioned = materialize(
        _range_partition_groups(df, large_groups, keys, order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_position", F.monotonically_increasing_id())
    )
    range_stats = partitioned.groupBy("_range", *keys).agg(
        F.count("*").alias("_rows"), F.min("_position").alias("_first")
    )
    offset = _sum_preceding_ranges("_rows", keys) - F.col("_first") + 1
    large_df = _join_ranges(partitioned, range_stats, keys, {"_shift": offset})
    large_df = large_df.select(*df.columns, F.expr("_position + _shift").alias(name))
    return (
        df.filter(~large_groups.contain)
        .withColumn(name, row_number)
        .unionByName(large_df)
    )


def running_totals(
    df: DataFrame, keys: Sequence[str], order: Order, exprs: Mapping[str, Column]
) -> DataFrame:
    """Add a per-group cumulative sum column for each named expression in ``exprs``.

    Expressions must not be null. ``df`` is read more than once, so materialize it if it is costly.
    """

    def with_totals(input_df: DataFrame, *partition_keys: str) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(*order)
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return input_df.withColumns(
            {name: F.sum(expr).over(window) for name, expr in exprs.items()}
        )

    large_groups = _find_large_groups(df, keys)
    if large_groups is None:
        return with_totals(df, *keys)

    partitioned = materialize(_range_partition_groups(df, large_groups, keys, order))
    range_stats = partitioned.groupBy("_range", *keys).agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    offsets = {f"_carried_{name}": _sum_preceding_ranges(name, keys) for name in exprs}
    repartitioned = partitioned.repartitionById(large_groups.ranges, "_range")
    large_df = _join_ranges(
        with_totals(repartitioned, "_range", *keys), range_stats, keys, offsets
    )
    large_df = large_df.withColumns(
        {name: F.expr(f"{name} + _carried_{name}") for name in exprs}
    )
    small_df = with_totals(df.filter(~large_groups.contain), *keys)
    return small_df.unionByName(large_df.drop("_range", *offsets))


def lower_median(
    df: DataFrame, keys: Sequence[str], value_column: str, name: str
) -> DataFrame:
    """Return each group's exact value at rank ``ceil(n / 2)``. Keys and values must not be null."""
    value_counts = materialize(
        df.groupBy(*keys, value_column).agg(F.count("*").alias("_copies"))
    )
    median_ranks = value_counts.groupBy(*keys).agg(
        F.expr("(sum(_copies) + 1) DIV 2 AS _middle")
    )
    return (
        running_totals(
            value_counts, keys, [value_column], {"_reached": F.col("_copies")}
        )
        .join(materialize(median_ranks), list(keys))
        .filter("_reached >= _middle AND _reached - _copies < _middle")
        .select(*keys, F.col(value_column).alias(name))
    )


def build_large_group_filter(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a row predicate for groups too large for one task, or None if there are none."""
    large_groups = _find_large_groups(df, keys)
    return None if large_groups is None else large_groups.contain


def _find_large_groups(df: DataFrame, keys: Sequence[str]) -> _LargeGroups | None:
    """Find groups that are too large for one task, or return None if there are none.

    This only routes each row to one of two exact code paths. It is therefore safe to identify
    groups by hash and estimate their sizes from a sample, which avoids shuffling all keys.
    """
    group_hash = f"xxhash64({', '.join(['0', *(f'`{key}`' for key in keys)])})"
    rows_per_task = get_rows_per_task(df.sparkSession)
    fraction = min(SAMPLES_PER_TASK / rows_per_task, 1.0)
    largest = (
        df.sample(fraction, seed=0)
        .groupBy(F.expr(f"{group_hash} AS id"))
        .count()
        .filter(F.col("count") > rows_per_task * fraction)
        .orderBy(F.desc("count"))
        .limit(MAX_SPLIT_GROUPS)
        .collect()
    )
    if not largest:
        return None
    num_tasks = ceil(sum(row["count"] for row in largest) / (rows_per_task * fraction))
    return _LargeGroups(
        contain=F.expr(
            f"{group_hash} IN ({', '.join(f'{row.id}L' for row in largest)})"
        ),
        ranges=min(
            RANGES_PER_TASK * num_tasks, get_shuffle_partitions(df.sparkSession)
        ),
    )


def _range_partition_groups(
    df: DataFrame, large_groups: _LargeGroups, keys: Sequence[str], order: Order
) -> DataFrame:
    """Range-partition the rows of large groups and add the partition ID as ``_range``.

    Rows are first repartitioned round-robin, so Spark samples the range boundaries from that
    shuffle instead of recomputing the input. The round-robin partition ID breaks ties, so even
    identical rows can fall into different ranges. Unlike a random salt, it is deterministic
    across task retries.
    """
    return (
        df.filter(large_groups.contain)
        .repartition(large_groups.ranges)
        .withColumn("_pile", F.spark_partition_id())
        .repartitionByRange(large_groups.ranges, *keys, *order, "_pile")
        .drop("_pile")
        .withColumn("_range", F.spark_partition_id())
    )


def _sum_preceding_ranges(name: str, keys: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(name).over(window), F.lit(0))


def _join_ranges(
    df: DataFrame,
    range_stats: DataFrame,
    keys: Sequence[str],
    exprs: Mapping[str, Column],
) -> DataFrame:
    # The broadcast has at most one row per split group plus one per shuffle partition.
    # Joining on a struct makes the join null-safe.
    join_key = F.struct("_range", *keys).alias("_place")
    lookup = range_stats.select(
        join_key, *(expr.alias(name) for name, expr in exprs.items())
    )
    return df.select("*", join_key).join(F.broadcast(lookup), "_place").drop("_place")
