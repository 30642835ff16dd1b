"""Helpers for unioning DataFrames and adding group aggregates to rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.session import get_shuffle_partitions


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    aggregates: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group into one task.

    ``aggregates`` maps each new column to a function (``min``, ``max`` or ``sum``) and the SQL
    expression to aggregate. Groups are salted by ``row_id``, so the window only processes one
    partial aggregate per salt. Keys must not be null.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_salt", F.expr(f"pmod(xxhash64({row_id}), {num_salts})"))
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *(
            F.expr(f"{func}({expr}) AS {name}")
            for name, (func, expr) in aggregates.items()
        )
    )
    window_sql = f"OVER (PARTITION BY {', '.join(keys)})"
    group_aggs = partial_aggs.withColumns(
        {
            name: F.expr(f"{func}({name}) {window_sql}")
            for name, (func, _) in aggregates.items()
        }
    )
    return salted.join(group_aggs, [*keys, "_salt"]).drop("_salt")
