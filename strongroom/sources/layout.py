"""Repartitioning before partitioned writes to avoid small or unevenly sized files."""

from collections.abc import Collection

from pyspark.sql import DataFrame

# Up to this many partitions, writing one file per task and partition is cheaper than a shuffle.
MAX_FILES_PER_TASK = 16


def repartition_for_write(
    df: DataFrame, *cols: str, partitions: Collection[object] | None = None
) -> DataFrame:
    """Rebalance ``df`` by ``cols``, unless the number of ``partitions`` is known to be small.

    ``cols`` starts with the partition column. Spark splits large partitions into evenly sized files.
    """
    if partitions is not None and len(partitions) <= MAX_FILES_PER_TASK:
        return df
    return df.hint("rebalance", *cols)
