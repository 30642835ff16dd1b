"""Spark session configuration and concurrent execution of independent actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.strongroom.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

# These affect correctness, so they are always set.
REQUIRED_SETTINGS = {
    # Months, weeks and the end-of-time sentinel are defined in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Other Parquet readers misread the year 9999 in the default INT96 encoding.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# These only affect performance and memory use, so existing session values take precedence.
PREFERRED_SETTINGS = {
    # Lookup joins rely on adaptive execution to split hot keys, regardless of downstream operators.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Hash keys have no useful order, so use a shuffled hash join to avoid sorting small partitions.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Arrow batches sent to Python are copied several times off-heap, so long strings need small batches.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required and preferred settings. Called when a dataset or warehouse is opened."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return apply_preferred_settings(spark)


def apply_preferred_settings(spark: SparkSession) -> SparkSession:
    """Apply only the preferred settings, without overriding existing values."""
    for key, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a task may process for one key before the key is split."""
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions as concurrent Spark jobs, so small jobs don't leave the cluster idle.

    Results are returned in input order. If an action fails, its error is raised after all finish.
    """
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(copy_context().run, action) for action in actions]
    return [future.result() for future in futures]
