"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from strongroom.sources.filesystem import FileSystem

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave that unset. The path then lies in a temporary
    folder that goes when the process ends, and the session's own settings stay as they are.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = Path(_get_temp_dir().name).as_uri()
    return f"{checkpoint_dir.rstrip('/')}/strongroom/{sc.applicationId}/{prefix}-{uuid4().hex}"


@cache
def _get_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="strongroom-", ignore_cleanup_errors=True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage and freezes values that depend on partitioning. It also gives Spark
    accurate size statistics, so a later join broadcasts the result only if it is small.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    if (scratch_paths := _scoped_scratch_paths.get()) is not None:
        scratch_paths.append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that ``materialize`` created inside the block."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            FileSystem(spark, path).remove(path)


def materialize_and_clean_up(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize a job's result and delete its intermediate scratch data."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, job())
