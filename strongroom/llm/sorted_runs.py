"""Bucketed, sorted Parquet directories that Spark can merge-join without a shuffle or sort.

Spark reads bucketing metadata only from its catalog, so each directory is temporarily registered
as an external table while it is written or opened. Dropping the table leaves the files intact.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from strongroom.session import settings

_SORTED_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


@dataclass(frozen=True)
class RunLayout:
    """Schema and bucketing of a sorted run: one file per hash bucket, sorted by ``keys``."""

    schema: str
    keys: Sequence[str]
    buckets: int

    def write(self, df: DataFrame, path: str) -> None:
        """Write a new run. Existing runs read by ``df`` are joined without a shuffle or sort."""
        spark = df.sparkSession
        writer = df.repartition(self.buckets, *self.keys).write
        writer = writer.bucketBy(self.buckets, *self.keys).sortBy(*self.keys)
        with settings(spark, _SORTED_SCAN_CONF), _temporary_table(spark) as table_name:
            writer.saveAsTable(table_name, format="parquet", path=path)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        keys = ", ".join(self.keys)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table(spark) as table_name:
            spark.sql(f"""CREATE TABLE {table_name} ({self.schema}) USING parquet
                CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS
                LOCATION '{location}'""")
            return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"strongroom_run_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
