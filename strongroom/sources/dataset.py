"""Read-only access to a job's input tables."""

from pyspark.sql import DataFrame, SparkSession

from strongroom.errors import MissingTableError
from strongroom.sources.table import Table
from strongroom.sources.warehouse import Warehouse


class Dataset:
    """Reads committed warehouse tables from a directory, falling back to ``NAME.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        warehouse = Warehouse(spark, root)
        self.snapshot = warehouse.snapshot()
        self._names = set(warehouse.files.names(warehouse.root))

    def has(self, table: Table) -> bool:
        return self.snapshot.has_files(table) or f"{table.name}.parquet" in self._names

    def read(self, table: Table) -> DataFrame:
        """Read the table's declared columns, or all columns if it declares no schema."""
        if table.name in self.snapshot.tables:
            df = self.snapshot.read(table)
            return df.to(table.schema) if table.columns else df
        if not self.has(table):
            raise MissingTableError(f"{self.snapshot.root} has no table {table.name}")
        reader = (
            self.spark.read.schema(table.schema) if table.columns else self.spark.read
        )
        return reader.parquet(f"{self.snapshot.root}/{table.name}.parquet")
