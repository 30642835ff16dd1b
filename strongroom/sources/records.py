"""Convert small sets of control records, such as log entries, between Python and Spark.

Arrow preserves timestamps as UTC instants and gives Spark a local relation of known size.
"""

from collections.abc import Iterable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

type Record = dict[str, Any]


def to_records(rows: DataFrame) -> list[Record]:
    return rows.toArrow().to_pylist()


def from_records(
    spark: SparkSession, records: Iterable[Record], schema: StructType
) -> DataFrame:
    arrow_table = pa.Table.from_pylist(list(records), schema=to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)


def partition_values(rows: DataFrame, name: str) -> list[Any]:
    """Return the distinct values of a partition column, one per output partition directory."""
    return [record[name] for record in to_records(rows.select(name).distinct())]
