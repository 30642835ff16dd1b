"""Table definitions with column types and descriptions."""

from dataclasses import dataclass

from pyspark.sql.types import DataType, StructField, StructType


def column(
    name: str, data_type: DataType, comment: str, max_length: int | None = None
) -> StructField:
    """Build a field with a column comment. ``max_length`` limits string length in code points."""
    metadata: dict[str, str | int] = {"comment": comment}
    if max_length is not None:
        metadata["max_length"] = max_length
    return StructField(name, data_type, metadata=metadata)


@dataclass(frozen=True)
class Table:
    """The definition of a table in one warehouse layer.

    Writes resolve ``columns`` by name. A table with no declared columns uses the schema of the
    DataFrame written to it. Each ``partition_by`` partition can be read or overwritten separately.
    """

    layer: str
    name: str
    description: str
    columns: tuple[StructField, ...] = ()
    partition_by: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType(list(self.columns))
