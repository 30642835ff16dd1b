"""A Parquet warehouse with atomic multi-table transactions.

Each write goes to a new folder, ``<layer>/<table>/write=<id>``. A transaction commits by adding a
versioned manifest to ``_commits``. The manifest lists the folders that make up each table, and
readers scan only those. Data files are never overwritten or deleted, so an interrupted run cannot
corrupt a table.
"""

import json
import logging
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strongroom.errors import ConcurrentWriteError
from strongroom.session import configure
from strongroom.sources.filesystem import FileSystem
from strongroom.sources.scratch import scratch_scope
from strongroom.sources.table import Table

logger = logging.getLogger(__name__)

COMMITS_DIR = "_commits"
# Spark's folder name for a null partition value. Also an unpartitioned table's only partition.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Compresses amounts and repeated hashes better than Spark's default, Snappy.
CODEC = "zstd"

# Values of a table's partition column, or None for the whole table.
type Partitions = Iterable[object] | None


@dataclass(frozen=True)
class StoredTable:
    """A table's entry in a manifest. ``folders`` maps each folder to its partition value."""

    layer: str
    description: str
    schema: dict
    partition_by: str | None
    folders: dict[str, str]

    def folders_of(self, partitions: Partitions) -> list[str]:
        if partitions is None:
            return list(self.folders)
        requested_values = {
            NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return [
            folder
            for folder, value in self.folders.items()
            if value in requested_values
        ]


@dataclass(frozen=True)
class Snapshot:
    """The state of all warehouse tables as of one commit.

    ``marks`` are named integer markers committed with the data, such as a stream's last batch ID.
    """

    spark: SparkSession
    root: str
    version: int
    tables: dict[str, StoredTable]
    marks: dict[str, int]

    def read(self, table: Table, partitions: Partitions = None) -> DataFrame:
        """Read a table or selected partitions. An unwritten table with a schema reads as empty."""
        if stored_table := self.tables.get(table.name):
            schema = StructType.fromJson(stored_table.schema)
            return self.scan(table, schema, stored_table.folders_of(partitions))
        if not table.columns:
            raise KeyError(f"table {table.name} has not been written to {self.root}")
        return self.scan(table, table.schema, [])

    def declarations(self) -> list[Table]:
        """Return a definition for every table in the snapshot, using its stored schema."""
        return [
            Table(
                stored_table.layer,
                name,
                stored_table.description,
                tuple(StructType.fromJson(stored_table.schema)),
                stored_table.partition_by,
            )
            for name, stored_table in sorted(self.tables.items())
        ]

    def has_files(self, table: Table, partitions: Partitions = None) -> bool:
        return table.name in self.tables and bool(
            self.tables[table.name].folders_of(partitions)
        )

    def location(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def scan(self, table: Table, schema: StructType, folders: list[str]) -> DataFrame:
        """Read the given table folders, applying the schema's column order and metadata."""
        if not folders:
            null_exprs = [
                f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in schema
            ]
            return (
                self.spark.range(0).selectExpr(*null_exprs).to(schema).filter("false")
            )
        location = self.location(table)
        reader = self.spark.read.schema(schema).option("basePath", location)
        return reader.parquet(*(f"{location}/{folder}" for folder in folders)).to(
            schema
        )


class Transaction:
    """A set of writes committed atomically. Reads see the snapshot from the transaction's start.

    Different tables may be written from different threads. Each write returns the written rows,
    read back from storage.
    """

    def __init__(self, warehouse: "Warehouse"):
        self.spark = warehouse.spark
        self.before = warehouse.snapshot()
        self.version = self.before.version + 1
        self.tables = dict(self.before.tables)
        self.marks = dict(self.before.marks)
        self._warehouse = warehouse

    def read(self, table: Table, partitions: Partitions = None) -> DataFrame:
        return self.before.read(table, partitions)

    def create(self, table: Table) -> None:
        """Register a table with its declared schema if it does not already exist."""
        self.tables.setdefault(
            table.name, _build_manifest_entry(table, table.schema, {})
        )

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        return self.replace(table, rows, partitions=())

    def replace(
        self, table: Table, rows: DataFrame, partitions: Partitions = None
    ) -> DataFrame:
        """Overwrite the whole table or the specified partitions.

        Rows that belong to any other partition are appended to it.
        """
        return self._swap(table, rows, lambda written_partitions: partitions)

    def replace_their_partitions(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        return self._swap(table, rows, lambda written_partitions: written_partitions)

    def _swap(
        self,
        table: Table,
        rows: DataFrame,
        get_overwrite_partitions: Callable[[Iterable[str]], Partitions],
    ) -> DataFrame:
        schema = (table.schema if table.columns else rows.schema).toNullable()
        new_folders = self._warehouse.write_files(table, rows.to(schema))
        retained_folders = {}
        if stored_table := self.tables.get(table.name):
            replaced_folders = set(
                stored_table.folders_of(get_overwrite_partitions(new_folders.values()))
            )
            retained_folders = {
                name: value
                for name, value in stored_table.folders.items()
                if name not in replaced_folders
            }
        table_schema = (
            _merge_schemas(stored_table, schema) if retained_folders else schema
        )
        self.tables[table.name] = _build_manifest_entry(
            table, table_schema, retained_folders | new_folders
        )
        return self.before.scan(table, schema, list(new_folders))


class Warehouse:
    """The tables under ``root``. Supports concurrent readers and one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = str(root).rstrip("/")
        self.files = FileSystem(spark, self.root)

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty version 0 if there are no commits."""
        manifest_path = self.files.last_match(f"{self.root}/{COMMITS_DIR}/*.json")
        if manifest_path is None:
            return Snapshot(self.spark, self.root, 0, {}, {})
        manifest = json.loads(self.files.read_text(manifest_path))
        tables = {
            name: StoredTable(**entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(
            self.spark, self.root, manifest["version"], tables, manifest["marks"]
        )

    def read(self, table: Table, partitions: Partitions = None) -> DataFrame:
        return self.snapshot().read(table, partitions)

    def publish(
        self, table: Table, rows: DataFrame, partitions: Partitions = None
    ) -> DataFrame:
        """Overwrite a table or selected partitions and return the rows read back from storage."""
        with self.transaction() as tx:
            return tx.replace(table, rows, partitions)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits if the block exits without an exception.

        Scratch data materialized inside the block is deleted on exit.
        """
        with scratch_scope(self.spark):
            tx = Transaction(self)
            yield tx
            if (tx.tables, tx.marks) != (tx.before.tables, tx.before.marks):
                self._commit(tx)

    def write_files(self, table: Table, rows: DataFrame) -> dict[str, str]:
        """Write uncommitted data files and return a mapping of new folders to partition values."""
        # The "w" prefix stops partition type inference from parsing an ID like 1e999 as a number.
        folder = f"write=w{uuid4().hex}"
        path = f"{self.root}/{table.layer}/{table.name}/{folder}"
        rows.write.parquet(path, partitionBy=table.partition_by, compression=CODEC)
        if table.partition_by is None:
            return {folder: NULL_PARTITION}
        partition_folders = self.files.names(path)
        return {
            f"{folder}/{name}": unquote(name.partition("=")[2])
            for name in partition_folders
        }

    def _commit(self, tx: Transaction) -> None:
        tables = {name: asdict(entry) for name, entry in tx.tables.items()}
        manifest = json.dumps(
            {"version": tx.version, "tables": tables, "marks": tx.marks}
        )
        try:
            self.files.create_whole(
                f"{self.root}/{COMMITS_DIR}", f"{tx.version:012}.json", manifest
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} changed during the transaction"
            ) from error
        changed_tables = [
            name
            for name, entry in tx.tables.items()
            if entry != tx.before.tables.get(name)
        ]
        logger.info("commit %d of %s changed %s", tx.version, self.root, changed_tables)


def _merge_schemas(
    stored_table: StoredTable, incoming_schema: StructType
) -> StructType:
    """Merge the incoming schema into the stored schema. New columns are null in existing rows."""
    fields = {field.name: field for field in StructType.fromJson(stored_table.schema)}
    for field in incoming_schema:
        existing = fields.setdefault(field.name, field)
        if existing.dataType != field.dataType:
            raise TypeError(
                f"{field.name} is stored as {existing.dataType}, not {field.dataType}"
            )
    return StructType(list(fields.values()))


def _build_manifest_entry(
    table: Table, schema: StructType, folders: dict[str, str]
) -> StoredTable:
    return StoredTable(
        table.layer, table.description, schema.jsonValue(), table.partition_by, folders
    )
