"""Expose warehouse tables as Spark SQL views. Each view is pinned to a commit until refreshed."""

import re
from functools import partial
from hashlib import sha256

from strongroom.session import run_concurrently
from strongroom.sources.table import Table
from strongroom.sources.warehouse import NULL_PARTITION, Snapshot, Warehouse

LAYERS = {
    "stg": "Staging: delivered rows, typed but otherwise as they came",
    "dds": "Data Vault 2.0: keys in hubs, their combinations in links, history in satellites",
    "cdm": "Marts for BI tools, derived from the vault",
    "control": "Logs, rows set aside and problem reports",
}
# Commit marker indicating that the warehouse's tables are published to the catalog.
PUBLISHED = "published"
# View property holding a fingerprint of the files and metadata the view was built from.
_STATE_PROPERTY = "strongroom.state"


def register_views(warehouse: Warehouse) -> None:
    """Register each table as a temporary view under its unqualified name, such as ``profit``."""
    snapshot = warehouse.snapshot()
    for table in snapshot.declarations():
        snapshot.read(table).createOrReplaceTempView(table.name)


def publish_views(warehouse: Warehouse) -> None:
    """Publish each table for BI tools as a view in its layer's schema, such as ``cdm.profit``.

    Schemas, views and columns get their descriptions as comments. Also enables ``refresh_views``.
    """
    with warehouse.transaction() as tx:
        tx.marks[PUBLISHED] = 1
    refresh_views(warehouse)


def refresh_views(warehouse: Warehouse) -> None:
    """Update stale views to the latest commit. Does nothing if the warehouse is not published."""
    snapshot = warehouse.snapshot()
    if PUBLISHED not in snapshot.marks:
        return
    tables = snapshot.declarations()
    for layer in sorted({table.layer for table in tables}):
        warehouse.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{layer}`")
        if layer in LAYERS:
            warehouse.spark.sql(
                f"COMMENT ON SCHEMA `{layer}` IS {_sql_string_literal(LAYERS[layer])}"
            )
    run_concurrently(
        warehouse.spark,
        (partial(_refresh_view, warehouse, snapshot, table) for table in tables),
    )


def _refresh_view(warehouse: Warehouse, snapshot: Snapshot, table: Table) -> None:
    spark = warehouse.spark
    view_name = f"`{table.layer}`.`{table.name}`"
    stored_table = snapshot.tables[table.name]
    location = warehouse.files.qualified(snapshot.location(table))
    fingerprint = sha256(f"{location} {stored_table}".encode()).hexdigest()
    if spark.catalog.tableExists(view_name):
        if (
            spark.sql(f"SHOW TBLPROPERTIES {view_name} ('{_STATE_PROPERTY}')").first()[
                "value"
            ]
            == fingerprint
        ):
            return
    columns_ddl = ", ".join(
        f"`{field.name}` COMMENT {_sql_string_literal(field.metadata.get('comment', ''))}"
        for field in table.columns
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} ({columns_ddl}) COMMENT {_sql_string_literal(table.description)}"
        f" TBLPROPERTIES ('{_STATE_PROPERTY}' = '{fingerprint}') AS {_build_view_query(table, location, stored_table.folders)}"
    )


def _build_view_query(table: Table, location: str, folders: dict[str, str]) -> str:
    """Build a SQL query that reads only the table's committed folders."""
    column_types = {
        field.name: field.dataType.simpleString() for field in table.columns
    }
    if not folders:
        return f"SELECT {', '.join(f'NULL::{dtype} AS `{name}`' for name, dtype in column_types.items())} WHERE false"

    def build_folder_predicate(folder: str, partition_value: str) -> str:
        write_id = folder.partition("/")[0].removeprefix("write=")
        if table.partition_by is None:
            return f"write = '{write_id}'"
        literal = (
            "NULL"
            if partition_value == NULL_PARTITION
            else _sql_string_literal(partition_value)
        )
        return f"write = '{write_id}' AND `{table.partition_by}`::STRING <=> {literal}"

    return f"""
        SELECT {", ".join(f"`{name}`::{dtype} AS `{name}`" for name, dtype in column_types.items())}
        FROM parquet.`{location}` WITH (mergeSchema = {table.partition_by is None})
        WHERE {" OR ".join(build_folder_predicate(*entry) for entry in folders.items())}"""


def _sql_string_literal(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
