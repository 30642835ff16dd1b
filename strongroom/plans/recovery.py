"""Recovery drill: inject a failure between two table writes, then restart the load."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.plans.workspace import get_or_create_output_vault
from strongroom.retail.dataset import RetailData
from strongroom.retail.model import RETAIL
from strongroom.sources.table import Table
from strongroom.sources.warehouse import Warehouse
from strongroom.vault.audit import build_row_inventory
from strongroom.vault.load_log import log_table
from strongroom.vault.loader import Vault


class SimulatedFailure(Exception):
    """Raised to interrupt a load during a recovery drill."""


class FaultInjectingWarehouse(Warehouse):
    """Warehouse that allows hub and link writes but fails on satellite and load log writes."""

    def write_files(self, table: Table, rows: DataFrame) -> dict[str, str]:
        if table in (RETAIL.satellite_table, log_table(RETAIL)):
            raise SimulatedFailure(table.name)
        return super().write_files(table, rows)


def vault_load_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, stop_in: int = 3
) -> DataFrame:
    """Load a new vault, fail during delivery number ``stop_in``, and resume in a second run.

    The second run relies only on persisted state. Returns committed row counts by table and load.
    These match the counts of an uninterrupted run, which verifies recovery on the storage backend
    used for the drill.
    """
    data = RetailData(spark, data_dir)
    first_run = get_or_create_output_vault(spark, output_dir)
    warehouse = first_run.warehouse
    first_run.load_deliveries(
        data.staged, data.deliveries.orderBy("load_ts").limit(stop_in - 1)
    )
    with _assert_tables_unchanged(warehouse, "the stopped load"), suppress(
        SimulatedFailure
    ):
        failing_run = Vault(FaultInjectingWarehouse(spark, warehouse.root), RETAIL)
        failing_run.load_deliveries(data.staged, data.deliveries, per_commit=1)

    second_run = Vault(Warehouse(spark, warehouse.root), RETAIL)
    second_run.load_deliveries(data.staged, data.deliveries)
    with _assert_tables_unchanged(warehouse, "a further run"):
        second_run.load_deliveries(data.staged, data.deliveries)
    return (
        build_row_inventory(second_run.tables())
        .groupBy("table_name", "s_load_dts", "s_load_source")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("hash_key").alias("distinct_hashes"),
        )
    )


@contextmanager
def _assert_tables_unchanged(warehouse: Warehouse, step: str) -> Iterator[None]:
    """Raise ``RuntimeError`` if the wrapped block changes the committed tables."""
    tables_before = warehouse.snapshot().tables
    yield
    if warehouse.snapshot().tables != tables_before:
        raise RuntimeError(f"{step} changed the tables of {warehouse.root}")
