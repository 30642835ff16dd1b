"""Output warehouse helpers that keep jobs from modifying their input."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from strongroom.model import VaultModel
from strongroom.retail.dataset import RetailData
from strongroom.retail.model import RETAIL
from strongroom.sources.scratch import new_scratch_path
from strongroom.sources.table import Table
from strongroom.sources.warehouse import Warehouse
from strongroom.vault.loader import Vault


def open_output_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    """Open the warehouse at ``output_dir``, or a new one in the shared checkpoint directory."""
    return Warehouse(spark, output_dir or new_scratch_path(spark, "warehouse"))


def get_or_create_output_vault(
    spark: SparkSession, output_dir: str | None, model: VaultModel = RETAIL
) -> Vault:
    """Return the vault in the output warehouse, creating an empty one if it doesn't exist."""
    vault = Vault.open(open_output_warehouse(spark, output_dir), model)
    vault.create()
    return vault


def copy_vault_to_output(
    data: RetailData, output_dir: str | None, tables: Sequence[Table] = RETAIL.tables
) -> Vault:
    """Return the output vault after copying any missing ``tables`` from the input vault."""
    vault = Vault(open_output_warehouse(data.spark, output_dir), data.vault.model)
    existing_tables = vault.warehouse.snapshot().tables
    if missing_tables := [
        table for table in tables if table.name not in existing_tables
    ]:
        vault.import_tables(data.vault, missing_tables)
    return vault
