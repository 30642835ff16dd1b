"""End-to-end warehouse pipeline: CSV files to staging, staging to vault, vault to mart."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from strongroom.retail.dataset import RetailData
from strongroom.retail.imports import import_export
from strongroom.retail.mart import read_mart, refresh_mart
from strongroom.retail.model import DEFAULT_SOURCE, DELIVERIES, RETAIL
from strongroom.retail.staging import STAGED_LINES, stage_files
from strongroom.sources.warehouse import Warehouse
from strongroom.vault.loader import BadKeys, Vault

LANDING_DIR = "landing"


def run_warehouse(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    bad_keys: BadKeys = BadKeys.REJECT_DELIVERY,
) -> DataFrame:
    """Process all new deliveries through staging, vault and mart, and return the profit mart.

    ``input_dir`` contains the ``deliveries.parquet`` manifest and the CSV files under ``landing``.
    Add a delivery to the manifest only after all its files have landed. Invalid lines are
    quarantined. Each layer resumes from its own persisted state, so the run is idempotent and can
    be restarted after a failure at any step.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    vault = Vault.open(warehouse, RETAIL)
    with warehouse.transaction() as tx:
        # Snapshot the manifest so all layers see the same deliveries while the source appends.
        deliveries = tx.replace(DELIVERIES, RetailData(spark, input_dir).deliveries)
        if tx.before.has_files(DELIVERIES):
            # Retain loaded deliveries that aren't in the manifest, such as standalone imports.
            logged_ids = vault.log().selectExpr("load_id AS delivery_id")
            unlisted_deliveries = tx.read(DELIVERIES).join(
                deliveries, "delivery_id", "left_anti"
            )
            tx.append(DELIVERIES, unlisted_deliveries.join(logged_ids, "delivery_id"))
    stage_files(warehouse, f"{input_dir}/{LANDING_DIR}", deliveries, listed_only=True)
    vault.load_deliveries(warehouse.read(STAGED_LINES), deliveries, bad_keys)
    refresh_mart(vault)
    return read_mart(warehouse)


def load_export(
    spark: SparkSession,
    csv_path: str,
    warehouse_dir: str,
    month: date,
    load_ts: datetime,
    source: str = DEFAULT_SOURCE,
    lenient: bool = False,
) -> DataFrame:
    """Process one monthly CSV export through staging, vault and mart, and return the profit mart.

    Use this entry point when there is no delivery manifest. Unless ``lenient`` is set, an invalid
    value or null key fails the load without writing anything, and a 100% discount or an overflow
    leaves the mart unchanged. Exports are identified by ``load_ts``, so reruns with the same
    timestamp are idempotent.
    """
    vault = Vault.open(Warehouse(spark, warehouse_dir), RETAIL)
    import_export(vault, csv_path, month, load_ts, source, lenient)
    refresh_mart(vault, strict=not lenient)
    return read_mart(vault.warehouse)
